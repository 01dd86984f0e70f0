"""Replace personal numbers, addresses and dates by keyed pseudonyms of the same format.

Every value is permuted inside its own format by a Feistel network, so equal
values stay equal across documents and different values stay different. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
IBAN = r"\b[A-Z]{2}\d\d(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})\b"
SPANISH_ID = r"\b\d{8}-?[A-HJ-NP-TV-Z]\b"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+33[ .-]?\d(?:[ .-]?\d\d){4}|\+34[ .-]?\d{3}(?:[ .-]\d\d){3}|\+\d{8,15}"
         r"|\+\d{1,3}[ .-]\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{6,8})(?!\d)")
# The prefix that stays: a national 0, or a country code up to a separator or its end in the numbering plan.
COUNTRY = r"^0|^\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
VALUE = "|".join([EMAIL, ADDRESS, IBAN, SPANISH_ID, CARD, PHONE, DATE])
ROUNDS = 8
# Days from 1900-01-01 to 2099-12-30 as a product of two factors.
DAY_FACTORS = (184, 397)


def _number(key: str, turn: Column, other: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """Permute 0 .. high * low - 1."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def turn(acc: Column, i: Column) -> Column:
        even = i % 2 == 0
        a = F.when(even, F.pmod(acc["a"] + _number(key, i, acc["b"]), F.lit(high))).otherwise(acc["a"])
        b = F.when(even, acc["b"]).otherwise(F.pmod(acc["b"] + _number(key, i, acc["a"]), F.lit(low)))
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def _shift(text: Column, other: Column, turn: Column, key: str) -> Column:
    """Move each digit and letter within its class by a stream drawn from the other half."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other).cast("binary"), 256)
    pairs = F.arrays_zip(F.split(text, "").alias("c"), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda j: F.conv(F.substr(stream, (j * 3) % 60 + 1, F.lit(4)), 16, 10).cast("int")).alias("k"))

    def moved(p: Column) -> Column:
        c, k = p["c"], p["k"]
        code = F.ascii(c)
        return (F.when(code.between(48, 57), F.char(F.pmod(code - 48 + k, F.lit(10)) + 48))
                .when(code.between(97, 122), F.char(F.pmod(code - 97 + k, F.lit(26)) + 97))
                .when(code.between(65, 90), F.char(F.pmod(code - 65 + k, F.lit(26)) + 65)).otherwise(c))

    return F.when(F.length(text) > 0, F.array_join(F.transform(pairs, moved), "")).otherwise(text)


def permute_text(text: Column, key: str) -> Column:
    """Permute the digits and letters of a short text, each within its class."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))

    def turn(acc: Column, i: Column) -> Column:
        return F.struct(F.when(i % 2 == 0, _shift(acc["a"], acc["b"], i, key)).otherwise(acc["a"]).alias("a"),
                        F.when(i % 2 == 0, acc["b"]).otherwise(_shift(acc["b"], acc["a"], i, key)).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _luhn(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 1, twice).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` on a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, so separators and letters stay."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def fill(new: Column) -> Column:
        def step(acc: Column, c: Column) -> Column:
            is_digit = c.between("0", "9")
            return F.struct(F.concat(acc["text"], F.when(is_digit, F.substr(new, acc["at"], F.lit(1))).otherwise(c)).alias("text"),
                            (acc["at"] + is_digit.cast("int")).alias("at"))
        return F.aggregate(F.split(value, ""), start, step, lambda s: s["text"])

    return _with(digits, fill)


def _card(value: Column, key: str) -> Column:
    """Another number that passes the Luhn check; NULL when ``value`` fails it."""
    def renew(digits: Column) -> Column:
        body = F.concat(permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key), F.lit("0"))
        new = _with(body, lambda b: F.concat(F.substr(b, F.lit(1), F.length(b) - 1), F.pmod(-_luhn(b), F.lit(10)).cast("string")))
        return F.when(_luhn(digits) % 10 == 0, _refill(value, new))
    return _with(_digits(value), renew)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _refill(rest, permute_text(_digits(rest), key)))


def _mod97(text: Column) -> Column:
    """Remainder of an account number with letters read as 10 to 35."""
    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    """Another account number of the same country and bank letters with right check digits; NULL when ``value`` has wrong ones."""
    def renew(plain: Column) -> Column:
        country, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
        new = _with(_refill(account, permute_text(_digits(account), key)), lambda n: F.concat(
            F.lpad((98 - _mod97(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), _digits(n)))
        return F.when(_mod97(F.concat(account, F.substr(plain, F.lit(1), F.lit(4)))) == 1, _refill(value, new))
    return _with(F.replace(value, F.lit(" "), F.lit("")), renew)


def _spanish_id(value: Column, key: str) -> Column:
    """Another identity number with its right letter; NULL when the letter of ``value`` is wrong."""
    letter = lambda digits: F.substr(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), (digits.cast("int") % 23 + 1), F.lit(1))
    return _with(_digits(value), lambda d: F.when(letter(d) == F.right(value, F.lit(1)), _with(permute_text(d, key), lambda n: F.concat(
        _refill(F.substr(value, F.lit(1), F.length(value) - 1), n), letter(n)))))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    number = ((part[0].cast("long") * 256 + part[1].cast("long")) * 256 + part[2].cast("long")) * 256 + part[3].cast("long")
    return F.transform(F.array(permute_number(number, 65536, 65536, key)), lambda n: F.concat_ws(
        ".", *[F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]))[0]


def _date(value: Column, key: str) -> Column:
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(value.try_cast("date"), first)
    new = F.date_add(first, permute_number(day, *DAY_FACTORS, key).cast("int")).cast("string")
    return F.when(day < DAY_FACTORS[0] * DAY_FACTORS[1], new).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, NULL when its checksum is wrong. Mail domains and country codes stay."""
    return (F.when(value.contains("@"), F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key)).when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike("^[A-Z]"), _iban(value, key)).when(value.rlike("[A-Z]$"), _spanish_id(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), _card(value, key)).otherwise(_phone(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values replaced in ``text`` and their number in ``n_replaced``.

    Card, account and identity numbers are replaced only when their checksum
    is right. NULL text stays NULL with 0; days that do not exist are left as
    they are.
    """
    found = docs.withColumn("_found", F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)))
    new = found.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))))
    values = F.zip_with("_new", "_found", lambda n, v: F.coalesce(n, v))
    pieces = F.zip_with(F.split("text", VALUE, -1), values, lambda p, v: F.concat(p, F.coalesce(v, F.lit(""))))
    replaced = F.size(F.filter("_new", lambda v: v.isNotNull()))
    return new.withColumn("text", F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))).withColumn(
        "n_replaced", F.greatest(F.coalesce(replaced, F.lit(0)), F.lit(0)).cast("long")).drop("_found", "_new")
