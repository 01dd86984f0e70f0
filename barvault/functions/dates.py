"""Raw date text to calendar dates, as JVM column expressions.

Accepted raw forms are compact ``YYYYMMDD`` and dashed ``YYYY-MM-DD``; the
result must be a real Gregorian date in year 1 or later. Everything here is a
built-in expression, so it stays inside whole-stage code generation. Each
row runs at most one regular expression (the shape check); stripping and the
compact form use plain string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (ASCII and Unicode spaces,
# separators and line breaks), stripped from both ends with btrim.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, Unicode spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def _parse_stripped(s: Column) -> Column:
    compact = F.replace(s, F.lit("-"), F.lit(""))
    return F.when(s.rlike(_SHAPE) & (F.substring(compact, 1, 4) != "0000"), F.try_to_date(compact, "yyyyMMdd"))


def parse_date(raw: Column) -> Column:
    """The calendar date of a raw date text, or NULL when it is rejected."""
    return _parse_stripped(strip_space(raw))


def _error_stripped(raw: Column, s: Column, parsed: Column) -> Column:
    return (F.when(raw.isNull(), F.lit("null_date"))
            .when(s == "", F.lit("blank_date"))
            .when(~s.rlike(_SHAPE), F.lit("bad_format"))
            .when(F.substring(F.replace(s, F.lit("-"), F.lit("")), 1, 4) == "0000", F.lit("year_out_of_range"))
            .when(parsed.isNull(), F.lit("invalid_calendar_date")))


def date_error(raw: Column) -> Column:
    """Why a raw date text is rejected, or NULL when it is accepted."""
    s = strip_space(raw)
    return _error_stripped(raw, s, _parse_stripped(s))


def is_canonical_date(raw: Column) -> Column:
    """True exactly when the raw text, unstripped, already reads ``YYYY-MM-DD``."""
    return F.coalesce(raw == F.date_format(parse_date(raw), "yyyy-MM-dd"), F.lit(False))


def with_date(df: DataFrame, raw: str, out: str, error: str | None = None) -> DataFrame:
    """Add the parsed date (and optionally the reject reason) of column ``raw``.

    The stripped text is computed once as its own column, so the date and the
    reason share it instead of repeating the work.
    """
    tmp = f"__{out}_stripped"
    df = df.withColumn(tmp, strip_space(F.col(raw))).withColumn(out, _parse_stripped(F.col(tmp)))
    if error:
        df = df.withColumn(error, _error_stripped(F.col(raw), F.col(tmp), F.col(out)))
    return df.drop(tmp)


def is_compact(raw: Column) -> Column:
    """True when the raw date text carries no dash (the provider's own form)."""
    return ~raw.contains("-")


def compact_text(d: Column) -> Column:
    """A date written as compact ``YYYYMMDD`` text."""
    return F.date_format(d, "yyyyMMdd")
