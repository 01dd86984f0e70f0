"""Raw time text plus an IANA zone to a UTC instant, never guessing a zone.

A trailing ``Z`` means UTC and a trailing ``+HH:MM``/``-HH:MM`` is that
offset; otherwise the text is wall time in the given zone. The zone must be a
known IANA name even when the text carries its own offset. Fractions of a
second are dropped. The conversion uses ``try_make_timestamp`` with an
explicit zone, so the result does not depend on the session time zone.

One regular expression checks the shape; the fields then sit at fixed
positions and are cut out with ``substring``.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.dates import strip_space

# Names in the system time-zone database that are not real zones.
_NOT_ZONES = {"Factory", "localtime", "posixrules", "posix", "right"}

KNOWN_ZONES: list[str] = sorted(z for z in zoneinfo.available_timezones()
                                if z not in _NOT_ZONES and not z.startswith(("posix/", "right/")))

_TIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
              r"(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def zone_is_known(zone: Column) -> Column:
    return F.coalesce(zone.isin(KNOWN_ZONES), F.lit(False))


def _utc_of(s: Column, shape_ok: Column, zone: Column) -> Column:
    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    seconds = F.when(F.substring(s, 17, 1) == ":", part(18, 2)).otherwise(F.lit(0))
    tail = F.substring(s, -6, 6)
    offset = F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":")
    tz = (F.when(s.endswith("Z"), F.lit("UTC"))
          .when(offset, tail)
          .otherwise(zone))
    return F.when(shape_ok & zone_is_known(zone),
                  F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                       seconds.cast("decimal(16,6)"), tz))


def _error_of(raw: Column, zone: Column, shape_ok: Column, utc: Column) -> Column:
    return (F.when(zone.isNull() | (zone == ""), F.lit("zone_missing"))
            .when(~zone_is_known(zone), F.lit("zone_unknown"))
            .when(raw.isNull(), F.lit("time_missing"))
            .when(~shape_ok, F.lit("bad_format"))
            .when(utc.isNull(), F.lit("invalid_time")))


def to_utc(raw: Column, zone: Column) -> Column:
    """UTC instant of the raw text read in ``zone``; NULL whenever it is rejected."""
    s = strip_space(raw)
    return _utc_of(s, s.rlike(_TIME_TEXT), zone)


def instant_error(raw: Column, zone: Column) -> Column:
    """Why a raw time cannot be resolved, or NULL when it can."""
    s = strip_space(raw)
    ok = s.rlike(_TIME_TEXT)
    return _error_of(raw, zone, ok, _utc_of(s, ok, zone))


def with_instant(df: DataFrame, raw: str, zone: Column, out: str, error: str) -> DataFrame:
    """Add the UTC instant and the reject reason of column ``raw`` read in ``zone``.

    The stripped text and its shape check are their own columns, so the
    instant and the reason share them instead of repeating the work.
    """
    s, ok = f"__{out}_s", f"__{out}_ok"
    return (df.withColumn(s, strip_space(F.col(raw)))
            .withColumn(ok, F.col(s).rlike(_TIME_TEXT))
            .withColumn(out, _utc_of(F.col(s), F.col(ok), zone))
            .withColumn(error, _error_of(F.col(raw), zone, F.col(ok), F.col(out)))
            .drop(s, ok))


def utc_text(ts: Column) -> Column:
    """An instant written as ``YYYY-MM-DDTHH:MM:SSZ``, independent of the session zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def local_text(ts: Column, zone: str) -> Column:
    """An instant written as naive local ``YYYY-MM-DDTHH:MM:SS`` text in ``zone``."""
    return F.date_format(F.convert_timezone(None, F.lit(zone), ts), "yyyy-MM-dd'T'HH:mm:ss")


def local_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), ts))
