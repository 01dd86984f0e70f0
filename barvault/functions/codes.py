"""Exchange codes such as ``600123.SH``: symbol, suffix and market identifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffix to ISO 10383 market identifier code, and to the calendar's exchange name.
SUFFIX_MIC = {"SH": "XSHG", "SZ": "XSHE", "BJ": "XBSE"}
SUFFIX_EXCHANGE = {"SH": "SSE", "SZ": "SZSE", "BJ": "BSE"}


def code_symbol(code: Column) -> Column:
    """Text before the first dot, or the whole code when there is none."""
    return F.substring_index(code, ".", 1)


def code_suffix(code: Column) -> Column:
    """Text after the last dot; NULL when the code has no dot."""
    return F.when(code.contains("."), F.substring_index(code, ".", -1))


def last_segment(code: Column) -> Column:
    """Text after the last dot, or the whole code when there is none."""
    return F.substring_index(code, ".", -1)


def _lookup(key: Column, table: dict[str, str]) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr


def suffix_mic(suffix: Column) -> Column:
    """Market identifier of an exchange suffix (case-sensitive), else NULL."""
    return _lookup(suffix, SUFFIX_MIC)


def suffix_exchange(suffix: Column) -> Column:
    return _lookup(suffix, SUFFIX_EXCHANGE)


def code_mic(code: Column) -> Column:
    return suffix_mic(code_suffix(code))


def clean_code(code: Column) -> Column:
    """Trimmed, upper-cased code; NULL when empty."""
    c = F.upper(F.trim(code))
    return F.when(c != "", c)
