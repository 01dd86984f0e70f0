"""URL normalisation for evidence keys, as built-in string expressions.

Trim; lower-case scheme and host; drop the fragment; drop query parameters
named ``utm_*`` keeping the rest in order (and the ``?`` when none remain);
drop one trailing ``/`` after a non-root path. The URL is cut apart with
``substring_index`` and ``instr`` rather than regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _after(s: Column, sep: str) -> Column:
    """Text after the first ``sep`` (NULL-free: empty when ``sep`` is absent)."""
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substring(s, pos + len(sep), F.length(s))).otherwise(F.lit(""))


def normalize_url(url: Column) -> Column:
    s = F.trim(url)
    has_scheme = F.instr(s, "://") > 0
    scheme = F.when(has_scheme, F.lower(F.substring_index(s, "://", 1)))
    rest = F.when(has_scheme, _after(s, "://")).otherwise(s)
    no_fragment = F.substring_index(rest, "#", 1)
    before_query = F.substring_index(no_fragment, "?", 1)
    query = _after(no_fragment, "?")
    host = F.lower(F.substring_index(before_query, "/", 1))
    path = F.substring(before_query, F.length(F.substring_index(before_query, "/", 1)) + 1, F.length(before_query))
    path = F.when((F.length(path) > 1) & path.endswith("/"),
                  F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)
    params = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_"))
    out = F.concat(F.when(has_scheme, F.concat(scheme, F.lit("://"))).otherwise(F.lit("")), host, path,
                   F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&"))).otherwise(F.lit("")))
    return F.when(url.isNotNull(), out)
