"""Look up a query's (spark, root) function by name across the library's job modules."""

from __future__ import annotations

from barvault.plans import audits, canonical, cleaning, events, ingest, migration, portfolio, prices, screener
from barvault.streaming import bars as stream_bars
from barvault.streaming import events as stream_events

MODULES = [canonical, ingest, cleaning, migration, events, portfolio, audits, prices, screener, stream_bars, stream_events]


def query(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
