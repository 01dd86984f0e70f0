"""Positions, holdings, valuation, watchlists and identifier history.

A broker export is an account's list of holdings on a date; the latest
export of an account defines its open positions and a holding missing from a
later export was sold. Per-account aggregates are small (one row per
account), so joins back to positions are cheap; per-code picks use ``max``
over ordering structs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.functions.codes import code_mic
from barvault.functions.dates import date_error, parse_date
from barvault.operators.bars import watchlist_codes


def normalised_exports(positions: DataFrame) -> DataFrame:
    """Valid export rows: identical rows once, codes trimmed and upper-cased, dates parsed."""
    return (positions.dropDuplicates()
            .withColumn("d", parse_date(F.col("as_of_date")))
            .filter(F.col("d").isNotNull())
            .withColumn("ts_code", F.upper(F.trim(F.col("ts_code")))))


def quarantined_positions(positions: DataFrame) -> DataFrame:
    """Export rows whose as_of_date is not a valid date, with the reason."""
    return (positions.withColumn("reason", date_error(F.col("as_of_date")))
            .filter(F.col("reason").isNotNull()))


def _holding_rows(positions: DataFrame) -> DataFrame:
    """One row per (account, export date, code); a code twice in one export keeps the
    greatest received_at, then the greatest quantity."""
    rows = normalised_exports(positions)
    return (rows.groupBy("account_name", "d", "ts_code").agg(F.max(F.struct(
        "received_at", "quantity", "avg_cost", "currency_code")).alias("v"))
        .select("account_name", "d", "ts_code", "v.quantity", "v.avg_cost", "v.currency_code"))


def position_sync(positions: DataFrame, synced: DataFrame | None = None) -> DataFrame:
    """One row per account and code ever exported, OPEN only if held in the latest export.

    ``synced`` is the result of an earlier sync, whose exports needn't be given again.
    """
    rows = normalised_exports(positions).select("account_name", "ts_code", "d", "received_at", "quantity", "avg_cost", "currency_code")
    if synced is not None:
        rows = rows.unionByName(synced.select("account_name", "ts_code", F.col("last_seen").alias("d"), F.lit(None).cast("timestamp").alias("received_at"),
                                              "quantity", "avg_cost", "currency_code"))
    latest = rows.groupBy("account_name").agg(F.max("d").alias("latest_d"))
    last = rows.groupBy("account_name", "ts_code").agg(F.max(F.struct(
        "d", "received_at", "quantity", "avg_cost", "currency_code")).alias("v"))
    is_open = (F.col("v.d") == F.col("latest_d")) & (F.col("v.quantity") > 0)
    return (last.join(latest, "account_name", "inner")
            .select("account_name", "ts_code",
                    F.when(is_open, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("status"),
                    F.col("v.quantity").alias("quantity"), F.col("v.avg_cost").alias("avg_cost"),
                    F.col("v.currency_code").alias("currency_code"), F.col("v.d").alias("last_seen")))


def open_positions(positions: DataFrame) -> DataFrame:
    return position_sync(positions).filter(F.col("status") == "OPEN")


def accounts(positions: DataFrame) -> DataFrame:
    """One account per account_name, with its latest broker details."""
    return (positions.groupBy("account_name").agg(F.max(F.struct(
        "received_at", "broker", "account_type", "base_currency")).alias("v"))
        .select("account_name", F.xxhash64("account_name").alias("account_id"), "v.broker",
                "v.account_type", "v.base_currency", F.lit("ACTIVE").alias("status")))


def listing_names(listings: DataFrame) -> DataFrame:
    """Per listed code: whether it is listed and its name when exactly one listing row holds it."""
    return (listings.groupBy("ts_code").agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("n1"))
            .select("ts_code", F.lit(True).alias("listed"),
                    F.when(F.col("n") == 1, F.col("n1")).alias("name")))


def holdings(open_pos: DataFrame, listings: DataFrame) -> DataFrame:
    """Open positions with the public listing name, market identifier and cost value."""
    return (open_pos.join(listing_names(listings), "ts_code", "left")
            .select("account_name", "ts_code", "name", code_mic(F.col("ts_code")).alias("mic"), "quantity",
                    "avg_cost", (F.col("quantity") * F.col("avg_cost")).alias("cost_value")))


def latest_closes(store: DataFrame, as_of: date) -> DataFrame:
    """Per code: the close on its latest valid date on or before ``as_of`` (compact text wins a date)."""
    d = parse_date(F.col("trade_date"))
    return (store.filter(F.col("close").isNotNull()).withColumn("d", d)
            .filter(F.col("d").isNotNull() & (F.col("d") <= F.lit(as_of)))
            .groupBy("ts_code").agg(F.max(F.struct("d", (~F.col("trade_date").contains("-")).alias("compact"),
                                                   "close")).alias("v"))
            .select("ts_code", F.col("v.close").alias("close")))


def portfolio_valuation(open_pos: DataFrame, store: DataFrame, as_of: date) -> DataFrame:
    """Per account: open positions, how many are priced, market value and cost value."""
    priced = open_pos.join(latest_closes(store, as_of), "ts_code", "left")
    return priced.groupBy("account_name").agg(
        F.count(F.lit(1)).cast("long").alias("positions"),
        F.count("close").cast("long").alias("priced"),
        F.coalesce(F.sum(F.col("quantity") * F.col("close")), F.lit(0.0)).alias("market_value"),
        F.coalesce(F.sum(F.col("quantity") * F.col("avg_cost")), F.lit(0.0)).alias("cost_value"))


def expand_watchlists(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Each watchlist's distinct codes with first line, repeat count and listing details."""
    codes = watchlist_codes(lines).groupBy("watchlist_name", "ts_code").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).cast("long").alias("times"))
    return (codes.join(listing_names(listings), "ts_code", "left")
            .select("watchlist_name", "ts_code", "first_line", "times",
                    F.coalesce("listed", F.lit(False)).alias("listed"), "name",
                    code_mic(F.col("ts_code")).alias("mic")))


def resolve_position_codes(positions: DataFrame, listings: DataFrame) -> DataFrame:
    """Which listing held each position code on its date: resolved, ambiguous, not yet listed, unknown."""
    pos = (positions.select(F.upper(F.trim(F.col("ts_code"))).alias("ts_code"),
                            parse_date(F.col("as_of_date")).alias("as_of_date"))
           .filter(F.col("as_of_date").isNotNull()).distinct())
    lst = listings.select("ts_code", parse_date(F.col("list_date")).alias("ld"), "name",
                          F.lit(True).alias("row"))
    j = pos.join(lst, "ts_code", "left")
    match = F.coalesce(F.col("ld") <= F.col("as_of_date"), F.lit(False))
    agg = j.groupBy("ts_code", "as_of_date").agg(
        F.count("row").alias("rows"), F.count_if(match).cast("long").alias("matches"),
        F.max(F.when(match, F.col("name"))).alias("match_name"))
    status = (F.when(F.col("rows") == 0, F.lit("unknown"))
              .when(F.col("matches") == 0, F.lit("not_yet_listed"))
              .when(F.col("matches") == 1, F.lit("resolved"))
              .otherwise(F.lit("ambiguous")))
    return agg.select("ts_code", "as_of_date", status.alias("status"), "matches",
                      F.when(F.col("matches") == 1, F.col("match_name")).alias("name"))


def replay_position_history(positions: DataFrame) -> DataFrame:
    """Every position change caused by replaying each account's exports in date order.

    Each holding is compared with the same code in the account's previous
    export (0 when absent), and a code missing from the next export yields a
    change to 0 there. The exports of an account are ordered by a window over
    the small export list, never over the holdings themselves.
    """
    held = _holding_rows(positions)
    exports = held.select("account_name", "d").distinct()
    w = Window.partitionBy("account_name").orderBy("d")
    order = exports.select("account_name", "d", F.lag("d").over(w).alias("prev_d"),
                           F.lead("d").over(w).alias("next_d"))
    cur = held.join(order, ["account_name", "d"], "inner")
    prev = held.select("account_name", F.col("d").alias("prev_d"), "ts_code",
                       F.col("quantity").alias("prev_quantity"))
    changed = (cur.join(prev, ["account_name", "prev_d", "ts_code"], "left")
               .select("account_name", F.col("d").alias("as_of_date"), "ts_code", "quantity",
                       F.coalesce("prev_quantity", F.lit(0.0)).alias("prev_quantity"))
               .filter(~F.col("quantity").eqNullSafe(F.col("prev_quantity"))))
    nxt = held.select("account_name", F.col("d").alias("next_d"), "ts_code")
    dropped = (cur.filter(F.col("next_d").isNotNull())
               .join(nxt, ["account_name", "next_d", "ts_code"], "left_anti")
               .filter(F.col("quantity") != 0)
               .select("account_name", F.col("next_d").alias("as_of_date"), "ts_code",
                       F.lit(0.0).alias("quantity"), F.col("quantity").alias("prev_quantity")))
    out = changed.unionByName(dropped)
    return out.withColumn("status", F.when(F.col("quantity") > 0, F.lit("OPEN")).otherwise(F.lit("CLOSED")))


def revise_identifiers(history: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Type-2 revision: close each key's current row the day before a change and append it.

    ``history`` has ``key`` columns, payload columns, ``valid_from`` and
    ``valid_to`` (NULL for the current row); ``changes`` has the key, the new
    payload and ``valid_from``. Closed rows are kept unchanged; the current row
    and the changes of a key are chained by a window over that key's versions. Of
    several versions of one day a change replaces the current row, and among changes
    the greatest payload stays.
    """
    closed = history.filter(F.col("valid_to").isNotNull())
    current = history.filter(F.col("valid_to").isNull()).drop("valid_to")
    payload = [c for c in current.columns if c not in key + ["valid_from"]]
    versions = (current.withColumn("__changed", F.lit(0)).unionByName(changes.select(*current.columns, F.lit(1).alias("__changed")))
                .groupBy(*key, "valid_from").agg(F.max(F.struct("__changed", *payload)).alias("v"))
                .select(*key, "valid_from", *[f"v.{c}" for c in payload]))
    w = Window.partitionBy(*key).orderBy("valid_from")
    chained = versions.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(w), 1))
    return closed.unionByName(chained.select(*closed.columns))


def listing_identifier_history(listings: DataFrame) -> DataFrame:
    """Identifier history of listing names built from the listing file.

    The earliest valid listing row of a code opens its history; each later row
    (a code listed again under another name) is a revision effective on its date.
    """
    rows = (listings.select("ts_code", "name", parse_date(F.col("list_date")).alias("valid_from"))
            .filter(F.col("valid_from").isNotNull() & F.col("ts_code").isNotNull()))
    first = rows.groupBy("ts_code").agg(F.min("valid_from").alias("first_from"))
    base = (rows.join(first, "ts_code").filter(F.col("valid_from") == F.col("first_from"))
            .groupBy("ts_code", "valid_from").agg(F.min("name").alias("name"))
            .withColumn("valid_to", F.lit(None).cast("date")))
    changes = (rows.join(first, "ts_code").filter(F.col("valid_from") > F.col("first_from"))
               .select("ts_code", "name", "valid_from"))
    revised = revise_identifiers(base.select("ts_code", "name", "valid_from", "valid_to"), changes, ["ts_code"])
    return revised.withColumn("is_current", F.col("valid_to").isNull())


def resolve_identifiers(facts: DataFrame, history: DataFrame, identifier: str, on_date: str) -> DataFrame:
    """Who held an identifier on a date, allowing the identifier to be reused later.

    ``history`` has ``identifier``, ``holder``, ``valid_from`` and ``valid_to``
    (NULL for the current row); both bounds are inclusive. The join is an
    equi-join on the identifier followed by the interval check, so only the few
    history rows of that identifier are compared. Each distinct fact row gets
    ``holder`` when exactly one row matches, with ``matches`` counting them so
    overlapping intervals are flagged as ambiguous.
    """
    h = history.select(F.col("identifier").alias(identifier), "holder", "valid_from", "valid_to")
    within = ((F.col(on_date) >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col(on_date) <= F.col("valid_to"))))
    keep = facts.columns
    # Facts are grouped by their own columns (a deterministic key, stable when a
    # task is recomputed after an executor is lost); equal fact rows resolve alike.
    matched = facts.join(h, identifier, "left").withColumn("__hit", F.coalesce(within, F.lit(False)))
    agg = matched.groupBy(*keep).agg(
        F.count_if(F.col("__hit")).cast("long").alias("matches"),
        F.max(F.when(F.col("__hit"), F.col("holder"))).alias("__holder"))
    return agg.select(*keep, F.when(F.col("matches") == 1, F.col("__holder")).alias("holder"), "matches",
                      F.when(F.col("matches") > 1, F.lit("ambiguous"))
                      .when(F.col("matches") == 1, F.lit("resolved")).otherwise(F.lit("unresolved")).alias("status"))
