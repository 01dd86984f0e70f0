"""Exact deduplication through sharded cuckoo-filter indexes of live text digests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.text import SPACES, bounded_broadcast, staged

SLOTS = 4
MAX_KICKS = 200
SALTS = 64


class CuckooIndex:
    """Digests with their records behind a cuckoo filter.

    The filter answers most lookups of unseen digests from 16-bit
    fingerprints; a hit is verified against the stored digest. When an
    insertion finds no free slot the filter doubles and is refilled from the
    stored digests, so no digest is ever lost.
    """

    def __init__(self, buckets: int = 1024):
        self.records: dict[str, list] = {}
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.table: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16) + 1
        first = int(digest[4:16], 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def get(self, digest: str) -> list | None:
        mark, first, second = self._places(digest)
        if mark in self.table[first] or mark in self.table[second]:
            return self.records.get(digest)
        return None

    def insert(self, digest: str, record: list) -> None:
        self.records[digest] = record
        if not self._place(digest):
            self._grow()

    def delete(self, digest: str) -> bool:
        """Forget a live digest; False when it is not stored."""
        if self.get(digest) is None:
            return False
        mark, first, second = self._places(digest)
        self.table[first if mark in self.table[first] else second].remove(mark)
        del self.records[digest]
        return True

    def _place(self, digest: str) -> bool:
        mark, bucket, second = self._places(digest)
        if len(self.table[bucket]) >= SLOTS:
            bucket = second
        for kick in range(MAX_KICKS):
            slots = self.table[bucket]
            if len(slots) < SLOTS:
                slots.append(mark)
                return True
            mark, slots[kick % SLOTS] = slots[kick % SLOTS], mark
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        while True:
            self._clear(2 * len(self.table))
            if all(self._place(d) for d in self.records):
                return


def _merge_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooIndex()
    for batch in batches:
        for digest, salt, length, neg_id, rows in batch.itertuples(index=False):
            neg_id = None if pd.isna(neg_id) else int(neg_id)
            rank = (length, neg_id is not None, neg_id or 0)
            record = index.get(digest)
            if record is None:
                index.insert(digest, [rank, rows, [salt]])
            else:
                record[0] = max(record[0], rank)
                record[1] += rows
                record[2].append(salt)
    out = []
    for digest, (rank, rows, salts) in index.records.items():
        keep = -rank[2] if rank[1] else None
        out.extend((digest, salt, keep, rows) for salt in salts)
        if len(out) >= 20_000:
            yield _frame(out)
            out = []
    yield _frame(out)


def _frame(rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["text_sha256", "salt", "keep_id", "group_size"])
    return frame.astype({"salt": "int32", "keep_id": "Int64", "group_size": "int64"})


def text_digest(text: Column) -> Column:
    """Digest of a text without ASCII white space; NULL is empty text."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, "").cast("binary"), 256)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the document its group of equal texts keeps.

    Texts are equal when they agree without ASCII white space. The longest
    original stays, then the smallest ``doc_id`` (a NULL id loses a tie). NULL
    text is empty text, and all empty texts are one group. Repeated rows count
    separately but share their decision. Copies are first reduced per digest
    and salt, so a group of any size reaches its index as at most 64 rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("text_sha256"),
        F.char_length(text).cast("long").alias("length"),
        F.pmod(F.xxhash64("doc_id", F.lit("salt")), F.lit(SALTS)).cast("int").alias("salt"),
    ), "exact-digests")
    best = rows.groupBy("text_sha256", "salt").agg(
        F.max(F.struct("length", (-F.col("doc_id")).alias("neg_id"))).alias("best"), F.count("*").alias("rows"))
    shards = best.select("text_sha256", "salt", "best.length", "best.neg_id", "rows").repartition("text_sha256")
    groups = shards.mapInPandas(_merge_shard, "text_sha256 string, salt int, keep_id long, group_size long")
    return rows.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns.

    Rows are told apart by id and text: equal texts under one id become one row
    (the longest original), different texts under a NULL or repeated id all stay.
    Ids and digests decide alone; texts travel only where an id repeats its text.
    """
    by_row = exact_groups(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).agg(
        F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    verdicts = bounded_broadcast(staged(by_row.where("not _kept or _rows > 1").select("_id", "_sha", "_kept"), "exact-verdicts"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), text_digest(F.col("text")).alias("digest"))
    same = rows["id"].eqNullSafe(verdicts["_id"]) & (rows["digest"] == verdicts["_sha"])
    single = rows.join(verdicts, same, "left_anti").select("row.*")
    longest = F.max_by("row", F.struct(F.char_length("row.text"), F.col("row.text")))
    repeated = rows.join(verdicts.where("_kept"), same, "left_semi").groupBy("id", "digest").agg(longest.alias("row")).select("row.*")
    return single.unionByName(repeated)
