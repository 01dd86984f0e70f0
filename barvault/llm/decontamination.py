"""Find benchmark passages in documents with a broadcast set of word n-grams, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.text import alnum_words, bounded_broadcast, staged

WINDOW_WORDS = 10


def _stride(length: Column) -> Column:
    """Distance of the places looked up for passages of ``length`` words; each passage holds one whole seed at such a place."""
    return F.floor((length + 1) / 2).cast("int")


def _seeds(words: str, length: int) -> Column:
    """A seed at every stride: its hash and the words of all passages of ``length`` words around it, from word ``first`` on."""
    w, n, stride = F.col(words), F.lit(length), (length + 1) // 2
    places = F.when(F.size(w) >= length, F.sequence(F.lit(1), F.size(w) - (length - stride), F.lit(stride))).otherwise(F.array().cast("array<int>"))

    def around(i: Column) -> Column:
        first = F.greatest(i - (stride - 1), F.lit(1))
        return F.struct(first.alias("first"), n.alias("length"), F.xxhash64(F.slice(w, i, length - stride + 1)).alias("seed"),
                        F.slice(w, first, i + length - first).alias("near"))

    return F.transform(places, around)


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the benchmark texts with the items holding each.

    An item shorter than a window is one window of its own length; an item
    without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), alnum_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    spans = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    grams = words.select("item_id", F.explode(spans).alias("gram_words"))
    return grams.groupBy("gram_words").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("gram_words").alias("gram"), F.size("gram_words").alias("length"), "gram_words", "items")


def _benchmark_seeds(grams: DataFrame) -> DataFrame:
    """Hashes of the seeds that a benchmark window can show at a document's strides."""
    stride = _stride(F.col("length"))
    seeds = F.transform(F.sequence(F.lit(1), stride), lambda i: F.xxhash64(F.slice("gram_words", i, F.col("length") - stride + 1)))
    return grams.select(F.explode(seeds).alias("seed")).distinct()


def _found_leaks(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Hits of each contaminated document, keyed by its id and the hash of its text.

    Shorter seeds at every few words are looked up first; only windows around
    a known seed are compared. Rows carry the words near a seed, never those
    of the whole document, so the work grows with the length of a text.
    """
    grams = staged(benchmark_windows(items, window), "benchmark-windows")
    seeds = staged(_benchmark_seeds(grams), "benchmark-seeds")
    lengths = [r[0] for r in grams.select("length").distinct().collect()]  # at most ``window`` values
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), alnum_words(F.col("text")).alias("words"))
    places = F.concat(*[_seeds("words", n) for n in sorted(lengths)]) if lengths else _seeds("words", window)
    near = words.select("doc_id", "text_key", F.explode(places).alias("at")).select("doc_id", "text_key", "at.*")
    near = near.join(bounded_broadcast(seeds, 2_000_000), "seed", "left_semi")
    spans = F.transform(F.sequence(F.lit(1), F.size("near") - F.col("length") + 1), lambda i: F.struct(
        (F.col("first") + i - 1).alias("start"), F.slice("near", i, F.col("length")).alias("found_words")))
    at = near.select("doc_id", "text_key", "length", F.explode(spans).alias("at")).select("doc_id", "text_key", "length", "at.*")
    hits = at.withColumn("gram", F.xxhash64("found_words")).join(bounded_broadcast(grams, 2_000_000), ["gram", "length"]).where("found_words = gram_words")
    found = hits.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return staged(found.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.size(covered).cast("long").alias("n_hit"),
        F.array_sort("items").alias("items"), F.array_sort("spans").alias("spans")), "benchmark-hits")


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256, contaminated and the hit spans.

    Hash matches are confirmed on the words themselves. NULL and empty texts
    have no words and no hits; rows repeated in full get equal results.
    """
    found = _found_leaks(docs, items, window)
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(alnum_words(F.col("text"))).cast("long").alias("n_words"))
    joined = sizes.join(found, sizes["doc_id"].eqNullSafe(found["_id"]) & (sizes["text_key"] == found["_key"]), "left")
    items_ = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.size(items_).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged; each row is judged by its own text."""
    bad = _found_leaks(docs, items, WINDOW_WORDS).select("_id", "_key")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"]), "left_anti")
