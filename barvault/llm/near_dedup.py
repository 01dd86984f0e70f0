"""Near-duplicate groups from HyperMinHash sketches, confirmed on full shingle sets.

One hash deals the shingles over the registers; a register keeps the leading-zero
count and ten mantissa bits of its minimum. Small sets are hashed again until
every register holds a value. Bands of seven registers propose pairs, the collision-corrected estimate
drops most false ones, and the full sets of both texts decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.llm.text import bounded_broadcast, staged

# Forty bands miss a pair of similarity 0.8 once in 12,000 times. Wide bands keep texts that
# only share a common passage apart: at similarity 0.5 one band in 128 is equal.
REGISTERS = 280
BAND = 7
MANTISSA_BITS = 10
SHINGLE_WORDS = 5
PERCENT = 80
# Four and a half standard deviations of the estimate: a pair at the threshold is dropped once in 300,000 times.
ESTIMATE_SLACK = 0.11
DEALS = 8
EMPTY = np.uint32(2**32 - 1)

_RNG = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RNG.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``width`` words; fewer words make one run.

    Bytes know only ASCII letters and ASCII white space, which is what words are cut and lower-cased by.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known: dict[bytes, int] = {}
    ids = np.fromiter((known[w] if w in known else known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words),
                      np.uint64, len(words))
    width = min(width, len(ids))
    out = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ ids[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: leading zeros of each minimum, then its mantissa bits.

    Later deals fill only registers that are still empty, so equal registers stay as
    likely as the sets are similar. What eight deals leave empty, in sets of a few
    hundred shingles at most, takes its minimum over the whole set.
    """
    low = np.full(REGISTERS, EMPTY)
    mixed = shingles
    for _ in range(DEALS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        register = ((mixed & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.intp)
        dealt = np.full(REGISTERS, EMPTY)
        np.minimum.at(dealt, register, (mixed >> np.uint64(32)).astype(np.uint32))
        low = np.where(low == EMPTY, dealt, low)
        if (low != EMPTY).all():
            break
    else:
        left = np.flatnonzero(low == EMPTY)
        folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
        low[left] = (folded * _FACTORS[left] + _OFFSETS[left]).min(axis=1)
    fraction, exponent = np.frexp(low.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return (np.clip(32 - exponent, 0, 63) * (1 << MANTISSA_BITS) + np.maximum(mantissa, 0)).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity from equal registers, less those equal by chance."""
    chance = 2.0 ** -(MANTISSA_BITS + 1)
    return max(0.0, ((a == b).mean() - chance) / (1 - chance))


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, width)
                rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), sketch(s).tobytes() if len(s) else None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "registers"])
            yield out.astype({"doc_id": "Int64", "n_shingles": "int64"})
    return run


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = REGISTERS // BAND
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            bands = np.frombuffer(b"".join(part["registers"]), np.uint16).reshape(len(part), n, BAND).astype(np.uint64)
            key = np.tile(np.arange(n, dtype=np.uint64), (len(part), 1))
            for register in range(BAND):
                key = (key ^ bands[:, :, register]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), n), "bucket": key.ravel().view(np.int64)})


def _close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    floor = PERCENT / 100 - ESTIMATE_SLACK
    for batch in batches:
        keep = [estimate(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)) >= floor
                for x, y in zip(batch["registers_a"], batch["registers_b"])]
        yield batch.loc[keep, ["a", "b"]]


def _confirmed(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, mine = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, mine = a, shingle_set(text_a, width)
                other = shingle_set(text_b, width)
                both = len(np.intersect1d(mine, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(mine) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]
    return run


DIFFERENCES = "ref long, id long, component long, linked boolean, n_index long, n_probe long, differences array<long>"


def _differences(width: int):
    """Shingles that only one of a class and its reference has, and how many of them a link must meet.

    Let X and Y lack dx and dy shingles of the reference's n, and add ax and ay. They link
    when they share at least (100 (dx + dy) + PERCENT (ax + ay) - (100 - PERCENT) n) / (100 + PERCENT)
    of these differences. With k shared ones needed, all but k - 1 of either's differences hold one of them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for ref, i, component, text_ref, text in batch.itertuples(index=False):
                if ref not in known:
                    if len(known) >= 200:
                        known.clear()
                    known[ref] = shingle_set(text_ref, width)
                base, mine = known[ref], shingle_set(text, width)
                lacks, adds = np.setdiff1d(base, mine, assume_unique=True), np.setdiff1d(mine, base, assume_unique=True)
                cost, slack, n = 100 * len(lacks) + PERCENT * len(adds), (100 - PERCENT) * len(base), len(lacks) + len(adds)
                # Two that both link to the reference need no look, so one of each pair costs more than the slack.
                n_index = n - cost // (100 + PERCENT)
                n_probe = n + 1 + (slack - cost) // (100 + PERCENT) if cost > slack else 0
                rows.append((ref, i, component, cost <= slack, n_index, n_probe, np.concatenate([lacks, adds]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["ref", "id", "component", "linked", "n_index", "n_probe", "differences"])
    return run


def sharing_differences(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share enough differences from one reference to be linked.

    Differences are met from the rarest on; those of one class alone meet nobody and only count.
    """
    each = apart.select("ref", "id", "component", "n_index", "n_probe", F.size("differences").alias("n"), F.explode("differences").alias("difference"))
    common = each.groupBy("ref", "difference").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("ref", "id")
    place = F.row_number().over(own.orderBy("holders", "difference")) + F.col("n") - F.count("*").over(own)
    ranked = staged(each.join(common, ["ref", "difference"]).withColumn("place", place).where(F.col("place") <= F.greatest("n_index", "n_probe")), "near-ranked")
    probe = ranked.where("place <= n_probe").select("ref", "difference", F.col("id").alias("x"), F.col("component").alias("of_x"))
    index = ranked.where("place <= n_index").select("ref", "difference", F.col("id").alias("y"), F.col("component").alias("of_y"))
    return (probe.join(index, ["ref", "difference"]).where("of_x <> of_y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id (id, component), by neighbour minima and pointer jumps."""
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "near-edges")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "near-labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("seen"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "seen").alias("next"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        moved = staged(lower.join(roots, "next").select("id", "old", F.least("next", "root").alias("component")), "near-labels")
        labels = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return labels


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents with equal shingle sets form one class and are compared once. Each
    bucket of equal bands proposes its classes to one centre. Every class first meets
    the centre it shares most bands with; that links nearly all of a group, and pairs
    within one component need no look any more. Where the others of a bucket lie in
    several components, they are compared by how they differ from one reference text:
    only those that share rare differences can be linked and are looked at. So no link
    is left out, and a large group of copies is not compared pair by pair.
    NULL, empty and blank texts have an empty set and stay alone. A NULL id is
    kept and joins no group; of different texts under one id an arbitrary one is compared.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = staged(texts.mapInPandas(_sketches(shingle_words), "doc_id long, n_shingles long, set_key binary, registers binary"), "near-sketches")
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    classes = staged(linked.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "near-classes")
    buckets = staged(classes.select("id", "registers").mapInPandas(_bands, "id long, bucket long"), "near-buckets")
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("members")).where("members > 1")
    members = staged(buckets.join(centres.select("bucket", "a"), "bucket"), "near-members")
    # Only classes that share a bucket are compared, so only their registers and texts travel.
    sharing = bounded_broadcast(staged(members.select("id").distinct(), "near-sharing"))
    met = staged(classes.join(sharing, "id", "left_semi").select("id", "n", "registers"), "near-met")
    met_texts = staged(texts.join(sharing, texts["doc_id"] == sharing["id"], "left_semi").dropDuplicates(["doc_id"]), "near-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        side = lambda name: met.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"registers_{name}"))
        sized = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
        close = staged(sized.select("a", "b", "registers_a", "registers_b").mapInPandas(_close, "a long, b long"), "near-close")
        full = close.join(met_texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
            met_texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        return staged(full.select("a", "b", "text_a", "text_b").mapInPandas(_confirmed(shingle_words), "a long, b long"), "near-links")

    def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """The pairs whose ends lie in different components."""
        of = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
        return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
                .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).drop("of_a", "of_b"))

    proposed = staged(members.where("id <> a").groupBy("a", F.col("id").alias("b")).agg(F.count("*").alias("shared")), "near-proposed")
    best = staged(proposed.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b"), "near-best")
    links = confirm(best)
    final = components(links)
    rest = staged(apart(proposed.select("a", "b").join(best, ["a", "b"], "left_anti"), final), "near-rest")
    # Buckets whose members still lie in several components; each compares them by one reference, the centre that most of them are closest to.
    placed = (members.where("id <> a").join(best.select(F.col("b").alias("id"), F.col("a").alias("near")), "id")
              .join(final, "id", "left").select("bucket", "id", "near", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.mode("near").alias("ref"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    compared = staged(placed.select("bucket", "id", "component").join(mixed.select("bucket", "ref"), "bucket").where("id <> ref").select("ref", "id", "component").distinct(), "near-compared")
    text_of = lambda name: met_texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    apart_from = staged(compared.join(text_of("ref"), "ref").join(text_of("id"), "id").select("ref", "id", "component", "text_ref", "text_id")
                        .mapInPandas(_differences(shingle_words), DIFFERENCES), "near-differences")
    linked_to = apart_from.where("linked").select(F.col("ref").alias("a"), F.col("id").alias("b"))
    fresh = staged(sharing_differences(apart_from), "near-fresh")
    final = components(links.union(linked_to).union(confirm(rest.union(fresh).distinct())))
    named = classes.select("set_key", "id").join(final, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged.

    Rows with a NULL or repeated id are told apart by a key made from id and
    text. These keys are larger than ids, so a document with its own id stays first.
    """
    repeated = staged(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated")), "repeated-ids")
    marked = docs.join(bounded_broadcast(repeated), docs["doc_id"] == repeated["_repeated"], "left")
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    key = F.when(F.col("doc_id").isNull() | F.col("_repeated").isNotNull(), made).otherwise(F.col("doc_id").cast("long"))
    rows = marked.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"], key.alias("_key"))
    groups = near_groups(rows.select(F.col("_key").alias("doc_id"), "text"), shingle_words)
    gone = bounded_broadcast(staged(groups.where("not kept").select(F.col("doc_id").alias("_gone")).distinct(), "near-gone"))
    return rows.join(gone, rows["_key"] == gone["_gone"], "left_anti").select("row.*")
