"""Mix sources to target weights with Pareto order sampling.

Each source gets a word budget. Whole copies that the budget covers are
certain; the rest is a sample without replacement. Documents get unequal
inclusion probabilities (shorter ones are favoured) whose expected words equal
the rest of the budget, and are taken in the order of random odds divided by
inclusion odds. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.text import SPACED_WORD, bounded_broadcast, staged

RANK_BINS = 4096
HALF_PREFERENCE_WORDS = 1000.0


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Budget per source: ``share`` of all words by weight, at most ``max_copies`` times the source's size.

    ``sizes`` has one row per source (source, source_size). Weights repeat over
    the sources in code-point order, NULL last. What a full source cannot take
    is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(table, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    cap = F.lit(float(max_copies)) * F.col("source_size")
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = (weighted.withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.lit(share) * F.sum("source_size").over(everything) - before) / open_weight))
    level = F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "source", "level"))).over(everything)["level"]
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.when(F.col("level") >= F.col("fill"), F.col("cap")).otherwise(F.col("weight") * F.col("common")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
        seed: int = 17) -> DataFrame:
    """Every document with size, source_size, target, copies (0 to ``max_copies``) and taken words.

    The size is the number of words between ASCII white space; NULL and empty
    texts have none and are never taken. Columns of the same names in ``docs``
    are replaced. The draw depends on id, text and seed alone, so reruns agree;
    rows repeated in full are taken or left together.
    """
    unit = (F.pmod(F.col("_draw"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD)).cast("long")
    made = ["size", "source_size", "target", "copies", "taken"]
    named = docs.drop(*made).withColumn("size", size).withColumn("_draw", F.xxhash64("doc_id", "text", F.lit(seed)))
    rows = staged(named.select("source", "size", "_draw"), "mix-sizes")
    liking = 1 / (1 + F.col("size") / HALF_PREFERENCE_WORDS)
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * liking).alias("liked"))
    sources = staged(sums, "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = staged(_same(targets, sources.drop("source_size")).withColumn("whole", F.floor(ratio + 1e-12))
                  .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
                  .withColumn("mean_liking", F.col("liked") / F.col("source_size")).drop("liked"), "mix-plan")

    chance = F.col("part") + F.least(F.col("part"), 1 - F.col("part")) * (liking - F.col("mean_liking"))
    low, high = unit * (1 - chance), (1 - unit) * chance
    rank = F.when(F.col("size") > 0, low / (low + high))
    ranked = _same(rows, bounded_broadcast(plan)).where("size > 0 and part > 0").withColumn("rank", rank)
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * RANK_BINS)).withColumn("room", F.col("part") * F.col("source_size"))

    # The bin in which a source's budget runs out, then the exact place inside that bin.
    running = Window.partitionBy("source").orderBy("bin")
    bins = ranked.groupBy("source", "bin", "room").agg(F.sum("size").alias("words"))
    ends = staged(bins.withColumn("upto", F.sum("words").over(running)).where("upto > room")
                  .groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("end"))
                  .select("source", F.col("end.bin").alias("end_bin"), F.col("end.before").alias("before")), "mix-ends")
    at_end = _same(ranked, bounded_broadcast(ends))
    inside = Window.partitionBy("source").orderBy("rank")
    cuts = (at_end.where("bin = end_bin").withColumn("upto", F.col("before") + F.sum("size").over(inside))
            .groupBy("source", "end_bin", "room", "before")
            .agg(F.max(F.when(F.col("upto") <= F.col("room"), F.struct("rank", "upto"))).alias("cut"))
            .select("source", "end_bin", F.coalesce("cut.rank", F.lit(-1.0)).alias("cut_rank"),
                    (F.col("room") - F.coalesce("cut.upto", "before")).alias("left_words")))
    cuts = staged(cuts, "mix-cuts")
    # One more document fills what the last whole document left open.
    in_sample = (F.col("bin") < F.col("end_bin")) | ((F.col("bin") == F.col("end_bin")) & (F.col("rank") <= F.col("cut_rank")))
    miss = F.abs(F.col("size") - F.col("left_words"))
    fill = (_same(ranked, bounded_broadcast(cuts)).where(~in_sample).where(miss < F.col("left_words"))
            .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "rank", "_draw"))["_draw"].alias("fill_draw")))
    final = staged(_same(_same(plan, cuts, "left"), fill, "left"), "mix-final")

    joined = _same(named, bounded_broadcast(final), "left").withColumn("_rank", rank)
    bin_ = F.floor(F.col("_rank") * RANK_BINS)
    sampled = (F.col("part") > 0) & (
        F.col("end_bin").isNull() | (bin_ < F.col("end_bin"))
        | ((bin_ == F.col("end_bin")) & (F.col("_rank") <= F.col("cut_rank")))
        | F.coalesce(F.col("_draw") == F.col("fill_draw"), F.lit(False)))
    copies = F.when(F.col("size") > 0, F.col("whole") + sampled.cast("long")).otherwise(0).cast("long")
    return joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in made], *made)


def _same(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where NULL equals NULL."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), how).drop("_source")
