"""Recursive smoothing of long series without stepping through them row by row.

A smoothed value is ``decay`` times the one before plus a new input, so it is the
sum of all inputs so far, each faded by its age. The sum is taken inside blocks of a
series; what a block inherits is the faded sum of the blocks before it, worked out
from one small row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 64  # Rows; decay ** -BLOCK has to stay far from the limits of a double.


def faded_sums(rows: DataFrame, series: str, place: str, inputs: dict[str, tuple[Column, float]]) -> DataFrame:
    """Add a column per entry of ``inputs``: y[i] = decay * y[i - 1] + input[i], starting from 0.

    ``place`` numbers the rows of each ``series`` from 0 without holes. A NULL input counts as 0.
    """
    offset = F.col("__offset")
    own = Window.partitionBy(series, "__block").orderBy("__offset")
    rows = rows.withColumns({"__block": F.floor(F.col(place) / BLOCK).cast("int"), "__offset": (F.col(place) % BLOCK).cast("int")})
    rows = rows.withColumns({f"__{name}": F.sum(F.coalesce(value, F.lit(0.0)) * F.pow(F.lit(decay), -offset)).over(own) * F.pow(F.lit(decay), offset)
                             for name, (value, decay) in inputs.items()})
    ends = (rows.filter(offset == BLOCK - 1).groupBy(series)
            .agg(F.sort_array(F.collect_list(F.struct("__block", *[f"__{name}" for name in inputs]))).alias("ends")))

    def inherited(name: str, decay: float, block: Column) -> Column:
        return F.aggregate(F.slice("ends", F.lit(1), block), F.lit(0.0), lambda y, end: y * decay ** BLOCK + end[f"__{name}"]).alias(f"__{name}_before")

    starts = ends.select(F.col(series).alias("__of"), F.inline(F.transform("ends", lambda end: F.struct(
        (end["__block"] + 1).alias("__next"), *[inherited(name, decay, end["__block"] + 1) for name, (_, decay) in inputs.items()]))))
    joined = rows.join(starts, F.col(series).eqNullSafe(F.col("__of")) & (F.col("__block") == F.col("__next")), "left")
    faded = {name: F.col(f"__{name}") + F.coalesce(f"__{name}_before", F.lit(0.0)) * F.pow(F.lit(decay), offset + 1)
             for name, (_, decay) in inputs.items()}
    return joined.withColumns(faded).drop("__block", "__offset", "__of", "__next", *[f"__{n}{x}" for n in inputs for x in ("", "_before")])
