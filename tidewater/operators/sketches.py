"""Approximate aggregates built on mergeable, fixed-size sketches.

Each task folds its rows into a sketch of bounded size and only sketches are
shuffled and merged, so memory and network do not grow with the number of
distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL register count 2^14: about 0.8% standard error, and exact (coupon) mode
# well beyond a thousand distinct values.
HLL_LG_K = 14


def distinct_per_window(df: DataFrame, value: str, ts: str, size: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per tumbling window of ``ts``: ``window_start``, ``estimate``."""
    g = df.groupBy(F.window(ts, size).alias("w")).agg(F.hll_sketch_agg(value, lg_k).alias("sk"))
    return g.select(F.col("w.start").alias("window_start"), F.hll_sketch_estimate("sk").alias("estimate"))


def heavy_hitters(df: DataFrame, item: str, share: float = 0.01, max_tracked: int = 10_000) -> DataFrame:
    """Items whose share of all rows is at least ``share``, with estimated counts.

    A frequent-items sketch tracking ``max_tracked`` items estimates every count
    within about ``3.5 / max_tracked`` of the total. Items are reported when the
    estimate reaches ``share`` less half that margin, which keeps every item at or
    above ``share`` and none well below it.
    """
    k = int(2 / share) + 1
    margin = 3.5 / max_tracked
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 F.expr(f"approx_top_k(`{item}`, {k}, {max_tracked})").alias("top"))
    items = agg.select("total", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("total") * (share - margin / 2))
            .select(F.col("t.item").alias("item"), F.col("t.count").cast("bigint").alias("est_count")))
