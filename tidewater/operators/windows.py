"""Group windows over a time column: tumbling and sliding.

Windows are half-open ``[start, end)``, aligned to the epoch, and only
non-empty windows appear (Spark's ``window``). The same functions serve batch
and streaming DataFrames; on a stream, put a watermark on the time column first
(``with_watermark``) to emit each window once, in append mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_mean, exact_parts, parts_value


def with_watermark(df: DataFrame, ts: str, delay: str | None) -> DataFrame:
    """Declare how late ``ts`` may arrive; rows behind the watermark are dropped on streams."""
    return df.withWatermark(ts, delay) if delay else df


def group_tasks(df: DataFrame, most: int = 500_000) -> int:
    """How many tasks should group the rows of ``df``, so that each gets about ``most`` of them at most."""
    rows = df.count()
    return max(rows // most, min(df.sparkSession.sparkContext.defaultParallelism, rows // 20_000)) + 1


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` to ``group_tasks``.

    Grouping holds all groups of a task in memory. Where nearly every row is a group of its own, as with short
    windows, a task would otherwise need the more memory the larger the table is.
    """
    return df.repartition(group_tasks(df), *keys)


def window_stats(df: DataFrame, keys: Sequence[str], ts: str, size: str, value: str,
                 slide: str | None = None) -> DataFrame:
    """Per key and window: ``cnt`` rows, ``avg_value`` exact mean of non-null ``value``,
    and the window bounds ``window_start``, ``window_end``."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    if df.isStreaming:
        groups = df.groupBy(*keys, win.alias("w"))
    else:
        groups = spread_groups(df.select(*keys, value, win.alias("w")), [*keys, "w"]).groupBy(*keys, "w")
    g = groups.agg(F.count(F.lit(1)).alias("cnt"), exact_mean(value).alias("avg_value"))
    return g.select(*keys, "cnt", "avg_value",
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def window_parts(df: DataFrame, keys: Sequence[str], ts: str, size: str, value: str) -> DataFrame:
    """What ``window_stats`` needs of some of the rows: ``window_end``, ``keys`` and columns that are summed over all parts."""
    sums = {k: F.sum(part) for k, part in exact_parts(value).items()}
    wide = {"coarse": "decimal(38,6)", "fine": "decimal(38,0)", "rest": "double"}
    g = spread_groups(df.select(F.window(ts, size).alias("w"), *keys, value), ["w", *keys]).groupBy("w", *keys).agg(
        F.count(F.lit(1)).alias("cnt"), F.count(value).alias("present"), *[F.coalesce(c, F.lit(0)).cast(wide[k]).alias(k) for k, c in sums.items()])
    return g.select(F.col("w.end").alias("window_end"), *keys, "cnt", "present", *wide)


def stats_of_parts(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``window_end``, ``cnt`` and ``avg_value`` from the summed ``window_parts``."""
    mean = F.try_divide(parts_value({k: F.col(k) for k in ("coarse", "fine", "rest")}), F.col("present").cast("double"))
    return totals.select(*keys, "window_end", "cnt", mean.alias("avg_value"))


def windowed_token_count(tokens: DataFrame, ts: str, size: str, slide: str | None = None,
                         word: str = "word") -> DataFrame:
    """Occurrences of every token per window: ``window_start``, ``window_end``, ``word``, ``count``."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = tokens.groupBy(win.alias("w"), F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


_UNIT_SECONDS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def _seconds(interval: str) -> int | None:
    """Whole seconds of an interval like ``"5 seconds"``; None for other forms."""
    parts = interval.split()
    if len(parts) != 2 or not parts[0].isdigit() or parts[1].lower() not in _UNIT_SECONDS:
        return None
    return int(parts[0]) * _UNIT_SECONDS[parts[1].lower()]


def pane_compatible(size: str, slide: str) -> bool:
    """True when ``size`` is a whole number of ``slide`` panes, both in whole seconds."""
    a, b = _seconds(size), _seconds(slide)
    return bool(a and b and a % b == 0)


def pane_token_count(tokens: DataFrame, ts: str, slide: str, word: str = "word") -> DataFrame:
    """Occurrences of every token per pane (a tumbling window of the slide length):
    ``pane_start``, ``word``, ``count``. Works on batch and streaming tokens."""
    g = tokens.groupBy(F.window(ts, slide).alias("p"), F.col(word).alias("word")).agg(
        F.count(F.lit(1)).alias("count"))
    return g.select(F.col("p.start").alias("pane_start"), "word", "count")


def panes_to_windows(panes: DataFrame, size: str, slide: str) -> DataFrame:
    """Sliding-window counts from pane counts: every pane belongs to ``size / slide`` windows.

    The fan-out happens after counting, on one row per (pane, word), instead
    of on every token.
    """
    if not pane_compatible(size, slide):
        raise ValueError(f"window {size!r} is not a whole number of {slide!r} panes")
    k = _seconds(size) // _seconds(slide)
    step = _seconds(slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.timestamp_seconds(F.unix_seconds("pane_start") - i * step))
    fanned = panes.select(F.explode(starts).alias("window_start"), "word", "count")
    g = fanned.groupBy("window_start", "word").agg(F.sum("count").alias("count"))
    return g.select("window_start", F.timestamp_seconds(F.unix_seconds("window_start") + _seconds(size)).alias("window_end"),
                    "word", "count")


def sliding_token_count(tokens: DataFrame, ts: str, size: str, slide: str, word: str = "word") -> DataFrame:
    """Sliding-window token counts computed through panes (batch)."""
    if not pane_compatible(size, slide):
        return windowed_token_count(tokens, ts, size, slide, word)
    return panes_to_windows(pane_token_count(tokens, ts, slide, word), size, slide)


def window_start(ts: Column | str, size: str) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``."""
    return F.window(ts, size).start
