"""Running totals and retract changelogs that stay parallel on hot keys.

A running total per key in a given order is usually written as a window
partitioned by the key. That sends every row of a key to one task, which does
not survive a key holding a third of all rows. ``ordered_parts`` therefore
splits the rows by range on (keys, order), whatever their number, and writes
them once:

1. every (key, part) is numbered and summed by its own window task;
2. per-(key, part) totals, one row each, are turned into prefix offsets;
3. the offsets are joined back, so a row's total is its part's own total plus
   everything before its part.

Parts have about equal numbers of rows, also where many rows share one time or
one lies far off, and only the small per-part table is ordered per key. Keys
must be non-null; a global running total uses no key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_parts, parts_value, same_value
from tidewater.session import cut_lineage

POSITION = "position"


def ordered_parts(df: DataFrame, keys: Sequence[str], order: Sequence[str], target_rows: int = 1_000_000,
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, Column]:
    """``df`` split by range on ``keys`` and ``order``, and the column with the part's number.

    The number never falls along ``order`` within a key. ``df`` is worked out and
    written once; its rows are counted, sampled for the bounds of the ranges and
    split from there, and everything after reads the same parts. There are at least as many parts as
    shuffle partitions, and more where these would hold over ``target_rows`` rows.

    ``finish`` changes the split rows before they are written. ``df`` is then taken for a table that is as quick
    to read again as a copy of it, and is not copied first.
    """
    rows = df if finish else cut_lineage(df, "unordered")
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // target_rows + 1)
    split = rows.repartitionByRange(parts, *keys, *order).withColumn("_chunk", F.spark_partition_id())
    return cut_lineage(finish(split) if finish else split, "ordered_parts"), F.col("_chunk")


def placed(split: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows of each part sorted, with their ``_place``, which rises within the part; for ``ordered_parts`` to write."""
    return split.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())


def part_totals(rows: DataFrame, keys: Sequence[str] = (), sums: Mapping[str, Column] | None = None) -> DataFrame:
    """First place, row count and ``sums`` per part and key of ``placed`` rows, in one pass and written once.

    ``numbered`` and ``running_totals`` take them from there and don't read all rows again.
    """
    return cut_lineage(rows.groupBy("_chunk", *keys).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"), *[F.sum(expr).alias(f"_t_{name}") for name, expr in (sums or {}).items()]), "part_totals")


def numbered(rows: DataFrame, before: int = 0, totals: DataFrame | None = None) -> DataFrame:
    """``rows``, split by their order alone and ``placed``, with ``seq``, their position in it after ``before`` others, and ``part``.

    Only the first place and the size of each part are needed, from their ``part_totals``; the rows are neither shuffled nor sorted again.
    """
    totals = part_totals(rows) if totals is None else totals
    rows = rows.withColumnRenamed("_chunk", "part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.groupBy(F.col("_chunk").alias("part")).agg(F.min("_first").alias("_first"), F.sum("_n").alias("_n")).select(
        "part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + before + 1 - F.col("_first")).alias("_shift"))
    return rows.join(F.broadcast(starts), "part").withColumn("seq", F.col("_place") + F.col("_shift")).drop("_place", "_shift")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                   sums: Mapping[str, Column] | None = None, start: DataFrame | None = None,
                   start_values: Mapping[str, object] | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Add ``position`` (1-based row number per key in ``order``) and running sums.

    ``sums`` maps an output column to the expression summed from the first row
    of the key up to and including the current row. ``chunk`` must not decrease
    along ``order`` within a key. Rows tied in ``order`` get distinct positions
    in an arbitrary order among themselves.

    Earlier totals can be continued: ``start`` (keys, ``start_n`` and
    ``start_<sum name>`` columns) is joined to the small per-chunk table, never
    to the rows; ``start_values`` (``n`` and sum names) does the same with
    constants, for a running total without keys.

    ``totals`` are the ``part_totals`` of the same rows, keys and sums, where they are known already.
    """
    sums = dict(sums or {})
    keys = list(keys)
    base = df.withColumn("_chunk", chunk)
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr)

    local_w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_pos", F.row_number().over(local_w))
    for name in sums:
        local = local.withColumn(f"_r_{name}", F.sum(f"_v_{name}").over(frame))

    per_chunk = totals if totals is not None else base.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.sum(f"_t_{name}").over(before).alias(f"_o_{name}") for name in sums])

    if start is not None:
        if not keys:
            raise ValueError("start needs key columns; use start_values without keys")
        seeded = [c for c in sums if f"start_{c}" in start.columns]
        seed = start.select(*keys, F.col("start_n").alias("_s_n"), *[F.col(f"start_{c}").alias(f"_s_{c}") for c in seeded])
        offsets = offsets.join(seed, on=keys, how="left").withColumn(
            "_o_n", F.col("_o_n") + F.coalesce(F.col("_s_n"), F.lit(0)))
        for c in seeded:
            offsets = offsets.withColumn(f"_o_{c}", F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.coalesce(F.col(f"_s_{c}"), F.lit(0)))
        offsets = offsets.drop("_s_n", *[f"_s_{c}" for c in seeded])
    if start_values:
        offsets = offsets.withColumn("_o_n", F.col("_o_n") + F.lit(int(start_values.get("n", 0))))
        for c in sums:
            if c in start_values and start_values[c] is not None:
                offsets = offsets.withColumn(f"_o_{c}", F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.lit(start_values[c]))
    out = local.join(offsets, on=[*keys, "_chunk"], how="inner")
    out = out.withColumn(POSITION, (F.col("_pos") + F.col("_o_n")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_r_{name}"), F.lit(0))
                             + F.coalesce(F.col(f"_o_{name}"), F.lit(0)))
    drop = ["_chunk", "_pos", "_o_n"] + [f"_{p}_{n}" for n in sums for p in "vro"]
    return out.drop(*drop)


#: Types wide enough for sums of ``exact_parts``.
_WIDE = {"coarse": "decimal(38,6)", "fine": "decimal(38,0)", "rest": "double"}


def frame_parts(df: DataFrame, keys: Sequence[str], order: Sequence[str], target_rows: int = 1_000_000) -> tuple[DataFrame, Column]:
    """``ordered_parts`` for ``trailing_frame_mean``, with ``_after``, the number of rows that follow in the part."""

    def finish(split: DataFrame) -> DataFrame:
        # The number holds the partition above its lowest 33 bits.
        return split.sortWithinPartitions(*[F.desc(c) for c in (*keys, *order)]).withColumn("_after", F.monotonically_increasing_id() % 2**33)

    return ordered_parts(cut_lineage(df, "unordered"), keys, order, target_rows, finish)


def trailing_frame_mean(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                        value: str, preceding: int = 2) -> DataFrame:
    """Count and mean of ``value`` over each row and its ``preceding`` predecessors per key.

    ``df`` and ``chunk`` come from ``frame_parts``. The last rows of each part are
    also sent to the parts after it, where frames reach back to them, so one native
    window within each (key, part) sees whole frames and the rows are read and
    shuffled once. Adds ``cnt`` (rows in the frame) and ``avg_value`` (exact mean of the frame's
    non-null values, null if none). Rows with a null key have frames within their part only.
    """
    keys = list(keys)
    named = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # Every part but the last has a row at least, so frames reach a row with n rows after it from the next preceding - n parts at most.
    reach = F.when(named & (F.col("_after") < preceding), preceding - F.col("_after")).otherwise(0).cast("int")
    sent = df.withColumn("_chunk", chunk).withColumn("_ahead", F.explode(F.sequence(F.lit(0), reach)))
    sent = sent.withColumn("_chunk", F.col("_chunk") + F.col("_ahead"))
    frame = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    total = {k: F.sum(f"_own_{k}").over(frame) for k in _WIDE}
    framed = with_own_parts(sent, value).select(
        *df.columns, "_ahead", F.count(F.lit(1)).over(frame).alias("cnt"),
        F.try_divide(parts_value(total), F.count(value).over(frame).cast("double")).alias("avg_value"))
    return framed.where("_ahead = 0").drop("_chunk", "_after", "_ahead")


def with_own_parts(df: DataFrame, value: str) -> DataFrame:
    """``df`` and the exact parts of ``value``, which the running mean needs. Written with the
    rows in their order, they are worked out once and not in every later expression."""
    return df.select("*", *[part.alias(f"_own_{k}") for k, part in exact_parts(value).items()])


def mean_sums(value: str) -> dict[str, Column]:
    """The summands of a running mean of ``value``, for ``running_totals``: its parts (``with_own_parts``) and the count of non-null values."""
    parts = {f"_{k}": F.coalesce(F.col(f"_own_{k}"), F.lit(0).cast(wide)) for k, wide in _WIDE.items()}
    return {**parts, "_c": F.col(value).isNotNull().cast("bigint")}


def mean_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                   value: str, seq: str = "seq", totals: DataFrame | None = None) -> DataFrame:
    """Retract changelog of the running mean of ``value`` per key.

    ``df`` carries a ``seq`` column and those of ``with_own_parts``. A row whose value is null leaves the mean
    unchanged and emits nothing; the first non-null value emits an add; a value
    that moves the mean (compared as exact fractions) emits a retraction of the
    old mean and an add of the new one, both with the row's ``seq``.
    """
    return mean_changelog_entries(running_totals(df, keys, order, chunk, sums=mean_sums(value), totals=totals), keys, seq, value)


def mean_changelog_entries(pre: DataFrame, keys: Sequence[str], seq: str, value: str) -> DataFrame:
    """Changelog rows from the running ``mean_sums`` that include the current row: an add for
    the first value, a retraction and an add when the mean moves, nothing otherwise."""
    own, now = ({k: F.col(f"{prefix}{k}") for k in _WIDE} for prefix in ("_own_", "_"))
    before, c0 = {k: now[k] - own[k] for k in now}, F.col("_c") - F.lit(1)
    first = c0 == 0
    new_mean = parts_value(now) / F.col("_c").cast("double")
    old_mean = F.try_divide(parts_value(before), c0.cast("double"))
    # A value clearly off the old mean moves it; only close ones need the slow comparison without rounding.
    clear = (before["rest"] == 0) & (F.abs(F.col(value) - old_mean) > F.abs(old_mean) * 1e-9)
    moved = (c0 > 0) & (clear | ~same_value({k: own[k] * c0 for k in own}, before))
    live = pre.where(F.col(value).isNotNull() & (first | moved))
    entries = F.when(first, F.array(F.struct(F.lit(True).alias("is_add"), new_mean.alias("avg_value")))).otherwise(
        F.array(F.struct(F.lit(False).alias("is_add"), old_mean.alias("avg_value")),
                F.struct(F.lit(True).alias("is_add"), new_mean.alias("avg_value"))))
    return live.select(*keys, seq, F.inline(entries))
