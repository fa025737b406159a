"""Results of micro-batches that appear whole, once, and in few folders.

A micro-batch writes its files to a folder with a name of its own. One empty file with the batch's
number and that name then commits it, so readers see all of a batch or
nothing, on any file system, and a batch that is replayed after its commit keeps the first result.

``accumulate`` keeps totals that grow for ever, such as window counts of a stream on which no row
counts as late, without any state in the stream: each batch commits what it adds, and the
sum of all parts is the result. Results that don't add up name their own way to merge parts, such as
keeping all rows (for folds in an order that batches don't follow). ``keep_latest`` commits the changed rows of a
stream in update mode, of which the last one per key counts. Whenever as many neighbouring parts of one size
have come together as may stay, they are merged into one, so that the parts stay few however many batches run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.windows import spread_groups
from tidewater.streaming.runner import await_done

Part = tuple[int, int, str]
Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


def _files(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop.Path


def committed_parts(spark: SparkSession, out_dir: str) -> list[Part]:
    """``first batch, last batch, folder`` of all parts in order; those that were merged into a larger one are left out."""
    fs, path = _files(spark, out_dir)
    found = [str(f.getPath().getName()).split("_") for f in fs.globStatus(path(f"{out_dir}/commits/*_*_*")) or []]
    parts: list[Part] = []
    for first, last, name in sorted(((int(a), int(b), n) for a, b, n in found), key=lambda p: (p[0], -p[1], p[2])):
        if not parts or first > parts[-1][1]:
            parts.append((first, last, f"{out_dir}/parts/{name}"))
    return parts


def commit_part(spark: SparkSession, out_dir: str, first: int, last: int, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then commit it for the batches from ``first`` to ``last``."""
    name = uuid.uuid4().hex
    write(f"{out_dir}/parts/{name}")
    fs, path = _files(spark, out_dir)
    fs.create(path(f"{out_dir}/commits/{first:012d}_{last:012d}_{name}"), False).close()
    return f"{out_dir}/parts/{name}"


def commit_batch(spark: SparkSession, out_dir: str, batch_id: int, write: Callable[[str], None]) -> str:
    """The folder of a micro-batch, filled by ``write`` and committed now if that wasn't done before."""
    done = [folder for first, last, folder in committed_parts(spark, out_dir) if first <= batch_id <= last]
    return done[0] if done else commit_part(spark, out_dir, batch_id, batch_id, write)


def add_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the sums of all other columns."""
    # Sums of decimals would grow in type with every merge.
    return spread_groups(parts, keys).groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in parts.dtypes if c not in keys])


def all_rows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row as it was committed."""
    return parts


def last_rows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest ``batch`` per ``keys``."""
    # Column by column, as Spark hashes groups of plain numbers but has to sort those of structs. A batch has one row per key.
    return spread_groups(parts, keys).groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in parts.columns if c not in keys]).select(*parts.columns)


def committed_totals(spark: SparkSession, out_dir: str, keys: Sequence[str], merge: Merge = add_up) -> DataFrame:
    """Everything that was committed below ``out_dir``, merged: by default the sums, one row per ``keys``."""
    return merge(spark.read.parquet(*[folder for _, _, folder in committed_parts(spark, out_dir)]), keys)


def _compact(spark: SparkSession, out_dir: str, keys: Sequence[str], merge: Merge, most: int, made: set[str]) -> None:
    """Merge the last ``most`` parts while they are of one size; the old ones go if this run made them."""
    while True:
        last = committed_parts(spark, out_dir)[-most:]
        if len(last) < most or len({b - a for a, b, _ in last}) > 1:
            return
        rows = merge(spark.read.parquet(*[folder for _, _, folder in last]), keys).sortWithinPartitions(keys[0])
        made.add(commit_part(spark, out_dir, last[0][0], last[-1][1], rows.write.parquet))
        fs, path = _files(spark, out_dir)
        for first, end, folder in last:
            if folder in made:
                fs.delete(path(f"{out_dir}/commits/{first:012d}_{end:012d}_{folder.rsplit('/', 1)[1]}"), False)
                fs.delete(path(folder), True)


def accumulate(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], keys: Sequence[str], out_dir: str, checkpoint: str,
               also: Callable[[DataFrame, int], None] | None = None, merge: Merge = add_up, most: int = 16, available_now: bool = True,
               interval: str | None = None) -> StreamingQuery:
    """Add ``partial(batch)`` of every micro-batch to the totals below ``out_dir``, exactly once.

    ``partial`` returns ``keys`` and columns that ``merge`` can put together, sums by default. ``also(totals, batch_id)`` gets the new totals
    of the keys that the batch has changed, to deliver them elsewhere; it must be idempotent on ``batch_id``.
    The first key should be a time or another value that is close together within a batch, as only its range is read for that.
    """
    made: set[str] = set()

    def commit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = commit_batch(spark, out_dir, batch_id, lambda to: partial(batch).sortWithinPartitions(keys[0]).write.parquet(to))
        made.add(folder)
        if also:
            changed = spark.read.parquet(folder).select(*keys)
            # As text, since Python's times end before Spark's do.
            ends = changed.agg(F.min(keys[0]).cast("string"), F.max(keys[0]).cast("string")).first()
            low, high = (F.lit(end).cast(changed.schema[keys[0]].dataType) for end in ends)
            parts = spark.read.parquet(*[f for _, _, f in committed_parts(spark, out_dir)])
            near = parts.where(F.col(keys[0]).between(low, high) | F.col(keys[0]).isNull())
            same = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys])
            also(merge(near, keys).alias("t").join(changed.alias("c"), same, "left_semi"), batch_id)
        _compact(spark, out_dir, keys, merge, most, made)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    if available_now:
        return await_done(writer.trigger(availableNow=True).start())
    return (writer.trigger(processingTime=interval) if interval else writer).start()


def keep_latest(stream: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str, most: int = 16) -> DataFrame:
    """Run ``stream`` in update mode over what is available, commit the changed rows of every micro-batch, and return the last row per ``keys``."""
    spark, made = stream.sparkSession, set()

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        made.add(commit_batch(spark, out_dir, batch_id, rows.write.parquet))
        _compact(spark, out_dir, keys, last_rows, most, made)

    await_done(stream.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return committed_totals(spark, out_dir, keys, last_rows).drop("batch")
