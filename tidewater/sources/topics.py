"""Message-topic sources.

``read_kafka`` reads a topic with Spark's Kafka source from chosen start
positions (earliest, explicit offsets per partition, or a timestamp);
``landed_topic`` turns the connector's rows into the landed-topic shape used
by the jobs (src_partition, src_offset, msg_key, msg_value, publish_ts).

``consume_from_saved`` is the batch form of resuming a consumer: it reads the
next offset of every partition from the progress a previous run committed,
reads only newer messages, and commits the new progress after the caller has
delivered them. The Kafka connector jar must be on the classpath for
``read_kafka``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, servers: str, topic: str, start_offsets: dict[int, int] | None = None,
               start_ts_ms: int | None = None, streaming: bool = True) -> DataFrame:
    """Kafka rows from the earliest message, explicit offsets, or a publish timestamp.

    On a stream, a restart from the query's checkpoint resumes after its last
    processed offsets and ignores these start options.
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if start_offsets:
        r = r.option("startingOffsets", json.dumps({topic: {str(p): o for p, o in start_offsets.items()}}))
    elif start_ts_ms is not None:
        r = r.option("startingTimestamp", str(start_ts_ms))
    else:
        r = r.option("startingOffsets", "earliest")
    return r.load()


def landed_topic(kafka_rows: DataFrame) -> DataFrame:
    """Connector rows (binary key and value) as src_partition, src_offset, msg_key, msg_value, publish_ts."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("src_partition"), F.col("offset").cast("bigint").alias("src_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("publish_ts"))


def from_positions(topic: DataFrame, start_offsets: dict[int, int] | None = None,
                   start_ts: str | None = None) -> DataFrame:
    """Messages at or after each partition's start offset, or published at or after ``start_ts``;
    partitions with neither start at the earliest."""
    cond = F.lit(True)
    if start_offsets:
        starts = F.create_map(*[x for p, o in start_offsets.items() for x in (F.lit(p), F.lit(o))])
        cond = F.col("src_offset") >= F.coalesce(starts[F.col("src_partition")], F.lit(0))
    if start_ts:
        cond = cond & (F.col("publish_ts") >= F.to_timestamp(F.lit(start_ts)))
    return topic.where(cond)


def saved_positions(spark: SparkSession, progress_dir: str) -> dict[int, int]:
    """Next offset per partition from committed progress (one small row per partition and run)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(progress_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return {}
    nxt = spark.read.parquet(progress_dir).groupBy("src_partition").agg(F.max("next_offset").alias("n"))
    return {r.src_partition: r.n for r in nxt.collect()}


def consume_from_saved(topic: DataFrame, progress_dir: str, deliver: Callable[[DataFrame], None],
                       start_offsets: dict[int, int] | None = None, start_ts: str | None = None) -> int:
    """Deliver the messages after the committed progress, then commit the new progress.

    The first run, which has no progress yet, begins at ``start_offsets`` or ``start_ts``.

    Returns how many partitions advanced. If ``deliver`` fails nothing is
    committed, so the next run delivers the same messages again.
    """
    spark = topic.sparkSession
    new = from_positions(topic, saved_positions(spark, progress_dir) or start_offsets, start_ts)
    # The ends are fixed first: messages that arrive while delivering belong to the next run.
    ends = {r["src_partition"]: r["next_offset"] for r in
            new.groupBy("src_partition").agg((F.max("src_offset") + 1).alias("next_offset")).collect()}
    if ends:
        stops = F.create_map(*[F.lit(x) for end in ends.items() for x in end])
        new = new.where(F.col("src_offset") < stops[F.col("src_partition")])
    deliver(new)
    if ends:
        spark.createDataFrame(list(ends.items()), "src_partition int, next_offset bigint").write.mode("append").parquet(progress_dir)
    return len(ends)
