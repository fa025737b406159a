"""Message-topic delivery.

Records for a topic are ``key`` and ``value`` strings. ``publish`` writes them
with Spark's Kafka sink (batch) and ``publish_stream`` starts a streaming write
with a checkpoint so a restart resumes where it stopped. ``with_partition`` gives
equal keys the same partition of the topic, as a keyed producer would.
The Kafka connector jar must be on the classpath for the two publish calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """``key`` (nullable) and ``value`` string columns for a topic."""
    return df.select((key if key is not None else F.lit(None)).cast("string").alias("key"),
                     value.cast("string").alias("value"))


def with_partition(records: DataFrame, partitions: int) -> DataFrame:
    """Records with the topic ``partition`` they belong to, the same for equal keys.

    The number travels with the record, so any task can send it: a key with a third
    of all records is still written by many.
    """
    return records.withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)))


def _sent(records: DataFrame) -> DataFrame:
    return records.select("key", "value", *[c for c in records.columns if c == "partition"])


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write key/value records to ``topic`` (batch), to their ``partition`` where they have one."""
    (_sent(records).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_stream(records: DataFrame, servers: str, topic: str, checkpoint: str,
                   trigger: str = "15 seconds", output_mode: str = "append") -> StreamingQuery:
    """Continuously publish a streaming DataFrame of key/value records, resumable from ``checkpoint``."""
    return (_sent(records).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode(output_mode)
            .trigger(processingTime=trigger).start())


def land_records(records: DataFrame, folder: str) -> DataFrame:
    """Publish records to a landed output topic: a folder of Parquet files replayable as a
    topic (key, value and any position columns), written once; returns what was published."""
    records.write.mode("errorifexists").parquet(folder)
    return records.sparkSession.read.parquet(folder)
