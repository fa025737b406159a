"""Edit-event jobs over ``page_edits``
(edit_id, user_name, title, byte_diff, is_bot, edit_ts, arrival_ts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.operators.counters import with_counters
from tidewater.session import read_table

EDIT_BYTES_PER_USER_WINDOW_SQL = """
SELECT make_timestamp((epoch_us(edit_ts) // 5000000) * 5000000) AS window_start, user_name,
       coalesce(sum(byte_diff), 0)::BIGINT AS bytes,
       '(' || coalesce(user_name, 'null') || ',' || CAST(coalesce(sum(byte_diff), 0) AS VARCHAR) || ')' AS message
FROM page_edits GROUP BY epoch_us(edit_ts) // 5000000, user_name
"""

EDIT_ROWS_SQL = "SELECT edit_id, user_name, title, byte_diff, is_bot, edit_ts, arrival_ts FROM page_edits"


def bytes_per_user_window(edits: DataFrame, size: str = "5 seconds", seed: int = 0) -> DataFrame:
    """Byte difference summed from ``seed`` per editor (null is one editor) and tumbling window,
    with the ``(user,bytes)`` message; works on batch and streaming edits."""
    g = edits.groupBy(F.window("edit_ts", size).alias("w"), "user_name").agg(
        (F.lit(seed).cast("bigint") + F.coalesce(F.sum(F.col("byte_diff").cast("bigint")), F.lit(0))).alias("bytes"))
    return with_message(g.select(F.col("w.start").alias("window_start"), "user_name", "bytes"))


def with_message(sums: DataFrame) -> DataFrame:
    """``sums`` with each editor's ``(user,bytes)`` message."""
    return sums.withColumn("message", F.concat(F.lit("("), F.coalesce(F.col("user_name"), F.lit("null")), F.lit(","),
                                               F.col("bytes").cast("string"), F.lit(")")))


def edit_bytes_per_user_window(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Bytes changed per editor and 5-second event-time window, with its ``(user,bytes)`` message."""
    return bytes_per_user_window(read_table(spark, base_dir, "page_edits"), size)


EDIT_SCHEMA = ("edit_id BIGINT, user_name STRING, title STRING, byte_diff INT, is_bot BOOLEAN, "
               "edit_ts TIMESTAMP, arrival_ts TIMESTAMP")


def read_edit_json(spark: SparkSession, path: str, schema: StructType | str = EDIT_SCHEMA,
                   streaming: bool = False) -> DataFrame:
    """Read landed JSON-lines edit events with a declared schema (never inferred).

    Lines that do not fit the schema keep their raw text in ``_corrupt_record``
    instead of silently turning into nulls; ``typed_edits`` separates them.
    """
    full = f"{schema}, _corrupt_record STRING" if isinstance(schema, str) else StructType([*schema.fields, StructField("_corrupt_record", StringType())])
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").json(path))


def typed_edits(landed: DataFrame) -> tuple[DataFrame, object]:
    """Rows that fit the schema, plus an observation counting rows that did not."""
    observed, obs = with_counters(landed, "edit_json_counts",
                                  rows=F.count(F.lit(1)),
                                  failed=F.count(F.when(F.col("_corrupt_record").isNotNull(), 1)))
    return observed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record"), obs
