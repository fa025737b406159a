"""Sensor-reading jobs over ``readings``
(sensor_id, temperature, reading_ms, src_partition, src_offset, arrival_ts).

Event time is ``reading_ms`` read as epoch milliseconds in UTC. Sensor ids are
compared exactly (case and spaces matter) and redelivered rows count as often
as they appear. Means are exact means of the non-null temperatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.fingerprint import fingerprint, register_fingerprint
from tidewater.functions.numbers import exact_mean, java_text
from tidewater.functions.text import java_split
from tidewater.functions.timecols import epoch_to_ts
from tidewater.operators import running as R
from tidewater.operators.windows import group_tasks, window_stats
from tidewater.session import read_table, unique_name

# Exact mean of non-null temperatures, in DuckDB.
_MEAN_SQL = "CAST(SUM(CAST(temperature AS DECIMAL(18,6))) AS DOUBLE) / COUNT(temperature)"

SENSOR_TUMBLE_STATS_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS cnt, {_MEAN_SQL} AS avg_temp,
       make_timestamp((reading_ms // 10000 + 1) * 10000 * 1000) AS window_end
FROM readings WHERE reading_ms IS NOT NULL
GROUP BY sensor_id, reading_ms // 10000
"""

SENSOR_TUMBLE_1S_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS cnt, {_MEAN_SQL} AS avg_temp,
       make_timestamp((reading_ms // 1000 + 1) * 1000 * 1000) AS window_end
FROM readings WHERE reading_ms IS NOT NULL
GROUP BY sensor_id, reading_ms // 1000
"""

# The job's own SQL text, run by Spark over the registered view, dealt out to as many tasks as its rows need.
SPARK_TUMBLE_1S_QUERY = """
SELECT sensor_id, count(*) AS cnt,
       CAST(SUM(CAST(temperature AS DECIMAL(18,6))) AS DOUBLE) / COUNT(temperature) AS avg_temp, window_end
FROM (SELECT /*+ REPARTITION({parts}, sensor_id, window_end) */ sensor_id, temperature,
             window(timestamp_millis(reading_ms), '1 second').end AS window_end
      FROM {view} WHERE reading_ms IS NOT NULL)
GROUP BY sensor_id, window_end
"""

SENSOR_MOVING_MEAN_3_SQL = """
SELECT sensor_id, make_timestamp(reading_ms * 1000) AS ts, src_partition, src_offset,
       count(*) OVER w AS cnt,
       CAST(SUM(CAST(temperature AS DECIMAL(18,6))) OVER w AS DOUBLE) / NULLIF(COUNT(temperature) OVER w, 0) AS avg_temp
FROM readings WHERE reading_ms IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ms, src_partition, src_offset
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# The three-row moving statistics as SQL text with a named window over a registered view.
# Each sensor is one window partition here; ``moving_mean`` is the form that splits hot sensors.
SPARK_MOVING_MEAN_QUERY = """
SELECT sensor_id, timestamp_millis(reading_ms) AS ts, src_partition, src_offset,
       count(*) OVER ow AS cnt,
       try_divide(CAST(SUM(CAST(temperature AS DECIMAL(18,6))) OVER ow AS DOUBLE),
                  CAST(COUNT(temperature) OVER ow AS DOUBLE)) AS avg_temp
FROM {view}
WHERE reading_ms IS NOT NULL
WINDOW ow AS (PARTITION BY sensor_id ORDER BY reading_ms, src_partition, src_offset
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SENSOR_ID_FILTER_SQL = """
SELECT sensor_id AS id, temperature FROM readings WHERE sensor_id = 'sensor_1'
"""

SENSOR_VIEW_FILTER_SQL = """
SELECT sensor_id, temperature, reading_ms, src_partition, src_offset, arrival_ts
FROM readings WHERE sensor_id = 'sensor_1'
"""

# The job's own SQL text over a registered view (batch or stream).
SPARK_VIEW_FILTER_QUERY = "SELECT * FROM {view} WHERE sensor_id = '{sensor}'"

SENSOR_EVENT_TIME_SQL = """
SELECT sensor_id, temperature, reading_ms, make_timestamp(reading_ms * 1000) AS ts FROM readings
"""

SENSOR_GLOBAL_MEAN_SQL = f"SELECT {_MEAN_SQL} AS avg_temp FROM readings"

SENSOR_FINAL_MEAN_SQL = f"SELECT sensor_id, {_MEAN_SQL} AS avg_temp FROM readings GROUP BY sensor_id"

SENSOR_ID_TOKENS_SQL = """
SELECT sensor_id, make_timestamp(reading_ms * 1000) AS ts, w AS word, length(w)::INTEGER AS wlen
FROM (SELECT sensor_id, reading_ms,
             unnest(CASE WHEN sensor_id = '' THEN [''] WHEN rtrim(sensor_id, '_') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(sensor_id, '_'), '_') END) AS w
      FROM readings)
"""

SENSOR_ID_FINGERPRINT_SQL = """
WITH ids AS (SELECT DISTINCT sensor_id FROM readings),
units AS (
  SELECT sensor_id,
         flatten(list_transform(string_split(sensor_id, ''), lambda ch:
           CASE WHEN ord(ch) > 65535
                THEN [55296 + ((ord(ch) - 65536) >> 10), 56320 + ((ord(ch) - 65536) & 1023)]
                ELSE [ord(ch)] END)) AS u
  FROM ids),
hashed AS (
  SELECT sensor_id,
         list_reduce(list_prepend(0::BIGINT, list_transform(u, lambda x: x::BIGINT)),
                     lambda acc, x: (acc * 31 + x) % 4294967296) AS h
  FROM units),
mixed AS (SELECT sensor_id, (h * 3) % 4294967296 AS m FROM hashed)
SELECT sensor_id,
       CASE WHEN ((m >> 16) | m) >= 2147483648 THEN ((m >> 16) | m) - 4294967296 ELSE ((m >> 16) | m) END AS fp
FROM mixed
"""


READING_DEDUP_SQL = """
SELECT DISTINCT sensor_id, temperature, reading_ms, src_partition, src_offset, arrival_ts FROM readings
"""


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def _timed(df: DataFrame, unit: str = "ms") -> DataFrame:
    return df.where(F.col("reading_ms").isNotNull()).withColumn("ts", epoch_to_ts("reading_ms", unit))


def tumble_stats(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Count, exact mean temperature and window end per sensor and event-time window."""
    s = window_stats(_timed(readings), ["sensor_id"], "ts", size, "temperature")
    return s.select("sensor_id", "cnt", F.col("avg_value").alias("avg_temp"), "window_end")


def sensor_tumble_stats(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor and tumbling event-time window of ``size``: cnt, avg_temp, window_end."""
    return tumble_stats(_readings(spark, base_dir), size)


def sensor_sql_tumble_1s(spark: SparkSession, base_dir: str, view: str | None = None) -> DataFrame:
    """The one-second window statistics as SQL text over a registered view."""
    view = view or unique_name("sensor_readings")
    readings = _readings(spark, base_dir)
    readings.createOrReplaceTempView(view)
    return spark.sql(SPARK_TUMBLE_1S_QUERY.format(view=view, parts=group_tasks(readings)))


def moving_mean(readings: DataFrame, preceding: int = 2, target_rows: int = 1_000_000) -> DataFrame:
    """Count and exact mean over each reading and its ``preceding`` predecessors per sensor,
    in (ts, src_partition, src_offset) order; rows are split by range into parts of at
    most about ``target_rows`` rows, so a hot sensor is spread over many tasks."""
    timed = _timed(readings).select("sensor_id", "ts", "src_partition", "src_offset", "temperature")
    timed, chunk = R.frame_parts(timed, ["sensor_id"], ["ts", "src_partition", "src_offset"], target_rows)
    out = R.trailing_frame_mean(timed, ["sensor_id"], ["ts", "src_partition", "src_offset"],
                                chunk, "temperature", preceding)
    return out.select("sensor_id", "ts", "src_partition", "src_offset", "cnt",
                      F.col("avg_value").alias("avg_temp"))


def sensor_moving_mean_3(spark: SparkSession, base_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Three-row moving count and mean per sensor in event-time order."""
    return moving_mean(_readings(spark, base_dir), 2, target_rows)


def moving_mean_sql(spark: SparkSession, readings: DataFrame, view: str | None = None) -> DataFrame:
    """The three-row moving statistics written as SQL with a named ``WINDOW`` clause."""
    view = view or unique_name("sensor_readings")
    readings.createOrReplaceTempView(view)
    return spark.sql(SPARK_MOVING_MEAN_QUERY.format(view=view))


def sensor_id_filter(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """id and temperature of one sensor's readings (exact id match)."""
    r = _readings(spark, base_dir)
    return r.where(F.col("sensor_id") == sensor).select(F.col("sensor_id").alias("id"), "temperature")


def view_filter(df: DataFrame, sensor: str = "sensor_1", view: str | None = None) -> DataFrame:
    """Register ``df`` (batch or stream) as ``view`` and select one sensor's rows with SQL."""
    view = view or unique_name("sensor_readings")
    df.createOrReplaceTempView(view)
    safe = sensor.replace("'", "''")
    return df.sparkSession.sql(SPARK_VIEW_FILTER_QUERY.format(view=view, sensor=safe))


def sensor_sql_view_filter(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """All columns of one sensor's readings, selected by SQL over a registered view."""
    return view_filter(_readings(spark, base_dir), sensor)


def sensor_event_time_column(spark: SparkSession, base_dir: str, unit: str = "ms") -> DataFrame:
    """Readings with ``ts``: reading_ms as a UTC instant in the given unit ('ms' or 's')."""
    r = _readings(spark, base_dir)
    return r.select("sensor_id", "temperature", "reading_ms", epoch_to_ts("reading_ms", unit).alias("ts"))


def sensor_records_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as ``Sensor{id='..', temperature=.., timestamp=..}``."""
    r = _readings(spark, base_dir)
    text = F.concat(F.lit("Sensor{id='"), F.coalesce(F.col("sensor_id"), F.lit("null")),
                    F.lit("', temperature="), java_text("temperature"),
                    F.lit(", timestamp="), java_text("reading_ms"), F.lit("}"))
    return r.select("src_partition", "src_offset", text.alias("text"))


def sensor_global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One exact mean temperature over all readings."""
    return _readings(spark, base_dir).agg(exact_mean("temperature").alias("avg_temp"))


def sensor_final_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean temperature per sensor; null (never NaN) for a sensor with no temperature."""
    return _readings(spark, base_dir).groupBy("sensor_id").agg(exact_mean("temperature").alias("avg_temp"))


def sensor_id_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading paired with the parts of its id split on '_' and each part's length."""
    r = _readings(spark, base_dir)
    parts = r.select("sensor_id", epoch_to_ts("reading_ms").alias("ts"),
                     F.explode(java_split("sensor_id", "_")).alias("word"))
    return parts.select("sensor_id", "ts", "word", F.length("word").alias("wlen"))


def sensor_id_fingerprint(spark: SparkSession, base_dir: str, factor: int = 3,
                          function_name: str = "key_fingerprint", view: str | None = None) -> DataFrame:
    """32-bit fingerprint of every distinct sensor id, through a function registered for SQL."""
    view = view or unique_name("sensor_readings")
    _readings(spark, base_dir).createOrReplaceTempView(view)
    register_fingerprint(spark, function_name)
    return spark.sql(
        f"SELECT sensor_id, {function_name}(sensor_id, {int(factor)}) AS fp "
        f"FROM (SELECT DISTINCT sensor_id FROM {view})")


def sensor_id_fingerprint_columns(readings: DataFrame, factor: int = 3) -> DataFrame:
    """The same fingerprint as a DataFrame expression, over distinct ids."""
    return readings.select("sensor_id").distinct().select("sensor_id", fingerprint("sensor_id", factor).alias("fp"))


def reading_redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with redelivered copies removed: one row per message position
    (src_partition, src_offset), since a redelivery repeats the message exactly.

    ``dropDuplicates`` on the position is a partial aggregate: each task keeps
    one row per position before the shuffle.
    """
    return _readings(spark, base_dir).dropDuplicates(["src_partition", "src_offset"])
