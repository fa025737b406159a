"""Reports over sensors, editors and students: topic health, spikes, editors who meet, rankings.

Each is planned so that a partition, sensor, page or grade with a third of all rows is
shared by many tasks: rows are first reduced or cut into blocks, and only small tables
of blocks or totals are put in order per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, strip_white
from tidewater.operators.running import frame_parts, trailing_frame_mean
from tidewater.plans.records import SCORES_VALID_SQL, SENSOR_LINE_INGEST_SQL, strip_sql
from tidewater.session import read_table, unique_name
from tidewater.sources.ingest import MALFORMED, SKIPPED, VALID, parse_score_lines, parse_sensor_messages, valid_rows

TOPIC_HEALTH_SQL = f"""
WITH m AS (SELECT src_partition, src_offset, min(publish_ts) AS ts, min(msg_value) AS v, count(*) AS n FROM sensor_messages GROUP BY src_partition, src_offset),
v AS (SELECT DISTINCT src_partition, src_offset, true AS valid FROM ({SENSOR_LINE_INGEST_SQL})),
k AS (SELECT m.*, coalesce(valid, false) AS valid, v IS NULL OR regexp_full_match(v, '\\s*') AS skipped,
             src_offset - lag(src_offset) OVER (PARTITION BY src_partition ORDER BY src_offset) - 1 AS gap
      FROM m LEFT JOIN v USING (src_partition, src_offset))
SELECT date_trunc('hour', ts) AS hour_start, src_partition, count(*)::BIGINT AS messages, sum(n - 1)::BIGINT AS copies,
       count_if(skipped)::BIGINT AS skipped, count_if(NOT skipped AND NOT valid)::BIGINT AS malformed, count_if(valid)::BIGINT AS valid,
       coalesce(sum(gap), 0)::BIGINT AS lost
FROM k GROUP BY ALL
"""

SENSOR_SPIKES_SQL = """
WITH r AS (SELECT DISTINCT src_partition, src_offset, sensor_id, reading_ms, temperature FROM readings
           WHERE temperature IS NOT NULL AND reading_ms IS NOT NULL),
b AS (SELECT *, avg(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_ms, src_partition, src_offset
                                       ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS before_mean FROM r)
SELECT src_partition, src_offset, sensor_id, reading_ms, temperature, before_mean FROM b WHERE temperature - before_mean > 30
"""

CO_EDITOR_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, user_name, title, edit_ts FROM page_edits WHERE user_name IS NOT NULL)
SELECT a.user_name AS editor_a, b.user_name AS editor_b, count(DISTINCT a.title)::BIGINT AS pages, count(*)::BIGINT AS meetings,
       max(greatest(a.edit_ts, b.edit_ts)) AS last_meeting
FROM e a JOIN e b ON a.title = b.title AND a.user_name < b.user_name AND abs(epoch_us(a.edit_ts) - epoch_us(b.edit_ts)) <= 3600000000
GROUP BY ALL
"""

_TOTAL = " + ".join(f"CAST({strip_sql(f'f[{i}]')} AS DECIMAL(28,6))" for i in (5, 6, 7))
STUDENT_RANKING_SQL = f"""
WITH s AS (SELECT CAST(f[4] AS INTEGER) AS grade, f[1] AS name, max({_TOTAL}) AS total FROM ({SCORES_VALID_SQL}) GROUP BY ALL)
SELECT grade, name, total::DOUBLE AS best_total, rank() OVER (PARTITION BY grade ORDER BY total DESC)::BIGINT AS rank FROM s
"""


def topic_health_hourly(spark: SparkSession, base_dir: str, block: int = 100_000) -> DataFrame:
    """Per hour and topic partition: messages, redelivered copies, lost offsets and how many values can be read.

    An offset is lost if it lies between two that are present. Neighbours are found in blocks of ``block`` offsets.
    """
    rows = parse_sensor_messages(read_table(spark, base_dir, "sensor_messages"), keep=("src_partition", "src_offset", "publish_ts"))
    messages = rows.groupBy("src_partition", "src_offset").agg(
        F.min("publish_ts").alias("publish_ts"), F.min("status").alias("status"), (F.count("*") - 1).alias("copies"))
    messages = messages.withColumn("block", F.floor(F.col("src_offset") / block))
    ends = messages.groupBy("src_partition", "block").agg(F.max("src_offset").alias("end"))
    ends = ends.select("src_partition", "block", F.lag("end").over(Window.partitionBy("src_partition").orderBy("block")).alias("earlier"))
    before = F.lag("src_offset").over(Window.partitionBy("src_partition", "block").orderBy("src_offset"))
    gap = F.col("src_offset") - F.coalesce("before", "earlier") - 1
    kinds = [F.count_if(F.col("status") == kind).alias(name) for kind, name in ((SKIPPED, "skipped"), (MALFORMED, "malformed"), (VALID, "valid"))]
    return messages.withColumn("before", before).join(ends, ["src_partition", "block"]).groupBy(
        F.date_trunc("hour", "publish_ts").alias("hour_start"), "src_partition").agg(
        F.count("*").alias("messages"), F.sum("copies").alias("copies"), *kinds, F.coalesce(F.sum(gap), F.lit(0)).alias("lost"))


SPIKE_QUERY = """
SELECT src_partition, src_offset, sensor_id, reading_ms, temperature, before_mean
FROM (SELECT *, (avg_value * cnt - temperature) / nullif(cnt - 1, 0) AS before_mean FROM {view})
WHERE temperature - before_mean > {rise}
"""


def sensor_spike_alerts(spark: SparkSession, base_dir: str, rise: float = 30.0, view: str | None = None) -> DataFrame:
    """Readings more than ``rise`` degrees above the mean of the sensor's two readings before, by SQL over a view.

    The view holds every reading once, with the count and mean of it and the two before.
    """
    view = view or unique_name("sensor_frames")
    order = ["reading_ms", "src_partition", "src_offset"]
    known = read_table(spark, base_dir, "readings").where("temperature IS NOT NULL AND reading_ms IS NOT NULL").dropDuplicates(order[1:])
    rows, part = frame_parts(known.select("sensor_id", *order, "temperature"), ["sensor_id"], order)
    trailing_frame_mean(rows, ["sensor_id"], order, part, "temperature").createOrReplaceTempView(view)
    return spark.sql(SPIKE_QUERY.format(view=view, rise=float(rise)))


def co_editor_pairs(spark: SparkSession, base_dir: str, gap: str = "1 hour") -> DataFrame:
    """Pairs of editors who edited the same page at most ``gap`` apart: on how many pages, how often and when last.

    Edits meet by page and stretch of time, each with its own stretch and the two beside it, and are counted as they meet.
    """
    length = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL '{gap}')")
    edits = read_table(spark, base_dir, "page_edits").where("user_name IS NOT NULL").dropDuplicates(["edit_id"])
    edits = edits.select("title", "user_name", F.unix_micros("edit_ts").alias("at")).withColumn("stretch", F.floor(F.col("at") / length))
    # Edits of one editor at the same moment count together.
    edits = edits.groupBy("title", "stretch", "user_name", "at").agg(F.count("*").alias("n"))
    a = edits.select("title", "stretch", F.col("user_name").alias("editor_a"), F.col("at").alias("at_a"), F.col("n").alias("n_a"))
    b = edits.select("title", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch"),
                     F.col("user_name").alias("editor_b"), F.col("at").alias("at_b"), F.col("n").alias("n_b"))
    met = a.join(b, ["title", "stretch"]).where((F.col("editor_a") < F.col("editor_b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= length))
    pages = met.groupBy("editor_a", "editor_b", "title").agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("meetings"), F.max(F.greatest("at_a", "at_b")).alias("last"))
    return pages.groupBy("editor_a", "editor_b").agg(
        F.count("*").alias("pages"), F.sum("meetings").alias("meetings"), F.timestamp_micros(F.max("last")).alias("last_meeting"))


def student_grade_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All students of each grade ranked by the best total of one record; equal totals share a rank.

    Totals are added as the decimal numbers in the lines, to six places. Students are counted per total first, so
    only the different totals of a grade are put in order.
    """
    parsed = valid_rows(parse_score_lines(read_table(spark, base_dir, "score_lines")), ["raw_line", "name", "grade_and_scores.grade"])
    fields = java_split("raw_line", "\t")
    total = sum((strip_white(F.get(fields, i)).try_cast("decimal(28,6)") for i in (5, 6)), strip_white(F.get(fields, 4)).try_cast("decimal(28,6)"))
    best = parsed.groupBy("grade", "name").agg(F.max(total).alias("total"))
    totals = best.groupBy("grade", "total").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.partitionBy("grade").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = totals.select("grade", "total", (F.coalesce(higher, F.lit(0)) + 1).alias("rank"))
    return best.join(ranks, ["grade", "total"]).select("grade", "name", F.col("total").cast("double").alias("best_total"), "rank")
