"""Reports on activity over time: silent sensors, editing sessions, profile
histories, visited hosts and rising words.

Reports that look at gaps between neighbouring times first reduce every key to
one row per stretch of the gap's length. Times within a stretch are never more
than the gap apart, so only its first and last matter, and a key with a third of
all rows is reduced by many tasks before its stretches are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import lower_tokens
from tidewater.operators.reduce import Combine, reduce_groups
from tidewater.operators.running import ordered_parts
from tidewater.session import read_table, run_dir, stream_table
from tidewater.streaming import commits, runner

SENSOR_SILENCE_SQL = """
SELECT sensor_id, make_timestamp(a * 1000) AS silent_from, make_timestamp(b * 1000) AS silent_to, b - a AS silent_ms
FROM (SELECT sensor_id, reading_ms AS b, lag(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms) AS a
      FROM readings WHERE reading_ms IS NOT NULL)
WHERE b - a > 600000
"""

EDITOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, user_name, byte_diff, edit_ts FROM page_edits WHERE user_name IS NOT NULL),
s AS (SELECT *, coalesce(edit_ts - lag(edit_ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS fresh
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY edit_ts, edit_id)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY user_name ORDER BY edit_ts, edit_id) AS session FROM s)
SELECT user_name, min(edit_ts) AS session_start, max(edit_ts) AS session_end, count(*)::BIGINT AS edits,
       coalesce(sum(byte_diff), 0)::BIGINT AS bytes
FROM n GROUP BY user_name, session
"""

PROFILE_HISTORY_SQL = """
WITH last AS (SELECT DISTINCT ON (user_id, update_time) * FROM profile_updates ORDER BY user_id, update_time, change_seq DESC)
SELECT user_id, name, age, sex, update_time AS valid_from,
       lead(update_time) OVER (PARTITION BY user_id ORDER BY update_time) AS valid_to
FROM last
"""

URL_HOST_TRAFFIC_SQL = """
SELECT host, count(*)::BIGINT AS visits, count(DISTINCT a)::BIGINT AS addresses, min(logged_ts) AS first_visit, max(logged_ts) AS last_visit
FROM (SELECT trim(url, ' ') AS a, logged_ts, lower(regexp_extract(trim(url, ' '), '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1)) AS host FROM url_log)
WHERE host <> '' GROUP BY host
"""

TRENDING_WORDS_SQL = """
WITH w AS (SELECT date_trunc('hour', arrival_ts) AS h, unnest(string_split(lower(line), ' ')) AS word
           FROM (SELECT DISTINCT line_id, line, arrival_ts FROM text_lines WHERE line IS NOT NULL)),
c AS (SELECT h, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT c.h, c.word, c.n, c.n - coalesce(p.n, 0) AS rise FROM c LEFT JOIN c p ON p.word = c.word AND p.h + INTERVAL 1 HOUR = c.h),
k AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY rise DESC, word) AS place FROM r WHERE rise > 0)
SELECT h AS hour_start, place::INT AS rank, word, n AS count, rise FROM k WHERE place <= 10
"""

EDITOR_HOUR_TOP_EDIT_SQL = """
SELECT date_trunc('hour', edit_ts) AS hour_start, user_name, count(*)::BIGINT AS edits, sum(byte_diff)::BIGINT AS bytes,
       first(edit_id ORDER BY abs(byte_diff) DESC, edit_id) AS top_edit_id, first(title ORDER BY abs(byte_diff) DESC, edit_id) AS top_title,
       first(byte_diff ORDER BY abs(byte_diff) DESC, edit_id) AS top_diff
FROM page_edits WHERE byte_diff IS NOT NULL GROUP BY ALL
"""


def _stretch(time: Column, length: int) -> Column:
    return time - F.pmod(time, F.lit(length))


def sensor_silence_report(spark: SparkSession, base_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Every period of more than ``gap_ms`` between two neighbouring readings of a sensor."""
    readings = read_table(spark, base_dir, "readings").where("reading_ms IS NOT NULL")
    stretches = readings.groupBy("sensor_id", _stretch(F.col("reading_ms"), gap_ms).alias("stretch")).agg(
        F.min("reading_ms").alias("first"), F.max("reading_ms").alias("last"))
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    return (stretches.withColumn("before", before).where(F.col("first") - F.col("before") > gap_ms)
            .select("sensor_id", F.timestamp_millis("before").alias("silent_from"), F.timestamp_millis("first").alias("silent_to"),
                    (F.col("first") - F.col("before")).alias("silent_ms")))


def sessions(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Edits of each editor grouped into sessions: more than ``gap_minutes`` without an edit ends one."""
    gap = gap_minutes * 60_000_000
    known = edits.where("user_name IS NOT NULL").dropDuplicates(["edit_id"]).withColumn("at", F.unix_micros("edit_ts"))
    stretches = known.groupBy("user_name", _stretch(F.col("at"), gap).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("edits"), F.sum("byte_diff").alias("bytes"))
    order = Window.partitionBy("user_name").orderBy("stretch")
    fresh = stretches.withColumn("fresh", (F.col("first") - F.lag("last").over(order) > gap).cast("int"))
    return (fresh.withColumn("session", F.sum(F.coalesce("fresh", F.lit(0))).over(order)).groupBy("user_name", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("edits").alias("edits"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).drop("session"))


def editor_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30, out_dir: str | None = None) -> DataFrame:
    """Editing sessions of the edit stream. The stream lands its edits exactly once; sessions
    are formed over all landed edits, so none is late. Rerun with the same ``out_dir`` to go on."""
    out_dir = out_dir or run_dir(spark, "editor_sessions")
    edits = stream_table(spark, base_dir, "page_edits").select("edit_id", "user_name", "byte_diff", "edit_ts")
    runner.drain(edits, f"{out_dir}/edits", f"{out_dir}/checkpoint")
    return sessions(spark.read.schema(edits.schema).parquet(f"{out_dir}/edits"), gap_minutes)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of a user with the time from which and until which it held.

    States are split by range over user and time, so a user with very many
    changes is spread over tasks; only each part's first time crosses parts.
    """
    state = F.max_by(F.struct("name", "age", "sex"), "change_seq").alias("state")
    states = read_table(spark, base_dir, "profile_updates").groupBy("user_id", "update_time").agg(state)
    states, part = ordered_parts(states, ["user_id"], ["update_time"])
    states = states.withColumn("part", part)
    starts = states.groupBy("user_id", "part").agg(F.min("update_time").alias("start"))
    after = starts.select("user_id", "part", F.lead("start").over(Window.partitionBy("user_id").orderBy("part")).alias("after"))
    following = F.lead("update_time").over(Window.partitionBy("user_id", "part").orderBy("update_time"))
    return states.withColumn("following", following).join(after, ["user_id", "part"]).select(
        "user_id", "state.*", F.col("update_time").alias("valid_from"), F.coalesce("following", "after").alias("valid_to"))


def url_host_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, distinct addresses, first and last visit per web host. Addresses are
    counted first, so a busy host reaches the second step as one row per address."""
    log = read_table(spark, base_dir, "url_log").select(F.trim("url").alias("address"), "logged_ts")
    visits = log.groupBy("address").agg(F.count("*").alias("visits"), F.min("logged_ts").alias("first"), F.max("logged_ts").alias("last"))
    host = F.lower(F.regexp_extract("address", "^(?i:https?)://([^/?#:]*)", 1)).alias("host")
    return visits.select(host, "*").where("host <> ''").groupBy("host").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("addresses"), F.min("first").alias("first_visit"), F.max("last").alias("last_visit"))


def trending_words_hourly(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour whose count rose most against the hour before."""
    lines = read_table(spark, base_dir, "text_lines").where("line IS NOT NULL").dropDuplicates(["line_id"])
    words = lines.select(F.date_trunc("hour", "arrival_ts").alias("hour_start"), F.explode(lower_tokens("line")).alias("word"))
    counts = words.groupBy("hour_start", "word").agg(F.count("*").alias("count"))
    # Every count also stands in the hour after, as what that hour's count is compared with.
    hours = F.inline(F.array(F.struct(F.col("hour_start"), F.col("count").alias("now"), F.lit(0).cast("bigint").alias("before")),
                             F.struct((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("bigint").alias("now"), F.col("count").alias("before"))))
    rises = counts.select("word", hours).groupBy("hour_start", "word").agg(
        F.sum("now").alias("count"), (F.sum("now") - F.sum("before")).alias("rise")).where("rise > 0")
    place = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("rise"), "word"))
    return rises.withColumn("rank", place).where(F.col("rank") <= k).select("hour_start", "rank", "word", "count", "rise")


def larger_edit(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Edits and bytes of both, and the edit that changed more; of equal ones the one with the lower id."""
    size_a, size_b = a["top_diff"].astype("int64").abs(), b["top_diff"].astype("int64").abs()
    use_b = (size_b > size_a) | (size_b == size_a) & (b["top_edit_id"] < a["top_edit_id"])
    top = {c: a[c].mask(use_b, b[c]) for c in ("top_edit_id", "top_title", "top_diff")}
    return a.assign(edits=a["edits"] + b["edits"], bytes=a["bytes"] + b["bytes"], **top)


def editor_hour_top_edit(spark: SparkSession, base_dir: str, combine: Combine = larger_edit, out_dir: str | None = None) -> DataFrame:
    """Edits, bytes and largest edit per editor and hour of the edit stream, reduced by ``combine``.
    Every micro-batch commits its own partial rows, and the same step merges them on reading."""
    out_dir = out_dir or run_dir(spark, "editor_hour_top_edit")
    keys = ["hour_start", "user_name"]
    edits = stream_table(spark, base_dir, "page_edits").where("byte_diff IS NOT NULL").select(
        F.date_trunc("hour", "edit_ts").alias("hour_start"), "user_name", F.lit(1).cast("bigint").alias("edits"),
        F.col("byte_diff").cast("bigint").alias("bytes"), F.col("edit_id").alias("top_edit_id"), F.col("title").alias("top_title"),
        F.col("byte_diff").alias("top_diff"))

    def merge(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return reduce_groups(rows, keys, combine)

    commits.accumulate(edits, lambda batch: merge(batch, keys), keys, f"{out_dir}/committed", f"{out_dir}/checkpoint", merge=merge)
    return commits.committed_totals(spark, f"{out_dir}/committed", keys, merge)
