"""Record jobs: typed ingest of sensor messages, triples and student score lines,
keyed folds over them, and record formatting.

``sensor_messages`` is a message topic as landed (src_partition, src_offset,
msg_key, msg_value, publish_ts); ``tuple_lines`` and ``score_lines`` are raw
text records with a unique ``line_no`` and an ``arrival_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import DECIMAL_TEXT, java_text
from tidewater.functions.text import java_split, strip_white
from tidewater.operators import folds
from tidewater.session import read_table, run_dir, unique_name
from tidewater.sinks.topics import land_records
from tidewater.sources import ingest

# --- reference SQL (DuckDB) -------------------------------------------------------------

_WS = "[ \\t\\n\\f\\r\\x0B]"
_DEC = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _split_sql(col: str, sep: str) -> str:
    return (f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, {sep}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, {sep}), {sep}) END")


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


SENSOR_LINE_INGEST_SQL = f"""
WITH p AS (
  SELECT src_partition, src_offset, {_split_sql('msg_value', "' '")} AS f
  FROM sensor_messages
  WHERE msg_value IS NOT NULL AND NOT regexp_full_match(msg_value, '{_WS}*'))
SELECT src_partition, src_offset, f[1] AS sensor_id, TRY_CAST(f[2] AS DOUBLE) AS temperature,
       TRY_CAST(f[3] AS BIGINT) AS reading_ms
FROM p
WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '{_DEC}')
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

SENSOR_JSON_PUBLISH_SQL = f"""
SELECT src_partition, src_offset, sensor_id AS key,
       to_json(struct_pack(id := sensor_id, temperature := temperature, timestamp := reading_ms))::VARCHAR AS value
FROM ({SENSOR_LINE_INGEST_SQL})
"""

TOPIC_TABLE_SQL_FILTER_SQL = f"""
SELECT src_partition, src_offset, sensor_id || ',' || CAST(temperature AS VARCHAR) || ',' || CAST(reading_ms AS VARCHAR) AS value
FROM ({SENSOR_LINE_INGEST_SQL}) WHERE sensor_id = 'sensor_1'
"""

SENSOR_COUNT_PER_ID_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS cnt, sensor_id || ',' || CAST(count(*) AS VARCHAR) AS value
FROM ({SENSOR_LINE_INGEST_SQL}) GROUP BY sensor_id
"""

TUPLE_LINE_INGEST_SQL = f"""
WITH p AS (SELECT line_no, arrival_ts, {_split_sql('line', "' '")} AS f FROM tuple_lines WHERE line <> '')
SELECT line_no, f[1] AS f0, f[2] AS f1, TRY_CAST(f[3] AS INTEGER) AS f2
FROM p
WHERE len(f) = 3 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

_TUPLES_WITH_TIME_SQL = TUPLE_LINE_INGEST_SQL.replace(
    "SELECT line_no, f[1] AS f0", "SELECT line_no, arrival_ts, f[1] AS f0")

TUPLE_FOLD_SQL = f"""
SELECT k0 AS key_f0, k2 AS key_f2, string_agg(a0, '' ORDER BY line_no) AS f0,
       string_agg(a1, '' ORDER BY line_no) AS f1, sum(a2)::BIGINT AS f2
FROM (SELECT line_no, f0 AS k0, f2 AS k2, f0 AS a0, f1 AS a1, f2 AS a2 FROM ({TUPLE_LINE_INGEST_SQL}))
GROUP BY k0, k2
"""

TUPLE_WINDOW_FOLD_SQL = f"""
SELECT make_timestamp(b * 5000000) AS window_start, k0 AS key_f0, k2 AS key_f2,
       string_agg(a0, '' ORDER BY arrival_ts, line_no) AS f0,
       string_agg(a1, '' ORDER BY arrival_ts, line_no) AS f1, sum(a2)::BIGINT AS f2
FROM (SELECT line_no, arrival_ts, epoch_us(arrival_ts) // 5000000 AS b, f0 AS k0, f2 AS k2,
             f0 AS a0, f1 AS a1, f2 AS a2 FROM ({_TUPLES_WITH_TIME_SQL}))
GROUP BY b, k0, k2
"""

_SCORE_FIELDS_SQL = f"""
SELECT line_no, arrival_ts, line, {_split_sql('line', 'chr(9)')} AS f FROM score_lines WHERE line <> ''
"""


def _score_sql(i: int) -> str:
    return f"TRY_CAST({strip_sql(f'f[{i}]')} AS FLOAT)"


SCORES_VALID_SQL = f"""
SELECT * FROM ({_SCORE_FIELDS_SQL})
WHERE len(f) = 7
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match({strip_sql('f[5]')}, '{_DEC}')
  AND regexp_full_match({strip_sql('f[6]')}, '{_DEC}')
  AND regexp_full_match({strip_sql('f[7]')}, '{_DEC}')
"""

SCORE_LINE_INGEST_SQL = f"""
SELECT line_no, f[1] AS name, CAST(f[2] AS INTEGER) AS age, f[3] AS gender,
       struct_pack(grade := CAST(f[4] AS INTEGER),
                   scores := struct_pack(chinese := {_score_sql(5)}, math := {_score_sql(6)},
                                         english := {_score_sql(7)})) AS grade_and_scores
FROM ({SCORES_VALID_SQL})
"""


def _score_fold_sql(window: bool) -> str:
    wcol = "make_timestamp(b * 5000000) AS window_start, " if window else ""
    wkey = "b, " if window else ""
    order = "arrival_ts, line_no" if window else "line_no"
    return f"""
SELECT {wcol}k AS key_english, string_agg(nm, '' ORDER BY {order}) AS name, sum(ag)::BIGINT AS age,
       string_agg(gd, '' ORDER BY {order}) AS gender,
       struct_pack(grade := sum(gr)::BIGINT,
                   scores := struct_pack(chinese := sum(c::DOUBLE), math := sum(m::DOUBLE),
                                         english := sum(e::DOUBLE))) AS grade_and_scores
FROM (SELECT line_no, arrival_ts, epoch_us(arrival_ts) // 5000000 AS b, {_score_sql(7)} AS k,
             f[1] AS nm, CAST(f[2] AS INTEGER) AS ag, f[3] AS gd, CAST(f[4] AS INTEGER) AS gr,
             {_score_sql(5)} AS c, {_score_sql(6)} AS m, {_score_sql(7)} AS e
      FROM ({SCORES_VALID_SQL}))
GROUP BY {wkey}k
"""


SCORE_FOLD_SQL = _score_fold_sql(False)
SCORE_WINDOW_FOLD_SQL = _score_fold_sql(True)

SCORE_CONCAT_BY_ENGLISH_SQL = f"""
SELECT k AS key_english, string_agg(line || ' #', '' ORDER BY line_no) AS text
FROM (SELECT line_no, line, TRY_CAST({strip_sql('f[7]')} AS FLOAT) AS k
      FROM ({_SCORE_FIELDS_SQL}) WHERE len(f) >= 7 AND regexp_full_match({strip_sql('f[7]')}, '{_DEC}'))
GROUP BY k
"""

SCORE_JOIN_BY_GENDER_SQL = f"""
SELECT make_timestamp(b * 5000000) AS window_start, g AS gender,
       string_agg(line, '#' ORDER BY arrival_ts, line_no) AS text
FROM (SELECT line_no, arrival_ts, line, epoch_us(arrival_ts) // 5000000 AS b, f[3] AS g
      FROM ({_SCORE_FIELDS_SQL}) WHERE len(f) >= 3)
GROUP BY b, g
"""

SCORE_RECORDS_FORMATTED_SQL = f"""
SELECT line_no, 'StudentsInfo{{name=''' || name || ''', age=' || CAST(age AS VARCHAR) || ', gender=''' || gender
       || ''', gradeAndScores=(' || CAST(grade_and_scores.grade AS VARCHAR) || ',('
       || CAST(grade_and_scores.scores.chinese AS VARCHAR) || ',' || CAST(grade_and_scores.scores.math AS VARCHAR)
       || ',' || CAST(grade_and_scores.scores.english AS VARCHAR) || '))}}' AS text
FROM ({SCORE_LINE_INGEST_SQL})
"""

# --- jobs -----------------------------------------------------------------------------------

SENSOR_COLUMNS = ["src_partition", "src_offset", "sensor_id", "temperature", "reading_ms"]


def parsed_sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_sensor_messages(read_table(spark, base_dir, "sensor_messages"))


def valid_sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.valid_rows(parsed_sensor_messages(spark, base_dir), SENSOR_COLUMNS)


def sensor_line_ingest(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed readings from raw messages; malformed ones go to a quarantine with a reason.

    The quarantine write also gathers the valid, skipped and quarantined counts,
    which are stored beside it as ``_counts`` (one JSON row).
    """
    parsed = parsed_sensor_messages(spark, base_dir)
    qdir = quarantine_dir or run_dir(spark, "sensor_line_ingest")
    counts = ingest.write_quarantine(parsed, f"{qdir}/quarantine", ["src_partition", "src_offset", "raw_value"])
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{qdir}/_counts")
    return ingest.valid_rows(parsed, SENSOR_COLUMNS)


def sensor_json_publish(spark: SparkSession, base_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Keyed JSON records ``{"id", "temperature", "timestamp"}`` published to an output topic;
    returns the published records."""
    v = valid_sensor_messages(spark, base_dir)
    value = F.to_json(F.struct(F.col("sensor_id").alias("id"), "temperature", F.col("reading_ms").alias("timestamp")))
    records = v.select("src_partition", "src_offset", F.col("sensor_id").alias("key"), value.alias("value"))
    return land_records(records, topic_dir or run_dir(spark, "sensor_json_publish"))


def topic_table_sql_filter(spark: SparkSession, base_dir: str, sensor: str = "sensor_1",
                           view: str | None = None, topic_dir: str | None = None) -> DataFrame:
    """One sensor's parsed messages selected with SQL over a typed view of the input topic and
    published as ``id,temperature,ms`` text to a different output topic; returns what was published."""
    view = view or unique_name("sensor_topic")
    valid_sensor_messages(spark, base_dir).createOrReplaceTempView(view)
    safe = sensor.replace("'", "''")
    picked = spark.sql(
        f"SELECT src_partition, src_offset, concat_ws(',', sensor_id, CAST(temperature AS STRING), "
        f"CAST(reading_ms AS STRING)) AS value FROM {view} WHERE sensor_id = '{safe}'")
    return land_records(picked, topic_dir or run_dir(spark, "topic_table_sql_filter"))


def sensor_count_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages per sensor and the ``id,count`` line published for it."""
    v = valid_sensor_messages(spark, base_dir)
    c = v.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))
    return c.select("sensor_id", "cnt", F.concat_ws(",", "sensor_id", F.col("cnt").cast("string")).alias("value"))


def parsed_tuples(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_tuple_lines(read_table(spark, base_dir, "tuple_lines"), keep=("line_no", "arrival_ts"))


def tuple_line_ingest(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed (f0, f1, f2) triples; bad lines quarantined with line_no and reason."""
    parsed = parsed_tuples(spark, base_dir)
    qdir = quarantine_dir or run_dir(spark, "tuple_line_ingest")
    ingest.write_quarantine(parsed, f"{qdir}/quarantine", ["line_no", "raw_line"])
    return ingest.valid_rows(parsed, ["line_no", "f0", "f1", "f2"])


def tuple_fold_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold triples by positional key (0, 2) in line order."""
    rows = ingest.valid_rows(parsed_tuples(spark, base_dir), ["line_no", "f0", "f1", "f2"])
    return folds.tuple_fold(rows, ["line_no"])


def tuple_window_fold(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """The triple fold per key within tumbling arrival-time windows."""
    rows = ingest.valid_rows(parsed_tuples(spark, base_dir), ["line_no", "arrival_ts", "f0", "f1", "f2"])
    return folds.tuple_fold(rows, ["arrival_ts", "line_no"], window=F.window("arrival_ts", size))


STUDENT_COLUMNS = ["line_no", "name", "age", "gender", "grade_and_scores"]


def parsed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_score_lines(read_table(spark, base_dir, "score_lines"), keep=("line_no", "arrival_ts"))


def score_line_ingest(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Nested student records; invalid non-empty lines quarantined with line_no and reason."""
    parsed = parsed_scores(spark, base_dir)
    qdir = quarantine_dir or run_dir(spark, "score_line_ingest")
    ingest.write_quarantine(parsed, f"{qdir}/quarantine", ["line_no", "raw_line"])
    return ingest.valid_rows(parsed, STUDENT_COLUMNS)


def score_fold_by_english(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold student records by English score, every leaf folded, nesting kept."""
    return folds.student_fold(ingest.valid_rows(parsed_scores(spark, base_dir), STUDENT_COLUMNS), ["line_no"])


def score_window_fold_by_english(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """The student fold per English score within tumbling arrival-time windows."""
    rows = ingest.valid_rows(parsed_scores(spark, base_dir), STUDENT_COLUMNS + ["arrival_ts"])
    return folds.student_fold(rows, ["arrival_ts", "line_no"], window=F.window("arrival_ts", size))


def score_lines_concat_by_english(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines grouped by their seventh tab field as a number, each followed by ' #'."""
    lines = read_table(spark, base_dir, "score_lines")
    f = java_split("line", "\t")
    seventh = strip_white(f[6])
    keyed = (lines.where(F.col("line").isNotNull() & (F.size(f) >= 7) & seventh.rlike(DECIMAL_TEXT))
             .select("line_no", F.concat("line", F.lit(" #")).alias("item"), seventh.try_cast("float").alias("key_english")))
    return keyed.groupBy("key_english").agg(folds.ordered_concat("item", ["line_no"]).alias("text"))


def score_window_join_by_gender(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Raw lines per gender field and tumbling window, joined by '#' in arrival order."""
    return join_lines_by_gender(read_table(spark, base_dir, "score_lines"), size)


def join_lines_by_gender(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Raw score lines per third tab field and tumbling window, joined by '#' in
    (arrival_ts, line_no) order, no trailing separator; batch or stream."""
    f = java_split("line", "\t")
    keyed = lines.where(F.size(f) >= 3).select("line_no", "arrival_ts", "line", f[2].alias("gender"))
    g = keyed.groupBy(F.window("arrival_ts", size).alias("w"), "gender").agg(
        folds.ordered_concat("line", ["arrival_ts", "line_no"], "#").alias("text"))
    return g.select(F.col("w.start").alias("window_start"), "gender", "text")


def score_records_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid student record as ``StudentsInfo{name='..', age=.., gender='..', gradeAndScores=(g,(c,m,e))}``."""
    r = ingest.valid_rows(parsed_scores(spark, base_dir), STUDENT_COLUMNS)
    g = "grade_and_scores"
    text = F.concat(
        F.lit("StudentsInfo{name='"), F.col("name"), F.lit("', age="), java_text("age"),
        F.lit(", gender='"), F.col("gender"), F.lit("', gradeAndScores=("), java_text(f"{g}.grade"),
        F.lit(",("), java_text(f"{g}.scores.chinese"), F.lit(","), java_text(f"{g}.scores.math"),
        F.lit(","), java_text(f"{g}.scores.english"), F.lit("))}"))
    return r.select("line_no", text.alias("text"))
