"""Streaming jobs over landed tables read as file streams.

Each job starts a real Structured Streaming query over the landed table
(``stream_table``), drains what is available, commits its output exactly once
below a work folder, and returns the committed result. Passing the same
``out_dir`` (and so the same checkpoint) again resumes the job: nothing
committed is repeated and nothing new is lost.

Windowed counts and sums that must not drop late rows keep no state in the stream: every
micro-batch commits what it adds, and the committed parts are summed when read. Windowed folds commit their rows likewise.

The watermark jobs drop what arrives more than a second behind the latest event
time of earlier micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import java_split
from tidewater.functions.timecols import epoch_to_ts
from tidewater.operators.windows import (pane_compatible, pane_token_count, panes_to_windows, stats_of_parts, window_parts,
                                         window_start, window_stats, windowed_token_count, with_watermark)
from tidewater.session import cut_lineage, run_dir, stream_table, use_rocksdb_state
from tidewater.sinks import topics
from tidewater.sinks.files import EXACT_CSV_WRITE, read_delimited
from tidewater.sources.files import read_text
from tidewater.streaming import commits, runner, topic_log
from tidewater.streaming.frames import trailing_frames_stream

_KEPT = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
         "ELSE string_split(rtrim(line, ' '), ' ') END")

TUMBLING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(b * 5000000) AS window_start, make_timestamp((b + 1) * 5000000) AS window_end,
       w AS word, count(*)::BIGINT AS count, w || '-' || CAST(count(*) AS VARCHAR) AS message
FROM (SELECT epoch_us(arrival_ts) // 5000000 AS b, unnest({_KEPT}) AS w FROM text_lines WHERE line IS NOT NULL)
GROUP BY b, w
"""

SLIDING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       w AS word, count(*)::BIGINT AS count, w || ' : ' || CAST(count(*) AS VARCHAR) AS text
FROM (SELECT epoch_us(arrival_ts) // 1000000 - k AS s, w
      FROM (SELECT arrival_ts, unnest({_KEPT}) AS w FROM text_lines WHERE line IS NOT NULL),
           range(0, 5) r(k))
GROUP BY s, w
"""

WORD_PAIRS_SQL = f"""
SELECT w AS word, 1 AS one
FROM (SELECT unnest({_KEPT}) AS w FROM text_lines WHERE line IS NOT NULL)
"""

KEYED_WORD_PUBLISH_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS key,
       '(' || unnest(t) || ',1)' AS value
FROM (SELECT line_id, {_KEPT} AS t FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, '$$'))
"""

def _line_tokens(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").isNotNull()).select(
        "line_id", "arrival_ts", F.posexplode(java_split("line")).alias("pos", "word"))


_WINDOW_WORD = ["window_start", "window_end", "word"]


def _start_windowed_word_counts(spark: SparkSession, base_dir: str, out_dir: str, size: str, slide: str | None,
                                text, interval: str | None = None):
    def deliver(changed: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(changed.withColumn(text[0], text[1]), "changed_counts")
        batch.select(text[0]).write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/lines/batch={batch_id}")
        recs = topics.topic_records(batch, F.col(text[0]), F.col("word"))
        recs.write.mode("overwrite").parquet(f"{out_dir}/topic/batch={batch_id}")

    return commits.accumulate(stream_table(spark, base_dir, "text_lines"), lambda lines: windowed_token_count(_line_tokens(lines), "arrival_ts", size, slide),
                              _WINDOW_WORD, f"{out_dir}/committed", f"{out_dir}/checkpoint", also=deliver,
                              available_now=interval is None, interval=interval)


def _windowed_word_counts(spark: SparkSession, base_dir: str, job: str, out_dir: str | None, size: str,
                          slide: str | None, text) -> DataFrame:
    out_dir = out_dir or run_dir(spark, job)
    _start_windowed_word_counts(spark, base_dir, out_dir, size, slide, text)
    return commits.committed_totals(spark, f"{out_dir}/committed", _WINDOW_WORD).withColumn(text[0], text[1])


def start_word_count_job(spark: SparkSession, base_dir: str, out_dir: str, size: str = "5 seconds",
                         interval: str = "15 seconds"):
    """Start the tumbling word count as a long-running job that checkpoints and commits every
    ``interval``; stop it at any time and start it again with the same ``out_dir`` to resume.
    ``committed_word_counts`` reads its committed result."""
    msg = F.concat_ws("-", "word", F.col("count").cast("string"))
    return _start_windowed_word_counts(spark, base_dir, out_dir, size, None, ("message", msg), interval)


def committed_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a word-count job has committed so far, one row per window and word."""
    return commits.committed_totals(spark, f"{out_dir}/committed", _WINDOW_WORD).withColumn("message", F.concat_ws("-", "word", F.col("count").cast("string")))


def tumbling_word_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling arrival-time window from a line stream, as ``word-count`` messages
    committed to files and topic records; no row is dropped as late."""
    msg = F.concat_ws("-", "word", F.col("count").cast("string"))
    return _windowed_word_counts(spark, base_dir, "tumbling_word_count_stream", out_dir, size, None, ("message", msg))


def sliding_word_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Word counts over sliding windows of a line stream, formatted ``word : count``.

    Each micro-batch commits its count per (pane, word), where a pane is one slide
    long, and the window counts are the committed pane counts summed over the
    ``size / slide`` panes of each window. Files and shuffle hold pane counts, not
    one row per token and window.
    """
    if not pane_compatible(size, slide):
        text = F.concat_ws(" : ", "word", F.col("count").cast("string"))
        return _windowed_word_counts(spark, base_dir, "sliding_word_count_stream", out_dir, size, slide, ("text", text))
    out_dir = out_dir or run_dir(spark, "sliding_word_count_stream")
    keys = ["pane_start", "word"]
    commits.accumulate(stream_table(spark, base_dir, "text_lines"), lambda lines: pane_token_count(_line_tokens(lines), "arrival_ts", slide),
                       keys, f"{out_dir}/committed", f"{out_dir}/checkpoint")
    committed = commits.committed_totals(spark, f"{out_dir}/committed", keys)
    windows = panes_to_windows(committed, size, slide)
    return windows.withColumn("text", F.concat_ws(" : ", "word", F.col("count").cast("string")))


def exactly_once_word_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                   size: str = "5 seconds") -> DataFrame:
    """The tumbling word count as a resumable job: rerun with the same ``out_dir`` to continue
    from the last committed micro-batch; committed output is never repeated or lost."""
    return tumbling_word_count_stream(spark, base_dir, out_dir or run_dir(spark, "exactly_once_word_count_stream"),
                                      size)


def resumable_sensor_window_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                size: str = "10 seconds") -> DataFrame:
    """Continuous per-sensor window statistics, committed per micro-batch, resumable from its checkpoint."""
    out_dir = out_dir or run_dir(spark, "resumable_sensor_window_job")
    keys = ["window_end", "sensor_id"]
    commits.accumulate(_timed_readings(spark, base_dir), lambda readings: window_parts(readings, ["sensor_id"], "ts", size, "temperature"),
                       keys, f"{out_dir}/committed", f"{out_dir}/checkpoint")
    stats = stats_of_parts(commits.committed_totals(spark, f"{out_dir}/committed", keys), ["sensor_id"])
    return stats.select("sensor_id", "cnt", F.col("avg_value").alias("avg_temp"), "window_end")


def word_pairs_to_csv_stream(spark: SparkSession, base_dir: str, sep: str = ",", out_dir: str | None = None) -> DataFrame:
    """Every token of a line stream appended as an unaggregated ``(word, 1)`` CSV row; read back."""
    out_dir = out_dir or run_dir(spark, "word_pairs_to_csv_stream")
    pairs = _line_tokens(stream_table(spark, base_dir, "text_lines")).select(
        "word", F.lit(1).cast("int").alias("one"))
    runner.drain(pairs, f"{out_dir}/csv", f"{out_dir}/checkpoint", fmt="csv", options={**EXACT_CSV_WRITE, "sep": sep})
    return read_delimited(spark, f"{out_dir}/csv", "word string, one int", sep)


def keyed_word_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       partitions: int = 8) -> DataFrame:
    """Tokens of unmarked lines published as ``(word,1)`` records keyed by word, equal keys to one
    partition of the topic; committed with a checkpoint so a restart resumes. Returns the published records."""
    out_dir = out_dir or run_dir(spark, "keyed_word_publish")
    lines = stream_table(spark, base_dir, "text_lines")
    lines = lines.where(F.col("line").isNotNull() & ~F.col("line").contains("$$"))
    toks = _line_tokens(lines).select(
        "line_id", F.col("pos").cast("int").alias("pos"), F.col("word").alias("key"),
        F.concat(F.lit("("), F.col("word"), F.lit(",1)")).alias("value"))
    runner.drain(topics.with_partition(toks, partitions), f"{out_dir}/topic", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/topic").drop("partition")


def _timed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = stream_table(spark, base_dir, "readings").where(F.col("reading_ms").isNotNull())
    return readings.withColumn("ts", epoch_to_ts("reading_ms"))


def sensor_stream_tumble_late(spark: SparkSession, base_dir: str, delay: str = "1 second", size: str = "10 seconds",
                              out_dir: str | None = None) -> DataFrame:
    """Per-sensor window statistics of the reading stream under a watermark ``delay`` behind the
    latest event time: readings whose window had closed before their micro-batch are dropped."""
    timed = with_watermark(_timed_readings(spark, base_dir), "ts", delay)
    stats = window_stats(timed, ["sensor_id"], "ts", size, "temperature").select(
        "sensor_id", "cnt", F.col("avg_value").alias("avg_temp"), "window_end")
    out_dir = out_dir or run_dir(spark, "sensor_stream_tumble_late")
    use_rocksdb_state(spark)
    return commits.keep_latest(stats, ["sensor_id", "window_end"], f"{out_dir}/committed", f"{out_dir}/checkpoint").where("sensor_id IS NOT NULL")


def _rows_per_sensor(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


def sensor_late_row_count(spark: SparkSession, base_dir: str, delay: str = "1 second", size: str = "10 seconds",
                          out_dir: str | None = None) -> DataFrame:
    """Per sensor, how many readings of the stream the watermark drops from the window statistics as late.

    Spark drops late rows without naming them, so they are all timed readings less those that
    the windows kept. Both are counted as streams and resume from ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "sensor_late_row_count")
    kept = sensor_stream_tumble_late(spark, base_dir, delay, size, f"{out_dir}/kept").groupBy("sensor_id").agg(F.sum("cnt").alias("kept"))
    named = _timed_readings(spark, base_dir).where("sensor_id IS NOT NULL")
    commits.accumulate(named, _rows_per_sensor, ["sensor_id"], f"{out_dir}/seen", f"{out_dir}/checkpoint-seen")
    seen = commits.committed_totals(spark, f"{out_dir}/seen", ["sensor_id"])
    return seen.join(kept, "sensor_id", "left").select("sensor_id", (F.col("cnt") - F.coalesce("kept", F.lit(0))).alias("late_rows"))


def sensor_stream_moving_mean(spark: SparkSession, base_dir: str, delay: str = "1 second", out_dir: str | None = None) -> DataFrame:
    """Three-row moving count and mean per sensor over the on-time readings of the stream, in event-time order.

    Every reading is committed once the watermark has passed it; those that came later than
    ``delay`` behind the latest event time are dropped. A reading without a ``sensor_id`` only moves the watermark.
    """
    out_dir = out_dir or run_dir(spark, "sensor_stream_moving_mean")
    order = ["ts", "src_partition", "src_offset"]
    means = trailing_frames_stream(_timed_readings(spark, base_dir), "sensor_id", order, "temperature", delay, f"{out_dir}/means", f"{out_dir}/checkpoint")
    return means.withColumnRenamed("avg_value", "avg_temp")


def stream_text_files(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Stream every text file in ``landing_dir`` once into text files at ``out_dir`` (append only),
    then end; returns the output lines read back. A new run takes a new ``out_dir``."""
    lines = read_text(spark, landing_dir, streaming=True)
    runner.drain(lines, f"{out_dir}/text", f"{out_dir}/checkpoint", fmt="text", options={"lineSep": "\n"})
    return spark.read.option("lineSep", "\n").text(f"{out_dir}/text")


def sensor_count_per_id_to_topic(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid messages per sensor from the topic stream; each changed count is published as an
    ``id,count`` record; returns the final count per sensor."""
    from tidewater.sources.ingest import parse_sensor_messages, valid_rows
    msgs = parse_sensor_messages(stream_table(spark, base_dir, "sensor_messages"))
    valid = valid_rows(msgs, ["src_partition", "src_offset", "sensor_id", "temperature", "reading_ms"])
    out_dir = out_dir or run_dir(spark, "sensor_count_per_id_to_topic")
    value = F.concat_ws(",", "sensor_id", F.col("cnt").cast("string"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        topics.topic_records(changed, value, F.col("sensor_id")).write.mode("overwrite").parquet(f"{out_dir}/topic/batch={batch_id}")

    commits.accumulate(valid, _rows_per_sensor, ["sensor_id"], f"{out_dir}/committed", f"{out_dir}/checkpoint", also=publish)
    return commits.committed_totals(spark, f"{out_dir}/committed", ["sensor_id"]).withColumn("value", value)


MESSAGE_SCHEMA = "src_partition int, src_offset bigint, msg_key string, msg_value string, publish_ts timestamp"
READING_SCHEMA = "src_partition int, src_offset bigint, sensor_id string, temperature double, reading_ms bigint"


def sensor_topic_readings(spark: SparkSession, topic: str, out_dir: str, start: dict[int, int] | None = None) -> DataFrame:
    """Typed readings from the sensor messages of a topic log, committed exactly once to a log of their own.

    The job starts at ``start`` (the earliest messages by default), processes what is there and ends; rerun with the
    same ``out_dir`` it reads on after its last offsets. Returns everything committed so far.
    """
    from tidewater.sources.ingest import parse_sensor_messages, valid_rows
    messages = topic_log.stream_log(spark, topic, MESSAGE_SCHEMA, start)
    readings = valid_rows(parse_sensor_messages(messages), ["src_partition", "src_offset", "sensor_id", "temperature", "reading_ms"])
    topic_log.drain_to_log(readings, f"{out_dir}/readings", f"{out_dir}/checkpoint")
    return topic_log.read_log(spark, f"{out_dir}/readings", READING_SCHEMA)


def edit_bytes_per_user_window(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               size: str = "5 seconds") -> DataFrame:
    """Bytes changed per editor and tumbling event-time window of the edit stream, no row dropped
    as late; every changed window's ``(user,bytes)`` message is published."""
    from tidewater.plans.edits import bytes_per_user_window, with_message
    out_dir = out_dir or run_dir(spark, "edit_bytes_per_user_window")
    keys = ["window_start", "user_name"]

    def publish(changed: DataFrame, batch_id: int) -> None:
        recs = topics.topic_records(with_message(changed), F.col("message"), F.col("user_name"))
        recs.write.mode("overwrite").parquet(f"{out_dir}/topic/batch={batch_id}")

    commits.accumulate(stream_table(spark, base_dir, "page_edits"), lambda edits: bytes_per_user_window(edits, size).drop("message"),
                       keys, f"{out_dir}/committed", f"{out_dir}/checkpoint", also=publish)
    return with_message(commits.committed_totals(spark, f"{out_dir}/committed", keys))


def _fold_windows(rows: DataFrame, fold: Callable[[DataFrame], DataFrame], out_dir: str, size: str) -> DataFrame:
    """``fold`` over every tumbling arrival-time window of a stream, no row dropped as late.

    A fold follows the order within its window, which batches don't. So every micro-batch commits its rows, and
    the windows it has changed are folded and delivered anew. Nothing stays in the stream's state.
    """
    def deliver(changed: DataFrame, batch_id: int) -> None:
        fold(changed.drop("window")).write.mode("overwrite").parquet(f"{out_dir}/changed/batch={batch_id}")

    commits.accumulate(rows, lambda batch: batch.withColumn("window", window_start("arrival_ts", size)), ["window"],
                       f"{out_dir}/committed", f"{out_dir}/checkpoint", also=deliver, merge=commits.all_rows)
    return fold(commits.committed_totals(rows.sparkSession, f"{out_dir}/committed", ["window"], commits.all_rows).drop("window"))


def tuple_window_fold(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      size: str = "5 seconds") -> DataFrame:
    """The triple fold per (window, f0, f2) over the tuple-line stream, no row dropped as late."""
    from tidewater.operators.folds import tuple_fold
    from tidewater.sources.ingest import parse_tuple_lines, valid_rows
    parsed = parse_tuple_lines(stream_table(spark, base_dir, "tuple_lines"), keep=("line_no", "arrival_ts"))
    rows = valid_rows(parsed, ["line_no", "arrival_ts", "f0", "f1", "f2"])
    return _fold_windows(rows, lambda r: tuple_fold(r, ["arrival_ts", "line_no"], window=F.window("arrival_ts", size)),
                         out_dir or run_dir(spark, "tuple_window_fold"), size)


def score_window_fold_by_english(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 size: str = "5 seconds") -> DataFrame:
    """The nested student fold per (window, English score) over the score-line stream."""
    from tidewater.operators.folds import student_fold
    from tidewater.sources.ingest import parse_score_lines, valid_rows
    parsed = parse_score_lines(stream_table(spark, base_dir, "score_lines"), keep=("line_no", "arrival_ts"))
    rows = valid_rows(parsed, ["line_no", "name", "age", "gender", "grade_and_scores", "arrival_ts"])
    return _fold_windows(rows, lambda r: student_fold(r, ["arrival_ts", "line_no"], window=F.window("arrival_ts", size)),
                         out_dir or run_dir(spark, "score_window_fold_by_english"), size)


def score_window_join_by_gender(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                size: str = "5 seconds") -> DataFrame:
    """Raw score lines joined by '#' per gender field and tumbling window of the line stream."""
    from tidewater.plans.records import join_lines_by_gender
    lines = stream_table(spark, base_dir, "score_lines").select("line_no", "arrival_ts", "line")
    return _fold_windows(lines, lambda r: join_lines_by_gender(r, size), out_dir or run_dir(spark, "score_window_join_by_gender"), size)


def sensor_latest_upsert_documents_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-sensor latest ``(id, temp)`` documents maintained from the reading stream: each
    micro-batch upserts the documents whose latest reading changed, keyed by id; the index content."""
    from tidewater.plans.changelogs import latest_documents
    from tidewater.sinks import documents
    out_dir = out_dir or run_dir(spark, "sensor_latest_upsert_documents")
    use_rocksdb_state(spark)
    latest = latest_documents(stream_table(spark, base_dir, "readings"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        documents.write_bulk(documents.bulk_bodies(batch, doc_id="id", keep=("id", "temp")),
                             f"{out_dir}/index", batch_id)

    q = (latest.writeStream.outputMode("update").foreachBatch(commit)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    runner.await_done(q)
    return documents.index_content(spark, f"{out_dir}/index").select("id", "temp", "doc")


def sensor_ingest_tumble_upsert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                       size: str = "10 seconds") -> DataFrame:
    """Raw messages to window statistics in a document index, as two checkpointed streams over
    the message topic: one quarantines malformed messages batch by batch, the other commits what each
    batch adds to the counts and sums per (sensor, window) and upserts every changed window's
    document by ``doc_id``. Rerun with the same ``out_dir`` to resume both."""
    from tidewater.plans.delivery import stats_docs
    from tidewater.sinks import documents
    from tidewater.sources.ingest import MALFORMED, parse_sensor_messages, valid_rows, with_valid_windows
    out_dir = out_dir or run_dir(spark, "sensor_ingest_tumble_upsert")
    use_rocksdb_state(spark)
    parsed = with_valid_windows(parse_sensor_messages(stream_table(spark, base_dir, "sensor_messages")), size)
    bad = parsed.where(F.col("status") == MALFORMED).select("src_partition", "src_offset", "raw_value", "reason")
    runner.drain(bad, f"{out_dir}/quarantine", f"{out_dir}/checkpoint-quarantine")
    valid = valid_rows(parsed, ["sensor_id", "temperature", "reading_ms"]).withColumn("ts", epoch_to_ts("reading_ms"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        docs = stats_docs(stats_of_parts(changed, ["sensor_id"]))
        bodies = documents.bulk_bodies(docs, doc_id="doc_id", keep=("sensor_id", "window_end", "cnt", "avg_temp"))
        documents.write_bulk(bodies, f"{out_dir}/index", batch_id)

    commits.accumulate(valid, lambda rows: window_parts(rows, ["sensor_id"], "ts", size, "temperature"), ["window_end", "sensor_id"],
                       f"{out_dir}/windows", f"{out_dir}/checkpoint-index", also=upsert)
    return documents.index_content(spark, f"{out_dir}/index").select(
        "doc_id", "sensor_id", "window_end", "cnt", "avg_temp")
