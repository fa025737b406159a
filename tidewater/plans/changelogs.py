"""Running totals and retract changelogs over arrival order.

Readings arrive in (arrival_ts, src_partition, src_offset) order; text tokens in
(arrival_ts, line_id, pos) order. ``seq`` is the 1-based position in that order
over the whole table. Both the global position and per-key running values are
computed with chunked running totals (``tidewater.operators.running``), so no
single task holds a hot key or the whole order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, lower_tokens
from tidewater.operators import running as R
from tidewater.session import cut_lineage, read_table, run_dir, stream_table
from tidewater.streaming.stateful import committed_rows, running_count_batches, seeded_batches

_KEPT = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
         "ELSE string_split(rtrim(line, ' '), ' ') END")

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM (SELECT line_id, arrival_ts, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS word
      FROM (SELECT line_id, arrival_ts, {_KEPT} AS t FROM text_lines WHERE line IS NOT NULL))
"""

WORD_COUNT_CHANGELOG_SQL = """
WITH toks AS (
  SELECT line_id, arrival_ts, (generate_subscripts(t, 1) - 1) AS pos, unnest(t) AS word
  FROM (SELECT line_id, arrival_ts, list_filter(string_split(lower(line), ' '), lambda x: x <> '') AS t
        FROM text_lines WHERE line IS NOT NULL)),
sequenced AS (
  SELECT word, row_number() OVER (ORDER BY arrival_ts, line_id, pos) AS seq FROM toks),
numbered AS (
  SELECT word, seq, row_number() OVER (PARTITION BY word ORDER BY seq) AS c FROM sequenced)
SELECT seq, false AS is_add, word, c - 1 AS count FROM numbered WHERE c > 1
UNION ALL
SELECT seq, true AS is_add, word, c AS count FROM numbered
"""

_MEAN_CHANGELOG_SQL = """
WITH ordered AS (
  SELECT {keys_sel} temperature,
         row_number() OVER (ORDER BY arrival_ts, src_partition, src_offset) AS seq
  FROM readings),
run AS (
  SELECT {keys_sel} seq, temperature,
         SUM(CAST(temperature AS DECIMAL(18,6))) OVER w AS s,
         COUNT(temperature) OVER w AS c
  FROM ordered
  WINDOW w AS ({partition} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
live AS (
  SELECT {keys_sel} seq, CAST(s AS DOUBLE) / c AS new_mean,
         CAST(s - CAST(temperature AS DECIMAL(18,6)) AS DOUBLE) / NULLIF(c - 1, 0) AS old_mean,
         c, CAST(temperature AS DECIMAL(18,6)) * (c - 1) <> s - CAST(temperature AS DECIMAL(18,6)) AS moved
  FROM run WHERE temperature IS NOT NULL)
SELECT {keys_sel} seq, false AS is_add, old_mean AS avg_temp FROM live WHERE c > 1 AND moved
UNION ALL
SELECT {keys_sel} seq, true AS is_add, new_mean AS avg_temp FROM live WHERE c = 1 OR moved
"""

GLOBAL_MEAN_CHANGELOG_SQL = _MEAN_CHANGELOG_SQL.format(keys_sel="", partition="")
SENSOR_MEAN_CHANGELOG_SQL = _MEAN_CHANGELOG_SQL.format(keys_sel="sensor_id,", partition="PARTITION BY sensor_id")

SENSOR_LATEST_DOCUMENTS_SQL = """
SELECT sensor_id AS id, temperature AS temp,
       '{"id":' || to_json(sensor_id)::VARCHAR || ',"temp":' || coalesce(CAST(temperature AS VARCHAR), 'null') || '}' AS doc
FROM (SELECT sensor_id, temperature,
             row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts DESC, src_partition DESC, src_offset DESC) AS r
      FROM readings)
WHERE r = 1
"""

READING_ORDER = ["arrival_ts", "src_partition", "src_offset"]
TOKEN_ORDER = ["arrival_ts", "line_id", "pos"]


def _tokens(lines: DataFrame, lower: bool) -> DataFrame:
    arr = lower_tokens("line") if lower else java_split("line")
    return lines.where(F.col("line").isNotNull()).select(
        "line_id", "arrival_ts", F.posexplode(arr).alias("pos", "word"))


def _sequenced(rows: DataFrame, order: list[str], keys: list[str], target_rows: int, before: int = 0,
               value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``seq``, their position in ``order`` after ``before`` others, and ``part``, their chunk of it; and their totals per chunk and ``keys``.

    They are written once, with the exact parts of ``value`` where a running mean needs them. Chunks of the
    whole order are also in order for every key, so totals per key need no other split.
    """

    def finish(split: DataFrame) -> DataFrame:
        ordered = R.placed(split, order)
        return R.with_own_parts(ordered, value) if value else ordered

    parts = R.ordered_parts(rows, [], order, target_rows, finish)[0]
    totals = R.part_totals(parts, keys, R.mean_sums(value) if value else None)
    return R.numbered(parts, before, totals), totals


def running_word_count_batch(lines: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Per-token running count of each case-kept word in (arrival_ts, line_id, pos) order."""
    toks = _tokens(lines, lower=False)
    toks, chunk = R.ordered_parts(toks, ["word"], TOKEN_ORDER, target_rows)
    out = R.running_totals(toks, ["word"], TOKEN_ORDER, chunk)
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "word", F.col(R.POSITION).alias("total"))


def word_count_changelog_rows(lines: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Retract changelog of the per-word count of lower-cased, non-empty tokens."""
    toks, totals = _sequenced(cut_lineage(_tokens(lines, lower=True), "tokens"), TOKEN_ORDER, ["word"], target_rows)
    return _count_changelog_entries(R.running_totals(toks, ["word"], ["seq"], F.col("part"), totals=totals))


def running_word_count(spark: SparkSession, base_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Running count of each word, one row per token occurrence, over the whole line table."""
    return running_word_count_batch(read_table(spark, base_dir, "text_lines"), target_rows)


def running_word_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              target_rows: int = 1_000_000) -> DataFrame:
    """Running count of each word over the line stream, one committed row per token; rerun with
    the same ``out_dir`` to continue after a stop with the same totals."""
    out_dir = out_dir or run_dir(spark, "running_word_count")
    toks = _tokens(stream_table(spark, base_dir, "text_lines"), lower=False)
    running_count_batches(toks, "word", TOKEN_ORDER, ["line_id", "pos", "word"],
                          out_dir, f"{out_dir}/checkpoint", target_rows=target_rows)
    rows = committed_rows(spark, out_dir)
    return rows.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "total")


def word_count_changelog(spark: SparkSession, base_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Retract changelog ``(seq, is_add, word, count)`` of the unwindowed lower-case word count."""
    return word_count_changelog_rows(read_table(spark, base_dir, "text_lines"), target_rows)


def mean_changelog_rows(readings: DataFrame, by_sensor: bool, target_rows: int = 1_000_000) -> DataFrame:
    """Retract changelog of the running exact mean temperature, globally or per sensor."""
    keys = ["sensor_id"] if by_sensor else []
    ordered, totals = _sequenced(readings, READING_ORDER, keys, target_rows, value="temperature")
    out = R.mean_changelog(ordered, keys, ["seq"], F.col("part"), "temperature", totals=totals)
    return out.select(*keys, "seq", "is_add", F.col("avg_value").alias("avg_temp"))


def global_mean_changelog(spark: SparkSession, base_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Retract changelog of the running mean temperature over all readings."""
    return mean_changelog_rows(read_table(spark, base_dir, "readings"), False, target_rows)


def sensor_mean_changelog(spark: SparkSession, base_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per-sensor retract changelog of the running mean temperature."""
    return mean_changelog_rows(read_table(spark, base_dir, "readings"), True, target_rows)


def sensor_latest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final content of the per-sensor document index: the latest ``(id, temp)`` and its JSON."""
    return latest_documents(read_table(spark, base_dir, "readings"))


def latest_documents(readings: DataFrame) -> DataFrame:
    """Latest ``(id, temp)`` per sensor in arrival order, with its JSON document.

    ``max_by`` over the arrival order is a partial aggregate: each task keeps one
    row per sensor, so a hot sensor costs one row per task in the shuffle.
    """
    order = F.struct(*READING_ORDER)
    latest = readings.groupBy("sensor_id").agg(F.max_by("temperature", order).alias("temp"))
    doc = F.to_json(F.struct(F.col("sensor_id").alias("id"), F.col("temp")), {"ignoreNullFields": "false"})
    return latest.select(F.col("sensor_id").alias("id"), "temp", doc.alias("doc"))


def _count_changelog_entries(counted: DataFrame) -> DataFrame:
    c = F.col(R.POSITION)
    entries = F.when(c > 1, F.array(F.struct(F.lit(False).alias("is_add"), (c - 1).alias("count")),
                                    F.struct(F.lit(True).alias("is_add"), c.alias("count")))) \
        .otherwise(F.array(F.struct(F.lit(True).alias("is_add"), c.alias("count"))))
    return counted.select("seq", "word", F.inline(entries)).select("seq", "is_add", "word", "count")


def word_count_changelog_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                target_rows: int = 1_000_000) -> DataFrame:
    """The word-count retract changelog over the line stream, committed per micro-batch; each
    batch continues the global position and the per-word counts committed before it."""
    out_dir = out_dir or run_dir(spark, "word_count_changelog")
    toks = _tokens(stream_table(spark, base_dir, "text_lines"), lower=True)

    def step(batch: DataFrame, batch_id: int, prev: str | None, seeds: str, rows: str) -> None:
        words = spark.read.parquet(f"{prev}/words") if prev else None
        seq0 = spark.read.parquet(f"{prev}/seq").first()["n"] if prev else 0
        toks, totals = _sequenced(cut_lineage(batch, "tokens"), TOKEN_ORDER, ["word"], target_rows, seq0)
        counted = R.running_totals(toks, ["word"], ["seq"], F.col("part"), start=words, totals=totals)
        _count_changelog_entries(counted).write.mode("overwrite").parquet(rows)
        adds = spark.read.parquet(rows).where("is_add")
        latest = adds.groupBy("word").agg(F.max("count").alias("_b"))
        merged = (words.join(latest, "word", "full").select("word", F.coalesce("_b", "start_n").alias("start_n"))
                  if words is not None else latest.select("word", F.col("_b").alias("start_n")))
        merged.write.mode("overwrite").parquet(f"{seeds}/words")
        n = adds.agg(F.max("seq")).first()[0]
        spark.createDataFrame([(int(n if n is not None else seq0),)], "n bigint").write.mode("overwrite").parquet(
            f"{seeds}/seq")

    seeded_batches(toks, out_dir, f"{out_dir}/checkpoint", step)
    return committed_rows(spark, out_dir).select("seq", "is_add", "word", "count")


def mean_changelog_stream(spark: SparkSession, base_dir: str, by_sensor: bool, out_dir: str | None = None,
                          target_rows: int = 1_000_000) -> DataFrame:
    """The running-mean retract changelog over the reading stream (globally or per sensor),
    committed per micro-batch and continued from the sums committed before each batch."""
    keys = ["sensor_id"] if by_sensor else []
    job = "sensor_mean_changelog" if by_sensor else "global_mean_changelog"
    out_dir = out_dir or run_dir(spark, job)
    readings = stream_table(spark, base_dir, "readings").select(*keys, "temperature", *READING_ORDER)
    sums = R.mean_sums("temperature")

    def step(batch: DataFrame, batch_id: int, prev: str | None, seeds: str, rows: str) -> None:
        seed = spark.read.parquet(f"{prev}/keys") if prev else None
        seq0 = spark.read.parquet(f"{prev}/seq").first()["n"] if prev else 0
        ordered, totals = _sequenced(batch, READING_ORDER, keys, target_rows, seq0, "temperature")
        if keys:
            pre = R.running_totals(ordered, keys, ["seq"], F.col("part"), sums=sums, start=seed, totals=totals)
        else:
            g = seed.first() if seed is not None else None
            values = {name: g[f"start_{name}"] for name in sums} if g else {}
            pre = R.running_totals(ordered, [], ["seq"], F.col("part"), sums=sums, start_values=values, totals=totals)
        out = R.mean_changelog_entries(pre, keys, "seq", "temperature")
        out.select(*keys, "seq", "is_add", F.col("avg_value").alias("avg_temp")).write.mode("overwrite").parquet(rows)

        here = totals.groupBy(*keys).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("start_n"), *[F.sum(f"_t_{name}").alias(f"start_{name}") for name in sums])
        both = seed.unionByName(here) if seed is not None else here
        # Sums of sums would grow in type from batch to batch.
        merged = both.groupBy(*keys).agg(*[F.sum(c).cast(here.schema[c].dataType).alias(c) for c in here.columns if c not in keys])
        merged.write.mode("overwrite").parquet(f"{seeds}/keys")
        n = seq0 + (totals.agg(F.sum("_n")).first()[0] or 0)
        spark.createDataFrame([(int(n),)], "n bigint").write.mode("overwrite").parquet(f"{seeds}/seq")

    seeded_batches(readings, out_dir, f"{out_dir}/checkpoint", step)
    return committed_rows(spark, out_dir).select(*keys, "seq", "is_add", "avg_temp")


def global_mean_changelog_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running mean temperature over all readings as a retract changelog, committed per batch."""
    return mean_changelog_stream(spark, base_dir, False, out_dir)


def sensor_mean_changelog_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sensor running mean temperature as a retract changelog, committed per batch."""
    return mean_changelog_stream(spark, base_dir, True, out_dir)
