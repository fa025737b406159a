"""Jobs that run users' own logic: a parameterised scalar function, a mapping with
per-task setup, a function over whole groups, and a user-defined aggregate.

Each has a native equivalent elsewhere in the library; these show the
user-function surfaces on the landed tables and are tested against plain
Python versions of the same logic.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import udfs
from tidewater.plans.records import parsed_tuples
from tidewater.session import read_table, unique_name
from tidewater.sources import ingest


def java_hash_fingerprint(factor: int):
    """User-written Python: the 32-bit fingerprint of a string for a given factor."""

    def fp(s: str) -> int:
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
        m = (h * factor) & 0xFFFFFFFF
        v = (m >> 16) | m
        return v - (1 << 32) if v >= (1 << 31) else v

    return fp


def user_scalar_function(spark: SparkSession, base_dir: str, factor: int = 3,
                         name: str = "user_fingerprint", view: str | None = None) -> DataFrame:
    """Apply a user's parameterised Python function in a projection and, by name, from SQL.

    Returns every reading's position and id with ``fp`` from the projection and
    ``fp_sql`` from the SQL call; both come from the same vectorised function.
    """
    view = view or unique_name("readings_for_udf")
    fn = udfs.scalar_function(java_hash_fingerprint(factor), "bigint")
    udfs.register_function(spark, name, fn)
    r = read_table(spark, base_dir, "readings").select("src_partition", "src_offset", "sensor_id")
    r.withColumn("fp", fn("sensor_id")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT src_partition, src_offset, sensor_id, fp, {name}(sensor_id) AS fp_sql FROM {view}")


def _normaliser():
    """Per-task setup: compiled patterns and a Unicode normal form."""
    import re
    import unicodedata

    punct = re.compile(r"[^\w\s]", re.UNICODE)
    space = re.compile(r"\s+", re.UNICODE)
    return lambda s: space.sub(" ", punct.sub("", unicodedata.normalize("NFKC", s).lower())).strip()


def normalise_batch(clean, batch: pd.DataFrame) -> pd.DataFrame:
    text = batch["line"].map(lambda s: None if s is None else clean(s))
    words = text.map(lambda s: None if s is None else (len(s.split(" ")) if s else 0))
    return pd.DataFrame({"line_id": batch["line_id"], "clean": text, "n_words": words.astype("Int64")})


def map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise every line (NFKC, lower case, punctuation removed, white space collapsed) with
    patterns compiled once per task; returns line_id, the clean text and its word count."""
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "line")
    return udfs.map_with_setup(lines, _normaliser, normalise_batch,
                               "line_id bigint, clean string, n_words bigint")


def _f1_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    g = pdf.groupby(["f0", "f1"], dropna=False).agg(n=("f1", "size"), f2=("f2", "sum")).reset_index()
    return g[["f0", "f1", "n", "f2"]]


def _top_f1(pdf: pd.DataFrame, top: int = 3) -> pd.DataFrame:
    g = pdf.groupby(["f0", "f1"], dropna=False).agg(n=("n", "sum"), f2=("f2", "sum")).reset_index()
    rows, f2_sum = int(g["n"].sum()), int(g["f2"].sum())
    g = g.sort_values(["n", "f1"], ascending=[False, True]).head(top)
    return pd.DataFrame({"f0": g["f0"], "rank": range(1, len(g) + 1), "f1": g["f1"], "f1_rows": g["n"],
                         "group_rows": rows, "group_f2": f2_sum})


def group_function_apply(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """Per f0 group of parsed triples: its row count and f2 total, and its ``top`` most
    frequent f1 values (ties by f1). Runs as a map-side partial step per batch and a
    final step over the partial summaries, so a dominant f0 never lands in one call."""
    rows = ingest.valid_rows(parsed_tuples(spark, base_dir), ["line_no", "f0", "f1", "f2"])
    return udfs.combine_groups(
        rows.select("line_no", "f0", "f1", F.col("f2").cast("bigint").alias("f2")), ["f0"],
        _f1_counts, "f0 string, f1 string, n bigint, f2 bigint",
        lambda pdf: _top_f1(pdf, top),
        "f0 string, rank int, f1 string, f1_rows bigint, group_rows bigint, group_f2 bigint")


def _smooth(share: float):
    """Exponential smoothing: each value moves the level by ``share`` of its distance from it."""
    def walk(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = None
        for batch in batches:
            levels = []
            for value in batch["temperature"]:
                if value == value:
                    level = value if level is None else level + share * (value - level)
                levels.append(level)
            yield batch.assign(level=pd.Series(levels, index=batch.index, dtype="float64"))
    return walk


def sensor_smoothed_temperature(spark: SparkSession, base_dir: str, share: float = 0.2) -> DataFrame:
    """Exponentially smoothed temperature of every sensor after each of its readings, in event-time order.

    Every level depends on all readings before it, so a user-written function walks through each sensor's
    readings. Redelivered readings count once; one without a temperature leaves the level as it is.
    """
    once = read_table(spark, base_dir, "readings").where("reading_ms IS NOT NULL").dropDuplicates(["src_partition", "src_offset"])
    columns = ["sensor_id", "reading_ms", "src_partition", "src_offset", "temperature"]
    return udfs.walk_groups(once.select(*columns), ["sensor_id"], columns[1:4], _smooth(share),
                            "sensor_id string, reading_ms bigint, src_partition int, src_offset bigint, temperature double, level double")


def sensor_final_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor from a user-defined (sum, count) aggregate."""
    agg = udfs.mean_aggregate("temperature")
    return agg.apply(read_table(spark, base_dir, "readings"), ["sensor_id"], "avg_temp")


USER_SCALAR_FUNCTION_SQL = """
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
fps AS (SELECT sensor_id, (h * 3) % 4294967296 AS m FROM hashed),
fp AS (SELECT sensor_id, CASE WHEN ((m >> 16) | m) >= 2147483648 THEN ((m >> 16) | m) - 4294967296
                              ELSE ((m >> 16) | m) END AS fp FROM fps)
SELECT r.src_partition, r.src_offset, r.sensor_id, fp.fp, fp.fp AS fp_sql
FROM readings r LEFT JOIN fp ON r.sensor_id = fp.sensor_id
"""
