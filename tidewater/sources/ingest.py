"""Typed ingest of delimited text records with a quarantine.

Each parser classifies every input row in one pass of native expressions and
adds ``status`` (``valid``, ``skipped`` or ``malformed``) and ``reason``.
``valid_rows`` keeps the typed rows; ``quarantine_rows`` keeps the malformed
ones with their position and reason; ``write_quarantine`` stores those and
reports the per-status counts gathered during the same write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.functions.numbers import DECIMAL, DECIMAL_TEXT, INTEGER, INTEGER_TEXT, parse_decimal, parse_int, parse_long
from tidewater.functions.text import is_blank, java_split, strip_white

VALID, SKIPPED, MALFORMED = "valid", "skipped", "malformed"


def _classify(skip: Column, checks: list[tuple[Column, str]]) -> tuple[Column, Column]:
    """``status`` and ``reason`` from a skip condition and ordered (failure condition, reason) checks."""
    status = F.when(skip, F.lit(SKIPPED))
    reason = F.when(skip, F.lit("blank"))
    bad = F.lit(False)
    for cond, why in checks:
        reason = reason.when(cond, F.lit(why))
        bad = bad | cond
    status = status.when(bad, F.lit(MALFORMED)).otherwise(F.lit(VALID))
    return status, reason


def parse_sensor_messages(df: DataFrame, value: str = "msg_value", keep: tuple[str, ...] = ("src_partition", "src_offset")) -> DataFrame:
    """Parse ``'id temperature epoch_ms'`` messages.

    Null, empty and all-white-space values are skipped. Fields are split at
    single spaces (trailing empty fields dropped). A message is valid iff it has
    exactly three fields, a non-empty id, a decimal temperature and an integer
    timestamp fitting BIGINT, with no trimming.
    """
    split = df.select(*keep, F.col(value).alias("raw_value"), java_split(value, " ").alias("_f"))
    f, n = F.col("_f"), F.size("_f")
    skip = F.col("raw_value").isNull() | is_blank("raw_value")
    checks = [
        (n != 3, "field_count"),
        (f[0] == "", "empty_id"),
        (~f[1].rlike(DECIMAL_TEXT), "bad_temperature"),
        (parse_long(f[2]).isNull(), "bad_timestamp"),
    ]
    # Filters on the status work it out for every message, so it comes from the whole text and not from each field again.
    valid = F.col("raw_value").rlike(f"^[^ ]+ {DECIMAL} {INTEGER} *\\z") & F.split_part("raw_value", F.lit(" "), F.lit(3)).try_cast("bigint").isNotNull()
    status = F.when(valid, VALID).when(skip, SKIPPED).otherwise(MALFORMED)
    _, reason = _classify(skip, checks)
    three = n == 3
    return split.select(
        *keep, "raw_value", status.alias("status"), reason.alias("reason"),
        F.when(three, f[0]).alias("sensor_id"),
        F.when(three, parse_decimal(f[1])).alias("temperature"),
        F.when(three, parse_long(f[2])).alias("reading_ms"))


# The first and the last moment, in epoch milliseconds, of the years a timestamp can be written in.
FIRST_MS, END_MS = -62_135_596_800_000, 253_402_300_800_000


def with_valid_windows(parsed: DataFrame, size: str) -> DataFrame:
    """``parsed`` sensor messages, those whose window of ``size`` ends outside the years 0001 to 9999 as malformed."""
    ms, size_ms = F.col("reading_ms"), F.expr(f"unix_millis(timestamp_millis(0) + INTERVAL '{size}')")
    # A window ends in these years if it begins from one length before the first window edge in them to one before the first edge after them.
    first, last = (F.lit(edge) + F.pmod(F.lit(-edge), size_ms) - size_ms for edge in (FIRST_MS, END_MS))
    bad = (F.col("status") == VALID) & ((ms < first) | (ms >= last))
    return parsed.withColumn("reason", F.when(bad, "window_out_of_range").otherwise(F.col("reason"))).withColumn(
        "status", F.when(bad, MALFORMED).otherwise(F.col("status")))


def parse_tuple_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse ``'f0 f1 f2'`` triples; f2 is a 32-bit integer. Empty and all-space lines are skipped."""
    split = df.select(*keep, F.col(line).alias("raw_line"), java_split(line, " ").alias("_f"))
    f, n = F.col("_f"), F.size("_f")
    skip = F.col("raw_line").isNull() | (n == 0) | (F.col("raw_line") == "")
    checks = [(n != 3, "field_count"), (parse_int(f[2]).isNull(), "bad_f2")]
    status, reason = _classify(skip, checks)
    three = n == 3
    return split.select(*keep, "raw_line", status.alias("status"), reason.alias("reason"),
                     F.when(three, f[0]).alias("f0"), F.when(three, f[1]).alias("f1"),
                     F.when(three, parse_int(f[2])).alias("f2"))


def _score(stripped: str) -> Column:
    s = F.col(stripped)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("float"))


def parse_score_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse seven tab-separated fields into a nested student record.

    Valid iff exactly seven fields, age and grade are integers fitting INT
    (no spaces), and the three scores are decimal numbers once surrounding
    white space is removed. Empty lines are skipped.
    """
    split = df.select(*keep, F.col(line).alias("raw_line"), java_split(line, "\t").alias("_f"))
    split = split.select("*", *[strip_white(F.get("_f", i)).alias(f"_s{i}") for i in (4, 5, 6)])
    f, n = F.col("_f"), F.size("_f")
    skip = F.col("raw_line").isNull() | (F.col("raw_line") == "")
    seven = n == 7
    checks = [
        (~seven, "field_count"),
        (~f[1].rlike(INTEGER_TEXT) | parse_int(f[1]).isNull(), "bad_age"),
        (~f[3].rlike(INTEGER_TEXT) | parse_int(f[3]).isNull(), "bad_grade"),
        (_score("_s4").isNull() | _score("_s5").isNull() | _score("_s6").isNull(), "bad_score"),
    ]
    status, reason = _classify(skip, checks)
    record = F.struct(
        parse_int(f[3]).alias("grade"),
        F.struct(_score("_s4").alias("chinese"), _score("_s5").alias("math"),
                 _score("_s6").alias("english")).alias("scores"))
    return split.select(*keep, "raw_line", status.alias("status"), reason.alias("reason"),
                     F.when(seven, f[0]).alias("name"), F.when(seven, parse_int(f[1])).alias("age"),
                     F.when(seven, f[2]).alias("gender"), F.when(seven, record).alias("grade_and_scores"))


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("status") == VALID).select(*columns)


def quarantine_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("status") == MALFORMED).select(*columns, "reason")


def write_quarantine(parsed: DataFrame, path: str, columns: list[str]) -> dict[str, int]:
    """Write malformed rows to ``path`` (Parquet) and return counts of valid, skipped and
    quarantined rows, gathered by an observation on the same pass."""
    obs = Observation("ingest_counts")
    observed = parsed.observe(
        obs,
        F.count(F.when(F.col("status") == VALID, 1)).alias("valid"),
        F.count(F.when(F.col("status") == SKIPPED, 1)).alias("skipped"),
        F.count(F.when(F.col("status") == MALFORMED, 1)).alias("quarantined"),
    )
    observed.where(F.col("status") == MALFORMED).select(*columns, "reason").write.mode("overwrite").parquet(path)
    return {k: int(v) for k, v in obs.get.items()}
