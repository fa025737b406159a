"""Keyed folds of whole records.

A fold concatenates every string leaf without a separator and sums every
numeric leaf, key fields included, in a stated order within the group. The
key itself is returned beside the folded record. Concatenation uses ordered
``listagg``; sums are native aggregates with partial aggregation. The folded
strings grow with the group, so keys should be fine-grained (or windowed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positional_keys(df: DataFrame, *positions: int) -> list[str]:
    """Column names of zero-based field positions, for grouping by position (``(0, 2)``)."""
    return [df.columns[i] for i in positions]


def ordered_concat(value: str, order: Sequence[str], sep: str = "") -> Column:
    """``listagg(value, sep)`` in the order of ``order`` (all names, ascending)."""
    esc = sep.replace("\\", "\\\\").replace("'", "\\'")
    by = ", ".join(f"`{c}`" for c in order)
    return F.expr(f"listagg(`{value}`, '{esc}') WITHIN GROUP (ORDER BY {by})")


def tuple_fold(rows: DataFrame, order: Sequence[str], window: Column | None = None) -> DataFrame:
    """Fold (f0, f1, f2) triples grouped by positional key (0, 2).

    Output: key_f0, key_f2, f0 and f1 concatenated in ``order``, f2 summed as
    BIGINT; with ``window`` (a ``F.window`` column), grouped per window too and
    prefixed by ``window_start``.
    """
    keys = [F.col("f0").alias("key_f0"), F.col("f2").alias("key_f2")]
    if window is not None:
        keys = [window.alias("w")] + keys
    g = rows.groupBy(*keys).agg(
        ordered_concat("f0", order).alias("f0"),
        ordered_concat("f1", order).alias("f1"),
        F.sum(F.col("f2").cast("bigint")).alias("f2"))
    cols = ["key_f0", "key_f2", "f0", "f1", "f2"]
    if window is not None:
        return g.select(F.col("w.start").alias("window_start"), *cols)
    return g.select(*cols)


def student_fold(rows: DataFrame, order: Sequence[str], window: Column | None = None) -> DataFrame:
    """Fold nested student records grouped by the English score.

    name and gender are concatenated in ``order``; age, grade and each score
    are summed (the English leaf included) and the nesting is rebuilt.
    """
    key = F.col("grade_and_scores.scores.english").alias("key_english")
    keys = [key] if window is None else [window.alias("w"), key]
    flat = rows.select("*", F.col("grade_and_scores.grade").alias("_grade"),
                       F.col("grade_and_scores.scores.chinese").alias("_chinese"),
                       F.col("grade_and_scores.scores.math").alias("_math"),
                       F.col("grade_and_scores.scores.english").alias("_english"))
    g = flat.groupBy(*keys).agg(
        ordered_concat("name", order).alias("name"),
        F.sum(F.col("age").cast("bigint")).alias("age"),
        ordered_concat("gender", order).alias("gender"),
        F.sum(F.col("_grade").cast("bigint")).alias("_grade"),
        F.sum(F.col("_chinese").cast("double")).alias("_chinese"),
        F.sum(F.col("_math").cast("double")).alias("_math"),
        F.sum(F.col("_english").cast("double")).alias("_english"))
    record = F.struct(F.col("_grade").alias("grade"),
                      F.struct(F.col("_chinese").alias("chinese"), F.col("_math").alias("math"),
                               F.col("_english").alias("english")).alias("scores"))
    cols = ["key_english", "name", "age", "gender", record.alias("grade_and_scores")]
    if window is not None:
        return g.select(F.col("w.start").alias("window_start"), *cols)
    return g.select(*cols)
