"""Word and line counting.

All counts are native aggregates: each task combines its own rows first
(partial aggregation), so a hot word costs one row per task in the shuffle, not
one row per occurrence. Tokens come from ``java_split`` (case kept, inner empty
tokens kept) or from the lower-cased, non-empty form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, lower_tokens


def tokens(df: DataFrame, line: str = "line", sep: str = " ", keep: Sequence[str] = (),
           lower: bool = False, token: str = "token", pos: str = "pos") -> DataFrame:
    """One row per token of ``line`` with its zero-based position.

    Case-kept tokens keep inner empty ones (Java split rules); ``lower=True``
    lower-cases the line and drops every empty token. Null lines give no rows.
    """
    arr = lower_tokens(line, sep) if lower else java_split(line, sep)
    return df.select(*keep, F.posexplode(arr).alias(pos, token))


def word_count(df: DataFrame, line: str = "line", sep: str = " ", lower: bool = False,
               by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct token, optionally per extra key columns ``by``."""
    toks = df.where(F.col(line).isNotNull()).select(
        *by, F.explode(lower_tokens(line, sep) if lower else java_split(line, sep)).alias("word"))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int = 20, value: str = "count", key: str = "word") -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by ``key`` ascending, ranked 1..k.

    Planned as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), never a global sort.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, value)


def line_frequency(df: DataFrame, line: str = "line") -> DataFrame:
    """How often each exact line occurs; null lines form one group."""
    return df.groupBy(F.col(line).alias("line")).agg(F.count(F.lit(1)).alias("n"))


def drop_marked_lines(df: DataFrame, marker: str = "$$", line: str = "line") -> DataFrame:
    """Drop null lines and lines containing the literal ``marker`` anywhere."""
    return df.where(F.col(line).isNotNull() & ~F.col(line).contains(marker))


def token_lengths(df: DataFrame, line: str = "line", sep: str = " ", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every non-empty token with its length in Unicode code points."""
    toks = tokens(df, line, sep, keep=keep).where(F.col("token") != "")
    return toks.select(*keep, F.col("token").alias("word"), F.length("token").alias("wlen"))
