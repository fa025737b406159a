"""Word-count jobs over landed text lines (``text_lines``: line_id, source, line, arrival_ts).

Tokens are split at single spaces with Java's rules (inner empty tokens kept,
trailing ones dropped) unless the job lower-cases, in which case every empty
token is dropped. Null lines are skipped; redelivered rows count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sketches
from tidewater.operators import words as W
from tidewater.session import cut_lineage, read_table, run_dir
from tidewater.sinks.files import read_lines, write_delimited, write_lines

# Case-kept tokens of ``line`` with Java split rules, in DuckDB.
_KEPT_TOKENS_SQL = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                    "ELSE string_split(rtrim(line, ' '), ' ') END")
# Lower-cased, non-empty tokens of ``line``, in DuckDB.
_LOWER_TOKENS_SQL = "list_filter(string_split(lower(line), ' '), lambda x: x <> '')"

WORD_COUNT_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest({_KEPT_TOKENS_SQL}) AS w FROM text_lines WHERE line IS NOT NULL)
GROUP BY w
"""

LOWERCASE_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest({_LOWER_TOKENS_SQL}) AS w FROM text_lines WHERE line IS NOT NULL)
GROUP BY w
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY count DESC, word ASC
LIMIT 20
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_KEPT_TOKENS_SQL} AS toks FROM text_lines WHERE line IS NOT NULL)
"""

TOKEN_LENGTHS_SQL = f"""
SELECT line_id, token AS word, length(token)::INTEGER AS wlen
FROM ({LINE_TOKENS_SQL})
WHERE token <> ''
"""

UNMARKED_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest({_KEPT_TOKENS_SQL}) AS w FROM text_lines
      WHERE line IS NOT NULL AND NOT contains(line, '$$'))
GROUP BY w
"""

PER_SOURCE_WORD_COUNT_SQL = f"""
SELECT source, w AS word, count(*)::BIGINT AS count
FROM (SELECT source, unnest({_KEPT_TOKENS_SQL}) AS w FROM text_lines WHERE line IS NOT NULL)
GROUP BY source, w
"""

LINE_FREQUENCY_SQL = """
SELECT line, count(*)::BIGINT AS n FROM text_lines GROUP BY line
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def batch_word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None, sep: str = ",",
                     mode: str = "errorifexists") -> DataFrame:
    """Case-kept word count of all lines, written as text lines and as delimited text.

    ``out_dir`` receives ``text/`` with one ``(word,count)`` line per word (each file
    sorted by descending count) and
    ``csv/`` with ``word<sep>count`` rows. ``mode`` is ``"overwrite"`` or
    ``"errorifexists"``. Returns the counts, computed once and reused by both writes.
    """
    out_dir = out_dir or run_dir(spark, "batch_word_count")
    counts = cut_lineage(W.word_count(_lines(spark, base_dir)))
    by_count = counts.sortWithinPartitions(F.desc("count"), "word")
    write_lines(by_count.select(F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"), F.lit(")"))),
                f"{out_dir}/text", mode=mode)
    write_delimited(counts, f"{out_dir}/csv", sep=sep, mode=mode)
    return counts


def lowercase_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count after lower-casing each line; empty tokens dropped."""
    return W.word_count(_lines(spark, base_dir), lower=True)


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-kept words, ties broken by word in code-point order."""
    return W.top_k(W.word_count(_lines(spark, base_dir)), k)


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's tokens with their zero-based position."""
    return W.tokens(_lines(spark, base_dir), keep=["line_id"]).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "token")


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty token with its length in code points."""
    return W.token_lengths(_lines(spark, base_dir))


def marked_line_exclusion(spark: SparkSession, base_dir: str, marker: str = "$$") -> DataFrame:
    """Word count of the lines that do not contain ``marker``."""
    return W.word_count(W.drop_marked_lines(_lines(spark, base_dir), marker))


def per_source_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count keyed by (source, word)."""
    return W.word_count(_lines(spark, base_dir), by=["source"])


def line_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every exact line text, null included."""
    return W.line_frequency(_lines(spark, base_dir))


def partitioned_text_output(spark: SparkSession, base_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Lower-case word count written as ``word count`` lines over exactly ``n`` files, read back."""
    out_dir = out_dir or run_dir(spark, "partitioned_text_output")
    counts = W.word_count(_lines(spark, base_dir), lower=True)
    write_lines(counts.select(F.concat_ws(" ", "word", F.col("count").cast("string"))),
                out_dir, mode="overwrite", files=n)
    back = read_lines(spark, out_dir)
    parts = F.regexp_extract("value", "(?s)^(.*) ([0-9]+)$", 1), F.regexp_extract("value", "(?s)^(.*) ([0-9]+)$", 2)
    return back.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def approx_distinct_words_per_hour(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Estimated distinct lower-cased words per arrival-time window, from mergeable HLL sketches."""
    toks = W.tokens(_lines(spark, base_dir), keep=["arrival_ts"], lower=True, token="word")
    est = sketches.distinct_per_window(toks, "word", "arrival_ts", size)
    return est.select(F.col("window_start").alias("hour_start"), F.col("estimate").cast("bigint").alias("words"))


def approx_heavy_hitter_words(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Lower-cased words holding at least ``share`` of all tokens, with estimated counts."""
    toks = W.tokens(_lines(spark, base_dir), lower=True, token="word")
    return sketches.heavy_hitters(toks, "word", share).withColumnRenamed("item", "word")
