"""Documents drawn so that the sample resembles a target collection.

Words and word pairs fall into a fixed number of buckets. A bucket's gain tells
how much more frequent it is in the target than in the source; the mean gain of a
document's features is its weight. Noise from a hash of the document's id turns the
largest scores into a weighted draw without replacement that every run repeats.

The cutoff is found without sorting all scores. In every step each partition reports
the median of its remaining keys; the median of these medians, weighted by the number
of keys they stand for, always splits off at least a quarter of what remains, on a side
that is known once the keys below it are counted. Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import POSITION, ordered_parts, running_totals
from tidewater.session import number_rows, read_table

#: ASCII letters and digits and everything beyond ASCII make words; all else separates them.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_SLICE = 1 << 20
KEY = ("descent", "doc_id", "row_id")


def feature_buckets(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all words and word pairs, for one slice of the text after another."""
    data = (text or "").encode().translate(_WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        words, at = data[at:end].split(), end
        joined = before + words
        # A pair's checksum goes on from its first word's, so pairs are never written out.
        pairs = map(crc32, joined[1:], map(crc32, repeat(b" "), map(crc32, joined[:-1])))
        before = joined[-1:]
        yield len(words), np.fromiter([*map(crc32, words), *pairs], np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(buckets, np.int64)
        for frame in batches:
            for text in frame["text"]:
                for _, at in feature_buckets(text, buckets):
                    found += np.bincount(at, minlength=buckets)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": used, "n": found[used]})

    total = texts.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[total["bucket"]] = total["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the source, each count raised by one."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the mean gain of all features rounded down; zeros for a text without words."""
    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            parts = [(n, len(at), gains[at].sum()) for n, at in feature_buckets(value, len(gains))]
            words, features, total = map(int, np.sum(parts, axis=0)) if parts else (0, 0, 0)
            rows.append((words, features, total // max(features, 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def draw_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id and seed in every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))


def _middle(keys: DataFrame) -> list[tuple[bool, int, tuple[int, ...]]]:
    """For every partition and side of ``keys``: the side, the number of its keys and their median."""
    def medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame(columns=["above", *KEY], dtype="int64"), *batches])
        for side in (False, True):
            part = held.loc[held["above"] == side, list(KEY)].to_numpy("int64")
            if len(part):
                mid = part[np.lexsort(part.T[::-1])[(len(part) - 1) // 2]]
                yield pd.DataFrame([(side, len(part), *mid)], columns=["above", "n", *KEY])

    found = keys.mapInPandas(medians, "above boolean, n bigint, " + ", ".join(f"{k} bigint" for k in KEY)).collect()
    return [(r["above"], r["n"], tuple(r[k] for k in KEY)) for r in found]


def _key(values: tuple[int, ...] | None = None) -> Column:
    return F.struct(*[F.lit(v).cast("bigint").alias(k) for k, v in zip(KEY, values, strict=True)] if values else KEY)


def cutoff_key(keys: DataFrame, wanted: int) -> tuple[int, ...] | None:
    """The ``wanted``-th smallest key of ``keys``, whose columns ``KEY`` differ in every row; None if there are not as many."""
    found = _middle(keys.select(F.lit(False).alias("above"), *KEY))
    if not 0 < wanted <= sum(n for _, n, _ in found):
        return None
    inside = F.lit(True)
    while True:
        medians = sorted((mid, n) for _, n, mid in found)
        reached = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(reached, reached[-1] / 2))][0]
        found = _middle(keys.where(inside & (_key() != _key(pivot))).select((_key() > _key(pivot)).alias("above"), *KEY))
        below = sum(n for above, n, _ in found if not above)
        if below == wanted - 1:
            return pivot
        above = below < wanted
        inside = inside & (_key() > _key(pivot) if above else _key() < _key(pivot))
        wanted -= (below + 1) * above
        found = [f for f in found if f[0] == above]


def draw_scores(docs: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, buckets: int = 10_000,
                seed: int = 7) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``share`` are drawn, rounded down: those
    with the highest scores, ties going to the smaller ``doc_id`` and rows without one
    last. ``rank`` counts the drawn rows from 1 and is null for the others. Both
    inputs have a column ``text``; null texts have no words, other columns are
    ignored. Repeated rows are scored and drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = number_rows(docs.select("doc_id", text_weight(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + draw_noise(F.col("doc_id"), seed)).alias("score")))
    able = F.col("n_words") >= least_words
    no_id = F.lit(2**63 - 1).cast("bigint")
    keys = scored.where(able).select((-F.col("score")).alias("descent"), F.coalesce("doc_id", no_id).alias("doc_id"), "row_id")
    last = cutoff_key(keys, int(keys.count() * share))
    drawn = F.lit(False) if last is None else able & (F.struct(
        (-F.col("score")).alias("descent"), F.coalesce("doc_id", no_id).alias("doc_id"), "row_id") <= _key(last))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row_id")]
    winners, part = ordered_parts(scored.where(drawn), [], order)
    ranked = running_totals(winners, [], order, part).withColumnRenamed(POSITION, "rank")
    return ranked.drop("row_id").unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")).drop("row_id"))


def draw_documents(docs: DataFrame, target: DataFrame, share: float = 0.25, **settings) -> DataFrame:
    """The rows of ``docs`` that ``draw_scores`` draws, all columns unchanged."""
    rows = number_rows(docs.select(F.struct("*").alias("row")))
    drawn = draw_scores(rows.select(F.col("row_id").alias("doc_id"), "row.text"), target, share, **settings).where("rank IS NOT NULL")
    return rows.join(drawn.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select("row.*")


def document_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark; every document's score and rank."""
    return draw_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
