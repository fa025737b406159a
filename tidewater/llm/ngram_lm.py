"""Scores of an interpolated bigram language model counted over the whole corpus.

The probability of a word mixes its relative frequency after the word before it
with its smoothed overall frequency. How much the first counts depends on how
often the word before was seen: contexts fall into buckets by frequency, and
expectation-maximisation learns one weight per bucket on documents that were
left out of the counts.

Neither the vocabulary nor the bigrams fit into one machine. Documents therefore
form blocks of bounded text. Each block asks for the totals of its distinct
n-grams, by hash; ranges of hashes are added up in tasks of their own; and each
block gets its answers back in the order it asked, to score its documents.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, read_table

END = np.uint64(2)
BUCKETS, STEPS = 40, 8


def _ngrams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, of each with its predecessor, and where texts start.

    Word hashes are even and bigram hashes odd, so both share one key space.
    """
    words = [(t or "").encode().lower().split() for t in texts]  # of bytes: A-Z only, and ASCII white space
    starts = np.r_[0, np.cumsum([len(w) + 1 for w in words])][:-1]
    one = np.full(sum(map(len, words)) + len(words), END, np.uint64)
    inside = np.ones(len(one), bool)
    inside[np.r_[starts[1:], len(one)] - 1] = False
    one[inside] = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws), np.uint64, int(inside.sum())) & ~np.uint64(1)
    before = np.r_[END, one[:-1]]
    two = (before * np.uint64(0x9E3779B97F4A7C15) ^ (one >> np.uint64(29) | one << np.uint64(35))) * np.uint64(0xBF58476D1CE4E5B9)
    return one, (two ^ two >> np.uint64(31)) | np.uint64(1), starts


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


def _questions(shards: int):
    """Per block, the distinct n-grams and their counts in it, cut by ranges of the hash."""
    def ask(block: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        one, two, starts = _ngrams(docs["text"])
        counted = np.repeat(docs["counted"].to_numpy(bool), np.diff(np.r_[starts, len(one)]))
        keys, place = np.unique(np.r_[one, two], return_inverse=True)
        n = np.bincount(place, np.r_[counted, counted], len(keys)).astype("<u4")
        cuts = np.searchsorted(keys, np.array([s * 2 ** 64 // shards for s in range(shards)], np.uint64))
        spans = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, np.r_[cuts[1:], len(keys)], strict=True)) if b > a]
        return pd.DataFrame({"block": block[0], "shard": [s for s, _, _ in spans], "weighed": bool(docs["weighed"].iloc[0]),
                             "keys": [_pack(keys[a:b]) for _, a, b in spans], "n": [n[a:b].tobytes() for _, a, b in spans]})

    return ask


def _answers(shard: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """Totals for each block in the order of its keys; a row without a block has the range's own sums."""
    keys, place = np.unique(np.concatenate([_unpack(k) for k in asked["keys"]]), return_inverse=True)
    n = np.concatenate([np.frombuffer(x, "<u4") for x in asked["n"]]).astype(np.int64)
    sizes = np.array([len(x) // 4 for x in asked["n"]])
    total = np.bincount(place, n, len(keys)).astype("<i8")
    left_out = np.bincount(place, n * np.repeat(asked["weighed"].to_numpy(bool), sizes), len(keys)).astype("<i8")
    ends = np.cumsum(sizes)
    word = keys & np.uint64(1) == 0
    sums = np.array([total[word].sum(), (total[word] > 0).sum(), left_out[word].sum()], "<i8").tobytes()
    rows = [(b, total[place[e - s:e]].tobytes(), left_out[place[e - s:e]].tobytes() if w else b"")
            for b, w, s, e in zip(asked["block"], asked["weighed"], sizes, ends, strict=True)]
    return pd.DataFrame([*rows, (None, sums, b"")], columns=["block", "total", "left_out"]).assign(shard=shard[0])


def _lookup(docs: pd.DataFrame, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, ...]:
    """Totals for every token of the block: the word, the word before it and both together."""
    one, two, starts = _ngrams(docs["text"])
    _, place = np.unique(np.r_[one, two], return_inverse=True)
    n = np.concatenate([np.frombuffer(x, "<i8") for x in answers.sort_values("shard")[column]])[place]
    word, pair = n[:len(one)], n[len(one):]
    ended = n[np.flatnonzero(one == END)[0]]
    return word, np.r_[ended, word[:-1]], pair, starts


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)).astype(int), BUCKETS - 1)


def learn_weights(evidence: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """One weight per context bucket from ``bucket, step, n``: how often bigram and word probability had which ratio."""
    weights = np.full(BUCKETS, 0.5)
    ratio = 2.0 ** (evidence["step"].to_numpy() / STEPS)
    bucket, n = evidence["bucket"].to_numpy(int), evidence["n"].to_numpy(float)
    for _ in range(rounds):
        w = weights[bucket]
        owed = np.bincount(bucket, n * w * ratio / (w * ratio + 1 - w), BUCKETS)
        weights = (owed + 0.5) / (np.bincount(bucket, n, BUCKETS) + 1)
    return weights


def score_texts(docs: DataFrame, learn: Column, block_chars: int = 8_000_000) -> DataFrame:
    """Log10 probabilities of every text under a model counted on the rows where ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty, which is an
    end alone. Returns ``doc_id, learned, n_tokens, n_known, train_tokens,
    base_score, score``: the base is the smoothed word frequency alone. Copies
    of a row are scored and counted each.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil((size + 1) / block_chars)
    shards = 1 << ceil(log2(blocks))
    number = F.xxhash64("doc_id")
    # One in nine of the rows learned from is left out of the counts while weights are learned, in blocks of its own.
    weighed = learn & (F.pmod(number, F.lit(9)) == 0)
    rows = docs.select("doc_id", "text", learn.alias("counted"), weighed.alias("weighed"), F.when(
        weighed, F.pmod(F.shiftright(number, 8), F.lit(ceil(blocks / 8))) + blocks).otherwise(F.pmod(F.shiftright(number, 8), F.lit(blocks))).alias("block"))
    asked = rows.groupBy("block").applyInPandas(_questions(shards), "block bigint, shard int, weighed boolean, keys binary, n binary")
    answers = cut_lineage(asked.groupBy("shard").applyInPandas(_answers, "block bigint, total binary, left_out binary, shard int"), "ngram_totals")
    sums = [np.frombuffer(r["total"], "<i8") for r in answers.where("block IS NULL").select("total").toLocalIterator()]
    tokens, types, out_tokens = (int(x) for x in np.sum(sums, axis=0)) if sums else (0, 0, 0)

    def evidence(_: tuple, own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        totals, without = _lookup(own, found, "total"), _lookup(own, found, "left_out")
        word, context, pair = (a - b for a, b in zip(totals[:3], without[:3], strict=True))
        base = (word + 0.1) / (tokens - out_tokens + 0.1 * (types + 1))
        ratio = pair / np.maximum(context, 1) / base
        step = np.where(pair > 0, np.round(STEPS * np.log2(np.maximum(ratio, 1e-9))), -1000).astype(int)
        return pd.DataFrame({"bucket": _bucket(context), "step": step, "n": 1})[context > 0].groupby(["bucket", "step"], as_index=False).sum()

    seen = (rows.where("weighed").groupBy("block").cogroup(answers.where(F.col("block") >= blocks).groupBy("block"))
            .applyInPandas(evidence, "bucket int, step int, n bigint").groupBy("bucket", "step").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(seen)

    def scores(_: tuple, own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        word, context, pair, starts = _lookup(own, found, "total")
        base = (word + 0.1) / (tokens + 0.1 * (types + 1))
        weight = np.where(context > 0, weights[_bucket(context)], 0.0)
        mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
        return pd.DataFrame({
            "doc_id": own["doc_id"], "learned": own["counted"], "n_tokens": np.diff(np.r_[starts, len(word)]),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(mixed), starts)})

    return rows.groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block")).applyInPandas(
        scores, "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth, by a checksum of the id, is held out of the counts."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    scored = score_texts(read_table(spark, base_dir, "documents"), learn)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
