"""Importance resampling against plain Python, on rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidewater.llm import resampling

ROWS = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "the cat sat on the mat " * 9), (6, "ünï Ünï ☃ 日本 x1,x2;x3 " * 12),
        *[(i, " ".join(f"W{(i * k) % 23}" for k in range(i))) for i in range(10, 70)]]
TARGET = [("w1 w2 w3 the cat",), (None,), ("W5 w5",)]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 100 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def expected(rows, target, share):
    source, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], [t for t, in target]))
    n, m = source.total() + 100, wanted.total() + 100
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(100)}
    out = []
    for i, t in rows:
        words, found = features(t)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:int(len(able) * share)])}
    return sorted((*r, rank.get(r[0])) for r in out)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame(TARGET, "text string")


@pytest.mark.parametrize("share", [0.0, 0.25, 1.0])
def test_scores_and_ranks_match_a_plain_draw(spark, target, share):
    docs = spark.createDataFrame([(*r, "mine") for r in ROWS], "doc_id bigint, text string, score string")
    found = resampling.draw_scores(docs, target, share, buckets=100)
    assert sorted(map(tuple, found.collect())) == expected(ROWS, TARGET, share)


def test_a_long_text_counts_the_same_in_slices(monkeypatch):
    text = "some words in a row " * 50
    monkeypatch.setattr(resampling, "_SLICE", 7)
    parts = list(resampling.feature_buckets(text, 100))
    assert len(parts) > 50
    assert Counter(b for _, at in parts for b in at.tolist()) == Counter(features(text)[1])


def test_every_cutoff_is_exact_with_equal_scores(spark):
    rows = [(i * 7 % 5, i * 3 % 4, i) for i in range(41)]
    keys = spark.createDataFrame(rows, "descent bigint, doc_id bigint, row_id bigint").repartition(5)
    for wanted in (1, 2, 20, 40, 41):
        assert resampling.cutoff_key(keys, wanted) == sorted(rows)[wanted - 1]
    assert resampling.cutoff_key(keys, 0) is resampling.cutoff_key(keys, 42) is None


def test_drawn_documents_keep_their_columns(spark, target):
    # A repeated row, rows without an id and columns named like results.
    docs = spark.createDataFrame([(*r, "a") for r in [*ROWS, ROWS[-1], (None, ROWS[-1][1]), (None, None)]], "doc_id bigint, text string, row_id string")
    drawn = resampling.draw_documents(docs, target, 0.5)
    assert drawn.columns == docs.columns
    assert drawn.count() == sum(features(r.text)[0] >= 20 for r in docs.collect()) // 2
    assert resampling.draw_documents(docs.limit(0), target).count() == 0
    assert resampling.draw_scores(docs, target.limit(0)).where(F.col("rank").isNotNull()).count() > 0
