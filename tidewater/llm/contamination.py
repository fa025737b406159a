"""Benchmark passages in training text, found by searching an index of the text.

Every task numbers the words of its documents, indexes them with an FM-index and
searches all windows of 13 benchmark words in it at once. Overlapping finds merge
into spans of words to remove. Words no benchmark item has, and runs between them
that are shorter than the shortest window, can't be part of a find and stay out of
the index.

Benchmark items are searched in blocks of bounded size, sent to every task one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.fm_index import FMIndex
from tidewater.session import cut_lineage, number_rows, read_table

#: Letters A-Z become small; ASCII digits, small letters and all bytes beyond ASCII stay; the rest separates words.
_WORD_BYTES = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()
RESULT = "row_id bigint, doc_id bigint, n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<bigint>"
_INDEXED_CHARS = 8_000_000


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The distinct windows of a block of benchmark items, as word numbers, with the items that have them."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in benchmark_words(text)]
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[tuple(words[k:k + window])] |= set() if item is None else {item}
        self.by_length: dict[int, tuple[np.ndarray, list[set[int]]]] = {}
        for length in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(own), [owners[p] for p in own]


def _merge(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlaps; touching ones become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.c_[spans[new, 0], np.r_[reach[:-1][new[1:]], reach[-1]]]


def search_texts(texts: list[str | None], phrases: Phrases) -> list[tuple[int, np.ndarray, set[int]]]:
    """Per text its number of words, the merged spans of words found and the items found."""
    get, least = phrases.numbers.get, min(phrases.by_length, default=0)
    numbers = [np.array([get(w, 0) for w in benchmark_words(t)], np.int64) for t in texts]
    out = [(len(n), np.zeros((0, 2), np.int64), set()) for n in numbers]
    if not least or not numbers:
        return out
    starts = np.r_[0, np.cumsum([len(n) + 1 for n in numbers])]
    text = np.concatenate([x for n in numbers for x in (n, [0])])
    edges = np.flatnonzero(np.diff(np.r_[0, text > 0, 0]))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    if not len(runs):
        return out
    # The runs worth indexing one after another, each closed by word 1, which no phrase has.
    sizes = runs[:, 1] - runs[:, 0] + 1
    place = np.repeat(runs[:, 0] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    kept = text[place]
    kept[np.cumsum(sizes) - 1] = 1
    index = FMIndex(kept)
    hits: dict[int, list[np.ndarray]] = defaultdict(list)
    for length, (windows, owners) in phrases.by_length.items():
        low, high = index.search(windows)
        found = np.flatnonzero(high > low)
        times = (high - low)[found]
        rows = np.repeat(low[found] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        at = place[index.locate(rows)]
        doc = np.searchsorted(starts, at, "right") - 1
        which = np.repeat(found, times)
        for d, w in np.unique(np.c_[doc, which], axis=0):
            out[d][2].update(owners[w])
        order = np.argsort(doc, kind="stable")
        cuts = np.flatnonzero(np.diff(doc[order])) + 1
        for own in np.split(order, cuts) if len(order) else []:
            begin = at[own] - starts[doc[own[0]]]
            hits[doc[own[0]]].append(np.c_[begin, begin + length])
    return [(n, _merge(np.concatenate(hits[d])) if d in hits else spans, items) for d, (n, spans, items) in enumerate(out)]


def _phrase_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[Phrases]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= block_chars:
            yield Phrases(block, window)
            block, size = [], 0
    yield Phrases(block, window)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 10_000_000) -> DataFrame:
    """``doc_id, n_words, spans, items``: where benchmark text stands in every document.

    ``spans`` are ranges of words, sorted and apart from each other; ``items`` the
    ``item_id`` of the items found. An item of fewer words than ``window`` is
    searched whole; null and wordless texts on either side have nothing to find.
    Items without an id are found but not listed. Every row of ``docs`` has one
    row here, also where ``doc_id`` is repeated or null.
    """
    def search(phrases):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in batches:
                ends = np.cumsum([len(t or "") for t in frame["text"]]) // _INDEXED_CHARS
                for _, part in frame.groupby(ends, sort=False):
                    found = search_texts(list(part["text"]), phrases.value)
                    yield pd.DataFrame({"row_id": part["row_id"].to_numpy(), "doc_id": part["doc_id"].to_numpy(), "n_words": [n for n, _, _ in found],
                                        "spans": [[{"start": a, "stop": b} for a, b in s.tolist()] for _, s, _ in found],
                                        "items": [sorted(i) for _, _, i in found]})
        return run

    context = docs.sparkSession.sparkContext
    blocks = _phrase_blocks(benchmark, window, block_chars)
    first, second = next(blocks), next(blocks, None)
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    if second is None:
        return rows.mapInPandas(search(context.broadcast(first)), RESULT).drop("row_id")
    # Written once, so that a row has the same number in the search for every block. Only one block is held at a time.
    rows = cut_lineage(rows, "numbered_documents")
    finds = []
    for block in chain([first, second], blocks):
        sent = context.broadcast(block)
        found = rows.mapInPandas(search(sent), RESULT)
        finds.append(cut_lineage(found.where("size(spans) > 0") if finds else found, "benchmark_finds"))
        sent.destroy()
    found = reduce(DataFrame.union, finds)
    joined = found.groupBy("row_id").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return joined.mapInPandas(_merge_finds, RESULT).drop("row_id")


def _merge_finds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose spans come from several blocks, with overlapping and touching ones made one."""
    for frame in batches:
        spans = [_merge(np.array([(x["start"], x["stop"]) for x in s])).tolist() if len(s) else [] for s in frame["spans"]]
        yield frame.assign(spans=[[{"start": a, "stop": b} for a, b in s] for s in spans])


def words_found(spans: Column) -> Column:
    """How many words sorted spans cover, each word once."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("to")), lambda a, s: F.struct(
        (a["n"] + F.greatest(zero, s["stop"] - F.greatest(s["start"], a["to"]))).alias("n"), F.greatest(a["to"], s["stop"]).alias("to")),
        lambda a: a["n"])


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns unchanged."""
    rows = number_rows(docs)
    found = benchmark_passages(rows.select(F.col("row_id").alias("doc_id"), "text"), benchmark)
    bad = found.where(contaminated(F.col("n_words"), words_found(F.col("spans")))).select(F.col("doc_id").alias("row_id"))
    return rows.join(bad, "row_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of benchmark items in every document, the items and whether the document is contaminated."""
    found = benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (found.withColumn("n_hit", words_found(F.col("spans")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
                    contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "spans"))
