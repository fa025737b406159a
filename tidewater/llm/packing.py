"""Packing tokenised documents into sequences of fixed length.

Which document goes where depends only on lengths, and there are no more
different lengths than tokens in a sequence. So the histogram of lengths is
packed, not the documents: patterns of a few lengths that fill a sequence exactly
get repeat counts by non-negative least squares, rounded down to what the
histogram has; what remains is packed best-fit, largest lengths first, again as
patterns with repeats. Every document then finds its place from its number among
those of equal length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from struct import pack
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, read_table

#: Byte-level tokenizers write every byte as one visible character: itself where it is visible, else from 256 up.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = dict(zip([b for b in range(256) if b not in _VISIBLE], range(256, 512)))


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit numbers, for byte-level BPE tokenizers that drop white space.

    A word is looked up by its bytes, A-Z made small, and encoded when first
    asked for; beyond ``remembered`` words it starts afresh. The tokenizer's own
    pattern splits a word, and its parts go to the BPE model. Words with special
    tokens or uncommon white space go through the whole tokenizer.
    """

    def __init__(self, file: str, remembered: int = 800_000):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer, self.remembered = Tokenizer.from_file(file), remembered
        self.parts = regex.compile(json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.model, self.normalise = self.tokenizer.model, self.tokenizer.normalizer.normalize_str

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        text = word.decode()
        if not text.isprintable() or "<|" in text:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif text[-1] in ".," and text[:-1].isalpha():
            found = self[word] = self[word[:-1]] + self[word[-1:]]
            return found
        else:
            if not text.isascii():
                text = self.normalise(text)
            ids = [t.id for part in ([text] if text.isalpha() else self.parts.findall(text)) for t in self.model.tokenize(
                part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS))]
        found = self[word] = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; words are what ASCII white space separates."""
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split()))


def tokenised_pieces(docs: DataFrame, file: str, length: int = 2048, end: int = 0, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens and the end token after them.

    Documents longer than ``length`` are cut into pieces of it, the last may be
    shorter; null and empty texts are an end token alone. ``keep_ids`` adds the
    ids themselves as little-endian 32-bit numbers in a binary column.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, last = WordIds(file).encode, np.array([end], "<u4").tobytes()
        for frame in batches:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = encode(text) + last
                for k in range(0, len(ids), 4 * length):
                    own = ids[k:k + 4 * length]
                    rows.append((doc, k // (4 * length), k // 4, len(own) // 4, crc32(own), *([own] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids)


def exact_patterns(histogram: np.ndarray, room: int, most: int = 40_000) -> np.ndarray:
    """Patterns of one to three lengths that fill ``room`` exactly, as rows padded with 0.

    All single lengths and pairs, and triples whose two smaller lengths are
    among the most frequent, as many as ``most`` allows.
    """
    have = np.flatnonzero(histogram)
    pairs = np.array([(a, room - a, 0) for a in have if a <= room - a and histogram[room - a]] or np.zeros((0, 3)), int)
    often = have[np.argsort(-histogram[have], kind="stable")][:int(np.sqrt(2 * most))]
    a, b = (x.ravel() for x in np.meshgrid(often, often))
    c = room - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    real = histogram[c] > 0
    return np.concatenate([np.array([(room, 0, 0)] * bool(histogram[room]), int).reshape(-1, 3), pairs, np.c_[a, b, c][real]])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths add up closest to the histogram, by scaled projected gradients."""
    used = patterns > 0
    goal = histogram.astype(float).copy()
    goal[0] = 0
    shared = np.bincount(patterns[used], minlength=len(histogram)).astype(float)
    pace = 1 / np.maximum(np.where(used, shared[patterns], 0).sum(axis=1), 1)
    x = y = np.zeros(len(patterns))
    for k in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(y, patterns.shape[1]), len(histogram))
        made[0] = 0
        new = np.maximum(0, y + pace * np.where(used, (goal - made)[patterns], 0).sum(axis=1))
        x, y = new, new + k / (k + 3) * (new - x)
    return x


def plan_sequences(histogram: np.ndarray) -> pd.DataFrame:
    """Where documents go by length and number: ``length, first, sequence, offset``.

    ``histogram[n]`` documents have length ``n``; the last index is the room of a
    sequence. Documents of ``length`` numbered from ``first`` up to the next row's
    take the sequences from ``sequence`` up, one each, at ``offset``.
    """
    room, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    rows, taken, sequence = [], np.zeros(len(histogram), np.int64), 0

    def use(pattern: list[int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for n in pattern:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += repeats
            left[n] -= repeats
            offset += n
        sequence += repeats

    patterns = exact_patterns(histogram, room)
    wanted = np.floor(fit_repeats(patterns, histogram) + 1e-6).astype(np.int64)
    for k in np.argsort(-wanted, kind="stable")[:int((wanted > 0).sum())]:
        pattern = [n for n in patterns[k].tolist() if n]
        if repeats := min(wanted[k], *(left[n] // pattern.count(n) for n in pattern)):
            use(pattern, int(repeats))
    while left.any():
        pattern, space, spare = [], room, left.copy()
        while (fit := np.flatnonzero(spare[:space + 1])).size:
            n = int(fit[-1])
            several = min(int(spare[n]), space // n)
            pattern += [n] * several
            spare[n] -= several
            space -= n * several
        use(pattern, int(min(left[n] // pattern.count(n) for n in set(pattern))))
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, length: int = 2048, part_rows: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``length`` without gaps.

    Pieces of a frequent length are numbered in parts of about ``part_rows``, so no task
    sees them all, and the table of parts grows with the pieces divided by ``part_rows``.
    """
    sizes = cut_lineage(pieces.groupBy("length").agg(F.count("*").alias("n")), "lengths")  # no more rows than ``length``
    histogram = np.zeros(length + 1, np.int64)
    for n, amount in sizes.select("length", "n").collect():
        histogram[n] = amount
    parts = F.floor(F.col("n") / part_rows) + 1
    split = pieces.join(F.broadcast(sizes), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), parts)).drop("n")
    counts = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    plan = plan_sequences(histogram)
    lengths, first = plan["length"].to_numpy(), plan["first"].to_numpy()
    # Rows are searched by length, then number; both go into one sorted key.
    keys, sequence, offset = lengths << 48 | first, plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, size.to_numpy() << 48 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + number - first[row], "offset": offset[row]})

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    placed = split.withColumn("number", number).join(before, ["length", "part"]).withColumn("at", place("length", F.col("number") + F.col("before")))
    return placed.select(*pieces.columns, "at.*")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``length`` tokens.

    ``tokenizer_file`` defaults to the lower-casing BPE tokenizer in ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_lineage(tokenised_pieces(docs, file, length), "pieces"), length)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
