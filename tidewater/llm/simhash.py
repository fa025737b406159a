"""Near-duplicate documents by SimHash fingerprints compared around anchor points.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
one bit of their upper or of their lower half. The anchors are the words of the
31-bit Hamming code, which lie so that every half (without its top bit) is
within one bit of exactly one anchor, its home. A half one bit away from it is
then within two bits of that home, so each fingerprint is copied to every anchor
within two bits (16, or the anchor it equals) and fingerprints are only compared
where they share an anchor.

An anchor at which very many fingerprints meet is covered once more. Their other half
differs in at most three bits, so one of its quarters in at most one, and the 15-bit
Hamming code gives the anchors there: the comparisons of one crowded anchor spread over
some four thousand groups.

Copies of one text share a fingerprint and take part once. Links inside a dense
group are thinned to a tree, so their number follows the documents, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import cut_lineage, number_rows, read_table

WIDTH = 31
LINKS = ["a", "b", "anchor", "fingerprint", "doc_id"]


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column over word shingles, as BIGINT."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _syndrome(word: np.ndarray, width: int) -> np.ndarray:
    """0 for an anchor, else the number (1 to ``width``) of the bit to flip to reach the home anchor."""
    out = np.zeros(len(word), dtype=np.int64)
    for bit in range(1, width + 1):
        out ^= np.where(word >> (bit - 1) & 1, bit, 0)
    return out


def _flip(word: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return word ^ np.where(bit > 0, 1 << np.maximum(bit - 1, 0), 0)


def _cover(prints: np.ndarray, shift: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Which fingerprints go to which anchors of the ``width`` bits from ``shift`` up: to their homes first, then to all others within two bits."""
    word = (prints.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
    off = _syndrome(word, width)
    yield np.arange(len(word)), _flip(word, off), True
    for bit in range(1, width + 1):
        use = np.flatnonzero((off > 0) & ((off ^ bit) > bit))  # each pair of bits once; bit == off has no partner
        if len(use):
            yield use, _flip(_flip(word[use], np.full(len(use), bit)), off[use] ^ bit), False


def place_at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each ``(fingerprint, doc_id)`` at the anchors of its upper and of its lower half."""
    for frame in batches:
        prints, docs = frame["fingerprint"].to_numpy("int64"), frame["doc_id"].to_numpy()
        for upper in (0, 1):
            for use, anchor, home in _cover(prints, 32 * upper, WIDTH):
                yield pd.DataFrame({"anchor": anchor | upper << WIDTH, "fingerprint": prints[use], "doc_id": docs[use], "home": home})


def place_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row of a crowded anchor at the anchors of both quarters of its other half, within that anchor."""
    for frame in batches:
        upper = frame["anchor"].to_numpy("int64") >> WIDTH
        for half in (0, 1):
            own = frame[upper == half]
            anchor, prints, docs = own["anchor"].to_numpy("int64"), own["fingerprint"].to_numpy("int64"), own["doc_id"].to_numpy()
            for quarter in (0, 1):
                for use, inner, home in _cover(prints, 32 * (1 - half) + 16 * quarter, 15):
                    yield pd.DataFrame({"anchor": anchor[use] << 16 | quarter << 15 | inner, "fingerprint": prints[use], "doc_id": docs[use], "home": home})


def _tree(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the same members as all links do: each member is reached once."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                yield at, left[near]
                reached.extend(left[near])
                left = left[~near]


def link_at_anchors(distance: int, crowded: int | None = None, small: int = 16):
    """A function over rows sorted by anchor: links ``(a, b)`` of documents at one anchor.

    The rows of anchors with more than ``crowded`` are not compared but returned as they are, with ``a`` and ``b`` null.
    """
    def unfinished(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(a=None, b=None)[LINKS].astype("Int64")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, whole in whole_groups(batches, "anchor", crowded):
            if not whole:
                yield unfinished(rows)
                continue
            if crowded:
                many = rows["anchor"].map(rows["anchor"].value_counts()) > crowded if len(rows) > crowded else np.zeros(len(rows), bool)
                if many.any():
                    yield unfinished(rows[many])
                    rows = rows[~many]
            anchor, home = rows["anchor"].to_numpy(), rows["home"].to_numpy()
            prints, docs = rows["fingerprint"].to_numpy("int64").view(np.uint64), rows["doc_id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            sizes = np.diff(np.r_[starts, len(anchor)])
            size_of = np.repeat(sizes, sizes)
            a, b = [], []
            for step in range(1, min(small, sizes.max(initial=0))):
                i = np.flatnonzero((anchor[step:] == anchor[:-step]) & (size_of[step:] <= small) & (home[step:] | home[:-step]))
                i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= distance]
                a.append(docs[i])
                b.append(docs[i + step])
            for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
                for at, near in _tree(prints[start:start + size], distance):
                    a.append(np.full(len(near), docs[start + at]))
                    b.append(docs[start + near])
            if a:
                found = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
                yield found.assign(anchor=None, fingerprint=None, doc_id=None)[LINKS].astype("Int64")

    return links


def whole_groups(batches: Iterator[pd.DataFrame], key: str, most: int | None = None) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Regroup batches sorted by ``key`` so that no group is split over two of them.

    Groups of more than ``most`` rows come in pieces, marked false, so that no more than that is held.
    """
    held: list[pd.DataFrame] = []
    passing = None  # the key of a group too large to hold
    for frame in batches:
        if passing is not None:
            cut = np.searchsorted(frame[key].to_numpy(), passing, "right")
            if cut:
                yield frame.iloc[:cut], False
            frame = frame.iloc[cut:]
        if not len(frame):
            continue
        keys, passing = frame[key].to_numpy(), None
        cut = np.searchsorted(keys, keys[-1])
        if cut or (held and held[-1][key].iloc[-1] != keys[0]):
            yield pd.concat([*held, frame.iloc[:cut]]) if cut else pd.concat(held), True
            held = []
        held.append(frame.iloc[cut:])
        if most and sum(map(len, held)) > most:
            yield pd.concat(held), False
            held, passing = [], keys[-1]
    if held:
        yield pd.concat(held), True


def print_links(prints: DataFrame, distance: int, crowded: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all ``doc_id`` of ``prints`` whose ``fingerprint`` differ in at most ``distance`` bits.

    Anchors with more than ``crowded`` fingerprints are covered again, so their comparisons spread over tasks.
    """
    def linked(placed: DataFrame, most: int | None) -> DataFrame:
        return placed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
            link_at_anchors(distance, most), ", ".join(f"{c} bigint" for c in LINKS))

    placed = "anchor bigint, fingerprint bigint, doc_id bigint, home boolean"
    found = cut_lineage(linked(prints.select("fingerprint", "doc_id").mapInPandas(place_at_anchors, placed), crowded), "anchor_links")
    again = found.where("anchor IS NOT NULL").select("anchor", "fingerprint", "doc_id")
    return found.where("anchor IS NULL").select("a", "b").union(linked(again.mapInPandas(place_again, placed), None).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when their fingerprints differ in at most ``distance``
    bits (0 to 3); ``component_id`` is the smallest ``doc_id`` that links lead to,
    the document's own without any. Texts without words have fingerprint 0 and are
    linked with each other like any copies. Rows without a ``doc_id`` get a
    fingerprint and no component.
    """
    if not 0 <= distance <= 3:
        raise ValueError("anchors are laid out for a distance of 0 to 3 bits")
    prints = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = cut_lineage(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "first_prints")
    found = connected_components(print_links(first, distance)).withColumnRenamed("node", "doc_id")
    of_print = first.join(found, "doc_id", "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(of_print, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``; all columns unchanged.

    Rows are told apart by themselves, so ``doc_id`` may be repeated or null; a row without one is kept only where no other has one.
    """
    rows = number_rows(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), shingle, distance).select(F.col("doc_id").alias("row_id"), "component_id")
    first = F.min_by("row_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    kept = rows.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(first.alias("row_id")).select("row_id")
    return rows.join(kept, "row_id", "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
