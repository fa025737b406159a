"""Main text of web pages, chosen block by block by a recurrent network.

A page is a sequence of blocks: text between block-level tags, each with the tags
and class names around it. A bidirectional LSTM in numpy reads the whole
sequence, forwards and backwards, so a block is judged by its own tags and words
and by all others on the page.

It is trained on pages that name their parts: text in an article is wanted,
text in navigation, notices and the like is not. While training, these names are
swapped for others of their kind, so the network also knows names that the pages
at hand do not use.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

#: Tags and words of class names that hold the text of a page, and those that hold something else.
WANTED = ["article", "main", "content", "post", "entry", "story", "body-text"]
UNWANTED = ["nav", "header", "footer", "aside", "form", "ad", "ads", "advert", "banner", "sidebar", "menu", "comment", "comments",
            "notice", "cookie", "consent", "related", "share", "social", "newsletter", "promo", "subscribe", "breadcrumb", "reply", "widget", "login"]
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "svg", "iframe", "select", "button", "textarea"}
PATH, WORDS, HIDE = 128, 32, 16


Names = tuple[str, ...]
Block = tuple[Names, str, float]


class _Blocks(HTMLParser):
    """Collects ``(names around the block, text, share of it in links)``.

    Each name is listed once, where it stands innermost, and equal lists are
    kept once, so a page may leave any number of elements open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Names]] = []
        self.count: Counter[str] = Counter()
        self.lists: dict[Names, Names] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else (), text, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag == "p" and self.count["p"]:
            self.handle_endtag("p")  # a paragraph ends where the next begins
        if tag == "body":
            while self.open and self.open[-1][0] != "html":
                self.close()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        own = dict.fromkeys([tag, *named.replace("-", " ").replace("_", " ").split()] if tag not in INLINE or named else [])
        names = (*(n for n in (self.open[-1][1] if self.open else ()) if n not in own), *own)
        self.open.append((tag, self.lists.setdefault(names, names)))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def close(self) -> None:  # of one element
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        self.hidden -= tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self.close()
            self.close()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if any(t == "a" for t, _ in self.open[-3:]):
                self.linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """All visible blocks of a page in order, white space within them made single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    HTMLParser.close(parser)
    parser.end_block()
    return parser.blocks


@lru_cache(1 << 16)
def _word_hash(word: str) -> int:
    return crc32(word.encode())


def _hashed(words: Iterable[str], size: int) -> np.ndarray:
    h = np.fromiter(map(_word_hash, words), np.int64)
    out = np.bincount(h % size, (h >> 16 & 1) * 2 - 1, size).astype(np.float32)
    return out / max(float(np.linalg.norm(out)), 1e-6)


@lru_cache(1 << 14)
def _around(names: tuple[str, ...]) -> np.ndarray:
    return _hashed(sorted(set(names)), PATH) * 2


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed names around it, all its words hashed, its length and its share of links."""
    rows = [np.r_[_around(tuple(names)), _hashed(text.lower().split(), WORDS), np.log1p(len(text)) / 8, linked]
            for names, text, linked in blocks]
    return np.array(rows, np.float32).reshape(-1, PATH + WORDS + 2)


def named_label(names: Iterable[str]) -> int | None:
    """1 for a block in a wanted part, 0 in an unwanted one (the innermost counts), none where no name tells."""
    return next((int(n in WANTED) for n in reversed(tuple(names)) if n in WANTED or n in UNWANTED), None)


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 7):
        r, size = np.random.default_rng(seed), PATH + WORDS + 2
        self.weights = [r.normal(0, 0.15, (size + HIDE + 1, 4 * HIDE)).astype(np.float32) for _ in range(2)]
        self.weights.append(r.normal(0, 0.15, (2 * HIDE + 1, 1)).astype(np.float32))

    @staticmethod
    def _read(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step of ``x`` (steps, pages, inputs), and what training needs of them."""
        fixed = x @ w[:x.shape[2]] + w[-1]
        h = c = np.zeros((x.shape[1], HIDE), np.float32)
        out, kept = np.empty((*x.shape[:2], HIDE), np.float32), []
        for t, own in enumerate(fixed):
            z = own + h @ w[x.shape[2]:-1]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDE], -30, 30)))
            i, f, o = gates[:, :HIDE], gates[:, HIDE:2 * HIDE], gates[:, 2 * HIDE:]
            g, before, was = np.tanh(z[:, 3 * HIDE:]), c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            kept.append((i, f, o, g, before, c, was))
        return out, kept

    @staticmethod
    def _learn(x: np.ndarray, w: np.ndarray, kept: list, given: np.ndarray) -> np.ndarray:
        """Gradient of ``w`` from the gradients ``given`` to the states."""
        slope, dh, dc = np.zeros_like(w), 0, 0
        for t in reversed(range(len(x))):
            i, f, o, g, before, c, was = kept[t]
            dh, th = dh + given[t], np.tanh(c)
            dc = dc + dh * o * (1 - th * th)
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            slope[:x.shape[2]] += x[t].T @ dz
            slope[x.shape[2]:-1] += was.T @ dz
            slope[-1] += dz.sum(axis=0)
            dh, dc = dz @ w[x.shape[2]:-1].T, dc * f
        return slope

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, and the order that turns each one round within its own length."""
        size = np.array([len(p) for p in pages])
        x = np.zeros((size.max(), len(pages), PATH + WORDS + 2), np.float32)
        for k, p in enumerate(pages):
            x[:len(p), k] = p
        steps = np.arange(size.max())[:, None]
        return x, np.where(steps < size, size - 1 - steps, steps)

    def probabilities(self, pages: list[np.ndarray], labels: list[np.ndarray] | None = None):
        """Per page the probability of every block; with ``labels`` (-1 for none) the gradients instead."""
        x, back = self._batch(pages)
        turned = np.take_along_axis(x, back[:, :, None], 0)
        (ahead, k1), (behind, k2) = self._read(x, self.weights[0]), self._read(turned, self.weights[1])
        both = np.concatenate([ahead, np.take_along_axis(behind, back[:, :, None], 0), np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        p = 1 / (1 + np.exp(-np.clip((both @ self.weights[2])[:, :, 0], -30, 30)))
        if labels is None:
            return [p[:len(page), k] for k, page in enumerate(pages)]
        error = np.zeros_like(p)
        for k, own in enumerate(labels):
            error[:len(own), k] = np.where(own >= 0, p[:len(own), k] - own, 0)
        error /= max((error != 0).sum(), 1)
        given = error[:, :, None] * self.weights[2][:, 0]
        return [self._learn(x, self.weights[0], k1, given[:, :, :HIDE]),
                self._learn(turned, self.weights[1], k2, np.take_along_axis(given[:, :, HIDE:2 * HIDE], back[:, :, None], 0)),
                np.einsum("tbh,tb->h", both, error)[:, None]]


def _renamed(page: list[Block], known: list[str], r: np.random.Generator) -> list[list[str]]:
    """The names around the blocks of a page with most telling ones swapped for others of their kind.

    Often a few paragraphs at the start or end move to an unwanted part, as notices or comments would look.
    """
    swap = {n: str(r.choice(WANTED if n in WANTED else UNWANTED)) for n in known if r.random() < 0.7}
    names = [[swap.get(n, n) for n in around] for around, _, _ in page]
    wanted = [i for i, around in enumerate(names) if named_label(around)]
    moved, some = str(r.choice(UNWANTED)), int(r.integers(0, max(len(wanted), 2) // 2 + 1))
    for i in (wanted[:some] if r.random() < 0.5 else wanted[len(wanted) - some:]) if r.random() < 0.7 else []:
        names[i] = [moved if n in WANTED else n for n in names[i]]
    return names


def train_labeller(pages: list[list[Block]], steps: int = 600, size: int = 16, seed: int = 7, max_blocks: int = 200,
                   unnamed: float = 0.4) -> BlockLabeller:
    """Fit a labeller to the blocks of pages that name their parts, with Adam.

    Every step reads ``size`` pages. Of a page with more than ``max_blocks`` blocks it reads
    that many in a row from a random place, so all parts of long pages take part.
    A share ``unnamed`` of the pages is read without any name that tells a part.
    """
    r, net = np.random.default_rng(seed), BlockLabeller(seed)
    pages = [p for p in pages if any(named_label(n) is not None for n, _, _ in p)]
    vectors = [block_vectors(p) for p in pages]
    mean, spread = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1 if pages else 1):
        chosen, labels = [], []
        for k in r.integers(len(pages), size=size):
            first = int(r.integers(len(pages[k]) - max_blocks + 1)) if len(pages[k]) > max_blocks else 0
            page = pages[k][first:first + max_blocks]
            known = sorted({n for names, _, _ in page for n in names if n in WANTED or n in UNWANTED})
            if r.random() < unnamed:
                # All telling names become ones that nobody knows; words, links and the place on the page must tell.
                swap = {n: f"part{r.integers(1 << 30)}" for n in known}
                named = [around for around, _, _ in page]
                names = [[swap.get(n, n) for n in around] for around in named]
            else:
                names = named = _renamed(page, known, r)
            chosen.append(vectors[k][first:first + max_blocks].copy())
            chosen[-1][:, :PATH] = [_around(tuple(n)) for n in names]
            labels.append(np.array([-1 if (v := named_label(n)) is None else v for n in named]))
        for w, g, m, s in zip(net.weights, net.probabilities(chosen, labels), mean, spread, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit_labeller(pages: DataFrame, sample: int = 300, max_chars: int = 200_000) -> BlockLabeller:
    """Train on at most about ``sample`` of the ``pages`` (``page_id, html``), chosen by a hash of the id.

    The sample is held in memory, so pages of ``max_chars`` characters or more are not trained
    on. This bounds training only: the labeller reads pages of any length whole.
    """
    share = min(1.0, sample / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000)).where(F.length("html") < max_chars)
    return train_labeller([page_blocks(r["html"]) for r in chosen.select("page_id", "html").orderBy("page_id").toLocalIterator()])


def _side_by_side(pages: list[int], sizes: list[int], room: int = 16_384) -> Iterator[list[int]]:
    """``pages``, sorted by size, in groups that take up at most ``room`` blocks once padded to their longest, or hold one page."""
    group: list[int] = []
    for page, size in zip(pages, sizes, strict=True):
        if group and (len(group) + 1) * size > room:
            yield group
            group = []
        group.append(page)
    if group:
        yield group


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The wanted blocks of a page, one per line; empty for null and empty pages and for pages without any."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = np.full(len(pages), "", object)
        blocks = {k: b for k, page in enumerate(pages) if (b := page_blocks(page))}
        order = sorted(blocks, key=lambda k: len(blocks[k]))  # pages of like length share a batch
        for own in _side_by_side(order, [len(blocks[k]) for k in order]):
            for page, p in zip(own, labeller.probabilities([block_vectors(blocks[i]) for i in own]), strict=True):
                out[page] = "\n".join(text for (_, text, _), keep in zip(blocks[page], p >= 0.5, strict=True) if keep)
        return pd.Series(out)

    return extract(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), fit_labeller(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
