"""The languages of a text as a mixture of per-language letter models.

Training counts byte trigrams of lower-cased words per language over all labelled
rows. A text is then seen as words that each come from one of several
languages: expectation-maximisation finds the share of every language, and the
set of languages is the one with the best likelihood after a penalty for each
language in it. So a text with a quoted foreign line keeps its main language and
one that is half and half reports both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

BITS = 16
UNKNOWN = "und"
#: ASCII letters and all bytes beyond ASCII stay, everything else separates words.
_LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c > 127 else 32 for c in range(256))
_AT_ONCE = 1 << 20


def _trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, each word with a space before and after; where words start."""
    words = (text or "").lower().encode().translate(_LETTERS).split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    return code.astype(np.int64), np.flatnonzero(b[:-2] == 32)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and the log probability of every trigram in each."""

    languages: list[str]
    table: np.ndarray

    def word_likelihoods(self, text: str | None) -> np.ndarray:
        """Per word and language, scaled so that the likeliest language has 1."""
        code, starts = _trigrams(text)
        parts = []
        for k in range(0, len(starts), _AT_ONCE):
            own = starts[k:k + _AT_ONCE]
            end = starts[k + _AT_ONCE] if k + _AT_ONCE < len(starts) else len(code)
            parts.append(np.add.reduceat(self.table[code[own[0]:end]], own - own[0], axis=0))
        logs = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)
        return np.exp(logs - logs.max(axis=1, keepdims=True, initial=-np.inf))

    def shares(self, text: str | None, penalty: float = 4.0) -> np.ndarray:
        """The share of each language in a text; 0 for languages outside the chosen set.

        Languages join in the order of their share in the full mixture. ``penalty``
        times the logarithm of the number of words is what each further one must gain.
        """
        likelihood = self.word_likelihoods(text)
        if not len(likelihood):
            return np.zeros(len(self.languages))

        def mix(share: np.ndarray, rounds: int) -> np.ndarray:
            for _ in range(rounds):
                share = share * (likelihood.T @ (1 / np.maximum(likelihood @ share, 1e-30))) / len(likelihood)
            return share

        full = mix(np.full(len(self.languages), 1 / len(self.languages), np.float32), 8)
        best, chosen = -np.inf, full
        for size in range(1, len(full) + 1):
            among = np.zeros_like(full)
            among[np.argsort(-full, kind="stable")[:size]] = 1
            share = mix(full * among / max((full * among).sum(), 1e-30), 3 if size > 1 else 0)
            value = np.log(np.maximum(likelihood @ share, 1e-30)).sum() - penalty * size * np.log(len(likelihood) + 1)
            if value <= best:
                break
            best, chosen = value, share
        return chosen / chosen.sum()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count trigrams per ``lang`` over all rows of ``labelled`` (``text, lang``); null labels are ignored."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in batches:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                code, _ = _trigrams(text)
                sums.setdefault(lang, np.zeros(1 << BITS, np.int64))
                np.add.at(sums[lang], code, 1) if len(code) < 256 else np.add(sums[lang], np.bincount(code, minlength=1 << BITS), out=sums[lang])
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "code": seen, "n": n[seen]})

    counted = (labelled.where("lang IS NOT NULL").select("lang", "text").mapInPandas(count, "lang string, code int, n bigint")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((1 << BITS, len(languages)), 0.5)
    table[counted["code"], np.searchsorted(languages, counted["lang"])] += counted["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def detect_languages(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, its share ``score`` and ``languages``, all that were found, largest first.

    Null texts and texts without a letter are ``und`` with score 0 and no
    languages, and so is everything when nothing was learned.
    """
    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            share = model.shares(text) if text and model.languages and any(map(str.isalpha, text)) else np.zeros(1)
            order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
            names = [model.languages[i] for i in order]
            rows.append((names[0], min(float(share[order[0]]), 1.0), names) if names else (UNKNOWN, 0.0, []))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return detect(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), detect_languages(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
