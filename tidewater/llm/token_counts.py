"""Token counts of a unigram tokenizer without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word; dynamic programming keeps, per character, only the best
score and how many pieces it takes. Ties go to the longest last piece, sums run
left to right in double precision, and a character that no piece covers costs
ten less than the worst piece and counts as its UTF-8 bytes, as the tokenizer
itself does it. Words are what ASCII white space separates, each with the word
mark before it, so frequent words are segmented once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import read_table

MARK = "▁"


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Text pieces of a SentencePiece model file with log probabilities.

    The public file orders its pieces by merge rank and has no probabilities, so
    they follow Zipf's law over that rank.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return [(piece, -log(rank + 2)) for rank, piece in enumerate(pieces)]


def word_counter(vocabulary: list[tuple[str, float]], remembered: int = 1 << 19):
    """A function from a word to its number of pieces and their score; it remembers that many words."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in vocabulary) - 10.0

    @lru_cache(remembered)
    def count(word: str) -> tuple[int, float]:
        text = MARK + word
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in automaton.iter(text):
            ends[end].append(match)
        best, pieces = [0.0], [0]
        for at, matches in enumerate(ends):
            top, n, single = None, 0, False
            for length, score in sorted(matches, reverse=True) if len(matches) > 1 else matches:
                start = at + 1 - length
                single |= length == 1
                total = best[start] + score
                if top is None or total > top:
                    top, n = total, pieces[start] + 1
            if not single and (top is None or best[at] + unknown > top):
                top, n = best[at] + unknown, pieces[at] + len(text[at].encode())
            best.append(top)
            pieces.append(n)
        return pieces[-1], best[-1]

    return count


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_words, n_tokens, score`` for every row of ``docs``; null and blank texts have no tokens."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = word_counter(vocabulary)
        for frame in batches:
            rows = []
            for text in frame["text"]:
                found = [count(w.decode()) for w in (text or "").encode().split()]
                rows.append((len(found), sum(n for n, _ in found), float(sum(s for _, s in found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "score"]).assign(doc_id=frame["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(counts, "doc_id bigint, n_words bigint, n_tokens bigint, score double")


def document_token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Unigram token count and score of every document.

    ``model_file`` defaults to the 32,000-piece SentencePiece model in ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, base_dir, "documents"), vocabulary)
