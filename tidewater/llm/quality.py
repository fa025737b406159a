"""Quality filtering by weak supervision, in DataFrame expressions only.

Seven rules look at a text; each votes good, votes bad or abstains. How far a
rule can be trusted is not set by hand: expectation-maximisation over the counts
of vote patterns estimates, for good and for poor texts, how often each rule
votes right. A text's votes then give the probability that it is good, so one
odd trait does not reject a document that every other rule likes.

The number of vote patterns is at most 3 to the power of the number of rules,
whatever the number of documents, so the estimation runs on a small table.

Null and empty texts have no words: all counts are 0 and the base check fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, read_table

WHITE = " \t\n\u000b\f\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window occurring at least twice, first occurrences included.

    Every window is one long: a hash in the upper bits, its position in as many
    lower bits as the text needs. Sorting puts equal windows side by side. A
    window starting ``gap`` words after the last counted one adds ``min(3, gap)`` words.
    """
    def covered(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")

        def count(x: Column) -> Column:
            # x: the sorted windows beside the number of position bits, both evaluated once
            def key(i: Column) -> Column:
                return F.call_function("shiftright", F.get(x["sorted"], i), x["bits"])
            twins = F.filter(x["sorted"], lambda v, i: key(i).eqNullSafe(key(i - 1)) | key(i).eqNullSafe(key(i + 1)))
            places = F.transform(twins, lambda v: v.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), x["bits"]) - 1))
            return F.aggregate(F.array_sort(places), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
                               lambda a, v: F.struct((a["n"] + F.least(F.lit(3), v - a["last"])).alias("n"), v.alias("last")),
                               lambda a: a["n"])

        windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda v, i: F.call_function(
            "shiftleft", F.xxhash64(v, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))
        return _let(F.struct(F.sort_array(windows).alias("sorted"), bits.alias("bits")), count)

    return _let(words, covered)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text: words, their characters, symbols, repeats and more."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")).cast("long").alias("n_other"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>](?=\s|$)")).cast("long").alias("n_marked"),
            F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")).cast("long").alias("n_stops"))

    return _let(_words(text), measures)


def rule_votes(m: Column) -> dict[str, tuple[Column, Column]]:
    """Per rule, when it votes good and when it votes bad on measures ``m``; else it abstains."""
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    repeat, symbols, marked = m["n_repeat_words"] / words, m["n_symbols"] / words, m["n_marked"] / words
    lines, other = m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), m["n_other"] / chars
    stops, size = m["n_stops"] / words, m["word_chars"] / words
    return {
        "repetition": (repeat < 0.2, repeat > 0.4),
        "symbols": (symbols < 0.1, symbols > 0.3),
        "marked_words": (marked < 0.05, marked > 0.2),
        "letters": (other < 0.08, other > 0.1),
        "lines": (lines < 0.2, (lines > 0.5) & (m["n_lines"] > 3)),
        "sentences": ((stops > 0.04) & (stops < 0.35), (stops < 0.02) | (stops > 0.6)),
        "word_length": ((size > 2.5) & (size < 10), (size < 1.5) | (size > 15)),
    }


def vote_codes(m: Column) -> Column:
    """The votes as an array: ``3 * rule`` for bad, one more for good, two more for abstaining."""
    return F.array(*[F.when(good, 3 * k + 1).when(bad, 3 * k).otherwise(3 * k + 2)
                     for k, (good, bad) in enumerate(rule_votes(m).values())])


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words repeated: rejected whatever the rules say."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and per rule how often its vote is right on good and on poor texts."""

    prior: float
    right_on_good: list[float]
    right_on_poor: list[float]

    def probability(self, codes: Column) -> Column:
        """Posterior probability that a text with these votes is good."""
        weights = [w for g, p in zip(self.right_on_good, self.right_on_poor, strict=True)
                   for w in (log((1 - g) / p), log(g / (1 - p)), 0.0)]
        odds = F.aggregate(codes, F.lit(log(self.prior / (1 - self.prior))), lambda a, c: a + F.get(F.lit(weights), c))
        return 1 / (1 + F.exp(-odds))


def fit_rules(measured: DataFrame, rounds: int = 12) -> RuleModel:
    """Estimate the rules' accuracies from column ``m`` of the documents that pass the base check.

    Expectation-maximisation starts from trusted rules (0.9) and adds a few
    imagined right and wrong votes to every count, so no accuracy reaches 0 or 1.
    Without documents it returns the starting values.
    """
    m = F.col("m")
    patterns = cut_lineage(measured.where(~base_failed(m)).groupBy(vote_codes(m).alias("codes"))
                           .agg(F.count("*").alias("n")), "vote_patterns")
    rules = len(rule_votes(m))
    model = RuleModel(0.9, [0.9] * rules, [0.9] * rules)
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") * model.probability(F.col("codes")))
        sums = {r["code"]: r for r in weighed.select(F.explode("codes").alias("code"), "good", "n").groupBy("code")
                .agg(F.sum("good").alias("good"), F.sum(F.col("n") - F.col("good")).alias("poor")).collect()}

        def total(kind: str, *codes: int) -> float:
            return sum(sums[c][kind] for c in codes if c in sums)

        good, poor = total("good", 0, 1, 2), total("poor", 0, 1, 2)
        model = RuleModel((good + 9) / (good + poor + 10),
                          [(total("good", k + 1) + 9) / (total("good", k, k + 1) + 10) for k in range(0, 3 * rules, 3)],
                          [(total("poor", k) + 9) / (total("poor", k, k + 1) + 10) for k in range(0, 3 * rules, 3)])
    return model


def verdict(m: Column, model: RuleModel, least: float = 0.5) -> Column:
    """Whether a document is kept: the base check holds and it is probably good."""
    return ~base_failed(m) & (model.probability(vote_codes(m)) >= least)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, all columns unchanged. Every text is measured once."""
    measured = cut_lineage(docs.select(F.struct("*").alias("row"), text_measures(F.col("text")).alias("m")), "measured_texts")
    return measured.where(verdict(F.col("m"), fit_rules(measured), least)).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, base check, probability of being good and verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    measured = cut_lineage(docs.select("doc_id", text_measures(F.col("text")).alias("m")), "text_measures")
    m, model = F.col("m"), fit_rules(measured)
    return measured.select("doc_id", "m.*", base_failed(m).alias("base_failed"),
                           model.probability(vote_codes(m)).alias("quality"), verdict(m, model).alias("kept"))
