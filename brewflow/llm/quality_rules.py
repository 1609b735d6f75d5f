"""Document quality from rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good or bad, or abstains.  No rule decides alone:
expectation-maximisation over the votes of all documents estimates how often
each rule is right, without any labels, and the posterior probability that a
document is good replaces the usual "passes every rule".
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20
#: First guesses: how often a rule calls good and bad texts good.  A bad text
#: usually breaks two or three rules, not most of them.
GOOD, BAD = 0.98, 0.6
ROUNDS = 20


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the array."""
    size = F.size(words)
    keys = F.when(size >= WINDOW, F.transform(
        F.slice(words, 1, F.greatest(size - WINDOW + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def places(found: Column) -> Column:
        key = lambda i: F.when(i >= 0, F.get(found, i)["key"])
        again = lambda x, i: F.coalesce(x["key"] == key(i + 1), F.lit(False)) | F.coalesce(
            x["key"] == key(i - 1), F.lit(False))
        return F.array_sort(F.transform(F.filter(found, again), lambda x: x["at"]))

    def count(keys: Column) -> Column:
        sorted_keys = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _bind(_bind(sorted_keys, places), covered))

    return _bind(keys, count)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and what the rules look at, for every whole text (NULL: no words)."""
    text = F.coalesce("text", F.lit(""))
    length = F.length(text)
    without = lambda marks: length - F.length(F.translate(text, marks, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    words = F.array_remove(F.split(text, SPACE), "")
    return docs.select(
        "doc_id",
        _bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                        repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]{2,}|(?<=\s)[#*$%&|<>](?=\s)")).alias("n_symbol_runs"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        without(".,;:?").alias("n_marks"), without("!").alias("n_shouts"),
        _bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(
            F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("doc_id", "w.*", "word_chars", "n_symbols", "n_symbol_runs", "n_capitals",
             "n_marks", "n_shouts", "l.*")


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's name, when it calls a measured text bad, and when good."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    long = F.col("n_words") >= 20
    return {
        "length": (F.col("n_words") < LEAST_WORDS, F.col("n_words") >= 50),
        "word_length": ((F.col("word_chars") > 12 * words) | (F.col("word_chars") < 2 * words),
                        (F.col("word_chars") < 9 * words) & (F.col("word_chars") > 3 * words)),
        "symbols": (F.col("n_symbols") > 0.2 * words, F.col("n_symbols") < 0.02 * words),
        "symbol_share": (F.col("n_symbols") > 0.05 * chars, F.col("n_symbols") < 0.005 * chars),
        "symbol_runs": (F.col("n_symbol_runs") > 0.1 * words, F.col("n_symbol_runs") < 0.01 * words),
        "capitals": (F.col("n_capitals") > 0.3 * chars, F.col("n_capitals") < 0.1 * chars),
        "shouting": (F.col("n_shouts") > 0.2 * words, F.col("n_shouts") < 0.05 * words),
        "punctuation": (long & (F.col("n_marks") < 0.01 * words), long & (F.col("n_marks") > 0.04 * words)),
        "repetition": (F.col("n_repeat_words") > 0.2 * words, F.col("n_repeat_words") < 0.05 * words),
        "duplicate_lines": (F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
                            (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0)),
    }


def _posterior(votes: list[str], prior: float, good: dict[str, float], bad: dict[str, float]) -> Column:
    """The chance that a text is good: rule r votes "good" on good texts with
    chance good[r] and on bad ones with chance bad[r]."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name in votes:
        odds += F.when(F.col(name), math.log(good[name] / bad[name])).when(
            ~F.col(name), math.log((1 - good[name]) / (1 - bad[name]))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, least: float = 0.5, rounds: int = ROUNDS) -> DataFrame:
    """The measures of ``docs`` (doc_id, text) with ``quality``, base_failed and kept.

    ``base_failed`` texts have under 10 words, or over 20 % of them in repeated
    windows; they are never kept.  The others are kept if ``quality``, the
    posterior probability, reaches ``least``.  Every row gets a row.
    """
    shared_dir(docs.sparkSession)
    names = list(rules())
    measured = measure(docs).withColumns({
        f"vote_{name}": F.when(bad, False).when(good, True) for name, (bad, good) in rules().items()}).checkpoint()
    votes = [f"vote_{name}" for name in names]
    # There are at most 3 ** (number of rules) ways to vote, whatever the number of documents.
    ways = measured.groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    prior, good, bad = 0.8, dict.fromkeys(votes, GOOD), dict.fromkeys(votes, BAD)
    for _ in range(rounds):
        chance = _posterior(votes, prior, good, bad)
        weights = {"good": F.col("n") * chance, "bad": F.col("n") * (1 - chance)}
        sums = ways.agg(*(F.sum(F.when(when, weight)).alias(f"{kind} {vote} {name}")
                          for kind, weight in weights.items() for vote in votes
                          for name, when in (("yes", F.col(vote)), ("all", F.col(vote).isNotNull()))),
                        *(F.sum(weight).alias(kind) for kind, weight in weights.items())).first()
        if not sums["good"]:
            break
        # Two votes of each kind are added so that no rule becomes infallible.
        share = lambda kind, vote, start: ((sums[f"{kind} {vote} yes"] or 0) + 4 * start) / (
            (sums[f"{kind} {vote} all"] or 0) + 4)
        prior = min(max(sums["good"] / (sums["good"] + sums["bad"]), 0.01), 0.99)
        good = {v: share("good", v, GOOD) for v in votes}
        bad = {v: min(share("bad", v, BAD), good[v]) for v in votes}
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    return (measured.withColumn("quality", _posterior(votes, prior, good, bad))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
