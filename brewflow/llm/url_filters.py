"""URL verdicts from a policy list and, where it is silent, from the words in a URL.

Host names run words together ("cheappills").  The likeliest split under the
word frequencies of the pages themselves (unigram Viterbi) takes them apart,
and multinomial naive Bayes weighs the words of host and path.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from brewflow.session import shared_dir

ALLOW, BLOCK = "allow", "block"
LONGEST_WORD = 20
#: The share of a bad word that no page has, and the most that an unknown letter counts for.
UNSEEN = 1e-5
#: A URL with one of these words in its host is an example of a bad one.
BAD_WORDS = ["bets", "casino", "cheap", "hacked", "jackpot", "loans", "malware", "phish", "pills",
             "poker", "porn", "replica", "spam", "torrent", "viagra", "warez", "xxx"]


class Policy(NamedTuple):
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty if the URL is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    get = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    capitals = "".join(map(chr, range(65, 91)))
    return F.translate(get(1), capitals, capitals.lower()), get(2)


def longest_rule(host: Column, path: Column, policies: list[Policy]) -> Column:
    """A struct of rule and verdict: of the longest policy for this host or a
    domain above it whose path begins this path; NULL if there is none."""
    order = sorted(policies, key=lambda p: (-len(p.host + p.path), -len(p.host), p))
    fits = [F.when(((host == p.host) | host.endswith("." + p.host)) & path.startswith(p.path), F.struct(
        F.lit(p.host + p.path).alias("rule"), F.lit(p.verdict).alias("verdict"))) for p in order]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def word_frequencies(texts: DataFrame) -> DataFrame:
    """The share of every word of 2 to 20 letters in a column ``text``: (word, share)."""
    shared_dir(texts.sparkSession)
    words = (texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
             .filter(f"length(word) BETWEEN 2 AND {LONGEST_WORD}")
             .groupBy("word").agg(F.count("*").alias("n")).checkpoint())
    total = words.agg(F.sum("n")).first()[0] or 1
    return words.select("word", (F.col("n") / F.lit(total)).alias("share"))


def split_words(text: str, cost: dict[str, float], letter: float) -> list[str]:
    """The cheapest split of a run of letters; unknown words pay for each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(min((best[start][0] + cost.get(text[start:end], letter * (end - start + 1)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def split_hosts(hosts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(of_host, host_words) for each row of distinct hosts (host).

    Each host meets only those words that it contains, so no task needs them all.
    """
    least = frequencies.agg(F.min("share")).first()[0] or UNSEEN
    letter = -math.log(min(least, UNSEEN))
    inner = F.expr(f"""array_distinct(flatten(transform(regexp_extract_all(host, '[a-z]{{2,}}', 0), run ->
        flatten(transform(sequence(1, length(run) - 1), i ->
            transform(sequence(2, least({LONGEST_WORD}, length(run) - i + 1)), n -> substring(run, i, n)))))))""")
    known = (hosts.select("host", F.explode(inner).alias("word")).join(frequencies, "word")
             .groupBy(F.col("host").alias("of_host"))
             .agg(F.collect_list("word").alias("known"), F.collect_list("share").alias("shares")))

    @F.arrow_udf(ArrayType(StringType()))
    def split(names: pa.Array, words: pa.Array, shares: pa.Array) -> pa.Array:
        rows = []
        for name, held, of in zip(names.to_pylist(), words.to_pylist(), shares.to_pylist(), strict=True):
            share = dict.fromkeys(BAD_WORDS, UNSEEN) | dict(zip(held or [], of or [], strict=True))
            cost = {word: -math.log(x) for word, x in share.items()}
            rows.append([word for run in re.findall("[a-z]+", name) for word in split_words(run, cost, letter)])
        return pa.array(rows, pa.list_(pa.string()))

    return (hosts.join(known, F.col("host") == F.col("of_host"), "left")
            .select(F.col("host").alias("of_host"), split("host", "known", "shares").alias("host_words")))


def with_words(urls: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add host, path and their words, marked by where they stand, to rows with a ``url``."""
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    split = split_hosts(urls.select("host").distinct(), frequencies)
    in_path = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    words = F.concat(F.transform("host_words", lambda word: F.concat(F.lit("host "), word)),
                     F.transform(in_path, lambda word: F.concat(F.lit("path "), word)))
    return (urls.join(split, F.col("host") == F.col("of_host")).withColumn("words", words)
            .drop("of_host", "host_words"))


def judge(pages: DataFrame, policies: list[Policy], frequencies: DataFrame | dict[str, float],
          labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and score for each row of ``pages`` (page_id, url).

    ``rule`` is the policy's host and path, NULL if none fits; then the
    verdict is ``block`` if the score, the chance that a URL is bad, is over
    one half.  ``labelled`` holds judged examples (url, verdict); without it,
    URLs with a bad word in their host serve as such.  A URL without host has
    no words and is judged by how common bad examples are.  ``frequencies`` has
    the shares of words (word, share); a small dictionary serves as well.
    """
    shared_dir(pages.sparkSession)
    if isinstance(frequencies, dict):
        frequencies = pages.sparkSession.createDataFrame([*frequencies.items()], "word string, share double")
    urls = with_words(pages.select("url").filter("url IS NOT NULL").distinct(), frequencies).checkpoint()
    if labelled is None:
        bad = F.arrays_overlap("words", F.array(*(F.lit(f"host {word}") for word in BAD_WORDS)))
        examples = urls.select("words", bad.alias("bad"))
    else:
        examples = with_words(labelled, frequencies).select("words", (F.col("verdict") == BLOCK).alias("bad"))
    kinds = examples.agg(F.count(F.when(F.col("bad"), 1)).alias("bad"), F.count(F.when(~F.col("bad"), 1)).alias("good"),
                         F.sum(F.when(F.col("bad"), F.size("words"))).alias("bad_words"),
                         F.sum(F.when(~F.col("bad"), F.size("words"))).alias("good_words")).first()
    counts = (examples.select("bad", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count(F.when(F.col("bad"), 1)).alias("bad"), F.count(F.when(~F.col("bad"), 1)).alias("good"))
              .checkpoint())
    # One more of every word in both kinds keeps unseen combinations possible.
    different = counts.count() + 1.0
    weights = counts.select("word", (F.log((F.col("bad") + 1) / ((kinds.bad_words or 0) + different))
                                     - F.log((F.col("good") + 1) / ((kinds.good_words or 0) + different))).alias("weight"))
    prior = math.log((kinds.bad + 1) / (kinds.good + 1))
    scores = (urls.select("url", F.explode("words").alias("word")).join(weights, "word")
              .groupBy(F.col("url").alias("of_url")).agg(F.sum("weight").alias("odds")))
    host, path = host_and_path(F.col("url"))
    odds = F.coalesce("odds", F.lit(0.0)) + prior
    return (pages.select("page_id", "url").join(scores, F.col("url") == F.col("of_url"), "left")
            .withColumns({"host": host, "path": path, "score": 1 / (1 + F.exp(-odds))})
            .withColumn("policy", longest_rule(F.col("host"), F.col("path"), policies))
            .select("page_id", "host", "path", F.col("policy.rule").alias("rule"),
                    F.coalesce("policy.verdict", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                    "score"))
