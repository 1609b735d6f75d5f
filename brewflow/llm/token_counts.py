"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A change to the corpus adds signed counts: a new document its tokens, a deleted
one their negative, a revised one the difference.  Totals are sums over all
batches of changes, so no document is counted again for them.  A batch counts
once, however often it is committed.
"""

from __future__ import annotations

import base64
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How text is cut before byte pairs are merged; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BY = ["source", "lang", "version"]
TOTALS = "source string, lang string, version string, documents long, tokens long"


def token_count(text: Column, ranks_file: str) -> Column:
    """Tokens of a whole text (NULL: 0) under a tiktoken rank file, which only
    the driver needs to be able to read."""
    with open(ranks_file, "rb") as file:
        lines = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        import tiktoken

        if not ready:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
            ready.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return pa.array([len(ready[0].encode_ordinary(x.as_py() or "")) for x in texts], pa.int64())

    ready: list = []
    return count(text)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents (source, lang, version, tokens)."""
    return counts.select(*BY, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that went, with the counts they had."""
    return counts.select(*BY, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(counts: DataFrame) -> DataFrame:
    """Changes for documents whose count was ``old_tokens`` and is ``tokens`` now."""
    return counts.select(*BY, F.lit(0).alias("documents"), (F.col("tokens") - F.col("old_tokens")).alias("tokens"))


class TokenTotals:
    """A folder of committed batches: sums of changes, and a record of which count.

    A batch's sums are written first, under a name of their own, and a record
    that points to them last.  A job that fails in between leaves sums that
    nothing points to; of two records for one batch, the first by name counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> DataFrame:
        kind = "batch string, attempt string"
        self.spark.createDataFrame([], kind).write.mode("append").parquet(f"{self.path}/commits")
        return self.spark.read.schema(kind).parquet(f"{self.path}/commits")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it had been committed before."""
        if not self._commits().filter(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        (changes.groupBy(*BY).agg(F.sum("documents").cast("long").alias("documents"),
                                  F.sum("tokens").cast("long").alias("tokens"))
         .write.parquet(f"{self.path}/sums/attempt={attempt}"))
        (self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/commits"))
        return True

    def totals(self) -> DataFrame:
        """source, lang, version, documents and tokens; a NULL source or language
        is a group of its own, and groups without documents are left out."""
        counted = self._commits().groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
        if counted.isEmpty():
            return self.spark.createDataFrame([], TOTALS)
        sums = self.spark.read.schema(f"{TOTALS}, attempt string").parquet(f"{self.path}/sums")
        return (sums.join(F.broadcast(counted), "attempt", "left_semi").groupBy(*BY)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents > 0"))
