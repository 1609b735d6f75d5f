"""The operators applied to a folder of corpus tables.

The folder holds one Parquet dataset per table: ``documents`` (doc_id, text,
lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``conversations`` (conv_id, turn, role, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.llm import (byte_tokens, chat_formatting, decontamination, language_id, license_scans,
                          merkle_manifest, mixing, near_duplicates, quality_rules, secret_scans,
                          token_alignment, token_counts, url_filters)
from brewflow.session import scratch_path
from brewflow.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credential candidates in the documents, with the forest's verdict."""
    return secret_scans.scan(read_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mixture to target weights takes."""
    plan = mixing.mix(read_table(spark, tables, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("places")).alias("taken"), "source", "places")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the CRC-32 of their id's digits."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = language_id.learn(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the documents."""
    return decontamination.find_leaks(read_table(spark, tables, "documents"),
                                      read_table(spark, tables, "benchmark"))


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return chat_formatting.perspectives(read_table(spark, tables, "conversations"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", license_scans.licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    phrases = F.filter("detections", lambda d: d["every_place"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(
        places, lambda d: d["label"]))), ",")
    starts = F.transform(phrases, lambda d: d["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
        "detections")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    return quality_rules.judge(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


URL_POLICIES = [
    url_filters.Policy("allow", "org", "/"),
    url_filters.Policy("block", "example.org", "/es/"),
    url_filters.Policy("block", "example.org", "/en/1"),
    url_filters.Policy("allow", "com", "/fr/"),
    url_filters.Policy("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to crawl, by their URLs."""
    pages = read_table(spark, tables, "pages")
    text = pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text"))
    return url_filters.judge(pages, URL_POLICIES, url_filters.word_frequencies(text))


def token_totals(spark: SparkSession, tables: str, ranks_file: str | None = None) -> DataFrame:
    """Token totals of the corpus after its toxic documents were deleted and those
    of low quality lost their stray symbols: three batches of changes."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    version = F.lit(os.path.basename(ranks_file)).alias("version")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    # Both counts come from one pass, so that texts never leave their tasks.
    cleaned = F.translate("text", quality_rules.SYMBOLS, "")
    changes = cleaned != F.col("text")
    counts = (docs.select("doc_id", "source", "lang", version, changes.alias("changes"),
                          token_counts.token_count(F.col("text"), ranks_file).alias("tokens"),
                          token_counts.token_count(F.when(changes, cleaned), ranks_file).alias("cleaned"))
              .checkpoint())
    toxic = labels.filter("toxic = 1").select("doc_id").distinct()
    poor = labels.filter("quality = 0 AND NOT toxic <=> 1").select("doc_id").distinct()
    changed = (counts.filter("changes").join(poor, "doc_id")
               .select("source", "lang", "version", F.col("tokens").alias("old_tokens"),
                       F.col("cleaned").alias("tokens")))
    totals = token_counts.TokenTotals(spark, scratch_path(spark, "token-totals"))
    totals.commit("load", token_counts.inserted(counts))
    totals.commit("delete toxic", token_counts.deleted(counts.join(toxic, "doc_id")))
    totals.commit("clean symbols", token_counts.revised(changed))
    return totals.totals()


def token_links(spark: SparkSession, tables: str, tokenizer_file: str | None = None,
                model_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer cover each document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return token_alignment.link_statistics(read_table(spark, tables, "documents"),
                                           tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"),
                                           model_file or os.path.join(folder, "piece_bpe_32k.model"))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's proof under one digest of the corpus, tried on a copy in which
    a seventh of the documents claim a character more than they have."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    digest = lambda n_chars: merkle_manifest.row_digest(
        F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaf, n_chars = digest(F.col("n_chars")), F.col("n_chars")
    leaves = read_table(spark, tables, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(changed, digest(n_chars + 1)).otherwise(leaf).alias("claimed"))
    return merkle_manifest.build(leaves, "lang").verify()


def document_tokens(spark: SparkSession, tables: str, ranks_file: str | None = None) -> DataFrame:
    """Each document's token ids, and what they decode to, as digests."""
    tokenizer = byte_tokens.ByteTokenizer(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return (read_table(spark, tables, "documents")
            .select("doc_id", tokenizer.fingerprints(F.col("text")).alias("found")).select("doc_id", "found.*"))
