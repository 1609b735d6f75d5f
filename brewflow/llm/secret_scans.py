"""Credentials in documents, with a random forest to drop false findings.

A broad pattern finds every long run of credential characters, most of which
are plain words, numbers and ids.  The forest, trained on labelled findings,
tells them apart by the run's length, how its characters follow each other,
how much of it words of the corpus cover, where the document lies and which
words stand around the run.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.row_keys import free_name, with_row_keys
from brewflow.session import shared_dir

#: What may be a credential: 16 characters or more, a digit or capitals among them.
START = r"(?<![A-Za-z0-9_+/-])(?=[a-z_+/-]*[A-Z0-9])"
RUN = r"[A-Za-z0-9_+/-]{16,}={0,2}"
BEFORE = 40
AFTER = 20
CREDENTIAL_WORD = r"(?i)(api.?key|secret|token|passw|pwd|credential|private|bearer|auth)"
ASSIGNED = r"[=:]\s*[\"']?$"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|docs?/|readme)"
#: Formats that issuers fix, so that a match is a credential without further signs.
ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})$"
FEATURES = ["length", "runs", "digits", "capitals", "common_pairs", "rare_pairs", "covered",
            "example_path", "path_depth", "word_before", "assigned", "word_after"]
REMOVED = "[credential removed]"


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, content, secret, path, before, after): every run with its neighbouring
    text, once for each different neighbourhood in a document.  ``content`` is a hash
    of the text, which tells documents without doc_id apart.
    """
    # Each match looks back and ahead without taking that text from its neighbours.
    around = rf"{START}(?=[A-Za-z0-9_+/-]{{16}})(?<=(^.{{0,{BEFORE - 1}}}|.{{{BEFORE}}}))({RUN})(?=(.{{0,{AFTER}}}))"
    before, secret, after = (F.regexp_extract_all("text", F.lit(f"(?s){around}"), F.lit(group)) for group in (1, 2, 3))
    return (docs.select("doc_id", F.xxhash64("text").alias("content"), F.col(path).cast("string").alias("path"),
                        F.explode(F.array_distinct(F.arrays_zip(
                            before.alias("before"), secret.alias("secret"), after.alias("after")))).alias("found"))
            .select("doc_id", "content", "found.secret", "path", "found.before", "found.after"))


def word_pieces(text: Column) -> Column:
    """Runs of 4 to 12 letters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,12}"), F.lit(0))


def corpus_words(docs: DataFrame, least: int = 3) -> DataFrame:
    """Words of 4 to 12 letters that stand in the texts ``least`` times or more."""
    return (docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
            .filter("length(word) BETWEEN 4 AND 12")
            .groupBy("word").agg(F.count("*").alias("times")).filter(F.col("times") >= least))


def letter_pairs(words: DataFrame) -> DataFrame:
    """How usual each pair of letters is in the words: at most 676 rows."""
    pairs = F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    counts = words.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return counts.select("pair", (F.col("n") * 676 / F.sum("n").over(Window.partitionBy())).alias("usual"))


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates; ``words`` is the dictionary (word)."""
    length = F.length("secret")
    plain = F.regexp_count("secret", F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    distinct = candidates.select("secret").distinct()
    covered = (distinct.select("secret", F.explode(word_pieces(F.col("secret"))).alias("word"))
               .join(words.select("word"), "word")
               .groupBy("secret").agg(F.sum(F.length("word")).alias("in_words")))
    two = F.expr("transform(sequence(1, length(secret) - 1), i -> lower(substring(secret, i, 2)))")
    follow = (distinct.select("secret", F.explode(two).alias("pair"))
              .join(F.broadcast(letter_pairs(words)), "pair", "left")
              .groupBy("secret").agg(F.avg((F.col("usual") >= 1).cast("double")).alias("common"),
                                     F.avg(F.coalesce(F.col("usual") < 0.1, F.lit(True)).cast("double")).alias("rare")))
    facts = distinct.join(covered, "secret", "left").join(follow, "secret", "left")
    columns = {
        "length": length, "runs": plain / length,
        "digits": F.regexp_count("secret", F.lit("[0-9]")) / length,
        "capitals": F.regexp_count("secret", F.lit("[A-Z]")) / length,
        "common_pairs": F.coalesce("common", F.lit(0.0)), "rare_pairs": F.coalesce("rare", F.lit(1.0)),
        "covered": F.coalesce(F.col("in_words") / length, F.lit(0.0)),
        "example_path": F.coalesce(F.col("path").rlike(EXAMPLE_PATH), F.lit(False)),
        "path_depth": F.coalesce(F.regexp_count("path", F.lit("/")), F.lit(0)),
        "word_before": F.col("before").rlike(CREDENTIAL_WORD), "assigned": F.col("before").rlike(ASSIGNED),
        "word_after": F.col("after").rlike(CREDENTIAL_WORD)}
    return (candidates.join(facts, "secret")
            .withColumns({name: value.cast("double") for name, value in columns.items()})
            .drop("in_words", "common", "rare"))


def label_by_format(findings: DataFrame) -> DataFrame:
    """Labels for findings that nobody has reviewed.

    1: an issuer's format, or letters and digits mixed and assigned to a
    credential's name.  0: only letters or only digits, and no such name nearby.
    All others stay without a label.
    """
    secret, named = F.col("secret"), F.col("before").rlike(CREDENTIAL_WORD)
    mixed = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return findings.withColumn("label", F.when(
        secret.rlike(ISSUED) | (mixed & named & F.col("before").rlike(ASSIGNED)), 1.0).when(
        secret.rlike("^([A-Za-z_+/-]+|[0-9_+/=-]+)$") & ~named, 0.0))


def train(labelled: DataFrame, sample: int = 20_000) -> RandomForestClassificationModel | None:
    """A forest from at most ``sample`` described findings with a ``label`` of 0 or 1.

    Half of the sample at most is of either kind.  None if one kind is missing.
    """
    order = F.xxhash64("secret")
    kinds = [labelled.filter(F.col("label") == kind).orderBy(order, "secret", *FEATURES).limit(sample // 2)
             for kind in (0.0, 1.0)]
    rows = kinds[0].union(kinds[1]).select("label", *FEATURES).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="features", numTrees=30, maxDepth=6, seed=1).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def scan(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source",
         least: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text, and the column named by ``path``).

    Returns doc_id, secret, path, before, after, probability and is_secret.
    ``labelled`` holds reviewed findings (secret, path, before, after, label);
    without it, findings of ``docs`` are labelled by their format.  If those
    are all of one kind, no forest can be trained and the format decides alone:
    a finding is a credential if ``label_by_format`` says so.  A run that stands at
    several places of a document is judged at each; the most suspicious place counts
    and is returned.  NULL and empty texts have no candidates; a NULL path counts as
    an ordinary one.  Rows that repeat a doc_id and its text count once.
    """
    shared_dir(docs.sparkSession)
    words = corpus_words(docs).checkpoint()
    found = describe(find_candidates(docs, path).checkpoint(), words).checkpoint()
    examples = label_by_format(found) if labelled is None else describe(labelled, words)
    model = train(examples)
    if model is None:
        scored = label_by_format(found).withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
        scored = model.transform(ready).withColumn("probability", vector_to_array("probability")[1])
    worst = F.max(F.struct("probability", "before", "after"))
    return (scored.groupBy("doc_id", "content", "secret", "path").agg(worst.alias("worst"))
            .select("doc_id", "secret", "path", "worst.before", "worst.after", "worst.probability",
                    (F.col("worst.probability") >= least).alias("is_secret")))


def remove_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by a note; all rows stay."""
    rows, row = with_row_keys(docs)
    secrets = free_name(docs, "_secrets")
    # The longest first, as one credential may be part of another.
    longest = F.sort_array(F.collect_set(F.struct(F.length("secret"), "secret")), asc=False)
    found = (scan(rows.withColumn("doc_id", F.col(row)), **options).filter("is_secret")
             .groupBy(F.col("doc_id").alias(row)).agg(longest["secret"].alias(secrets)))
    cleaned = F.aggregate(secrets, F.col("text"), lambda text, s: F.replace(text, s, F.lit(REMOVED)))
    return (rows.join(found, row, "left")
            .withColumn("text", F.when(F.col(secrets).isNull(), F.col("text")).otherwise(cleaned))
            .select(*docs.columns))
