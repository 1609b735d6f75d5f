"""The whole way from documents to a mixture, on small tables made up for these tests."""

import random

import pytest

import corpus_pipeline
from brewflow.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, shard string, component_id string"


def sentence(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    item = sentence(rng, "abcdefgh", 30)
    # A credential made up for the test.
    secret = "".join(rng.choices("0123456789abcdef", k=32))
    texts = [sentence(rng, ("abcdefgh", "mnopqrst")[i % 2]) for i in range(40)]
    texts += [texts[0], texts[1].upper(), f"{texts[2]} {item}", f"{sentence(rng, 'abcdefgh')} password={secret}",
              None, "", "12 34 !?", sentence(rng, "abcdefgh", 20_000)]
    rows = [(i, t, ("de", "en")[i % 2] if i < 40 else None, ("a", "b", None)[i % 3], "x", "y")
            for i, t in enumerate(texts)]
    return rows + [rows[5], (None, sentence(rng, "mnopqrst"), None, None, None, None)], item, secret


def write_tables(spark, docs, items):
    path = scratch_path(spark, "made-up-corpus")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_drop_what_they_should_and_keep_the_rest(spark, corpus):
    docs, item, secret = corpus
    path = write_tables(spark, docs, [(1, item), (2, None)])
    kept = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, path).checkpoint()
        assert kept.columns == [c.split()[0] for c in DOCS.split(", ")], name
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {*range(40), 43, 47, None}
    assert all(secret not in r.text for r in rows)
    assert {r.text for r in rows if r.doc_id != 43} <= {text for _, text, *_ in docs}


def test_run_gives_a_mixture_of_both_and_of_nothing(spark, corpus):
    docs, item, _ = corpus
    mixture = corpus_pipeline.run(spark, write_tables(spark, docs, [(1, item)])).collect()
    assert {r.doc_id for r in mixture} <= {*range(40), 43, 47, None} and len(mixture) > 10
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0


def test_languages_share_a_source_alike_whatever_the_labels_say(spark, corpus):
    rng = random.Random(6)
    # Made-up texts in two alphabets: four in five are "de", most without a label.
    texts = [sentence(rng, "mnopqrst" if i % 5 == 0 else "abcdefgh") for i in range(200)]
    rows = [(i, t, (None if i % 3 else ("de", "en")[i % 5 == 0]), "a", None, None) for i, t in enumerate(texts)]
    path = write_tables(spark, rows, [(1, None)])
    known = corpus_pipeline.known_languages(spark, spark.read.parquet(f"{path}/documents.parquet"), path).checkpoint()
    assert {r.doc_id: r.lang for r in known.collect()} == {i: ("de", "en")[i % 5 == 0] for i in range(200)}
    taken = [r.lang for r in corpus_pipeline.mixture(spark, known, path).collect()]
    # Half of 300 each would be 150; "en" has 40 documents and gives them twice at most.
    assert abs(taken.count("en") - 80) <= 1 and abs(taken.count("de") - 220) <= 1
