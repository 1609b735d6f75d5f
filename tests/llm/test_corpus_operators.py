"""The corpus operators on small rows made up for these tests, odd rows included."""

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewflow.llm import (chat_formatting, components, decontamination, language_id, license_scans,
                          mixing, near_duplicates, quality_rules, secret_scans, token_counts, url_filters)
from brewflow.session import scratch_path

DOCS = ("doc_id long, text string, lang string, source string, size string, shard string, word string, "
        "_row string, _secrets string, _places string, _place string, content string")


def docs_of(spark, texts, sources=None, langs=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "a", "x", "y", "z", *"stuvw")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def made_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base = made_words(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    return [" ".join(base), " ".join(base).upper(), " ".join(near), None, "", " \n ", "one", "one",
            " ".join(made_words(2, 40)), " ".join(made_words(3, 20_000)), "two words", "é ü　ß"]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    texts = list(odd_texts)
    base = made_words(5, 80)
    rng = random.Random(2)
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(80)] = "w%d" % rng.randrange(10 ** 6)
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, texts), 3, 85).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    kept = near_duplicates.drop_near_duplicates(docs_of(spark, texts), 3, 85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group})


def test_rows_count_by_themselves_without_or_with_repeated_ids(spark):
    texts = {name: " ".join(made_words(seed, 60)) for seed, name in enumerate("abcdef", 20)}
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "c"), (None, "c"), (2, "d"), (2, "a"), (3, "e"), (3, "e"), (2, "f")]
    docs = spark.createDataFrame([(i, texts[name], "s") for i, name in rows], "doc_id long, text string, source string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        (i, texts[name]) for i, name in [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (3, "e"), (2, "f")])
    plan, mixed = mixing.mix(docs).collect(), mixing.mixed_documents(docs).collect()
    assert Counter(p.order for r in plan for p in r.places) == Counter(r.shard_order for r in mixed)
    assert len({r.shard_order for r in mixed if r.doc_id is None and r.text == texts["b"]} & {
        r.shard_order for r in mixed if r.doc_id is None and r.text == texts["c"]}) == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(None, 3), (200, 200), (300, 299)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {300: 299}


def test_language_is_learned_and_predicted(spark, odd_texts):
    german, english = made_words(7, 50), [w.upper().translate(str.maketrans("ABCDEFGH", "mnopqrst")) for w in made_words(8, 50)]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(40) for words in (german, english)]
    docs = docs_of(spark, texts, langs=["de", "en"] * 40)
    model = language_id.learn(docs.filter("doc_id < 40"))
    found = docs.select("lang", language_id.language(F.col("text"), model).alias("x")).select("lang", "x.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = docs_of(spark, [None, "", "123 !?", *odd_texts[:2]])
    assert [r[0].lang_pred for r in odd.orderBy("doc_id").select(language_id.language(F.col("text"), model)).collect()
            ][:3] == ["und"] * 3
    assert language_id.keep_known_languages(odd, model).columns == odd.columns
    nothing = language_id.learn(docs.limit(0))
    assert docs.limit(1).select(language_id.language(F.col("text"), nothing)).first()[0].lang_pred == "und"


def test_documents_in_unknown_languages_are_left_out(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_id.learn(docs)
    assert len(model.languages) == 4
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Minden emberi lény szabadon születik és egyenlő méltósága és joga van.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。"]
    foreign += [" ".join([text] * 2000) for text in foreign]
    kept = language_id.keep_known_languages(docs_of(spark, foreign), model)
    assert kept.count() == 0
    clean = [r.text for r in docs.filter("text IS NOT NULL").orderBy("doc_id").limit(300).collect()]
    long = (" ".join(clean) * 20)[:4_000_000]
    assert len(long) == 4_000_000
    assert language_id.keep_known_languages(docs_of(spark, [*clean, long]), model).count() == 301


def test_language_sample_is_bounded_and_distinct(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1000, "copy").otherwise(F.concat(F.lit("text "), "id")).alias("text"),
        F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("lang"))
    got = language_id.sample_texts(rows, 50).collect()
    assert Counter(r.lang for r in got) == {"common": 50, "rare": 21}
    assert len({(r.lang, r.text) for r in got}) == len(got)


def test_covered_licence_detections_are_left_out_however_many_there_are():
    rules, rng = license_scans.signature_rules(), random.Random(6)
    some = ("licensed under the mit license or apache license version 2 0 gpl general public license of copy text "
            "cc by spdx identifier bsd 3 clause all rights reserved terms lgpl v3 gnu lesser").split()
    for _ in range(100):
        text = " ".join(rng.choices(some, k=rng.randrange(40)))
        found = [(r, len(text[:m.start()].split()), len(text[:m.end()].split()))
                 for r in rules for m in r.pattern.finditer(text.encode())]
        want = {(r.label, at, to - at) for r, at, to in found if r.every_place or not any(
            s <= at and to <= e and (q.rank, e - s, r.label) > (r.rank, to - at, q.label) and q.rank >= r.rank
            for q, s, e in found if not q.every_place)}
        assert {x[:3] for x in license_scans.detect(text.encode(), rules)} == want
    mit = [rule for rule in rules if "mit" in rule.keywords.split()]
    found = license_scans.detect(b"mit license. " * 50_000, mit)
    assert [x[1] for x in found if x[0] == "mit"][-1] == 99_998


def test_benchmark_passages_are_found_despite_changed_words(spark, odd_texts):
    item, other = made_words(11, 30), made_words(12, 40)
    changed = list(item)
    changed[7] = changed[21] = "changed"
    around = made_words(13, 50)
    texts = [" ".join(around + item + around), " ".join(around + changed), " ".join(around),
             "! ".join(item).upper(), " ".join(item[:6] + other[:6]), *odd_texts]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (None, "x"), (4, "short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs_of(spark, texts), bench).collect()}
    assert {*got} == {(0, 1), (1, 1), (3, 1)}
    assert (got[0, 1].first_word, got[0, 1].n_words, got[0, 1].n_equal) == (50, 30, 30)
    assert (got[1, 1].n_words, got[1, 1].n_equal) == (30, 28)
    assert decontamination.drop_leaks(docs_of(spark, texts), bench).count() == len(texts) - 3
    assert decontamination.find_leaks(docs_of(spark, texts), bench.limit(0)).count() == 0
    short = spark.createDataFrame([(n, " ".join(around[:n])) for n in (5, 6, 7)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, [" ".join(around), " ".join(around[1:])]), short).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 6), (0, 7)}


def brute_force_passages(words, item):
    """The item laid beside the words in every way, every stretch of each summed up."""
    found = []
    for shift in range(1 - len(item), len(words)):
        beside = range(max(0, -shift), min(len(item), len(words) - shift))
        best = max(((sum(1 if item[i] == words[shift + i] else -2 for i in range(a, b)), -a, -b)
                    for a in beside for b in range(a + 1, beside.stop + 1)), default=(0, 0, 0))
        if best[0] >= min(8, len(item)):
            found.append((-best[0], shift - best[1], shift - best[2]))
    taken = []
    for total, first, end in sorted(found):
        if all(end <= a or first >= b for _, a, b in taken):
            taken.append((total, first, end))
    return sorted((first, end - first) for _, first, end in taken)


def test_benchmark_passages_match_brute_force(spark):
    rng, items, texts = random.Random(8), [], []
    for n in range(12):
        # Few different words make texts that repeat themselves, as tables do.
        items.append(rng.choices("abcdefgh"[:1 + n], k=rng.randrange(6, 24)))
    for n in range(30):
        text = made_words(n, 12) + rng.choice(items) + rng.choices("abc", k=9) + rng.choice(items) + made_words(n, 9)
        text[rng.randrange(len(text))] = "changed"
        texts.append(text)
    bench = spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate(items)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.find_leaks(
        docs_of(spark, [" ".join(x) for x in texts]), bench).collect())
    seeds = lambda words: {(m, tuple(words[i + k] for k, looks in enumerate(m) if looks == "1"))
                           for m in decontamination.MASKS for i in range(len(words) - len(m) + 1)}
    want = sorted((n, k, *found) for n, text in enumerate(texts) for k, item in enumerate(items)
                  if seeds(text) & seeds(item) for found in brute_force_passages(text, item))
    assert got == want and want


def test_long_repetitive_texts_are_compared_in_seconds(spark):
    bench = spark.createDataFrame([(1, "0 " * 1_000)], "item_id long, text string")
    docs = docs_of(spark, ["0 " * 1_000_000, "0 1 " * 100_000])
    started = time.monotonic()
    got = decontamination.find_leaks(docs, bench).collect()
    assert sorted(r.first_word for r in got) == list(range(0, 1_000_000, 1_000))
    assert time.monotonic() - started < 60


def test_secrets_are_told_from_numbers_and_words(spark, odd_texts):
    rng = random.Random(4)
    # These credentials are random characters made up for the test.
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(30)]
    texts = [f"some plain text with password={k} in it" for k in keys]
    texts += ["call %d or Thisisaverylongordinaryword now" % rng.randrange(10 ** 16, 10 ** 17) for _ in range(30)]
    docs = docs_of(spark, texts + odd_texts)
    found = secret_scans.scan(docs).collect()
    assert {r.secret for r in found if r.is_secret} == {*keys}
    clean = {r.doc_id: r for r in secret_scans.remove_secrets(docs).collect()}
    assert len(clean) == len(texts + odd_texts) and clean[0][6:] == ("z", *"stuvw")
    assert clean[0].text == f"some plain text with password={secret_scans.REMOVED} in it"
    assert all(clean[i].text == t for i, t in enumerate(texts + odd_texts) if i >= 30)
    assert secret_scans.scan(docs.limit(0)).count() == 0


def test_secrets_inside_others_and_at_several_places(spark):
    rng = random.Random(6)
    # These credentials are random characters made up for the test.
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(40)]
    texts = [f"some plain text with password={k} in it" for k in keys]
    texts += ["call %d or Thisisaverylongordinaryword now" % rng.randrange(10 ** 16, 10 ** 17) for _ in range(40)]
    texts += [f"secret={keys[0]} and secret={keys[0]}zz99 here", f"{keys[1]} {'x ' * 40}\napi_key={keys[1]}\n{'y ' * 40} {keys[1]}"]
    docs = docs_of(spark, texts)
    clean = {r.doc_id: r.text for r in secret_scans.remove_secrets(docs).collect()}
    note = secret_scans.REMOVED
    assert clean[80] == f"secret={note} and secret={note} here"
    assert clean[81] == f"{note} {'x ' * 40}\napi_key={note}\n{'y ' * 40} {note}"
    places = {(r.before, r.after) for r in secret_scans.find_candidates(docs.filter("doc_id = 81")).collect()}
    assert places == {("", " " + "x " * 9 + "x"), (("x " * 40)[-31:] + "\napi_key=", "\n" + "y " * 9 + "y"), (" " + ("y " * 40 + " ")[-39:], "")}


def test_mixture_meets_targets_and_is_repeatable(spark, odd_texts):
    rng = random.Random(3)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(900)] + odd_texts
    sources = [("a", "b", "c", None)[min(i % 9, 3)] for i in range(len(texts))]
    docs = docs_of(spark, texts, sources)
    plan = mixing.mix(docs, shards=4)
    rows = plan.collect()
    size = Counter()
    taken = Counter()
    for r in rows:
        assert r["size"] == len(re.findall(mixing.WORD, texts[r.doc_id] or "")) and len(r.places) <= 2
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.places)
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    want, free, rest = {}, {*size}, 1.5 * sum(size.values())
    while full := {s for s in free if rest * weights[s] / sum(weights[x] for x in free) > 2 * size[s]}:
        want |= {s: 2 * size[s] for s in full}
        rest -= sum(2 * size[s] for s in full)
        free -= full
    want |= {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
    for r in rows:
        assert r.source_size == size[r.source] and r.target == pytest.approx(want[r.source])
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - want[s]) <= largest for s in size)
    assert {p.shard for r in rows for p in r.places} == {0, 1, 2, 3}
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mixing.mix(docs, shards=4).collect(), key=lambda r: r.doc_id)
    assert mixing.mixed_documents(docs, shards=4).count() == sum(len(r.places) for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_splitting_tree_deals_every_block_once(spark):
    quotas = spark.createDataFrame([("a", 40), ("b", 7), (None, 0), ("c", 1)], "source string, blocks long")
    got = {}
    for r in mixing.deal_blocks(quotas, shards=5).collect():
        got.setdefault(r.source, []).extend(range(r.first_block, r.end_block))
    assert {s: sorted(b) for s, b in got.items()} == {"a": [*range(40)], "b": [*range(7)], "c": [0]}


def test_each_participant_is_the_assistant_once(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", "hello"), (1, 1, "ann", "hi <|end|>"),
            (1, 3, None, None), (2, 300, "ann", "late"), (2, None, "bob", "early"), (3, 0, "system", "alone"),
            (None, 0, "ann", "lost"), (None, 1, "bob", "lost too"), (None, 1, "bob", "lost too")]
    got = chat_formatting.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.assistant, r.text) for r in got if r.conv_id is None) == [
        ("ann", "<|assistant|>\nlost<|end|>\n"), ("bob", "<|assistant|>\nlost too<|end|>\n")]
    assert sorted((r.conv_id, r.assistant, r.part) for r in got if r.conv_id is not None) == [
        (1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (2, "ann", 0), (2, "bob", 0)]
    assert [r.text for r in got if r.conv_id == 2 and r.assistant == "ann"] == [
        "<|user bob|>\nearly<|end|>\n<|assistant|>\nlate<|end|>\n"]
    ann = next(r for r in got if (r.conv_id, r.assistant) == (1, "ann"))
    assert ann.text == ("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n"
                        "<|user bob|>\nhello<|end|>\n<|user unknown|>\n<|end|>\n")
    assert [ann.text[x.start:x.end] for x in ann.learned] == ["hi < |end|><|end|>"]


def test_licence_notices(spark, odd_texts):
    texts = ["Licensed under the Apache License, Version 2.0.", "x CC BY-NC 4.0; cc\nby", "ALL RIGHTS RESERVED",
             "GNU General Public License version 3", "general public", *odd_texts]
    got = [r[0] for r in docs_of(spark, texts).orderBy("doc_id").select(license_scans.licenses(F.col("text"))).collect()]
    labels = [[(d.label, d.first_word) for d in r.detections] for r in got]
    assert labels[0] == [("apache-2.0", 0)]
    assert labels[1] == [("cc-by", 1), ("cc-by-nc", 1), ("cc-by", 6)]
    assert labels[2] == [("reserved", 0)]
    assert labels[3] == [("gpl-3.0", 0), ("gpl", 1)]
    assert not any(labels[4:]) and got[5].n_words == 60 and got[8].n_words == 0


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT", ["mit"]), ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache-2.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["apache-2.0", "mit"]), ("the man from MIT", []),
    *((text, [label]) for text, label in {
        "GPL-2.0-only": "gpl-2.0", "GPLv3": "gpl-3.0", "LGPL-2.1-or-later": "lgpl-2.1", "LGPLv3": "lgpl-3.0",
        "AGPLv3": "agpl-3.0", "MPL-2.0": "mpl-2.0", "MPL 1.1": "mpl-1.1", "EPL-1.0": "epl-1.0", "EPL-2.0": "epl-2.0",
        "EUPL-1.2": "eupl-1.2", "OFL-1.1": "ofl-1.1"}.items()),
    *((f"SPDX-License-Identifier: {name.replace(' ', '-')}", [label]) for label, name in license_scans.IDENTIFIERS.items()),
    *((ways[0].replace(" x", " x" * 20), [label]) for label, _, body, _ in license_scans.BODIES
      for ways in [[re.sub(r"\(\?: \\S\+\)\{[0-9,]+\}\?", " x", body).replace("( or)?", " or")]])])
def test_licences_without_their_full_name(text, labels):
    found = license_scans.detect(text.encode(), license_scans.signature_rules())
    assert [d[0] for d in found] == labels


def ways_to_write(parsed):
    """What a pattern matches, with and without each optional part."""
    ways = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = ["2" if str(value[0][1]) == "CATEGORY_DIGIT" else "x" if str(value[0][0]) == "CATEGORY" else chr(value[0][1])]
        elif kind == "BRANCH":
            more = [way for branch in value[1] for way in ways_to_write(branch)]
        elif kind == "SUBPATTERN":
            more = ways_to_write(value[3])
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            more = [way * n for n in {value[0], max(value[0], 1)} for way in ways_to_write(value[2])]
        else:
            raise ValueError(kind)
        ways = [a + b for a in ways for b in more]
    return ways


def test_licence_keywords_turn_no_match_away(spark):
    rules = license_scans.signature_rules()
    patterns = [pattern for _, pattern in [*license_scans.NAMES.values(), *license_scans.ABBREVIATIONS.values()]]
    patterns += [body for _, _, body, _ in license_scans.BODIES]
    patterns += [f"license {name}" for name in license_scans.IDENTIFIERS.values()]
    texts = sorted({way for pattern in patterns for way in ways_to_write(re._parser.parse(pattern))})
    docs = docs_of(spark, texts).orderBy("doc_id").select(license_scans.licenses(F.col("text")).alias("x"))
    for text, row in zip(texts, docs.collect(), strict=True):
        want = license_scans.detect(text.encode(), rules)
        assert want and [tuple(d) for d in row.x.detections] == want, text


def test_quality_measures_match_plain_counts(spark, odd_texts):
    texts = ["a b c d e f a b c d e g\na b\na b\n \n", "one two # *x*\n" * 5, "x " * 30, *odd_texts]
    for r in quality_rules.judge(docs_of(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)} if len(words) < 1000 else set()
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len({*lines}), len(twice)), r.doc_id
        assert r.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (r.base_failed and r.kept) and 0 <= r.quality <= 1


def test_quality_agrees_with_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", F.col("quality").alias("good"))
    rows = quality_rules.judge(docs).filter("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.good) for r in rows) >= 0.97 * len(rows)


def test_urls_are_judged_by_policy_then_words(spark):
    urls = ["https://News.Example.ORG/en/2?x", "http://example.org/es/1", "http://a.example.org/en/15", None, "no url",
            "http://com", "http://cheappills.example.net/x", "http://goodnews.example.net/x", "http://goodnews.example.net/x",
            *(f"http://news.example.net/x/{i}" for i in range(5))]
    policies = [url_filters.Policy("allow", "org", "/"), url_filters.Policy("block", "example.org", "/es/"),
                url_filters.Policy("block", "example.org", "/en/1")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filters.judge(pages, policies, {"good": 0.5, "news": 0.5}).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(9)] == [
        ("news.example.org", "/en/2", "org/", "allow"), ("example.org", "/es/1", "example.org/es/", "block"),
        ("a.example.org", "/en/15", "example.org/en/1", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("com", "", None, "allow"), ("cheappills.example.net", "/x", None, "block"),
        ("goodnews.example.net", "/x", None, "allow"), ("goodnews.example.net", "/x", None, "allow")]
    assert url_filters.split_words("goodnewsgood", {"good": 1.0, "news": 1.0}, 10.0) == ["good", "news", "good"]


def test_hosts_are_split_by_rare_words_too(spark):
    letters = F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "qrstuvwxyz")
    shares = url_filters.word_frequencies(spark.range(60_000).select(F.concat_ws(" ", letters, F.lit("news")).alias("text")))
    assert shares.count() == 60_001
    # The words of 59,999 and 59,998.
    hosts = spark.createDataFrame([("vzzzzvzzzy.news",), ("",), ("1.2",)], "host string")
    got = {r.of_host: r.host_words for r in url_filters.split_hosts(hosts, shares).collect()}
    assert got == {"vzzzzvzzzy.news": ["vzzzz", "vzzzy", "news"], "": [], "1.2": []}


def test_token_totals_follow_changes_and_count_a_batch_once(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = docs_of(spark, odd_texts).select("doc_id", "source", "lang", F.lit("v1").alias("version"),
                                              token_counts.token_count(F.col("text"), ranks).alias("tokens")).cache()
    tokens = {r.doc_id: r.tokens for r in counts.collect()}
    assert tokens[3] == tokens[4] == 0 and tokens[6] == 1
    totals = token_counts.TokenTotals(spark, scratch_path(spark, "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("load", token_counts.inserted(counts))
    assert not totals.commit("load", token_counts.inserted(counts))
    totals.commit("delete", token_counts.deleted(counts.filter("doc_id = 0")))
    totals.commit("revise", token_counts.revised(counts.filter("doc_id = 8").withColumns(
        {"old_tokens": F.col("tokens"), "tokens": F.lit(5)})))
    row = totals.totals().first()
    assert (row.documents, row.tokens) == (len(tokens) - 1, sum(tokens.values()) - tokens[0] - tokens[8] + 5)
