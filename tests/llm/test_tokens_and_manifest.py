"""Token encoding, token alignment and the Merkle manifest against plain versions of each."""

import base64
import bisect
import os
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brewflow.llm import byte_tokens, jobs, merkle_manifest, token_alignment
from brewflow.llm.token_counts import PATTERN
from brewflow.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, block string, tree string, node string"
FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for these tests: no text, only spaces, unusual characters, special tokens' strings, one very long.
TEXTS = [None, "", " ", "\n\n  \t x", "plain words", "plain words", "¿Qué? 𝒳 日本語 ▁ ß́", "<|endoftext|> <s> <unk>",
         "a" * 3000, "word's  and  10000 spaces" + " " * 10_000 + "end", "long text, in parts. " * 27_000, "\x00\x7f "]


@pytest.fixture(scope="module")
def odd_tables(spark):
    path = scratch_path(spark, "odd-texts")
    rows = [(i, t, ("de", None, "en")[i % 3], "a", len(t or "") or None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[4], (None, "no id", "de", None, 5, None, None, None)], DOCS).write.parquet(
        f"{path}/documents.parquet")
    return path


def documents(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet"))


@pytest.fixture(scope="module", params=["made up", "recorded"])
def tables(request, odd_tables, odd):
    return odd_tables if request.param == "made up" else odd


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, tables):
    ranks_file = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for row in documents(spark, tables).collect():
        ids = plain.encode_ordinary(row.text or "")
        want[row.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
             sha256((row.text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, jobs.document_tokens(spark, tables).collect())) == want


def test_places_and_parts_of_characters(spark):
    tokenizer = byte_tokens.ByteTokenizer(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    text = "ab 𝒳 日"
    rows = (spark.createDataFrame([(text,), (None,)], "text string").select("text", tokenizer.encode(F.col("text")).alias("ids"))
            .select("ids", tokenizer.places(F.col("text"), F.col("ids")).alias("places"),
                    tokenizer.decode_text(F.col("ids")).alias("back"),
                    tokenizer.decode_text(F.slice("ids", 1, F.greatest(F.size("ids") - 1, F.lit(0)))).alias("cut"),
                    tokenizer.decode(F.array(F.lit(-5), F.lit(10 ** 6))).alias("unknown")).collect())
    assert rows[0].back == text and rows[1].back == "" and rows[1].places == [] and bytes(rows[0].unknown) == b""
    assert text.startswith(rows[0].cut.rstrip("�"))
    covered = [i for place in rows[0].places for i in range(place.start, place.end)]
    assert sorted({*covered}) == list(range(len(text))) and covered == sorted(covered)
    assert len(covered) > len(text)


def pieces_of_both():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte = {character: i for i, character in enumerate(byte_tokens.byte_characters())}

    def bytes_of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(text):
        """(first byte, last byte + 1, id) of every token of both; none if a text comes back changed."""
        sides = []
        for ids, to_bytes in ((a.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in a.id_to_token(i))),
                              (b.encode(text), bytes_of_b)):
            tokens, end, data = [], 0, b""
            for i in ids:
                data += to_bytes(i)
                tokens.append((end, len(data), i))
                end = len(data)
            sides.append(tokens if data == f" {text}".encode() else None)
        return sides if text and None not in sides else ([], [])

    return encode


def test_links_and_groups_match_a_plain_comparison(spark, tables):
    encode, docs = pieces_of_both(), documents(spark, tables).filter("length(text) < 100000 OR text IS NULL").collect()
    path = scratch_path(spark, "shorter")
    spark.createDataFrame(docs, documents(spark, tables).schema).write.parquet(f"{path}/documents.parquet")
    rows, held = [], Counter()
    for doc in docs:
        a, b = encode(doc.text or "")
        starts = [start for start, _, _ in b]
        links = [(i, j) for start, end, i in a for _, last, j in b[max(bisect.bisect_right(starts, start) - 1, 0):
                                                                  bisect.bisect_left(starts, end)] if last > start]
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for _, end, i in tokens:
                groups[bisect.bisect_left(cuts, end)][side].append(str(i))
        written = ";".join("|".join(",".join(side) for side in group) for group in groups)
        rows.append((doc.doc_id, len(a), len(b), len(cuts), links, written))
        held.update({*links})
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    want = Counter((doc_id, n_a, n_b, n_cuts, len(links), sum(held[x] == best[x[0]] for x in links),
                    sum(held[x] for x in links), sha256(written.encode()).hexdigest() if written else "")
                   for doc_id, n_a, n_b, n_cuts, links, written in rows)
    assert Counter(tuple(r[name] for name in (
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
        for r in jobs.token_links(spark, path).collect()) == want
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    groups = Counter()
    for r in token_alignment.align(documents(spark, path), *files).collect():
        pairs = zip([0, *r.a_ends], r.a_ends, [0, *r.b_ends], r.b_ends)
        groups[r.doc_id, ";".join(f"{','.join(map(str, r.a[i:j]))}|{','.join(map(str, r.b[k:m]))}" for i, j, k, m in pairs)] += 1
    assert groups == Counter((row[0], row[-1]) for row in rows)


def test_a_very_long_text_is_aligned_in_parts(spark, odd_tables):
    row = jobs.token_links(spark, odd_tables).filter("doc_id = 10").first()
    a, b = pieces_of_both()(TEXTS[10])
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert row.n_groups == len({end for _, end, _ in a} & {end for _, end, _ in b})


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb_plainly(leaves):
    """All levels of a tree, and the way up from each leaf: (sibling lies left, sibling)."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    ways = [[(bool(i >> k & 1), level[i >> k ^ 1] if (i >> k ^ 1) < len(level) else "")
             for k, level in enumerate(levels[:-1])] for i in range(len(leaves))]
    return levels[-1][0], ways


def test_proofs_match_plain_trees(spark, tables):
    groups = defaultdict(list)
    for r in documents(spark, tables).collect():
        def leaf(more):
            values = [r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text]
            return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        groups[r.lang].append((r.doc_id, leaf(0), leaf(changed)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda x: (x[0] is not None, x))
        trees[name] = climb_plainly([leaf for _, leaf, _ in groups[name]])
    root, tops = climb_plainly([trees[name][0] for name in names])
    want = Counter()
    for name, top in zip(names, tops):
        subroot, ways = trees[name]
        for (doc_id, leaf, folded), way in zip(groups[name], ways):
            for left, sibling in way + top:
                folded = digest(sibling, folded) if left else digest(folded, sibling)
            want[doc_id, leaf, subroot, root, digest(*(x for _, x in way + top)), folded, folded == root] += 1
    assert Counter(map(tuple, jobs.document_proofs(spark, tables).collect())) == want


@pytest.mark.parametrize("n", [0, 1, 2, 1023, 1025, 2049])
def test_trees_of_any_size(spark, n):
    leaves = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                   merkle_manifest.row_digest(F.col("id")).alias("leaf"))
    manifest = merkle_manifest.build(leaves.withColumn("claimed", F.col("leaf")), "lang")
    rows = manifest.verify().collect()
    assert len(rows) == n and all(r.verified for r in rows)
    if n:
        assert manifest.root.hex() == climb_plainly([digest(f"{len(str(i))}:{i}") for i in range(n)])[0]


@pytest.mark.parametrize("job", [jobs.document_tokens, jobs.token_links, jobs.document_proofs])
def test_no_documents_give_no_rows(spark, odd_tables, job):
    path = scratch_path(spark, "no-documents")
    documents(spark, odd_tables).limit(0).write.parquet(f"{path}/documents.parquet")
    assert job(spark, path).count() == 0
