"""The text operators against brute-force versions on small tables; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import bpe, fingerprints, license_scan, line_dedup, packing, piece_counts, similar_texts, topk, toxicity, warc
from tideline.llm.common import split_by_ids
from tideline.llm.components import connected_components

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")
# columns that operators use inside, as extra columns of the caller
SCHEMA = "doc_id long, text string, row string, keys int, component int"
LONG = "word " * 30_000 + "x" * 70_000
TEXTS = [
    (1, "Shared line of text\nfirst alone here\n\nshort"), (2, "  SHARED line of text\t\nsecond alone here"), (3, None), (4, ""),
    (5, "Shared line of text\nfirst alone here\n\nshort"), (6, "a  b \n c  d 'll 12  \U0001F600"), (7, LONG), (7, LONG), (None, "Shared line of text\nno id"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 1, 2) for i, t in TEXTS], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines_stay_in_the_first_document(docs, empty):
    rows = line_dedup.drop_repeated_lines(docs, filter_bits=1 << 19).orderBy("doc_id").collect()
    kept = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows}
    assert len(rows) == len(TEXTS) and rows[0]["row"] == "r"
    assert kept[1] == (TEXTS[0][1], 4, 0)
    assert kept[2] == ("second alone here", 2, 1)
    assert kept[3] == kept[4] == ("", 1, 0)
    assert kept[5] == ("\nshort", 4, 2)
    assert kept[7] == (LONG, 1, 0)
    assert kept[None] == ("no id", 2, 1)
    assert line_dedup.drop_repeated_lines(empty, filter_bits=1 << 19).count() == 0


def test_rows_split_by_ids(spark):
    rows = spark.range(2000).withColumn("id", F.when(F.col("id") < 1999, F.col("id")))
    ids = spark.createDataFrame([(3,), (1500,), (None,)], "doc long")
    for bits, most in ((1 << 27, 3), (64, 2000)):
        may, others = (sorted(str(r[0]) for r in part.collect()) for part in split_by_ids(rows, F.col("id"), ids, bits))
        assert len(may) + len(others) == 2000 and {"3", "1500", "None"} <= set(may) and len(may) <= most
    may, others = split_by_ids(rows, F.col("id"), ids.limit(0))
    assert may.count() == 0 and others.count() == 2000


def test_full_filters_change_nothing(docs):
    """With far too few bits every line is a suspect, and the result is the same."""
    wide, narrow = (line_dedup.drop_repeated_lines(docs, filter_bits=b).select("doc_id", "text") for b in (1 << 19, 8))
    assert sorted(map(str, wide.collect())) == sorted(map(str, narrow.collect()))


def test_fingerprints_locate_edits():
    text = "One here. Two here.\nThree here.\n\nFour here.\nFive here."
    edited = text.replace("Four", "4")
    one, other = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert fingerprints.differing_paragraphs(one, other) == [3]
    assert 0.5 < fingerprints.likeness(one, other) < 1 == fingerprints.likeness(one, fingerprints.fingerprint(text))
    assert fingerprints.likeness(one, fingerprints.fingerprint("Quite another text.")) == 0
    assert len({fingerprints.fingerprint(t) for t in ("", "\n", "\n\n", "a", "a\n", "a\n\n", "a\n\n\n")}) == 7
    # equal sections are passed over, also where one comes twice and a paragraph of it stands elsewhere
    parts = ["One.\nTwo.\n\n", "Three.\n\n", "One.\nTwo.\n\n", "Two.\n"]
    one, other = fingerprints.fingerprint("".join(parts)), fingerprints.fingerprint("".join([parts[0], *parts[2:]]))
    assert fingerprints.differing_paragraphs(one, other) == [3, 4] and fingerprints.differing_paragraphs(other, one) == []


def test_likeness_counts_common_sentences():
    rng = random.Random(3)
    for _ in range(200):
        one, other = (rng.choices(["A.", "B.", "C.", "\n"], k=rng.randint(1, 12)) for _ in range(2))
        expected = 1 if one == other else 2 * (Counter(one) & Counter(other)).total() / (len(one) + len(other))
        assert fingerprints.likeness(*[fingerprints.fingerprint("".join(x)) for x in (one, other)]) == pytest.approx(expected)


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_next_document_wraps_round(spark, slices, empty):
    ids = random.Random(1).sample(range(1000), 60)
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(5)
    rows = fingerprints.with_next(table, slices=slices).collect()
    assert all((r["fingerprint"], r["next_fingerprint"]) == tuple(map(fingerprints.fingerprint, (r["text"], r["next_text"]))) for r in rows)
    got = {r["doc_id"]: r["next_text"] for r in rows}
    ids.sort()
    assert got == {i: f"text {n}" for i, n in zip(ids, ids[1:] + ids[:1])}
    assert fingerprints.with_next(empty).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_runs_fill_sequences_without_gaps(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 64): rng.randint(1, 60) for _ in range(40)}
    used, ranks = {}, {}
    for length, first, last, sequence, offset in packing.plan_runs(counts, 64):
        for k in range(last - first + 1):
            used.setdefault(sequence + k, []).append((offset, length))
            ranks.setdefault(length, []).append(first + k)
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in counts.items()}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    spaces = []  # best fit, piece by piece
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        best = min((i for i, free in enumerate(spaces) if free >= length), key=spaces.__getitem__, default=None)
        if best is None:
            spaces.append(64 - length)
        else:
            spaces[best] -= length
    assert len(used) == len(spaces)


@needs_ranks
def test_packed_pieces_give_the_texts_back(docs, empty):
    pieces = packing.pack_pieces(packing.cut_into_pieces(docs, RANKS, 2, 128), 128).collect()
    encoding = bpe.load_encoding(RANKS)
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(pieces)
    for doc_id in (1, 2, 3, 6):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(p["token_ids"] for p in own), "<u4").tolist()
        assert ids[-1] == 2 and encoding.decode(ids[:-1]) == (dict(TEXTS)[doc_id] or "")
        assert all(p["length"] == 128 for p in own[1:])
    assert packing.pack_pieces(packing.cut_into_pieces(empty, RANKS, 2, 128), 128).count() == 0


@needs_ranks
def test_encoding_equals_that_of_whole_texts(docs, empty):
    encoding = bpe.load_encoding(RANKS)
    rows = bpe.decode_tokens(bpe.encode_texts(docs, RANKS), RANKS).collect()
    for r in rows:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == encoding.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "") and r["n_tokens"] == len(r["token_ids"]) // 4
    assert len(rows) == len(TEXTS) and bpe.encode_texts(empty, RANKS).count() == 0


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(3)
    vocabulary = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"abcd", b"bcab", b" ab", b"cc", b"dab"]
    pieces = set(vocabulary)

    def greedy(word: bytes) -> int:
        at = n = 0
        while at < len(word):
            at += next(k for k in range(5, 0, -1) if word[at:at + k] in pieces and at + k <= len(word))
            n += 1
        return n

    texts = [bytes(rng.choice(b"abcd \n") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    offsets = np.cumsum([0, *map(len, texts)])
    words, counts = piece_counts.PieceCounter(vocabulary).count(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert words.tolist() == [len(t.split()) for t in texts]
    assert counts.tolist() == [sum(greedy(b" " + w) for w in t.split()) for t in texts]


def jaccard(a: str, b: str) -> float:
    def cut(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    return len(cut(a) & cut(b)) / len(cut(a) | cut(b))


def test_similar_texts_equal_all_pairs(spark, empty):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(12)]
    for text in texts[:4]:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(80)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    table = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (None, texts[0]), (0, texts[0])], "doc_id long, text string")
    links = {i: {j for j in range(len(texts)) if j != i and jaccard(texts[i], texts[j]) >= 0.8} for i in range(len(texts))}

    def smallest(i):
        seen, edge = {i}, {i}
        while edge:
            edge = set().union(*(links[x] for x in edge)) - seen
            seen |= edge
        return min(seen)

    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts.similar_texts(table, bucket_size=4).collect()}
    assert got == {i: (smallest(i), len(links[i])) for i in links} | {900: (900, 0), 901: (901, 0)}
    assert similar_texts.similar_texts(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_toxicity_learns_stems_from_labels(spark, empty):
    """Held-out accuracy on invented words, of which only some beginnings mark a text as toxic."""
    rng = random.Random(9)
    plain = ["".join(rng.choices("abdegiklmnorstu", k=rng.randint(4, 9))) for _ in range(3000)]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=40)
        if toxic := i % 6 == 0:
            words[3:5] = ["zvequ" + rng.choice(plain), "zlowei" + rng.choice(plain)]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert sum((r["score"] >= 0.7) == (r["toxic"] == 1) for r in scored) >= 0.98 * len(scored)
    none = toxicity.fit_toxicity(empty, table.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(empty, none).count() == 0
    assert none.score({"idiot", "moron"}) > 0.9 > 0.1 > none.score(set())


@pytest.mark.parametrize("stretch,at_once", [(1.0, 2048), (9.0, 2048), (1.0, 4)])
def test_top_products_equal_all_products(spark, stretch, at_once):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) * np.exp(stretch * rng.random((300, 1)) / 3)
    vectors[20:40] = vectors[20]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)] + [(500, None, 1), (510, [float("nan")] * 8, 1), (520, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket int")
    got = {tuple(r) for r in topk.top_products(table, F.col("vec_id") % 10 == 0, 5, bucket_size=50, queries_at_once=at_once).collect()}
    whole = np.floor(256 * np.vstack([vectors, np.zeros((1, 8))])).astype(int)
    ids = np.array([*range(300), 520])
    want = set()
    for i, query in zip(ids, whole):
        if i % 10 == 0:
            scores = whole @ query
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert got == want


@pytest.mark.parametrize("split", [100, 1000, 1 << 20])
def test_archives_round_trip(spark, split):
    rng = random.Random(4)
    noise = base64.b85encode(rng.randbytes(3000)).decode()
    pages = [(1, "u1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u\r\n3", None), (4, "u4", noise), (5, "u5", ""), (6, "u6", "\x1f\x08é" * 99)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, warc.archive_folder(spark))
    got = {r["record_id"]: r for r in warc.read_archives(spark, files, split).collect()}
    assert {i: r["record_type"] for i, r in got.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "response", "5": "revisit", "6": "response"}
    assert got["2"]["refers_to"] == "1" and got["5"]["refers_to"] == "3" and got["3"]["target_uri"] == "u 3"
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record = got[str(page_id)]
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record["payload"] is None or bytes(record["payload"]) == payload
    assert warc.read_archives(spark, warc.write_archives(table.limit(0), warc.archive_folder(spark))).count() == 0


def test_license_notices(spark, empty):
    notice = license_scan.NOTICES[2][1]
    edited = notice.replace("hereby granted", "granted").replace("person", "other person")
    far = " ".join(["internationalisation"] * 3)
    thinned = notice.replace("charge,", f"charge {far}").replace("copy", f"copy {far}")
    texts = [(1, "Released under the MIT License. Under the mit-license!"), (2, "CC BY-NC cc by nc 4.0"), (3, None), (4, "mit license"),
             (5, "Notice: " + edited), (6, "Apache License, Version 2.0"), (6, "Apache License, Version 2.0"), (None, "under the MIT License"), (7, LONG),
             (8, thinned), (9, "/* " + license_scan.NOTICES[-1][1].replace("Anyone is", "You are") + " */")]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = {r["doc_id"]: [(s["start"], s["label"], s["exact"]) for s in r["spans"]] for r in rows}
    assert found == {1: [(1, "mit", True), (5, "mit", True)], 2: [(0, "cc-by-nc", True), (3, "cc-by-nc", True)], 3: [], 4: [],
                     5: [(3, "mit", False)], 6: [(0, "apache-2", True)], None: [(0, "mit", True)], 7: [],
                     8: [], 9: [(0, "unlicense", False)]}
    assert len(rows) == len(texts) and license_scan.scan_licenses(empty).count() == 0


def test_plain_pattern_is_only_for_single_spaces():
    assert bpe.WIDE_SPACE.search("a \nb") and not bpe.WIDE_SPACE.search("a b\nc")
    assert "".join(bpe.safe_parts(LONG, 1000)) == LONG


@pytest.mark.parametrize("scheme", ["s3", "s3a", "S3A", "s3n"])
def test_archives_on_s3(scheme):
    system, path = warc.file_system(f"{scheme}://bucket/archives?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/archives")


def test_similar_sets_meet_as_often_as_promised(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pair in range(400):
        one = rng.integers(0, 1 << 31, similar_texts.COORDINATES)
        other = np.where(rng.random(len(one)) < 0.8, one, one + 1)
        rows += [(2 * pair, one.tolist()), (2 * pair + 1, other.tolist())]
    sets = spark.createDataFrame(rows, "id long, sketch array<int>")
    # buckets of one set only are never reached by a pair, so that every split is made
    met = similar_texts.chosen_paths(sets, 0.8, similar_texts.runs_for(0.99, 0.8, 4), 1, 4)
    pairs = met.groupBy("node", F.floor(F.col("id") / 2).alias("pair")).agg(F.count_distinct("id").alias("n")).where("n = 2")
    assert pairs.select("pair").distinct().count() >= 0.975 * 400
    assert similar_texts.runs_for(0.9, 0.8, 4) < similar_texts.runs_for(0.99, 0.8, 4) > similar_texts.runs_for(0.99, 0.8, 2)


def test_only_sets_in_large_buckets_are_dealt_out_again(spark, monkeypatch):
    rng = np.random.default_rng(3)
    shared, written, write = rng.integers(0, 1 << 31, similar_texts.COORDINATES).tolist(), [], similar_texts.materialize
    sets = spark.createDataFrame([(i, shared if i < 10 else rng.integers(0, 1 << 31, similar_texts.COORDINATES).tolist()) for i in range(200)],
                                 "id long, sketch array<int>")
    monkeypatch.setattr(similar_texts, "materialize", lambda df, name: written.append((name, df)) or write(df, name))
    met = similar_texts.chosen_paths(sets, 0.8, 8, 4, 3)
    assert {r["id"] for r in met.collect()} == set(range(10))
    assert met.groupBy("node").count().where("count <> 10").isEmpty()
    first, *later = [df._jdf.queryExecution().optimizedPlan().toString() for name, df in written if name in ("paths", "shared-paths")]
    assert "getbit" not in first and len(later) == 5
    # rows that can't meet another are left out by a look-up of bits, below the join
    assert all("getbit" in plan[plan.index("Join Inner"):] for plan in later)
