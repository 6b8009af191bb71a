"""The jobs over whole tables, and the stages of the corpus pipeline, against plain versions on tables with odd rows."""

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tideline.llm import bpe, queries, toxicity

needs_ranks = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR isn't set")


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def without_repeats(texts):
    """Per document its number of lines, of dropped ones, and the rest."""
    keys = {i: [lower(line.strip(" \t\n\v\f\r")) for line in text.split("\n")] for i, text in texts.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    result = {}
    for i, text in texts.items():
        kept = [line for line, key in zip(text.split("\n"), keys[i]) if len(key) < 10 or i == min(holders[key])]
        result[i] = (len(keys[i]), len(keys[i]) - len(kept), "\n".join(kept))
    return result


def test_kept_lines(spark, odd_dir, texts):
    got = by_id(queries.kept_lines(spark, odd_dir))
    assert {i: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for i, r in got.items()} == {i: (n, d, sha(t)) for i, (n, d, t) in without_repeats(texts).items()}


def test_document_fingerprints(spark, odd_dir, texts):
    got = by_id(queries.document_fingerprints(spark, odd_dir))
    ids = list(texts)
    prints = defaultdict(set)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, r = texts[i], got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha(edited))
        prints[text].add(r["fingerprint"])
        prints[edited].add(r["edited_fingerprint"])
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert all(len(p) == 1 for p in prints.values()) and len(set.union(*prints.values())) == len(prints)


@needs_ranks
def test_packed_documents(spark, odd_dir, texts):
    encoding = bpe.load_encoding(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, odd_dir).collect():
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text) + [2]
        own = sorted(pieces.pop(i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024))) and own[0]["start"] == 0
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and (r["length"] == 1024 or r["piece"] == 0)
        assert sum(r["length"] for r in own) == len(ids)
    assert not pieces
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024


def test_toxicity_scores(spark, odd_dir, texts):
    got = by_id(queries.toxicity_scores(spark, odd_dir))
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got.values())
    same = defaultdict(set)
    for i, r in got.items():
        same[texts[i]].add(r["score"])
    assert all(len(s) == 1 for s in same.values())
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").where("toxic is not null").collect()
    held_out = Counter((r["toxic"], got[r["doc_id"]]["predicted"]) for r in labels if r["doc_id"] in got and got[r["doc_id"]]["held_out"])
    assert held_out[0, 1] <= 0.02 * (held_out[0, 0] + held_out[0, 1]) and held_out[1, 1] >= held_out[1, 0]


def test_patterns_see_every_letter():
    """Made-up texts: capitals at every seventh place are few, and everywhere else they are many."""
    few, many = ("".join(c.upper() if (i % 7 == 0) == often else c for i, c in enumerate("abcdefgé" * 40)) for often in (True, False))
    assert "!shouting" not in toxicity.votes(few, {}, frozenset())
    assert "!shouting" in toxicity.votes(many, {}, frozenset())
    assert "!shouting" in toxicity.votes("İ" + many, {}, frozenset())  # lower-casing makes this text longer
    assert "!threat" in toxicity.votes("calm " * 5000 + "We will FIND you", {}, frozenset())
    assert "!addressed" in toxicity.votes("You are such an idiot!", {}, frozenset()) and not toxicity.votes("A kind word to you.", {}, frozenset())


def test_archived_pages(spark, odd_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "html").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
            for i, p in pages.items()}
    assert {i: tuple(r)[1:] for i, r in by_id(queries.archived_pages(spark, odd_dir), "page_id").items()} == want


@needs_ranks
def test_encoded_documents(spark, odd_dir, texts):
    encoding = bpe.load_encoding(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    got = by_id(queries.encoded_documents(spark, odd_dir))
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text)
        assert tuple(got[i])[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha(text))


def test_license_notices(spark, odd_dir, texts):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = by_id(queries.license_notices(spark, odd_dir))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        found = [(k, label) for label, phrase in phrases.items() for p in [phrase.split()] for k in range(len(words)) if words[k:k + len(p)] == p]
        base = sorted({label for _, label in found})
        places = [k for k, _ in found]
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(base))
        assert set(base) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


@needs_ranks
def test_pipeline_stages(spark, odd_dir, texts):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns({c: F.lit(c) for c in ("score", "n_lines", "n_dropped", "class_id")})
    scores = by_id(queries.toxicity_scores(spark, odd_dir))
    clean = corpus_pipeline.without_toxic(spark, docs, odd_dir)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.select("doc_id").collect()} == {i for i, r in scores.items() if not r["predicted"]}
    lines = corpus_pipeline.without_repeated_lines(spark, docs, odd_dir)
    assert lines.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in lines.collect()} == {i: (t, len(t)) for i, (_, _, t) in without_repeats(texts).items()}
    groups = by_id(queries.similar_documents(spark, odd_dir))
    assert clean.where("score <> 'score'").count() == lines.where("n_lines <> 'n_lines' or n_dropped <> 'n_dropped'").count() == 0
    single = corpus_pipeline.one_of_each_group(spark, docs, odd_dir)
    assert single.columns == docs.columns and {r["doc_id"] for r in single.select("doc_id").collect()} == {i for i, r in groups.items() if r["class_id"] == i}
    packed = corpus_pipeline.packed_sequences(spark, docs.limit(50), odd_dir)
    assert packed.select("doc_id").distinct().count() == 50
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near duplicates", "packing"]
