"""Source divergence against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tideline.llm import queries, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, n int"


def plain(docs, least_docs=3, ranks=200):
    """Every distance by its definition, over dictionaries."""
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for _, text, lang, source, *_ in docs]
    rows = set()
    for lang in {x[0] for x in terms}:
        held = Counter(t for x in terms if x[0] == lang for t in set(x[2]))
        kept = {t for t, n in held.items() if n >= least_docs}
        counts = {s: Counter() for x, s, _ in terms if x == lang}
        for x, s, words in terms:
            if x == lang:
                counts[s].update(w for w in words if w in kept)
        every = sum(counts.values(), Counter())

        def shares(count):
            total = sum(count.values()) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        share, whole = {s: shares(c) for s, c in counts.items()}, shares(every)
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in share.items() if o != s]
            telling = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", telling)):
                rows |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1) if part == "pair" or rank <= ranks}
    return rows


def result(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("at_once", [20, 200_000])
def test_distances_equal_plain_counts(spark, at_once, monkeypatch):
    monkeypatch.setattr(source_divergence, "POSTINGS_AT_ONCE", at_once)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("Um", "ça", "ÉT", "zz", "\U0001F600", "k") for b in "abcdefgh"]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 49), k=rng.randint(0, 60))) + ".", rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "Ω", None, ""]), 1, 2) for i in range(120)]
    docs += [(200, "alone in its language", "fr", "a", 1, 2), (201, None, "it", "a", 1, 2), (202, "", "it", "b", 1, 2), (203, "K" * 5000 + " a", "en", "quiet", 1, 2)]
    docs += [(204, "same words here same", "en", "copies", 1, 2)] * 40
    got = result(source_divergence.source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(4), ranks=7))
    assert got == plain(docs, ranks=7)


def test_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_large_counts():
    counts, totals = [0, 5, 10 ** 13, 7], [1, 3 * 10 ** 14, 10 ** 15, 8]
    assert source_divergence.shares(np.array(counts), np.array(totals)).tolist() == [1 + 10 ** 9 * (c + 1) // t for c, t in zip(counts, totals)]


def test_query_equals_plain_counts(spark, odd_dir):
    docs = [(r["doc_id"], r["text"], r["lang"], r["source"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    df = queries.source_audit(spark, odd_dir)
    assert dict(df.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    assert result(df) == plain(docs)
