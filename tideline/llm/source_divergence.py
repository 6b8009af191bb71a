"""How far the words of each source of documents differ from those of the other sources in its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import column, grouped_batches, map_texts, materialize

# Turns A-Z into a-z and every other ASCII character but a-z into a space; bytes of other characters stay.
TERM_BYTES = bytes(b if chr(b).islower() and b < 128 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
ENTRIES_HELD = 300_000
POSTINGS_AT_ONCE = 200_000
UNIT = 1000  # shares count billionths: three digits of this base


def term_counts(docs: DataFrame, lang_column: str, source_column: str, text_column: str) -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs and in how many documents; parts of one sum may come in several rows."""
    texts = docs.select(*[F.coalesce(column(c), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"))],
                        F.coalesce(column(text_column), F.lit("")).cast("binary").alias("text"))

    def rows(counted: dict, held_in: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in counted.items():
            terms, inside = list(counts), held_in[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                 pa.array(counts.values(), pa.int64()), pa.array([inside[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, held_in = {}, {}
        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
                terms = text.translate(TERM_BYTES).split()
                counted.setdefault((lang, source), Counter()).update(terms)
                held_in.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, counted.values())) > ENTRIES_HELD:
                yield from rows(counted, held_in)
                counted, held_in = {}, {}
        yield from rows(counted, held_in)

    return map_texts(texts, count, "lang string, source string, term binary, n long, docs long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Exact ``1 + floor(10**9 * (counts + 1) / totals)``, digit by digit, so that no product leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * UNIT, totals)
        whole = whole * UNIT + digit
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``."""
    return (p - q) ** 2 // q


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all ranges in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Postings:
    """Counts of some terms of one language: for each term (in a row) the sources that have it."""

    def __init__(self, peers: np.ndarray, term: np.ndarray, source: np.ndarray, counts: np.ndarray):
        """``peers`` holds the total (count of all terms + number of terms) of each source of the language."""
        self.term, self.source, self.counts = term, source, counts
        self.share = shares(counts, peers[source])
        self.unseen = shares(np.zeros_like(peers), peers)
        self.first = np.flatnonzero(np.diff(term, prepend=-1))
        self.length = np.diff(np.append(self.first, len(term)))
        self.by_source = np.argsort(source, kind="stable")
        self.bounds = np.searchsorted(source[self.by_source], np.arange(len(peers) + 1))
        pairs, self.often = np.unique(np.stack([source, self.share]), axis=1, return_counts=True)
        self.seen_by, self.seen_share = pairs

    def row(self, group: int) -> np.ndarray:
        """Distances of ``group`` from every peer, summed over these terms, less what terms that neither has would add.

        The accumulator has a place for each peer. The group's terms are scattered into it through the index. What
        they find there was first counted as if only one of the two had the term, and is corrected.
        """
        own = self.by_source[self.bounds[group]:self.bounds[group + 1]]
        unseen = self.unseen[group]
        neither = distance(unseen, self.unseen)
        values, often = np.unique(self.share[own], return_counts=True)
        sums = -len(own) * neither
        for value, n in zip(values, often):
            sums += n * distance(value, self.unseen)
        np.add.at(sums, self.seen_by, self.often * (distance(unseen, self.seen_share) - neither[self.seen_by]))
        terms = self.term[own]
        met = ranges(self.first[terms], self.length[terms])
        p, q, peer = np.repeat(self.share[own], self.length[terms]), self.share[met], self.source[met]
        np.add.at(sums, peer, distance(p, q) - distance(p, self.unseen[peer]) - distance(unseen, q) + neither[peer])
        return sums

    def telling(self, total: int, ranks: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per source, its terms that stand out against the whole language, at most ``ranks``, with their distances."""
        everywhere = np.add.reduceat(self.counts, self.first)
        q = np.repeat(shares(everywhere, np.array([total])), self.length)
        for group in range(len(self.bounds) - 1):
            own = self.by_source[self.bounds[group]:self.bounds[group + 1]]
            own = own[self.share[own] > q[own]]
            value = distance(self.share[own], q[own])
            best = np.lexsort((self.term[own], -value))[:ranks]
            yield group, self.term[own[best]], value[best]


def source_divergence(docs: DataFrame, least_docs: int = 3, ranks: int = 200, lang_column: str = "lang", source_column: str = "source",
                      text_column: str = "text") -> DataFrame:
    """Compare the words of each source with those of every other source of its language, and with all of them together.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for each other source (``item``):
    a chi-squared distance of their smoothed word shares, summed over the terms that at least
    ``least_docs`` documents of the language have. Part ``term`` has the source's up to ``ranks`` terms that stand out most
    against the language. Ranks count from the largest value, ties by ``item``. Shares are in billionths
    and distances rounded down, so that results are exact.

    Missing texts, languages and sources count as empty ones, repeated rows as further documents. A source without
    terms is compared like any other; a language without kept terms has distances of 0.

    Work is dealt by term, so that neither a large source nor a frequent word meets in one task.
    A task holds about ``POSTINGS_AT_ONCE`` counts at a time.
    """
    parts = term_counts(docs, lang_column, source_column, text_column).repartition("lang", "term")
    by_source = parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = materialize(by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("seen"))
                        .where(F.col("docs") >= least_docs).select("lang", "term", "seen"), "term-index")
    postings = index.select("lang", "term", F.inline("seen"))
    terms = index.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select(*[F.coalesce(column(c), F.lit("")).alias(n) for c, n in ((lang_column, "lang"), (source_column, "source"))]).distinct()
    totals = (groups.join(postings.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(terms, "lang", "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms")))
    blocks = max(1, -(-(index.agg(F.sum(F.size("seen"))).first()[0] or 0) // POSTINGS_AT_ONCE))
    # every block gets the totals of all sources first, then its terms
    none = F.lit(None)
    heads = materialize(totals, "source-totals").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "lang", F.lit(None).cast("binary").alias("term"), "source", "n", "terms")
    body = postings.select(F.pmod(F.xxhash64("lang", "term"), F.lit(blocks)).cast("int").alias("block"), "lang", "term", "source", "n",
                           none.cast("long").alias("terms"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped_batches(batches, "block"):
            langs = np.array(table.column("lang").to_pylist(), dtype=object)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                yield from compare_language(table.slice(start, end - start))

    def compare_language(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lang, block = table.column("lang")[0].as_py(), table.column("block")[0].as_py()
        words, sources = table.column("term").to_pylist(), table.column("source").to_pylist()
        n = table.column("n").to_numpy()
        size = words.count(None)
        known = table.column("terms")[0].as_py()
        number = {s: i for i, s in enumerate(sources[:size])}
        names = pa.array(sources[:size], pa.string())

        def rows(group: int, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
            same = [pa.array([x] * len(items), pa.string()) for x in (lang, sources[group], part)]
            return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

        peers = n[:size] + known
        unseen = shares(np.zeros_like(peers), peers) if known else None
        held = None
        if len(words) > size:
            distinct = [w for i, w in enumerate(words[size:]) if i == 0 or w != words[size + i - 1]]
            steps = np.array([0, *(a != b for a, b in zip(words[size:], words[size + 1:]))], dtype=np.int64)
            held = Postings(peers, np.cumsum(steps), np.array([number[s] for s in sources[size:]]), n[size:])
            for group, terms, values in held.telling(int(n[:size].sum()) + known, ranks):
                yield rows(group, "term", pa.array([distinct[t].decode() for t in terms], pa.string()), values)
        for group in range(size):
            sums = np.zeros(size, dtype=np.int64)
            if known and block == 0:  # what all terms would add if neither had any
                sums += known * distance(unseen[group], unseen)
            if held is not None:
                sums += held.row(group)
            others = np.arange(size) != group
            if held is not None or block == 0:
                yield rows(group, "pair", names.filter(pa.array(others)), sums[others])

    dealt = heads.unionByName(body).repartitionById(blocks, "block").sortWithinPartitions("block", "lang", F.col("term").asc_nulls_first())
    found = materialize(dealt.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "divergence")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best).alias("rank")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).select("*", rank)
    return pairs.unionByName(found.where("part = 'term'").select("*", rank).where(F.col("rank") <= ranks))
