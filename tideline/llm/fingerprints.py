"""Fingerprints of documents: a hash tree over sections and paragraphs, and the likeness of two."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import append_columns, column, map_texts

SECTION = re.compile(r"(?<=\n\n)(?=[^\n])")
PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
SENTENCE = re.compile(r"[^.!?|]{1,200}[.!?|]*|[.!?|]+")
LEAF = 8


def _node(children: list[str]) -> str:
    return hashlib.blake2b("".join(children).encode(), digest_size=16).hexdigest()


def fingerprint(text: str) -> str:
    """The hash tree of ``text``, as text.

    A section ends at empty lines, a paragraph at a line's end, a leaf at a sentence's end or after
    200 characters. Written as ``root/section,section...``, where a section is its hash, ``:`` and its
    paragraphs joined by ``;``, and a paragraph its leaves: 8 hexadecimal digits each. The root is a 128-bit
    hash over the hashes of the sections, these over those of their paragraphs, and these over the exact
    characters, so equal texts, and only these, have equal roots. The first 64 bits of section hashes are kept.
    """
    roots, sections = [], []
    for section in SECTION.split(text):
        hashes, paragraphs = [], []
        for paragraph in PARAGRAPH.findall(section):
            data = paragraph.encode("utf-8", "surrogatepass")
            hashes.append(hashlib.blake2b(data, digest_size=16).hexdigest())
            paragraphs.append("".join([f"{zlib.crc32(x.encode('utf-8', 'surrogatepass')):08x}"
                                       for x in SENTENCE.findall(paragraph)]))
        roots.append(_node(hashes))
        sections.append(f"{roots[-1][:16]}:{';'.join(paragraphs)}")
    return f"{_node(roots)}/{','.join(sections)}"


def _open(branches: Counter) -> Counter:
    """The branches below, each as often as it occurs: paragraphs of sections, which have a ``:``, or leaves of paragraphs."""
    below: Counter = Counter()
    for branch, n in branches.items():
        _, section, paragraphs = branch.partition(":")
        for part in paragraphs.split(";") if section else [branch[i:i + LEAF] for i in range(0, len(branch), LEAF)]:
            below[part] += n
    return below


def _n_leaves(branches: Counter) -> int:
    return sum(n * sum(len(p) // LEAF for p in branch.rpartition(":")[2].split(";")) for branch, n in branches.items())


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 for equal roots.

    Sections that both have are taken whole, then paragraphs of the other sections, so only branches that differ are opened.
    """
    (root, tree), (other_root, other_tree) = one.split("/"), other.split("/")
    if root == other_root:
        return 1.0
    a, b = Counter(tree.split(",")), Counter(other_tree.split(","))
    total, common = _n_leaves(a) + _n_leaves(b), 0
    for _ in ("sections", "paragraphs", "leaves"):
        same = a & b
        common += _n_leaves(same)
        a, b = _open(a - same), _open(b - same)
    return 2 * common / total if total else 0.0


def differing_paragraphs(one: str, other: str) -> list[int]:
    """Numbers of the paragraphs of ``one``, from 0, that ``other`` lacks: where the edits lie.

    Sections that both have are passed over whole.
    """
    sections, others = (x.split("/")[1].split(",") for x in (one, other))
    same = Counter(sections) & Counter(others)
    kept = _open(Counter(others) - same)
    places, first = [], 0
    for section in sections:
        paragraphs = section.partition(":")[2].split(";")
        if same[section]:
            same[section] -= 1
        else:
            for place, paragraph in enumerate(paragraphs, first):
                if kept[paragraph]:
                    kept[paragraph] -= 1
                else:
                    places.append(place)
        first += len(paragraphs)
    return places


def fingerprint_texts(docs: DataFrame, **columns: str) -> DataFrame:
    """``docs`` with the fingerprints of whole texts in place of these: ``fingerprint_texts(docs, fingerprint="text")``.

    NULL counts as the empty text. Repeated rows stay.
    """

    def build(rows: pa.StructArray) -> list:
        return [pa.array([fingerprint(text or "") for text in rows.field(c).to_pylist()], pa.string())
                for c in columns.values()]

    return append_columns(docs, build, tuple(columns.values()), **dict.fromkeys(columns, "string"))


def compare_fingerprints(docs: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """``docs`` with the likeness of pairs of fingerprint columns, neither NULL: ``near=("one", "other")``."""

    def compare(rows: pa.StructArray) -> list:
        return [pa.array(map(likeness, rows.field(a).to_pylist(), rows.field(b).to_pylist()), pa.float64())
                for a, b in columns.values()]

    return append_columns(docs, compare, **dict.fromkeys(columns, "double"))


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slices: int | None = None) -> DataFrame:
    """Rows ``doc_id, text, next_text, fingerprint, next_fingerprint``: each document with the one that follows it by id.

    The first follows the last; a single row follows itself. NULL ids come first, NULL texts are
    empty, rows with one id follow each other by the hash of their text. Texts are shuffled once:
    into ``slices`` ranges of ids (by default as many as there are shuffle partitions), one for each task, where the
    first row of a range also goes to the range before it. Each is fingerprinted as it passes, and handed on to the row before.
    """
    spark = docs.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(column(id_column).cast("long"), F.lit(-(2 ** 63))).alias("order_id"),
                       column(id_column).isNull().alias("no_id"),
                       F.coalesce(column(text_column), F.lit("")).alias("text"))
    shares = [i / slices for i in range(1, slices)] or [1.0]
    cuts = sorted(set(rows.agg(F.percentile_approx("order_id", shares, 10 * slices)).first()[0] or []))
    part = F.lit(0)
    if cuts:
        # number of cuts at or below the id
        part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col("order_id")))
    rows = rows.withColumn("part", part.cast("int"))
    firsts = {r["part"]: r["first_id"] for r in rows.groupBy("part").agg(F.min("order_id").alias("first_id")).collect()}
    used = sorted(firsts)
    before = {p: used[i - 1] for i, p in enumerate(used)}
    # (where, is it only a successor there, behind everything)
    home = F.struct(F.col("part").alias("slice"), F.lit(False).alias("guest"))
    places = F.array(home)
    if used:
        bounds = F.create_map(*[F.lit(x) for p in used for x in (firsts[p], before[p])])
        guest = F.struct(F.element_at(bounds, F.col("order_id")).alias("slice"), F.lit(True).alias("guest"))
        places = F.when(F.col("order_id").isin(list(firsts.values())), F.array(home, guest)).otherwise(F.array(home))
    dealt = rows.withColumn("place", F.explode(places)).select(
        F.col("place.slice").alias("slice"), F.col("place.guest").alias("guest"), "order_id", "no_id", "text")
    dealt = dealt.repartitionById(slices, F.col("slice")).sortWithinPartitions("slice", "guest", "order_id", F.xxhash64("text"))

    kinds = {"doc_id": pa.int64()} | dict.fromkeys(("text", "next_text", "fingerprint", "next_fingerprint"), pa.string())

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for slice_, guest, order_id, no_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                if held and held[0] != slice_:
                    held = None  # behind the guests of the slice before
                if held and held[1]:
                    continue
                tree = fingerprint(text)
                if held:
                    out.append((*held[2:4], text, held[4], tree))
                held = (slice_, guest, None if no_id else order_id, text, tree)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds.values())], list(kinds))

    return map_texts(dealt, follow, "doc_id long, text string, next_text string, fingerprint string, next_fingerprint string")
