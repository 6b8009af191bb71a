"""Links between texts that share most of their word sequences, and groups of linked texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import column, grouped_batches, map_texts, materialize
from tideline.llm.components import connected_components

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
COORDINATES = 64
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, size=(2, COORDINATES), dtype=np.uint64)
FACTORS, SHIFTS = _SEEDS[0] | np.uint64(1), _SEEDS[1]
SETS = "doc_id long, set_key binary, size long, sketch array<int>, brief binary"
LINKS = "id long, root long, links long"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the different sequences of ``width`` words; a shorter text is one sequence, one without words none."""
    words = " ".join(WORD.findall((text or "").lower())).encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) + np.uint64(len(words) if len(words) < width else 0)
    span = min(width, len(codes))
    mixed = np.zeros(len(codes) - span + 1, dtype=np.uint64)
    for i in range(span):
        mixed = (mixed ^ codes[i:len(codes) - span + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_key(hashes: np.ndarray) -> bytes:
    """Equal for equal sets only."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Smallest values of the hashes under ``COORDINATES`` permutations; two sets agree in a coordinate as often as they are similar."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 1 << 14):
        least = np.minimum(least, (hashes[i:i + (1 << 14), None] * FACTORS + SHIFTS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def brief(values: np.ndarray) -> bytes:
    """A byte of each coordinate of a sketch: equal where the coordinates are, and by chance in one of 256 others."""
    return values.astype(np.uint8).tobytes()


def _parts(near: np.ndarray) -> np.ndarray:
    """The first member of each row's component, from a symmetric matrix of who is near whom."""
    roots = np.full(len(near), -1)
    for start in range(len(near)):
        if roots[start] < 0:
            reached = np.zeros(len(near), dtype=bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
            roots[reached] = start
    return roots


def with_blocks(rows: DataFrame, group: str, limit: int, weight: Column | None = None, weight_limit: int = 1) -> DataFrame:
    """``rows`` of groups with more than one row, with ``blocks``: into how many a group is cut.

    A block has about ``limit`` rows, and ``weight_limit`` of ``weight``, at most.
    """
    load = F.count("*") / limit if weight is None else F.greatest(F.count("*") / limit, F.sum(weight) / weight_limit)
    blocks = rows.groupBy(group).agg(F.count("*").alias("members"), F.ceil(load).cast("int").alias("blocks")).where("members > 1").drop("members")
    # dealt out anew, so that Spark can split a large group
    return rows.join(materialize(blocks, "blocks"), group)


def in_pairs(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` dealt to pairs of blocks, sorted by ``pair`` and ``id``, so that any two rows of a group meet.

    ``pair`` numbers a group's pairs of blocks, and ``side`` tells to which of the two a row belongs; it is 2
    where a block meets itself. A row goes to as many pairs as its group has blocks.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    dealt = dealt.withColumn("pair", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).withColumn("side", side)
    return dealt.drop(group, "blocks", "own", "other").repartition("pair").sortWithinPartitions("pair", "id")


def held_by(rows: DataFrame, ids: DataFrame, bits: int = 1 << 27, key: str = "id") -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``ids``, found before anything is shuffled.

    The ids are kept as ``bits`` bits, one for the hash of each, which is the most that is broadcast; a few other rows may pass.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    held = ids.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("held"))
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("held", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(held), "bucket")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "held")


def _compare(table: pa.Table, near_rows) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids of a pair of blocks, and who is near whom; pairs within one of two different blocks are left to the block's own turn."""
    ids, sides = (table.column(c).to_numpy() for c in ("id", "side"))
    near = near_rows()
    apart = sides[:, None] != sides[None, :]
    near &= np.where(sides[:, None] == 2, ~apart, apart)
    np.fill_diagonal(near, False)
    return ids, near


def describe_texts(docs: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """``SETS``: for each row with an id, a key of its set of word sequences, the set's size and its sketch, whole and brief."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch.column("text").to_pylist()]
            keys, sketches = [set_key(s) for s in sets], [sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sketches, pa.list_(pa.int32())), pa.array(map(brief, sketches), pa.binary())],
                ["doc_id", "set_key", "size", "sketch", "brief"])

    rows = docs.select(column(id_column).cast("long").alias("doc_id"), column(text_column).alias("text"))
    return map_texts(rows.where("doc_id is not null"), describe, SETS)


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """How many runs bring two sets of just ``similarity`` together with a chance of ``recall``, if every run splits ``depth`` times.

    The sets agree in some coordinates of their sketches, as many in every run. In each split both choose one of these with
    the chance that ``chosen_paths`` gives it, and a run misses them once no choice is shared.
    """
    agree = np.arange(COORDINATES + 1)
    likely = np.array([math.comb(COORDINATES, int(k)) * similarity ** k * (1 - similarity) ** (COORDINATES - k) for k in agree])
    chance = min(1.0, 1 / (similarity * COORDINATES))
    missed = np.zeros(COORDINATES + 1)
    for _ in range(depth):
        missed = (1 - chance + chance * missed) ** agree
    runs = 1
    while likely @ missed ** runs > 1 - recall:
        runs += 1
    return runs


def chosen_paths(sets: DataFrame, similarity: float, runs: int, bucket_size: int, depth: int) -> DataFrame:
    """``node, id``: buckets in which similar sets meet.

    Every run starts with all sets in one bucket and splits it: each set goes to the buckets of a few of
    its coordinates, chosen by a hash of bucket and value, so that sets which share the value choose alike. With
    ``1 / similarity`` chosen on average, a pair at the threshold shares one choice on average. Buckets
    of more than ``bucket_size`` sets are split again, ``depth`` times at most.

    Most choices are shared with no other set. They are left out before rows are dealt to buckets, and so are the
    sketches of sets that aren't in a large bucket before these are split.
    """
    chance = int((1 << 20) / (similarity * COORDINATES))

    def chosen(node: Column) -> Column:
        split = F.transform("sketch", lambda value, i: F.xxhash64(node, i, value))
        return F.filter(split, lambda h: F.pmod(h, F.lit(1 << 20)) < chance)

    roots = F.array(*[F.lit(r).cast("long") for r in range(runs)])
    split = sets.select("id", F.explode(F.flatten(F.transform(roots, chosen))).alias("node"))
    done = None
    for level in range(depth):
        split = materialize(split, "paths")
        counts = materialize(split.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
        shared = materialize(held_by(split, counts, key="node").join(counts, "node"), "shared-paths")
        last = level == depth - 1
        leaves = (shared if last else shared.where(F.col("members") <= bucket_size)).select("node", "id")
        done = leaves if done is None else done.unionByName(leaves)
        large = shared.where(F.col("members") > bucket_size).select("node", "id")
        if last or large.isEmpty():
            return done
        # dealt out anew, as the sets of a large bucket may lie in a few files
        sketches = held_by(sets.select("id", "sketch"), large).repartition("id")
        split = sketches.join(large, "id").select("id", F.explode(chosen(F.col("node"))).alias("node"))
    return done


def candidate_groups(sets: DataFrame, similarity: float, runs: int, bucket_size: int, depth: int, margin: float) -> DataFrame:
    """``id, component``: sets whose sketches link them, directly or by way of others.

    Within a bucket, sets are linked whose sketches agree in ``similarity - margin`` of their coordinates. A set
    comes to many buckets, so only the brief form of its sketch goes there.
    """
    enough = math.ceil((similarity - margin) * COORDINATES)
    members = with_blocks(chosen_paths(sets, similarity, runs, bucket_size, depth), "node", 4 * bucket_size)
    dealt = in_pairs(members.join(sets.select("id", "brief"), "id"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for table in grouped_batches(batches, "pair"):
            values = np.frombuffer(b"".join(table.column("brief").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
            if len(values) == 2:
                if (values[0] == values[1]).sum() >= enough:
                    found.add(tuple(table.column("id").to_pylist()))
            else:
                ids, near = _compare(table, lambda: np.stack([(values == v).sum(axis=1) >= enough for v in values]))
                roots = _parts(near)
                found.update((int(a), int(b)) for a, b in zip(ids, ids[roots]) if a != b)
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = set()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return connected_components(dealt.mapInArrow(link, "a long, b long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections."""
    if len(sets) <= 6:
        common = np.zeros((len(sets), len(sets)))
        for i, one in enumerate(sets):
            for j in range(i):
                common[i, j] = common[j, i] = len(np.intersect1d(one, sets[j], assume_unique=True))
        return common
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[place] > 1
    rows, place = rows[shared], (np.cumsum(counts > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, (start, start + 4096))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[rows[a:b], place[a:b] - start] = 1
        common += held @ held.T
    return common


def exact_links(texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """``LINKS`` from ``component, blocks, id, copies, set_key, text``: all links within each component, by their exact similarity.

    A row for each text and pair of blocks that it was compared in: ``links`` counts the similar texts there with
    their copies, and ``root`` is one that it is linked to, directly or by way of others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch.column("text").to_pylist()]
            cut_batch = pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("component", "id", "copies", "blocks")], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["component", "id", "copies", "blocks", "hashes"])
            # of rows that share an id, only those with the text that stands for it
            yield cut_batch.filter(pa.array([set_key(s) == key for s, key in zip(sets, batch.column("set_key").to_pylist())], pa.bool_()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped_batches(batches, "pair"):
            _, rows = np.unique(table.column("id").to_numpy(), return_index=True)  # an id may come with repeated rows
            table = table.take(pa.array(rows))
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("hashes").to_pylist()]
            sizes, copies = np.array([len(s) for s in sets], dtype=np.float64), table.column("copies").to_numpy()

            def near() -> np.ndarray:
                common = _overlaps(sets)
                return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9

            ids, linked = _compare(table, near)
            counts = linked @ copies
            some = counts > 0
            if some.any():
                roots = ids[_parts(linked)]
                yield pa.RecordBatch.from_arrays([pa.array(x[some], pa.int64()) for x in (ids, roots, counts)], ["id", "root", "links"])

    sets = map_texts(texts.select("component", "id", "copies", "blocks", "set_key", "text"), cut,
                     "component long, id long, copies long, blocks int, hashes binary")
    return in_pairs(sets, "component").mapInArrow(link, LINKS)


def similar_texts(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.99, bucket_size: int = 256, depth: int = 4,
                  margin: float = 0.2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for each document: whom it is similar to.

    Two documents are linked if the sets of their sequences of ``width`` words have a Jaccard similarity of
    ``similarity`` or more; words are compared in lower case and without punctuation. ``class_id`` is the smallest id
    that a chain of links leads to, ``n_links`` the number of linked documents, ``n_copies`` that of those
    with an equal set. Texts of fewer than ``width`` words are linked to equal ones only; NULL, empty and
    wordless texts to none. Rows with one id are one document, with the text whose hash is smallest; rows
    without an id are left out.

    Documents with equal sets are first reduced to one. Random splits bring similar ones together, repeated until a pair
    at the threshold is found with a chance of ``recall`` (below 1), even if all splits are needed; a more similar one is missed far less often.
    Groups of candidates are then compared exactly, in blocks of bounded size, and only counts and one link for each text
    are kept, never all pairs of a group.
    """
    described = materialize(describe_texts(docs, width, id_column, text_column), "sets")
    members = described.groupBy("doc_id").agg(F.min("set_key").alias("set_key"), F.max("size").alias("size"))
    filled = described.where("size > 0")
    first = members.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.max("size").alias("size"))
    first = materialize(first, "classes")
    same = [filled["doc_id"] == first["id"], filled["set_key"] == first["set_key"]]
    sets = materialize(filled.join(first, same).select("id", "copies", "sketch", "brief").dropDuplicates(["id"]), "class-sketches")
    groups = candidate_groups(sets, similarity, runs_for(recall, similarity, depth), bucket_size, depth, margin)
    texts = docs.select(column(id_column).cast("long").alias("id"), column(text_column).alias("text"))
    groups = materialize(groups.join(first, "id"), "candidates")
    groups = with_blocks(groups, "component", 1024, F.col("size"), 1 << 20)
    texts = held_by(texts, groups).join(groups, "id")
    links = materialize(exact_links(texts, similarity, width), "links-found")
    chains = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links")).join(chains, "id")
    classes = first.join(counted, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"))
    classes = materialize(classes, "class-links")
    return members.join(classes, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"))
