"""Removal of lines that stand in more than one document."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import append_columns, column, map_texts, materialize, split_by_ids

BLANKS = b" \t\n\x0b\x0c\r"
SLICE = 1 << 16  # bytes of a filter that travel as one row


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None for a short line."""
    key = line.strip(BLANKS).lower()  # of bytes: ASCII letters only
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def text_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    """The different keys of a text's lines."""
    keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


class SeenFilters:
    """Two Bloom filters: of hashes seen once or more, and of those seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, dtype=np.uint8)
        self.twice = np.zeros(bits // 8, dtype=np.uint8)

    @staticmethod
    def places(keys: list[bytes], bits: int) -> np.ndarray:
        """Two bits for each key."""
        return np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2) % np.uint64(bits)

    @staticmethod
    def held(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
        return ((bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)

    @staticmethod
    def put(bitmap: np.ndarray, places: np.ndarray) -> None:
        np.bitwise_or.at(bitmap, (places >> 3).ravel(), np.uint8(1) << (places & 7).astype(np.uint8).ravel())

    def add(self, keys: list[bytes]) -> None:
        if keys:
            places, counts = np.unique(self.places(keys, self.bits), axis=0, return_counts=True)
            self.put(self.twice, places[(counts > 1) | self.held(self.once, places)])
            self.put(self.once, places)


def repeated_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of line keys that more than one row of ``docs`` may hold, ``bits`` wide.

    Each task fills two filters of its own. Merged slice by slice, a bit is in the second one where a
    task had it there or two tasks had it in their first, so no repeated key is missed.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenFilters(bits)
        for batch in batches:
            filters.add([k for text in batch.column("text").to_pylist() for k in text_keys(text, min_chars)])
        for i in range(0, len(filters.once), SLICE):
            if filters.once[i:i + SLICE].any():
                pair = [zlib.compress(x[i:i + SLICE].tobytes(), 1) for x in (filters.once, filters.twice)]
                yield pa.RecordBatch.from_arrays([pa.array([i // SLICE], pa.int32()), *[pa.array([x], pa.binary()) for x in pair]],
                                                 ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def done() -> Iterator[pa.RecordBatch]:
            if current is not None and twice.any():
                yield pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())],
                                                 ["slice", "twice"])

        for batch in batches:
            for place, a, b in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                a, b = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in (a, b))
                if place != current:
                    yield from done()
                    current, once, twice = place, np.zeros_like(a), np.zeros_like(a)
                twice = twice | b | (once & a)
                once = once | a
        yield from done()

    slices = map_texts(docs.select(F.col("text").cast("binary").alias("text")), fill, "slice int, once binary, twice binary")
    merged = slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, twice binary")
    whole = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.collect():  # as large as one filter, whatever the input
        part = np.frombuffer(zlib.decompress(row["twice"]), dtype=np.uint8)
        whole[row["slice"] * SLICE:row["slice"] * SLICE + len(part)] = part
    return whole


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int = 1 << 27,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that an earlier document has too, with ``n_lines`` and ``n_dropped``.

    Lines are compared without outer white space and with A-Z in lower case; those of fewer than
    ``min_chars`` characters always stay. Of a line in several documents, the one with the smallest
    id keeps all its places. Rows with one id are one document, and so are those without an id, which
    comes last. A NULL or empty text is one empty line; ``n_lines`` counts before dropping.

    Two Bloom filters of ``filter_bits`` bits find the lines that may repeat, and only their hashes are
    shuffled to confirm it. About 16 bits for each different line keep others out; with fewer the result
    is the same, and more hashes are shuffled. Only texts that lose lines are shuffled themselves.
    """
    source = docs.select(column(id_column).alias("doc"), column(text_column).alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_filter(source, min_chars, filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = text_keys(text, min_chars)
                keys += own
                rows += [row] * len(own)
            if keys:
                found = SeenFilters.held(repeated.value, SeenFilters.places(keys, filter_bits)).nonzero()[0].tolist()
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array([rows[i] for i in found], pa.int32())),
                                                  pa.array([keys[i] for i in found], pa.binary())], ["doc", "key"])

    binary = source.withColumn("text", F.col("text").cast("binary"))
    suspects = materialize(map_texts(binary, suspect, f"doc {dict(source.dtypes)['doc']}, key binary"), "repeated-lines")
    confirmed = suspects.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.bool_or(F.col("doc").isNull()).alias("no_id"))
    confirmed = confirmed.where((F.col("first") < F.col("last")) | F.col("first").isNotNull() & F.col("no_id")).select("key", "first")
    # read back from a table, it is dealt out anew, and Spark can split the rows of a very common line
    confirmed = materialize(confirmed, "confirmed-lines")
    drops = (suspects.join(confirmed, "key").where(~F.col("doc").eqNullSafe(F.col("first")))
             .groupBy("doc").agg(F.collect_set("key").alias("keys")))

    def clean(rows: pa.StructArray) -> list:
        texts, lines, dropped = [], [], []
        for text, keys in zip(rows.field("row").field(text_column).cast(pa.binary()).to_pylist(), rows.field("keys").to_pylist()):
            own = (text or b"").split(b"\n")
            keys = set(keys or ())
            kept = [x for x in own if line_key(x, min_chars) not in keys] if keys else own
            texts.append(b"\n".join(kept))
            lines.append(len(own))
            dropped.append(len(own) - len(kept))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]

    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"))
    drops = materialize(drops, "dropped-lines")
    own_id = F.col("row").getField(id_column)
    loses, whole = split_by_ids(rows, own_id, drops.select("doc"))
    joined = loses.join(drops, own_id.eqNullSafe(F.col("doc")), "left").select("row", "keys").unionByName(whole, allowMissingColumns=True)
    cleaned = append_columns(joined, clean, kept="string", n_lines="long", n_dropped="long")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*[F.col("kept").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in others],
                          "n_lines", "n_dropped")
