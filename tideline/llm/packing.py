"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.bpe import encode
from tideline.llm.common import column, map_texts, materialize

PIECES = "doc_id long, piece int, start long, length long, token_ids binary, task int, rank_in_task long"
RUNS = "run_length long, first_rank long, last_rank long, first_sequence long, run_offset long"


def cut_into_pieces(docs: DataFrame, rank_file: str, end_id: int, capacity: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's tokens and ``end_id`` behind them, in pieces of at most ``capacity`` tokens.

    A document that fits is one piece; of a longer one all pieces but the first are full. Returns
    ``doc_id, piece, start, length, token_ids`` (little-endian unsigned 32-bit ids), and ``task,
    rank_in_task``: the piece's number among those of its length from the same task. NULL and empty
    texts give a piece of ``end_id`` alone; repeated rows give repeated pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "", rank_file) + end
                n = len(ids) // 4
                begin, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    length = stop - begin
                    rows.append((doc_id, piece, begin, length, ids[4 * begin:4 * stop], task, seen[length]))
                    seen[length] += 1
                    begin, stop = stop, stop + capacity
            names = [x.split()[0] for x in PIECES.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    source = docs.select(column(id_column).cast("long").alias("doc_id"), column(text_column).alias("text"))
    return map_texts(source, cut, PIECES)


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit packing of ``counts[length]`` pieces of each length, longest first, over counts alone.

    Sequences with the same free space are kept as ranges of numbers, so the work depends on
    ``capacity`` and not on the number of pieces. Returns runs ``(length, first rank, last rank,
    first sequence, offset)``: the pieces of a length with these ranks go to as many sequences in a
    row, each at ``offset``.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((s for s in range(length, capacity) if free[s]), capacity)
            per_sequence = space // length
            if space < capacity:
                first, n = free[space].pop()
            else:
                first, n = opened, -(-left // per_sequence)
                opened += n
            full = min(n, left // per_sequence)
            rest = left - full * per_sequence if full < n else 0
            for begin, wide, deep in ((first, full, per_sequence), (first + full, 1, rest)):
                if wide and deep:
                    for k in range(deep):
                        runs.append((length, rank, rank + wide - 1, begin, capacity - space + k * length))
                        rank += wide
                    free[space - deep * length].append((begin, wide))
            left -= full * per_sequence + rest
            used = full + bool(rest)
            if used < n:
                free[space].append((first + used, n - used))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    ``pieces`` has ``length`` (1 to ``capacity``), ``task`` and ``rank_in_task`` from
    ``cut_into_pieces``, which the result drops; further columns stay. Sequences are filled from
    offset 0 without gaps. Only the number of pieces of each length reaches the driver, ``capacity``
    numbers at most; the planned runs come back as a table, and each piece takes the slot of its rank
    among the pieces of its length. Equal pieces get slots of their own; no pieces, no rows.
    """
    pieces = materialize(pieces, "packing-pieces", compression="zstd")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(plan_runs(counts, capacity), RUNS)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked_from = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_from"))
    rank = F.col("rank_from") + F.col("rank_in_task")
    placed = pieces.join(ranked_from, ["length", "task"]).withColumn("rank_in_length", rank)
    slot = (F.col("length") == F.col("run_length")) & F.col("rank_in_length").between(F.col("first_rank"), F.col("last_rank"))
    # bounded by the capacity: some thousand runs whatever the number of pieces
    return placed.join(F.broadcast(runs), slot).select(
        *[c for c in pieces.columns if c not in ("task", "rank_in_task")],
        (F.col("first_sequence") + F.col("rank_in_length") - F.col("first_rank")).alias("sequence_id"),
        F.col("run_offset").alias("offset"))
