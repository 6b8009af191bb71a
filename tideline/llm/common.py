"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import work_dir

ROWS_AT_ONCE = 1000


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back, so that later steps start there."""
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """Column ``name`` taken literally, dots included."""
    return F.col(f"`{name}`")


def widened(schema: T.StructType, **added: str) -> T.StructType:
    """``schema`` with further columns, given as name and type."""
    return T.StructType([*schema.fields, *T._parse_datatype_string(", ".join(f"{k} {v}" for k, v in added.items())).fields])


def map_texts(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches of ``ROWS_AT_ONCE`` rows, as texts may be long.

    Spark reads the size of batches when the plan runs, so the setting stays for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    return df.mapInArrow(function, schema)


def append_columns(df: DataFrame, make: Callable[[pa.StructArray], list], without: tuple[str, ...] = (), **outputs: str) -> DataFrame:
    """``df`` with columns that ``make`` computes from Arrow arrays of its rows.

    ``outputs`` names the new columns with their types; they replace columns of those names, and columns in
    ``without`` are dropped. The rows travel as one struct, so no column of the caller can clash with a
    name used here.
    """
    rows = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"))
    kept = [c for c in df.columns if c not in outputs and c not in without]
    fields = [rows.schema["row"].dataType[c] for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0)
            row = pa.StructArray.from_arrays([whole.field(c) for c in kept], fields=[whole.type.field(c) for c in kept])
            yield pa.RecordBatch.from_arrays([row, *make(whole)], ["row", *outputs])

    out = map_texts(rows, run, widened(T.StructType([T.StructField("row", T.StructType(fields))]), **outputs))
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], *outputs)


def split_by_ids(rows: DataFrame, key: Column, ids: DataFrame, bits: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the one column of ``ids``, and those for which it surely isn't, without a shuffle of ``rows``.

    The ids are kept as ``bits`` bits, one for the hash of each, which is the most that is broadcast.
    """
    def spot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits)) + 1

    held = ids.select(spot(F.col(ids.columns[0])).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_held"))
    place = F.bitmap_bit_position(spot(key))
    byte = F.conv(F.hex(F.substring("_held", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(spot(key))).join(F.broadcast(held), "_bucket", "left")
    may = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.where(may).select(rows.columns), marked.where(~may).select(rows.columns)


def grouped_batches(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows of one ``key`` each, from batches that are sorted by an integer key.

    Holds one group at a time.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((values[1:] != values[:-1]).nonzero()[0] + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if held and values[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = values[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
