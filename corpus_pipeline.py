"""Turn crawled documents into packed training sequences.

Each stage takes the documents that the one before kept, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import column, materialize
from tideline.llm.line_dedup import drop_repeated_lines
from tideline.llm.packing import cut_into_pieces, pack_pieces
from tideline.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, TOXIC_FROM, learns_from, tokenizer_file
from tideline.llm.similar_texts import similar_texts
from tideline.llm.toxicity import fit_toxicity, score_toxicity
from tideline.sources.tables import read_table


def apart(docs: DataFrame, *added: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns named like those that an operator ``added`` renamed, and what to select to have them back."""
    names = {c: f"{c} of the input" if c in added else c for c in docs.columns}
    return docs.select(*[column(c).alias(n) for c, n in names.items()]), [column(n).alias(c) for c, n in names.items()]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that a model learned from the table ``labels`` finds toxic."""
    labels = read_table(spark, sf_dir, "labels").where(learns_from("doc_id"))
    own, back = apart(docs, "score")
    return score_toxicity(own, fit_toxicity(own, labels)).where(F.col("score") < TOXIC_FROM).select(back)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the lines that an earlier one has too; texts that lose all their lines stay as empty ones."""
    own, back = apart(docs, "n_lines", "n_dropped")
    return drop_repeated_lines(own).withColumn("n_chars", F.char_length("text").cast("long")).select(back)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of near copies."""
    copies = similar_texts(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of ``SEQUENCE_TOKENS`` tokens."""
    pieces = cut_into_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), END_OF_TEXT, SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
