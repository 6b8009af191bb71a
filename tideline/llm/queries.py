"""Jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``, that apply the text operators to whole tables.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.bpe import decode_tokens, encode_texts
from tideline.llm.fingerprints import compare_fingerprints, fingerprint_texts, with_next
from tideline.llm.license_scan import scan_licenses
from tideline.llm.line_dedup import drop_repeated_lines
from tideline.llm.packing import cut_into_pieces, pack_pieces
from tideline.llm.piece_counts import count_pieces
from tideline.llm.similar_texts import similar_texts
from tideline.llm.source_divergence import source_divergence
from tideline.llm.topk import top_products
from tideline.llm.toxicity import fit_toxicity, score_toxicity
from tideline.llm.url_rules import judge_urls
from tideline.llm.warc import archive_folder, read_archives, write_archives
from tideline.llm.whitening import whiten
from tideline.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
TOXIC_FROM = 0.7
# Host, beginning of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them an earlier document has too, and a digest of the rest."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half comes from the next document.

    Shows how well the fingerprints tell a half-changed text from an unrelated one.
    """
    docs = with_next(read_table(spark, tables_dir, "documents")).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    prints = fingerprint_texts(docs.drop("text", "next_text"), edited_fingerprint="edited")
    return compare_fingerprints(prints, near_edited=("fingerprint", "edited_fingerprint"),
                                near_next=("fingerprint", "next_fingerprint")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of 1024 tokens."""
    pieces = cut_into_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), END_OF_TEXT, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies and how many documents it is similar to."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def learns_from(doc_id: str) -> F.Column:
    """Whether the label of a document is for learning; the other third is held out to measure the result."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a toxicity score learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(learns_from("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(~learns_from("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector id, the five other vectors with the largest inner products."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of each document, to plan token budgets before anything is tokenised."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "n_words", "n_pieces")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back, repeated payloads as revisits."""
    files = write_archives(read_table(spark, tables_dir, "pages"), archive_folder(spark))
    return read_archives(spark, files).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document with digests of its ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document: places and labels of short phrases, and labels of edited longer notices."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's place along the eight directions in which the vectors vary most, scaled to variance 1."""
    return whiten(read_table(spark, tables_dir, "embeddings"), 8).withColumn("deviation", F.col("deviation").try_cast("long"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source differ from those of the others in its language, and the words that set it apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decides it."""
    names = ("host", "path", "verdict")
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(rule, names)]) for rule in URL_RULES])))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
