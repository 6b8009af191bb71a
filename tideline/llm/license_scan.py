"""Search for licence notices in texts by votes of matching word sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import column, materialize, split_by_ids
from tideline.llm.license_notices import NOTICES

# Words of lower-cased text: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
# Label and words of short notices; each counts wherever all its words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)


def words(text: Column) -> Column:
    """The words of ``text`` in lower case."""
    # Only ASCII letters matter: no other letter splits a word or turns into one of a notice.
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def gram_hashes(tokens: Column) -> Column:
    """Hashes of every ``GRAM`` words in a row; the last ones hold fewer words."""
    following = [F.slice(tokens, k + 1, 1 << 30).alias(f"w{k}") for k in range(GRAM)]
    return F.transform(F.arrays_zip(*following), lambda row: F.xxhash64(*[row[f"w{k}"] for k in range(GRAM)]))


def templates(docs: DataFrame, phrases, notices) -> DataFrame:
    """``template, label, exact, notice``: the words of each phrase and notice."""
    rows = [(i, label, i < len(phrases), words(F.lit(text))) for i, (label, text) in enumerate([*phrases, *notices])]
    names = ("template", "label", "exact", "notice")
    listed = F.array(*[F.struct(*[(x if isinstance(x, Column) else F.lit(x)).alias(n) for x, n in zip(row, names)]) for row in rows])
    return docs.sparkSession.range(1).select(F.inline(listed))


def find_votes(source: DataFrame, notes: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_words, template, label, exact, grams, at, place``: each word sequence of a text that a notice has too.

    One more row for each row of ``source`` has ``n_words`` and no template, so texts are cut into words once.
    """
    grams = F.size("notice") - F.lit(GRAM - 1)
    notes = notes.select("template", "label", "exact", grams.alias("grams"), F.posexplode(gram_hashes(F.col("notice"))).alias("at", "gram"))
    cut = source.select("doc_id", "text_hash", words(F.col("text")).alias("tokens"))
    cut = cut.select("doc_id", "text_hash", F.size("tokens").cast("long").alias("n_words"),
                     F.concat(F.array(F.lit(None).cast("long")), gram_hashes(F.col("tokens"))).alias("grams_here"))
    # the outer form, as the other makes the optimizer hash everything once more to filter empty texts
    cut = cut.select("doc_id", "text_hash", "n_words", F.posexplode_outer("grams_here").alias("place", "gram"))
    votes = cut.join(F.broadcast(notes.where(F.col("at") < F.col("grams"))), "gram", "left").where("gram is null or template is not null")
    return votes.withColumn("place", F.col("place") - 1).drop("gram")


def verified(spans: DataFrame, source: DataFrame, notes: DataFrame, share: float) -> DataFrame:
    """``spans`` whose words are like those of the notice, with ``score``: 1 less the share of characters to change.

    Only texts that hold a span are read again. A span much longer than its notice can't be like it.
    """
    texts = split_by_ids(source, F.col("text_hash"), spans.select("text_hash"))[0]
    texts = texts.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), words(F.col("text")).alias("tokens"))
    held = spans.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    held = held.select(*spans.columns, F.array_join(F.slice("tokens", F.col("start") + 1, F.col("end") - F.col("start")), " ").alias("here"))
    held = held.join(F.broadcast(notes.select("template", F.array_join("notice", " ").alias("there"))), "template")
    longer = F.greatest(F.length("here"), F.length("there"))
    alike = F.when(F.length("here") * share <= F.length("there"), 1 - F.levenshtein("here", "there") / longer)
    return held.withColumn("score", alike).where(F.col("score") >= share).select(*spans.columns, "score")


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.7, slack: int = 3,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices in each whole text, one row for each row of ``docs``.

    Returns ``doc_id, n_words, spans``; ``spans`` is an array of ``label, exact, start, end, score``:
    the first word that matches and the one behind the last, from 0, and how like the notice the words between are. It
    is empty where nothing is found. NULL counts as the empty text; rows that repeat an id and text get
    the same result. Phrases and notices have ``GRAM`` words at least.

    Every word sequence that also stands in a notice votes for the diagonal on which the two lie: its
    place in the text less that in the notice. A phrase is there where all its sequences vote for
    one diagonal. For longer notices, diagonals at most ``slack`` words apart are merged, as
    they differ by inserted or missing words. If ``share`` of the sequences are found, the words of the span are
    compared with the notice, and must be as alike. The notices are a fixed short list, so they are broadcast.
    """
    source = docs.select(column(id_column).alias("doc_id"), F.coalesce(column(text_column), F.lit("")).alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    notes = templates(docs, phrases, notices)
    found = materialize(find_votes(source, notes), "licence-votes")
    text = ["doc_id", "text_hash"]
    votes = found.where("template is not null").groupBy(*text, "template", "label", "exact", "grams", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.min("place").alias("start"), (F.max("place") + GRAM).alias("end"))
    span = [*text, "template", "label", "exact", "start", "end"]
    phrase = votes.where(F.col("exact") & (F.size("found") == F.col("grams"))).select(*span, F.lit(1.0).alias("score"))
    near = Window.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > slack, F.lit(True)).cast("int")
    merged = votes.where(~F.col("exact")).withColumn("apart", apart).withColumn("band", F.sum("apart").over(near))
    merged = merged.groupBy(*text, "template", "label", "exact", "grams", "band").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.min("start").alias("start"), F.max("end").alias("end"))
    likely = materialize(merged.where(F.col("n") >= share * F.col("grams")).select(*span), "licence-spans")
    spans = phrase.unionByName(verified(likely, source, notes, share)).groupBy(*text).agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "label", "exact", "score"))).alias("spans"))
    every = found.where("template is null").select(*text, "n_words")
    same = every["doc_id"].eqNullSafe(spans["doc_id"]) & (every["text_hash"] == spans["text_hash"])
    return every.join(spans, same, "left").select(every["doc_id"], "n_words", F.coalesce("spans", F.array()).alias("spans"))
