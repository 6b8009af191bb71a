"""A request type for tickets that came without a known one, learned from the texts of those that have one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.tickets import is_member, team_for
from tideline.schema import REQUEST_TYPES

WORD_SLOTS = 1 << 16  # words are hashed to so many places, which bounds the size of the model
FALLBACK_TYPE = "general"


@dataclass(frozen=True)
class TypeModel:
    """A fitted classifier (None if nothing was labelled), and the share of held-out tickets whose type it finds."""

    pipeline: PipelineModel | None
    accuracy: float | None

    def suggest(self, tickets: DataFrame) -> DataFrame:
        """``tickets`` with ``suggested_type``, which depends on the request text alone."""
        if self.pipeline is None:
            return tickets.withColumn("suggested_type", F.lit(FALLBACK_TYPE))
        return self.pipeline.transform(tickets).select(*tickets.columns, "suggested_type")


def _has_text() -> Column:
    return F.coalesce(F.col("request").rlike(r"(?U)\S"), F.lit(False))


def fit_ticket_types(tickets: DataFrame) -> TypeModel:
    """Learn types from the words of ``request``, digits and punctuation aside.

    A tenth of the texts is held out to measure the accuracy. All tickets with one text are on one side, so that the
    figure speaks of new texts.
    """
    labelled = tickets.where(is_member("request_type", REQUEST_TYPES) & _has_text()).select("request", "request_type")
    held_out = F.pmod(F.xxhash64("request"), F.lit(10)) == 0
    learning = labelled.where(~held_out)
    if learning.isEmpty():
        learning = labelled
    if learning.isEmpty():
        return TypeModel(None, None)
    types = StringIndexer(inputCol="request_type", outputCol="label").fit(learning)
    words = [RegexTokenizer(inputCol="request", outputCol="words", pattern=r"[^\p{L}]+"),
             HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS)]
    bayes = NaiveBayes().fit(Pipeline(stages=words).fit(learning).transform(types.transform(learning)))
    named = IndexToString(inputCol="prediction", outputCol="suggested_type", labels=types.labels)
    pipeline = PipelineModel([*words, bayes, named])
    right = pipeline.transform(labelled.where(held_out)).agg(F.avg((F.col("suggested_type") == F.col("request_type")).cast("double")))
    return TypeModel(pipeline, right.first()[0])


def suggest_ticket_types(tickets: DataFrame, model: TypeModel) -> DataFrame:
    """A type and its team for each ticket with a text but without a known type."""
    unknown = tickets.where(~is_member("request_type", REQUEST_TYPES) & _has_text())
    return model.suggest(unknown).select("partition", "offset", "ticket_id", "request_type", "suggested_type",
                                         team_for("suggested_type").alias("suggested_team"))
