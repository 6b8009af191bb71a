"""Ticket messages: encode rows as JSON log values, and generate seeded tickets in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import utc_iso_text
from tideline.schema import PRIORITIES, REQUEST_TYPES, TICKET_FIELDS

# Request texts a generated ticket picks from.
GENERATED_REQUESTS = (
    "Cannot log in to my account",
    "Invoice amount looks wrong",
    "Application crashes on start-up",
    "How do I change my password?",
    "Refund not received yet",
    "Feature request: export to CSV",
    "Slow response from the dashboard",
    "Question about my subscription",
)


def encode_tickets(tickets: DataFrame) -> DataFrame:
    """Keyless log records: ``value`` is UTF-8 JSON with the six keys in order, NULLs as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in TICKET_FIELDS]), {"ignoreNullFields": "false"})
    return tickets.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def _draw(seed: int, field: str) -> Column:
    """A 32-bit unsigned draw from md5(seed:id:field); the same for any partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _pick(values, seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(_draw(seed, field), F.lit(len(values))) + 1).cast("int"))


def generate_tickets(spark: SparkSession, n: int, seed: int = 0, start: str = "2026-10-01T00:00:00",
                     seconds_apart: float = 1.0, partitions: int | None = None) -> DataFrame:
    """``n`` valid tickets built in parallel from ``spark.range``; deterministic in ``seed``.

    Ids are UUID-shaped hex of md5(seed:id:uuid), clients CLIENT_1000..9999,
    uniform request text, type and priority; created_at advances by
    ``seconds_apart`` per id from ``start``.
    """
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit("uuid")))
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    created = F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(start + "Z")))
                                 + (F.col("id") * F.lit(int(seconds_apart * 1_000_000))))
    return base.select(
        uuid.alias("ticket_id"),
        F.concat(F.lit("CLIENT_"), (F.pmod(_draw(seed, "client"), F.lit(9000)) + 1000).cast("string")).alias("client_id"),
        utc_iso_text(created).alias("created_at"),
        _pick(GENERATED_REQUESTS, seed, "request").alias("request"),
        _pick(REQUEST_TYPES, seed, "type").alias("request_type"),
        _pick(PRIORITIES, seed, "priority").alias("priority"),
    )
