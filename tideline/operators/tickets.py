"""Ticket operators: decode, route, count and report.

Each function takes and returns a DataFrame and runs no action. Comparisons are
exact text comparisons: no trimming, no case folding, NULL is its own group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.tickets import event_time, is_urgent, parse_payload, team_for, ticket_of
from tideline.functions.time import seconds_between, utc_date, utc_hour
from tideline.operators.sessions import sessionize
from tideline.operators.topn import top_n
from tideline.schema import REQUEST_TYPES, TICKET_FIELDS

def decode_tickets(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat ticket row per log record, bad messages as all-NULL rows.

    ``keep`` names log columns (e.g. ``partition``, ``offset``, ``timestamp``)
    to carry in front of the six ticket fields; the rest of the log is dropped. The
    one-element list keeps filters on ticket fields behind the parsing, which they would otherwise repeat.
    """
    parsed = log.select(*keep, parse_payload("value").alias("_parsed")).select(*keep, F.explode(F.array(ticket_of("_parsed"))).alias("_t"))
    return parsed.select(*keep, *[F.col(f"_t.{c}").alias(c) for c in TICKET_FIELDS])


def with_event_time(tickets: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed UTC creation time; NULL unless created_at is a valid ISO 8601 text."""
    return tickets.withColumn(name, event_time("created_at"))


def route_tickets(tickets: DataFrame) -> DataFrame:
    """Add ``assigned_team``; never NULL (unknown and NULL types go to the default team)."""
    return tickets.withColumn("assigned_team", team_for("request_type"))


def urgent_tickets(routed: DataFrame) -> DataFrame:
    """Rows whose priority is exactly an urgent value, every column kept."""
    return routed.where(is_urgent("priority"))


def ticket_metrics(tickets: DataFrame) -> DataFrame:
    """One row of global counts; all zeros on empty input, never NULL.

    A single global aggregate: one scan, partial counts per task and an exact
    distinct count of clients.
    """
    return tickets.agg(*_metric_columns())


def _metric_columns() -> list:
    return [
        F.count(F.lit(1)).alias("total_tickets"),
        *[F.count_if(F.col("request_type") == F.lit(t)).alias(f"{t}_count") for t in REQUEST_TYPES],
        F.count_if(F.col("priority") == F.lit("critical")).alias("critical_priority_count"),
        F.count_distinct("client_id").alias("unique_clients"),
    ]


def ticket_metrics_extended(tickets: DataFrame) -> DataFrame:
    """The metrics row plus counts of the other priorities and tickets per distinct request type."""
    return (tickets.agg(*_metric_columns(),
                        *[F.count_if(F.col("priority") == F.lit(p)).alias(f"{p}_count") for p in ("low", "medium", "high")],
                        F.count_distinct("request_type").alias("_types"))
            .withColumn("avg_per_type", F.try_divide(F.col("total_tickets").cast("double"), F.col("_types").cast("double")))
            .drop("_types"))


def client_counts(tickets: DataFrame) -> DataFrame:
    """Ticket counts per (client_id, request_type, priority), NULL a value of each.

    Every global report (metrics, counts by type and by priority) can be rolled
    up from this table, which has one row per combination rather than per ticket.
    """
    return tickets.groupBy("client_id", "request_type", "priority").agg(F.count(F.lit(1)).alias("tickets"))


def reports_from_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """Metrics, counts by type and counts by priority rolled up from :func:`client_counts`."""
    def total(cond=None):
        tickets = F.col("tickets") if cond is None else F.when(cond, F.col("tickets"))
        return F.coalesce(F.sum(tickets), F.lit(0)).cast("bigint")

    metrics = counts.agg(
        total().alias("total_tickets"),
        *[total(F.col("request_type") == F.lit(t)).alias(f"{t}_count") for t in REQUEST_TYPES],
        total(F.col("priority") == F.lit("critical")).alias("critical_priority_count"),
        F.count_distinct("client_id").alias("unique_clients"))
    by_type = (counts.groupBy("request_type").agg(F.sum("tickets").cast("bigint").alias("count"))
               .orderBy(F.col("count").desc(), F.col("request_type").asc_nulls_first()))
    by_priority = (counts.groupBy("priority").agg(F.sum("tickets").cast("bigint").alias("count"))
                   .orderBy(F.col("count").desc(), F.col("priority").asc_nulls_first()))
    return {"metrics": metrics, "tickets_by_type": by_type, "tickets_by_priority": by_priority}


def count_by(tickets: DataFrame, column: str) -> DataFrame:
    """``(column, count)`` per exact value, NULL one group, by count descending then value ascending."""
    return (tickets.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column).asc_nulls_first()))


def tickets_by_type(tickets: DataFrame) -> DataFrame:
    """Counts per exact request_type, by count descending then type (NULL first)."""
    return count_by(tickets, "request_type")


def tickets_by_priority(tickets: DataFrame) -> DataFrame:
    """Counts per exact priority, by count descending then priority (NULL first); severity plays no part."""
    return count_by(tickets, "priority")


def type_team_counts(tickets: DataFrame) -> DataFrame:
    """Per request type: its team and ticket count, by count descending then type."""
    return (tickets.groupBy("request_type").agg(F.count(F.lit(1)).alias("count"))
            .select("request_type", team_for("request_type").alias("assigned_team"), "count")
            .orderBy(F.col("count").desc(), F.col("request_type").asc_nulls_first()))


def team_workload(routed: DataFrame) -> DataFrame:
    """Tickets per (team, priority) beside the team's total."""
    counts = routed.groupBy("assigned_team", "priority").agg(F.count(F.lit(1)).alias("tickets"))
    team = Window.partitionBy("assigned_team")
    return counts.withColumn("team_tickets", F.sum("tickets").over(team))


def top_clients(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most tickets, ranked 1..k; ties broken by client_id."""
    counts = (tickets.where(F.col("client_id").isNotNull())
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("tickets")))
    order = [F.col("tickets").desc(), F.col("client_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def ticket_volume_hourly(tickets: DataFrame) -> DataFrame:
    """Tickets per UTC creation hour and request type; unparseable times are left out."""
    return (with_event_time(tickets).where(F.col("event_time").isNotNull())
            .groupBy(utc_hour("event_time").alias("hour_start"), "request_type")
            .agg(F.count(F.lit(1)).alias("tickets")))


def with_delay(decoded: DataFrame) -> DataFrame:
    """Records with a valid creation time and ``delay_s`` = log timestamp minus creation time."""
    return (with_event_time(decoded).where(F.col("event_time").isNotNull())
            .withColumn("delay_s", seconds_between("timestamp", "event_time")))


def ingest_delay_stats(decoded: DataFrame) -> DataFrame:
    """Per UTC date of the log timestamp: count, mean, min and max arrival delay in seconds."""
    return (with_delay(decoded).groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg("delay_s").alias("avg_delay_s"),
                 F.min("delay_s").alias("min_delay_s"), F.max("delay_s").alias("max_delay_s")))


def ingest_delay_quantiles(decoded: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentile delays (observed values).

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    heavy day needs no sort of its rows; rank error is about 1/accuracy (0.1%
    by default, ten times inside a 1% rank tolerance).
    """
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (with_delay(decoded).groupBy(utc_date("timestamp").alias("day")).agg(q.alias("_q"))
            .select("day", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_delay_s", "p90_delay_s", "p99_delay_s"))]))


def late_tickets(decoded: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records whose arrival delay is strictly greater than the threshold."""
    return (with_delay(decoded).where(F.col("delay_s") > F.lit(float(threshold_seconds)))
            .select("partition", "offset", "ticket_id", "created_at", "timestamp", "delay_s"))


def log_offset_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, offsets missing from it, time range."""
    return (log.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.count_distinct("offset").alias("_distinct"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
                    "first_ts", "last_ts"))


def duplicate_tickets_report(decoded: DataFrame) -> DataFrame:
    """Ticket ids found in two or more records: copies, distinct versions, first and last seen.

    Two hash aggregates: per (id, version) first — identical copies collapse in
    each task before any shuffle — then per id over its few versions.
    """
    record = F.struct(*[F.col(c) for c in TICKET_FIELDS])
    versions = (decoded.where(F.col("ticket_id").isNotNull())
                .groupBy("ticket_id", record.alias("_version"))
                .agg(F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_first"),
                     F.max("timestamp").alias("_last")))
    return (versions.groupBy("ticket_id")
            .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
            .where(F.col("copies") >= 2))


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    """Counts per (type, priority), per type, per priority and in total; ``level`` is the grouping id."""
    return (tickets.cube("request_type", "priority")
            .agg(F.grouping_id("request_type", "priority").cast("int").alias("level"),
                 F.count(F.lit(1)).alias("tickets")))


def client_ticket_bursts(tickets: DataFrame, gap_seconds: float = 1800.0, min_tickets: int = 3,
                         bucket_seconds: float | None = None) -> DataFrame:
    """Sessions of one client's tickets close together in creation time, of at least ``min_tickets``."""
    sessions = sessionize(with_event_time(tickets), "client_id", "event_time", gap_seconds, bucket_seconds)
    return (sessions.where(F.col("size") >= F.lit(min_tickets))
            .select("client_id", "session_start", "session_end", F.col("size").alias("tickets")))


def approx_unique_clients(tickets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients per UTC creation date, from mergeable HLL sketches.

    Sketches are built per task and merged, so no per-day set of clients is
    shuffled; small days are counted exactly.
    """
    return (with_event_time(tickets)
            .where(F.col("event_time").isNotNull() & F.col("client_id").isNotNull())
            .groupBy(utc_date("event_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_config_k)).alias("unique_clients_est")))


def approx_top_clients(tickets: DataFrame, support: float = 0.01) -> DataFrame:
    """Clients with at least ``support`` of all tickets that name a client, with estimated counts.

    One global aggregate builds, per task, a frequent-items sketch
    (``approx_top_k``, mergeable, sized so that its error stays below a quarter of
    the support) beside the total N; only the merged sketch's top 2.5/support
    entries leave it. A client is reported when its estimate reaches 0.75 x
    support x N: every client at or above the support is then reported, none
    below half of it, and no per-client table is ever shuffled.
    """
    k = int(math.ceil(2.5 / support))
    tracked = int(math.ceil(4 * 3.5 / support))  # the error is about 3.5 / tracked of the total
    sketch = (tickets.where(F.col("client_id").isNotNull())
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.expr(f"approx_top_k(client_id, {k}, {tracked})").alias("_top")))
    entries = sketch.select("_n", F.explode("_top").alias("_e"))
    return (entries.where(F.col("_e.count") >= F.col("_n") * F.lit(0.75 * support))
            .select(F.col("_e.item").alias("client_id"), F.col("_e.count").cast("bigint").alias("est_tickets")))


def urgent_share_daily(decoded: DataFrame) -> DataFrame:
    """Per UTC date of the log timestamp: records, urgent records and their share."""
    return (decoded.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(is_urgent("priority")).alias("urgent"))
            .withColumn("urgent_share", F.col("urgent") / F.col("tickets")))


def latest_records(log: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` last records by (timestamp, partition, offset), decoded, newest first.

    Records older than an approximate time cut are skipped before the exact
    top-n (see :func:`tideline.operators.topn.top_n`), and only the n records
    kept are decoded.
    """
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    newest = top_n(log.select("partition", "offset", "timestamp", "value"), "timestamp", order, n)
    return decode_tickets(newest, keep=("partition", "offset", "timestamp")).orderBy(*order)


def priority_escalations(decoded: DataFrame) -> DataFrame:
    """Ticket ids whose last record has a higher priority than their first.

    First and last are by (timestamp, partition, offset); priorities rank
    low < medium < high < critical, and an unknown value ranks nowhere. One
    aggregate per id, combined per task before the shuffle.
    """
    from tideline.schema import PRIORITIES

    record = F.struct("timestamp", "partition", "offset", "priority")
    per_id = (decoded.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.min(record).alias("_first"), F.max(record).alias("_last")))
    first_rank = F.array_position(F.array(*[F.lit(p) for p in PRIORITIES]), F.col("_first.priority"))
    last_rank = F.array_position(F.array(*[F.lit(p) for p in PRIORITIES]), F.col("_last.priority"))
    return (per_id.where((F.col("copies") >= 2) & (first_rank > 0) & (last_rank > first_rank))
            .select("ticket_id", "copies", F.col("_first.timestamp").alias("first_seen"),
                    F.col("_last.timestamp").alias("last_seen"), F.col("_first.priority").alias("first_priority"),
                    F.col("_last.priority").alias("last_priority")))


def ticket_type_trend(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Tickets per UTC creation date and request type, with the trailing ``days``-day daily average.

    The average spans the calendar days ending on the row's day, days without
    tickets counting as zero. The window runs per request type over its daily
    counts, so it holds one row per day, whatever the volume.
    """
    daily = (with_event_time(tickets).where(F.col("event_time").isNotNull())
             .groupBy(utc_date("event_time").alias("day"), "request_type")
             .agg(F.count(F.lit(1)).alias("tickets")))
    trailing = (Window.partitionBy("request_type").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return daily.withColumn("avg_tickets_7d", F.sum("tickets").over(trailing) / F.lit(float(days)))
