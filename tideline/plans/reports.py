"""The batch report job: decode the whole ticket log, route tickets, write five outputs.

All five outputs come from one snapshot: the routed tickets are written first
and the four summaries are computed from what was written, so their counts
agree with it even while the log keeps growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import tickets as ops
from tideline.schema import REPORT_OUTPUTS
from tideline.session import table_path, work_dir
from tideline.sources.log import read_log_files
from tideline.sources.sinks import check_format, read_output, write_output

SUMMARIES = ("metrics", "tickets_by_type", "tickets_by_priority")


def ticket_reports(routed: DataFrame, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five report DataFrames derived from one routed ticket table (no action runs).

    The three summaries are aggregated from ``routed`` directly, or rolled up
    from ``counts`` (per client, type and priority) when given.
    """
    if counts is None:
        summaries = {"metrics": ops.ticket_metrics(routed), "tickets_by_type": ops.tickets_by_type(routed),
                     "tickets_by_priority": ops.tickets_by_priority(routed)}
    else:
        summaries = ops.reports_from_counts(counts)
    return {"tickets_with_assignment": routed, **summaries, "high_priority_tickets": ops.urgent_tickets(routed)}


def run_export(spark: SparkSession, log: DataFrame, output_dir: str, fmt: str = "parquet") -> bool:
    """Write the five outputs under ``output_dir``; returns False and writes nothing for an empty log.

    The format is checked before anything is written. Over a Parquet snapshot
    each summary scans only the columns it needs; a JSON snapshot cannot be
    pruned, so it is read once into a small table of counts per (client, type,
    priority), kept while the three summaries are rolled up from it. Each
    summary goes to a single file; row-level outputs are written in parallel.
    Any read or write error propagates and fails the job.
    """
    check_format(fmt)
    if log.isEmpty():
        return False
    routed = ops.route_tickets(ops.decode_tickets(log))
    snapshot_path = f"{output_dir}/tickets_with_assignment"
    write_output(routed, snapshot_path, fmt)
    snapshot = read_output(spark, snapshot_path, routed.schema, fmt)
    counts = ops.client_counts(snapshot).persist() if fmt == "json" else None
    try:
        for name, df in ticket_reports(snapshot, counts).items():
            if name == "tickets_with_assignment":
                continue
            write_output(df, f"{output_dir}/{name}", fmt, single_file=name in SUMMARIES)
    finally:
        if counts is not None:
            counts.unpersist()
    return True


def read_reports(spark: SparkSession, output_dir: str, schemas: dict, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five outputs of an export, read back with their schemas."""
    return {name: read_output(spark, f"{output_dir}/{name}", schemas[name], fmt) for name in REPORT_OUTPUTS}


def export_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the job over ``ticket_log`` and return the ``tickets_with_assignment`` rows it wrote."""
    out = output_dir or work_dir(spark, "reports")
    log = read_log_files(spark, table_path(tables_dir, "ticket_log"))
    schema = ops.route_tickets(ops.decode_tickets(log)).schema
    if not run_export(spark, log, out, fmt):
        return spark.createDataFrame([], schema)
    return read_output(spark, f"{out}/tickets_with_assignment", schema, fmt)


def export_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The export job writing JSON Lines; returns the ``tickets_with_assignment`` rows read back."""
    return export_reports(spark, tables_dir, output_dir, "json")


def publish_log(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                topic: str = "client_tickets") -> DataFrame:
    """Publish the decoded tickets of ``ticket_log`` to a new file-backed log; return (key, value, topic) read back."""
    from tideline.sources.publish import publish_to_file_log

    path = log_path or work_dir(spark, "published_log")
    tickets = ops.decode_tickets(read_log_files(spark, table_path(tables_dir, "ticket_log")))
    publish_to_file_log(spark, tickets, path, topic)
    return read_log_files(spark, path).select("key", "value", "topic")
