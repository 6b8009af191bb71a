"""Launchers for spark-submit: the batch report export, the nightly order loads, and the ticket and sensor streams.

    spark-submit --py-files tideline.zip tideline/jobs.py export --log /lake/ticket_log --out /reports
    spark-submit --py-files tideline.zip tideline/jobs.py stream-tickets --log /lake/ticket_log \
        --out /urgent --checkpoint /chk/urgent

    spark-submit --py-files tideline.zip tideline/jobs.py load-sales --headers /extracts/tonight --lines /lake/order_lines \
        --products /lake/products --order-table /warehouse/orders --out /warehouse/fact_sales

The log is a file-backed log folder, or a Kafka topic with ``--kafka host:port``. Sensor
streams read arriving reading files from ``--readings``; the alert streams also take the
``--devices`` registry. ``--once`` processes what is there and stops. ``merge-orders`` only merges a night's
order versions into the order table; ``load-sales`` then also refreshes the sales fact for the dates they touch.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tideline.session import build_session
from tideline.sources.log import read_kafka_log, read_kafka_stream, read_log_files, read_log_stream


def _batch_log(spark, args):
    if args.kafka:
        return read_kafka_log(spark, args.kafka, args.topic)
    return read_log_files(spark, args.log)


def _stream_log(spark, args):
    if args.kafka:
        return read_kafka_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_records)
    return read_log_stream(spark, args.log, args.max_files)


def _start_sensor_stream(spark, args, parser):
    from tideline.sources.tables import read_readings_stream
    from tideline.streaming import sensors

    readings = read_readings_stream(spark, args.readings, args.max_files)
    trigger = args.trigger
    if args.job == "stream-lake":
        return sensors.start_lake_archive(readings, args.out, args.checkpoint, trigger or "5 minutes", args.once)
    if args.job == "stream-sensor-metrics":
        return sensors.start_sensor_metrics(readings, sensors.MetricsFact(spark, args.out), args.checkpoint,
                                            processing_time=trigger or "1 minute", available_now=args.once)
    if args.job == "stream-fan-out":
        return sensors.start_fan_out(readings, sensors.FanOut(spark, args.out), args.checkpoint, trigger or "5 minutes", args.once)
    if not args.devices:
        parser.error("alert streams need --devices")
    devices = spark.read.parquet(args.devices)
    if args.job == "stream-alerts":
        return sensors.start_alerts(readings, devices, args.out, args.checkpoint, trigger or "30 seconds", args.once)
    return sensors.start_silence_alerts(readings, devices, args.out, args.checkpoint,
                                        processing_time=trigger or "1 minute", available_now=args.once)


def _run_order_job(spark, args) -> int:
    from tideline.plans.sales_load import load_sales, merge_orders

    delta = spark.read.parquet(args.headers)
    if args.job == "merge-orders":
        dates = merge_orders(spark, delta, args.out)
    else:
        loaded_at = dt.datetime.fromisoformat(args.loaded_at) if args.loaded_at else dt.datetime.now(dt.timezone.utc)
        dates = load_sales(spark, delta, spark.read.parquet(args.lines), spark.read.parquet(args.products), args.order_table, args.out, loaded_at)
    print(f"{len(dates)} dates refreshed")
    return 0


def main(argv=None) -> int:
    """Parse the command line and run one job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tideline.jobs")
    parser.add_argument("job", choices=["export", "stream-tickets", "stream-resume", "stream-reports",
                                        "stream-lake", "stream-sensor-metrics", "stream-fan-out", "stream-alerts",
                                        "stream-silence", "merge-orders", "load-sales"])
    parser.add_argument("--log", help="file-backed log folder")
    parser.add_argument("--readings", help="folder of arriving sensor reading files (sensor streams)")
    parser.add_argument("--devices", help="device registry table (alert streams)")
    parser.add_argument("--headers", help="the night's order versions (order jobs)")
    parser.add_argument("--lines", help="order lines (load-sales)")
    parser.add_argument("--products", help="product catalogue (load-sales)")
    parser.add_argument("--order-table", help="table of current order states (load-sales; merge-orders writes it to --out)")
    parser.add_argument("--loaded-at", help="load time to stamp, ISO 8601 (load-sales; default now)")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; read the topic instead of files")
    parser.add_argument("--topic", default="client_tickets")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", default="parquet", help="parquet or json (export)")
    parser.add_argument("--checkpoint", help="checkpoint folder (streams)")
    parser.add_argument("--trigger", default=None,
                        help="micro-batch interval (streams; default 30 seconds for tickets, 5 minutes for the "
                             "lake, 1 minute for metrics and silence alerts)")
    parser.add_argument("--max-files", type=int, default=None, help="log files per micro-batch")
    parser.add_argument("--max-records", type=int, default=None, help="Kafka records per micro-batch")
    parser.add_argument("--once", action="store_true",
                        help="process what the log holds now, then stop (streams, for scheduled runs)")
    args = parser.parse_args(argv)
    sensor_job = args.job in ("stream-lake", "stream-sensor-metrics", "stream-fan-out", "stream-alerts", "stream-silence")
    if sensor_job and not args.readings:
        parser.error("sensor streams need --readings")
    needed = {"merge-orders": ["headers"], "load-sales": ["headers", "lines", "products", "order_table"]}.get(args.job, [])
    if missing := [f"--{name.replace('_', '-')}" for name in needed if not getattr(args, name)]:
        parser.error(f"{args.job} needs {', '.join(missing)}")
    if not sensor_job and not needed and not args.log and not args.kafka:
        parser.error("give --log or --kafka")

    spark = build_session(app_name=f"tideline-{args.job}")
    if needed:
        return _run_order_job(spark, args)
    if args.job == "export":
        from tideline.plans.reports import run_export

        wrote = run_export(spark, _batch_log(spark, args), args.out, args.format)
        print("reports written" if wrote else "empty log: nothing written")
        return 0

    from tideline.streaming import tickets as streams
    from tideline.streaming.common import run_to_end

    if not args.checkpoint:
        parser.error("streams need --checkpoint")
    if sensor_job:
        run_to_end(_start_sensor_stream(spark, args, parser))
        return 0
    log = _stream_log(spark, args)
    args.trigger = args.trigger or "30 seconds"
    if args.job == "stream-tickets":
        query = streams.start_file_sink(streams.urgent_stream(log), args.out, args.checkpoint, args.trigger, args.once)
    elif args.job == "stream-resume":
        query = streams.start_file_sink(streams.routed_stream(log), args.out, args.checkpoint, args.trigger, args.once)
    else:
        query = streams.start_reports(log, args.out, args.checkpoint, args.trigger, args.once)
    run_to_end(query)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
