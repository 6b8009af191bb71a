"""The command-line launcher: batch export, and ticket and sensor streams run once."""

import tempfile


def test_export_launcher_writes_reports(sf001):
    import os

    from tideline.jobs import main

    out = tempfile.mkdtemp(prefix="tideline-cli-")
    assert main(["export", "--log", os.path.join(sf001, "ticket_log.parquet"), "--out", f"{out}/r"]) == 0
    assert sorted(os.listdir(f"{out}/r")) == ["high_priority_tickets", "metrics", "tickets_by_priority",
                                             "tickets_by_type", "tickets_with_assignment"]


def test_stream_launcher_runs_once_and_resumes(spark, sf001):
    import os

    from tideline.jobs import main

    out = tempfile.mkdtemp(prefix="tideline-cli-")
    args = ["stream-resume", "--log", os.path.join(sf001, "ticket_log.parquet"), "--out", f"{out}/sink",
            "--checkpoint", f"{out}/cp", "--once"]
    assert main(args) == 0
    assert main(args) == 0
    log_rows = spark.read.parquet(os.path.join(sf001, "ticket_log.parquet")).count()
    assert spark.read.parquet(f"{out}/sink").count() == log_rows


def test_sensor_stream_launchers(spark, sf001):
    import os

    from tideline.jobs import main

    out = tempfile.mkdtemp(prefix="tideline-cli-")
    readings = os.path.join(sf001, "sensor_readings.parquet")
    devices = os.path.join(sf001, "devices.parquet")
    for job in ("stream-lake", "stream-sensor-metrics", "stream-fan-out", "stream-alerts", "stream-silence"):
        assert main([job, "--readings", readings, "--devices", devices, "--out", f"{out}/{job}",
                     "--checkpoint", f"{out}/cp-{job}", "--once"]) == 0
    assert spark.read.parquet(f"{out}/stream-lake").count() == spark.read.parquet(readings).count()
    assert spark.read.parquet(f"{out}/stream-alerts").count() > 0
    assert spark.read.parquet(f"{out}/stream-fan-out/lake").count() == spark.read.parquet(readings).count()
