"""Each ticket job against its DuckDB statement, on the regular and the odd tables."""

import pytest

from tests.rowcompare import assert_same_rows
from tideline.plans import ticket_sql as sql
from tideline.plans import tickets as plans

CASES = [
    (plans.decode_tickets, sql.DECODED_TICKETS_SQL),
    (plans.ticket_metrics, sql.TICKET_METRICS_SQL),
    (plans.ticket_metrics_extended, sql.TICKET_METRICS_EXTENDED_SQL),
    (plans.tickets_by_type, sql.TICKETS_BY_TYPE_SQL),
    (plans.tickets_by_priority, sql.TICKETS_BY_PRIORITY_SQL),
    (plans.routed_tickets, sql.ROUTED_TICKETS_SQL),
    (plans.high_priority_tickets, sql.HIGH_PRIORITY_TICKETS_SQL),
    (plans.type_team_counts, sql.TYPE_TEAM_COUNTS_SQL),
    (plans.team_workload, sql.TEAM_WORKLOAD_SQL),
    (plans.top_clients, sql.TOP_CLIENTS_SQL),
    (plans.ticket_volume_hourly, sql.TICKET_VOLUME_HOURLY_SQL),
    (plans.ingest_delay_stats, sql.INGEST_DELAY_STATS_SQL),
    (plans.late_ticket_report, sql.LATE_TICKET_REPORT_SQL),
    (plans.log_offset_audit, sql.LOG_OFFSET_AUDIT_SQL),
    (plans.duplicate_tickets_report, sql.DUPLICATE_TICKETS_REPORT_SQL),
    (plans.ticket_rollup, sql.TICKET_ROLLUP_SQL),
    (plans.client_ticket_bursts, sql.CLIENT_TICKET_BURSTS_SQL),
    (plans.urgent_share_daily, sql.URGENT_SHARE_DAILY_SQL),
    (plans.latest_tickets, sql.LATEST_TICKETS_SQL),
    (plans.validate_tickets, sql.VALIDATE_TICKETS_SQL),
    (plans.quarantine_tickets, sql.QUARANTINE_TICKETS_SQL),
    (plans.conform_tickets, sql.CONFORM_TICKETS_SQL),
    (plans.check_field_rules, sql.CHECK_FIELD_RULES_SQL),
    (plans.dedupe_tickets, sql.DEDUPE_TICKETS_SQL),
    (plans.priority_escalations, sql.PRIORITY_ESCALATIONS_SQL),
    (plans.scan_log, sql.LOG_RECORDS_SQL),
    (plans.ticket_count, sql.TICKET_COUNT_SQL),
    (plans.assign_team, sql.ROUTED_TICKETS_SQL),
    (plans.ticket_backlog_daily, sql.TICKET_BACKLOG_DAILY_SQL),
    (plans.team_resolution_times, sql.TEAM_RESOLUTION_TIMES_SQL),
    (plans.ticket_type_trend, sql.TICKET_TYPE_TREND_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ticket_job_matches_sql(spark, job, statement, scale):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, tables), statement, tables)
