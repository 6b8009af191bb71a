"""Decoder and report semantics on small hand-built log records, including bad ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tideline.operators import tickets as ops
from tideline.schema import LOG_SCHEMA

# Made-up messages for the test: duplicates, an extra key, a numeric client id,
# wrong-case values, a JSON null, an absent key and a payload that is not JSON.
EDGE_MESSAGES = [
    '{"ticket_id":"t1","client_id":"CLIENT_1000","request_type":"billing","priority":"critical"}',
    '{"ticket_id":"t1","client_id":"CLIENT_1000","request_type":"billing","priority":"critical"}',
    '{"ticket_id":"t2","client_id":"CLIENT_1001","request_type":"technical","priority":"high","extra":1}',
    '{"ticket_id":"t3","client_id":"CLIENT_1001","request_type":"account","priority":"medium"}',
    '{"ticket_id":"t4","client_id":1002,"request_type":"general","priority":"low"}',
    '{"ticket_id":"t5","client_id":"CLIENT_1003","request_type":"Billing","priority":"HIGH"}',
    '{"ticket_id":"t6","request_type":null,"priority":"high"}',
    'not json',
]


def make_log(spark, payloads, start=dt.datetime(2026, 10, 1)):
    rows = [(None, None if p is None else p.encode("utf-8"), "client_tickets", i % 3, i,
             start + dt.timedelta(minutes=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def edge_log(spark):
    return make_log(spark, EDGE_MESSAGES)


def test_metrics(edge_log):
    row = ops.ticket_metrics(ops.decode_tickets(edge_log)).first().asDict()
    assert row == {"total_tickets": 8, "billing_count": 2, "technical_count": 1, "account_count": 1,
                   "general_count": 1, "critical_priority_count": 2, "unique_clients": 4}


def test_counts_by_type_are_ordered(edge_log):
    rows = [tuple(r) for r in ops.tickets_by_type(ops.decode_tickets(edge_log)).collect()]
    assert rows == [(None, 2), ("billing", 2), ("Billing", 1), ("account", 1), ("general", 1), ("technical", 1)]


def test_counts_by_priority_are_ordered(edge_log):
    rows = [tuple(r) for r in ops.tickets_by_priority(ops.decode_tickets(edge_log)).collect()]
    assert rows == [("critical", 2), ("high", 2), (None, 1), ("HIGH", 1), ("low", 1), ("medium", 1)]


def test_urgent_and_fallback_team(edge_log):
    routed = ops.route_tickets(ops.decode_tickets(edge_log))
    urgent = sorted(r.ticket_id for r in ops.urgent_tickets(routed).collect())
    assert urgent == ["t1", "t1", "t2", "t6"]
    assert routed.where(F.col("assigned_team") == "General Support").count() == 4
    assert routed.where(F.col("assigned_team").isNull()).count() == 0


def test_decimal_numbers_stay_as_written(spark):
    # Made-up payloads; the numbers inside texts must stay as they are too, and a malformed number is no JSON.
    log = make_log(spark, ['{"client_id":1.50,"priority":"1.50"}', '{"client_id": 1e3 ,"request":"\\"client_id\\": 7.0, }"}', '{"client_id":2.0,"client_id":-2.00}',
                           '{"client_id":1234567890123456789.125}', '{"client_id":01.5}', '{"client_id":12,"x":1.5}'])
    rows = [(r["client_id"], r["request"], r["priority"]) for r in ops.decode_tickets(log).collect()]
    assert rows == [("1.50", None, "1.50"), ("1e3", '"client_id": 7.0, }', None), ("-2.00", None, None), ("1234567890123456789.125", None, None), (None,) * 3, ("12", None, None)]


def test_decoder_keeps_text_of_numbers_and_bad_rows(spark):
    # Made-up payloads: nested value, repeated key, array, truncated text, empty and NULL.
    log = make_log(spark, ['{"ticket_id":"a","client_id":{"x":[1,2]},"priority":"low","priority":"high"}',
                           '[{"ticket_id":"b"}]', '{"ticket_id":"c"', "", None, '{"ticket_id":"\\u00e9\\t"}'])
    rows = [tuple(r) for r in ops.decode_tickets(log).collect()]
    assert rows[0] == ("a", '{"x":[1,2]}', None, None, None, "high")
    assert rows[1:5] == [(None,) * 6] * 4
    assert rows[5][0] == "é\t"


def test_empty_log_gives_zero_metrics(spark):
    empty = make_log(spark, []).limit(0)
    row = ops.ticket_metrics(ops.decode_tickets(empty)).first()
    assert all(v == 0 for v in row)
    ext = ops.ticket_metrics_extended(ops.decode_tickets(empty)).first()
    assert ext.avg_per_type is None and ext.low_count == 0


def test_event_time_rules(spark):
    from tideline.functions.tickets import event_time

    texts = ["2026-10-01T09:32:25", "2026-10-01T09:32:25.5Z", "2026-10-01T09:32:25.123456+00:00",
             "2026-02-30T00:00:00", "2026-10-01 09:32:25", "2026-10-01T09:32:25\n", "2025", None,
             "2026-10-01T09:32:25.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "created_at string")
    got = [r[0] for r in df.select(event_time("created_at")).collect()]
    assert got[0] == dt.datetime(2026, 10, 1, 9, 32, 25)
    assert got[1] == dt.datetime(2026, 10, 1, 9, 32, 25, 500000)
    assert got[2] == dt.datetime(2026, 10, 1, 9, 32, 25, 123456)
    assert got[3:] == [None] * 6


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tideline.plans.tickets import ticket_log

    log = ticket_log(spark, sf001)
    a = sorted(tuple(r) for r in ops.tickets_by_type(ops.decode_tickets(log)).where("request_type IS NOT NULL").collect())
    b = sorted(tuple(r) for r in ops.tickets_by_type(ops.decode_tickets(log.repartition(37))).where("request_type IS NOT NULL").collect())
    c = sorted(tuple(r) for r in ops.client_ticket_bursts(ops.decode_tickets(log.repartition(5))).collect())
    d = sorted(tuple(r) for r in ops.client_ticket_bursts(ops.decode_tickets(log), bucket_seconds=300.0).collect())
    assert a == b
    assert c == d
