"""Ticket histories and learned types, energy and correlations on small hand-built rows."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tideline.operators import orders, sensors, ticket_history
from tideline.operators.ticket_types import fit_ticket_types, suggest_ticket_types
from tideline.plans import tickets as plans

TEAM = "Billing Team"


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 10, day, hour, minute, tzinfo=dt.timezone.utc)


def test_backlog_equals_a_day_by_day_replay(spark):
    """Made-up tickets that are solved and come back at random, some changed before they were created."""
    rng = random.Random(3)
    tickets = [(f"t{i}", rng.choice([TEAM, "Technical Support"]), rng.choice(["high", "low", None]), at(rng.randint(1, 28), rng.randint(0, 23))) for i in range(60)]
    changes = [(i, rng.choice([t[0] for t in tickets] + ["t0"] * 40), rng.choice(["resolved", " Reopened", "waiting"]), at(rng.randint(1, 30), rng.choice([0, 9]))) for i in range(300)]
    got = ticket_history.ticket_backlog_daily(spark.createDataFrame(tickets, "ticket_id string, assigned_team string, priority string, opened_at timestamp"),
                                              spark.createDataFrame(changes * 2, "change_id long, ticket_id string, status string, changed_at timestamp"))
    got = {(r["day"].day, r["assigned_team"]): (r["opened"], r["open_tickets"], r["oldest"]) for r in
           got.withColumn("oldest", F.unix_seconds("oldest_open")).collect()}
    want = {}
    for day in {t[3].day for t in tickets}:
        end = at(day) + dt.timedelta(days=1)
        for team in {t[1] for t in tickets}:
            still = []
            for ticket_id, own_team, _, opened in tickets:
                last = max(((c[3], c[0], c[2]) for c in changes if c[1] == ticket_id and c[3] < end and c[2] != "waiting"), default=(0, 0, ""))[2]
                if own_team == team and opened < end and last != "resolved":
                    still.append(opened)
            opened = sum(t[1] == team and t[3].day == day for t in tickets)
            if still or opened:
                want[day, team] = (opened, len(still), int(min(still).timestamp()) if still else None)
    assert got == want


def test_resolution_needs_a_change_after_the_creation(spark):
    tickets = spark.createDataFrame([("a", TEAM, None, at(2)), ("b", TEAM, None, at(2)), ("c", TEAM, None, at(2))],
                                    "ticket_id string, assigned_team string, priority string, opened_at timestamp")
    changes = spark.createDataFrame([(1, "a", "resolved", at(1)), (2, "a", "resolved", at(2, 5)), (3, "a", "reopened", at(2, 5)), (4, "b", "reopened", at(2, 1)),
                                     (5, "b", "resolved", at(2, 3)), (6, "x", "resolved", at(3))], "change_id long, ticket_id string, status string, changed_at timestamp")
    assert [tuple(r) for r in ticket_history.team_resolution_times(tickets, changes).collect()] == [(TEAM, None, 3, 2, 1, 4.0, 3.0, 5.0)]


def test_power_is_held_for_a_day_and_split_at_midnight(spark):
    readings = [(1, 1, "power", 2.0, at(1, 22)), (2, 1, " Power", 4.0, at(2, 3)), (3, 1, "power", 9.0, at(5, 12)), (4, 2, "power", 1.0, at(1, 1)),
                (5, 3, "power", 5.0, at(1, 1)), (6, 3, "power", 1.0, at(1, 1)), (7, 3, "power", 8.0, at(1, 1, 30)), (8, 3, "heat", 8.0, at(1, 2))]
    usable = spark.createDataFrame([("S", *r) for r in readings], "site_code string, reading_id long, device_id long, metric string, reading double, event_time timestamp")
    got = {r["day"].day: (r["devices"], round(r["covered_hours"], 9), round(r["energy_kwh"], 9)) for r in sensors.site_energy_daily(usable).collect()}
    assert got == {1: (2, 2.5, 4.5), 2: (1, 24.0, 6 + 21 * 4.0), 3: (1, 3.0, 12.0)}


@pytest.mark.parametrize("unit", [1, 100])
def test_correlation_is_null_for_a_constant_side(spark, unit):
    sales = [(day, site, unit * (day * day if site != "flat" else 7)) for day in (1, 2, 3, 4) for site in ("up", "flat", "down")] + [(1, "once", 5), (2, None, 5)]
    fact = spark.createDataFrame([(at(d).date(), s, v) for d, s, v in sales], "sale_date date, site_code string, net_revenue long")
    metrics = spark.createDataFrame([(at(d).date(), s, "heat", float(-d * d if s == "down" else d * d)) for d in (1, 2, 3, 9) for s in ("up", "flat", "down")]
                                    + [(at(1).date(), "once", "heat", 1.0), (at(2).date(), None, "heat", 1.0)], "event_date date, site_code string, metric string, avg_reading double")
    got = {r["site_code"]: (r["days"], r["correlation"] if r["correlation"] is None else round(r["correlation"], 12)) for r in orders.sales_factory_correlation(fact, metrics).collect()}
    assert got == {"up": (3, 1.0), "flat": (3, None), "down": (3, -1.0), "once": (1, None)}


def test_types_are_learned_from_texts(spark, sf001):
    """Records whose text is known from five or more others of one type get that type."""
    out = tempfile.mkdtemp(prefix="tideline-types-")
    got = plans.suggest_ticket_type(spark, sf001, out).collect()
    assert spark.read.parquet(f"{out}/type_accuracy").first()[0] > 0.95
    texts = {(r["partition"], r["offset"]): (r["request"], r["request_type"]) for r in plans._decoded_with_position(spark, sf001).collect()}
    known = defaultdict(Counter)
    for request, request_type in texts.values():
        if request_type in ("billing", "technical", "account", "general"):
            known[request][request_type] += 1
    assert {(r["partition"], r["offset"]) for r in got} == {k for k, (q, t) in texts.items() if q and q.strip() and t not in ("billing", "technical", "account", "general")}
    sure = [r["suggested_type"] == next(iter(known[q])) for r in got for q in [texts[r["partition"], r["offset"]][0]] if len(known[q]) == 1 and sum(known[q].values()) >= 5]
    assert len(sure) > 20 and sum(sure) >= 0.95 * len(sure)


@pytest.mark.parametrize("labelled,expected", [([], "general"), ([("odd text", "account")], "account")])
def test_types_with_few_labels(spark, labelled, expected):
    rows = [(0, i, f"t{i}", t, q) for i, (q, t) in enumerate([*labelled, ("some text", None), ("  ", None), (None, "refund")])]
    table = spark.createDataFrame(rows, "partition int, offset long, ticket_id string, request_type string, request string")
    assert [r["suggested_type"] for r in suggest_ticket_types(table, fit_ticket_types(table)).collect()] == [expected]
