"""What became of tickets: their status changes, the open backlog of each day, and resolution times.

A ticket is the first record the log received with its id, if its creation time is valid. Status changes come
from the help desk; only ``resolved`` and ``reopened`` matter here, ordered by time, then change id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.tickets import event_time, is_urgent, team_for
from tideline.functions.time import utc_date
from tideline.operators.quality import dedupe_tickets

# Days are cut into blocks of 1, 2, 4, ... days counted from the year 0; this many sizes cover the calendar.
BLOCK_SIZES = 22
YEAR_ZERO = 719_528  # days from then to 1970-01-01


def opened_tickets(log: DataFrame) -> DataFrame:
    """``ticket_id, assigned_team, priority, opened_at`` of each ticket of the log."""
    return (dedupe_tickets(log).where(F.col("ticket_id").isNotNull())
            .select("ticket_id", team_for("request_type").alias("assigned_team"), "priority", event_time("created_at").alias("opened_at"))
            .where(F.col("opened_at").isNotNull()))


def resolving_changes(changes: DataFrame) -> DataFrame:
    """``ticket_id, at, resolved`` of the changes that resolve or reopen a ticket; ``at`` orders them."""
    status = F.lower(F.trim("status"))
    return (changes.where(F.col("ticket_id").isNotNull() & status.isin("resolved", "reopened"))
            .select("ticket_id", F.struct("changed_at", "change_id").alias("at"), (status == F.lit("resolved")).alias("resolved")))


def open_periods(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Runs of days at whose ends a ticket was open: ``assigned_team, opened_at, first_day, next_day`` (NULL: still open).

    Only a ticket's last change of each day counts, so one that changes all the time is reduced before it is sorted.
    """
    daily = (resolving_changes(changes).groupBy("ticket_id", utc_date("at.changed_at").alias("day"))
             .agg(F.max_by("resolved", "at").alias("resolved")))
    created = tickets.select("ticket_id", F.struct("assigned_team", "opened_at").alias("ticket"))
    by_day = Window.partitionBy("ticket_id").orderBy(F.col("day").asc_nulls_first())  # the creation comes first
    steps = created.unionByName(daily, allowMissingColumns=True).select(
        F.first("ticket", ignorenulls=True).over(by_day).alias("ticket"), "day", "resolved", F.lead("day").over(by_day).alias("next_day"))
    return (steps.where(F.col("ticket").isNotNull() & ~F.coalesce("resolved", F.lit(False)))
            .select("ticket.*", F.greatest(utc_date("ticket.opened_at"), "day").alias("first_day"), "next_day")
            .where(F.col("next_day").isNull() | (F.col("first_day") < F.col("next_day"))))


def _day_number(day: Column | str) -> Column:
    return F.unix_date(day) + F.lit(YEAR_ZERO)


def _blocks(first: Column, end: Column) -> Column:
    """The few aligned blocks (size, number) that make up the days from ``first`` to before ``end``."""
    def at_edges(size: Column) -> Column:
        low = F.call_function("shiftright", first + F.call_function("shiftleft", F.lit(1), size) - F.lit(1), size)
        high = F.call_function("shiftright", end, size)
        left = F.when((low < high) & (low % 2 == 1), low)
        right = F.when((F.coalesce(left + 1, low) < high) & (high % 2 == 1), high - F.lit(1))
        return F.array(F.struct(size.alias("size"), left.alias("block")), F.struct(size.alias("size"), right.alias("block")))

    both = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), at_edges))
    return F.filter(both, lambda b: b["block"].isNotNull())


def ticket_backlog_daily(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day and team: tickets opened and their urgent share, tickets open at the day's end and the oldest of these.

    Days are those on which any ticket was opened. Periods that begin and end alike are counted together and
    entered for the few blocks of days that they are made of; a day then sums up the blocks that it lies in. So no ticket costs a
    row for each day that it stays open, and the oldest is right also when tickets leave and come back.
    """
    day = utc_date("opened_at").alias("day")
    opened = tickets.groupBy(day, "assigned_team").agg(
        F.count(F.lit(1)).alias("opened"), F.avg(is_urgent("priority").cast("double")).alias("urgent_share"))
    alike = (open_periods(tickets, changes).groupBy("assigned_team", "first_day", "next_day")
             .agg(F.count(F.lit(1)).alias("n"), F.min("opened_at").alias("oldest")))
    end = F.coalesce(_day_number("next_day"), F.lit((1 << BLOCK_SIZES) - 1))
    entered = (alike.select("assigned_team", "n", "oldest", F.inline(_blocks(_day_number("first_day"), end)))
               .groupBy("assigned_team", "size", "block").agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest")))
    lies_in = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), lambda size: F.struct(
        size.alias("size"), F.call_function("shiftright", _day_number("day"), size).alias("block")))
    days = tickets.select(day).distinct().select("day", F.inline(lies_in))
    still_open = (days.join(entered, ["size", "block"]).groupBy("day", "assigned_team")
                  .agg(F.sum("n").alias("open_tickets"), F.min("oldest").alias("oldest_open")))
    return opened.join(still_open, ["day", "assigned_team"], "full_outer").select(
        "day", "assigned_team", F.coalesce("opened", F.lit(0)).alias("opened"), "urgent_share",
        F.coalesce("open_tickets", F.lit(0)).alias("open_tickets"), "oldest_open")


def team_resolution_times(tickets: DataFrame, changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per team and priority: tickets, those resolved and those that came back, and hours to the resolution.

    A ticket is resolved by its first such change at or after its creation, and comes back if a later change
    reopens it. The median and 90th percentile are times that occur, off by at most n / ``accuracy`` ranks.
    """
    joined = tickets.join(resolving_changes(changes), "ticket_id", "left")
    solved = F.min(F.when(F.col("resolved") & (F.col("at.changed_at") >= F.col("opened_at")), F.col("at")))
    each = (joined.groupBy("ticket_id", "assigned_team", "priority", "opened_at")
            .agg(solved.alias("solved"), F.max(F.when(~F.col("resolved"), F.col("at"))).alias("reopened")))
    hours = (F.unix_micros("solved.changed_at") - F.unix_micros("opened_at")) / F.lit(3.6e9)
    quantiles = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (each.withColumn("hours", hours).groupBy("assigned_team", "priority")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("solved").alias("resolved"),
                 F.count_if(F.col("reopened") > F.col("solved")).alias("reopened"), F.avg("hours").alias("avg_hours"), quantiles.alias("_q"))
            .select("assigned_team", "priority", "tickets", "resolved", "reopened", "avg_hours",
                    F.get("_q", F.lit(0)).alias("p50_hours"), F.get("_q", F.lit(1)).alias("p90_hours")))
