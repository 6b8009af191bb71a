"""Time-zone independent time arithmetic on UTC instants.

Day and hour boundaries are computed from epoch microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def interval_micros(seconds: float) -> int:
    """A duration in whole microseconds."""
    return int(round(seconds * MICROS_PER_SECOND))


def utc_iso_text(ts: Column | str) -> Column:
    """A timestamp as ISO 8601 UTC text without zone suffix, yyyy-MM-ddTHH:mm:ss.SSSSSS.

    Built from epoch microseconds, so it does not depend on the session time zone.
    """
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(of_day / F.lit(MICROS_PER_HOUR))), F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND))), F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND))), F.lit("."),
        F.lpad(F.pmod(of_day, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"))


def duration_micros(duration: str) -> Column:
    """Microseconds of a fixed time span such as "15 minutes"."""
    return (F.expr(f"interval {duration}").cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
