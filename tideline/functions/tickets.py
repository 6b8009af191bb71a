"""Column expressions for ticket messages: parsing, event time, routing and rules.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.schema import (
    DEFAULT_TEAM,
    PRIORITIES,
    REQUEST_TYPES,
    TEAM_BY_REQUEST_TYPE,
    TICKET_FIELDS,
    TICKET_SCHEMA,
    URGENT_PRIORITIES,
)

# JSON options: a payload must be strict JSON (no single-quoted strings, no NaN or Infinity).
JSON_READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Put behind a payload before parsing: it is only found in second place if the payload was one whole JSON value.
END_MARK = "_end_of_payload"
MARKED_TICKETS_SCHEMA = T.ArrayType(T.StructType(TICKET_SCHEMA.fields + [T.StructField(END_MARK, T.StringType(), True)]))

# The beginning of a value that is a number with a fraction or an exponent, and a ticket field with such a value.
BARE_DECIMAL = r'"\s*:\s*-?[0-9]+[.eE]'
FIELD_DECIMAL = (r'(?<!\\)"(' + "|".join(TICKET_FIELDS)
                 + r')"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}])')

# created_at as documented: date, 'T', time, optional 1-6 fraction digits,
# optional UTC designator. "\z" anchors at the true end of the text.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?\z"

# A UUID: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# A client id: CLIENT_ followed by four ASCII digits.
CLIENT_ID_PATTERN = r"^CLIENT_[0-9]{4}\z"


def payload_text(value: Column | str = "value") -> Column:
    """Log value bytes as UTF-8 text."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def _decimals_as_text(payload: Column) -> Column:
    """``payload`` with quotes round the decimal numbers of ticket fields, as the JSON reader would print them anew (1.50 as 1.5)."""
    return F.when(payload.rlike(BARE_DECIMAL), F.regexp_replace(payload, FIELD_DECIMAL, r'"$1":"$2"')).otherwise(payload)


def parse_payload(value: Column | str = "value") -> Column:
    """A payload parsed with the fixed ticket schema, for :func:`ticket_of` and :func:`is_ticket`.

    The JSON reader stops at the end of the first value, so trailing text and joined objects would go
    unseen. Between an opening bracket and an end mark they break the list or change its length. Keep the result in a
    column of its own: parsing is what costs, and both functions look at it more than once.
    """
    listed = F.concat(F.lit("["), _decimals_as_text(payload_text(value)), F.lit(f',{{"{END_MARK}":1}}]'))
    return F.from_json(listed, MARKED_TICKETS_SCHEMA, JSON_READ_OPTIONS)


def is_ticket(parsed: Column | str) -> Column:
    """True when a parsed payload was exactly one JSON object, else false (never NULL).

    NULL, empty, malformed and truncated text, trailing text, NaN, arrays and scalars are not objects.
    """
    found = F.col(parsed) if isinstance(parsed, str) else parsed
    whole = (F.size(found) == 2) & F.get(found, F.lit(1)).getField(END_MARK).isNotNull() & F.get(found, F.lit(0)).isNotNull()
    return F.coalesce(whole, F.lit(False))


def ticket_of(parsed: Column | str) -> Column:
    """The ticket struct of a parsed payload, with the six fields of the fixed schema; NULL unless it was one JSON object.

    Absent keys and JSON nulls give NULL, numbers and nested values keep their JSON text, and the last of repeated keys wins.
    """
    found = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.when(is_ticket(found), F.get(found, F.lit(0)))


def missing_keys(value: Column | str, required: Sequence[str]) -> Column:
    """Required keys absent from a JSON object payload, in the order given."""
    return F.array_except(F.array(*[F.lit(k) for k in required]), F.coalesce(F.json_object_keys(payload_text(value)), F.array().cast("array<string>")))


def event_time(created_at: Column | str = "created_at") -> Column:
    """created_at as a UTC timestamp, or NULL unless it is a documented ISO 8601 text.

    Accepts an optional fraction of 1-6 digits and an optional 'Z' or '+00:00'.
    Impossible calendar times (Feb 30, hour 24) give NULL. Text that passes the
    pattern is cast with an explicit UTC designator, so the result does not
    depend on the session time zone.
    """
    text = F.col(created_at) if isinstance(created_at, str) else created_at
    zoned = F.when(text.endswith("Z") | text.endswith("+00:00"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_UTC_PATTERN), zoned.try_cast("timestamp"))


def team_for(request_type: Column | str = "request_type",
             mapping: Mapping[str, str] = TEAM_BY_REQUEST_TYPE,
             default: str = DEFAULT_TEAM) -> Column:
    """Support team by exact, case-sensitive match; anything else, NULL included, gets ``default``."""
    col = F.col(request_type) if isinstance(request_type, str) else request_type
    expr = None
    for value, team in mapping.items():
        expr = F.when(col == F.lit(value), F.lit(team)) if expr is None else expr.when(col == F.lit(value), F.lit(team))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_urgent(priority: Column | str = "priority", urgent: Sequence[str] = URGENT_PRIORITIES) -> Column:
    """True when priority is exactly one of the urgent values; false for anything else, NULL included."""
    col = F.col(priority) if isinstance(priority, str) else priority
    return F.coalesce(col.isin(*urgent), F.lit(False))


def is_member(col: Column | str, allowed: Sequence[str]) -> Column:
    """Exact membership in ``allowed``; NULL is not a member."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*allowed), F.lit(False))


def enum_reasons(request_types: Sequence[str] = REQUEST_TYPES, priorities: Sequence[str] = PRIORITIES) -> Column:
    """Failed enumeration rules, in rule order; an empty array when both pass."""
    return F.array_compact(
        F.array(
            F.when(~is_member("request_type", request_types), F.lit("invalid_request_type")),
            F.when(~is_member("priority", priorities), F.lit("invalid_priority")),
        )
    )
