"""Property tests: sessions and top-n against plain Python on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.operators.sessions import sessionize
from tideline.operators.topn import top_n

BASE = dt.datetime(2026, 10, 1)

events = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(min_value=0, max_value=20_000)),
                  min_size=0, max_size=60)


def scan_sessions(rows, gap):
    by_key = {}
    for k, s in rows:
        if k is not None:
            by_key.setdefault(k, []).append(s)
    out = []
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        size = 1
        for t in times[1:]:
            if t - prev >= gap:
                out.append((k, start, prev, size))
                start, size = t, 0
            size += 1
            prev = t
        out.append((k, start, prev, size))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, gap=st.integers(min_value=1, max_value=3_000), bucket=st.integers(min_value=1, max_value=10_000))
def test_sessions_equal_a_sorted_scan(spark, rows, gap, bucket):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(seconds=s)) for k, s in rows], "k string, t timestamp")
    got = sorted((r.k, int((r.session_start - BASE).total_seconds()), int((r.session_end - BASE).total_seconds()), r.size)
                 for r in sessionize(df, "k", "t", float(gap), float(bucket)).collect())
    assert got == scan_sessions(rows, gap)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=50), min_size=0, max_size=300),
       n=st.integers(min_value=1, max_value=40))
def test_top_n_equals_sorting(spark, values, n):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long")
    order = [F.col("v").desc(), F.col("i").desc()]
    got = [(r.v, r.i) for r in top_n(df, "v", order, n, accuracy=100, slack=2).collect()]
    expected = sorted(((v, i) for i, v in enumerate(values)), reverse=True)[:n]
    assert got == expected


FIELDS = ["ticket_id", "client_id", "created_at", "request", "request_type", "priority"]
# Made-up payloads for the test: random ticket objects, repeated and wrong-case keys, and
# deliberately malformed or non-object texts.
json_values = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.integers(min_value=-10**6, max_value=10**6),
    st.lists(st.integers(min_value=0, max_value=9), max_size=3),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=9), max_size=2),
)
NOT_ONE_OBJECT = [
    '{"ticket_id":"a"} trailing', '{"ticket_id":"a"}{"ticket_id":"b"}', '{"ticket_id":"a"},{"ticket_id":"b"}', '{"ticket_id":"a"}]',
    '{"ticket_id":"a"}],[{"ticket_id":"b"}', '{"ticket_id":"a"}}', '{"ticket_id":NaN}', '{"ticket_id":Infinity}', '{"ticket_id":"a"},', ',{"ticket_id":"a"}',
]
payloads = st.lists(
    st.one_of(
        st.lists(st.tuples(st.sampled_from(FIELDS + ["extra", "Priority"]), json_values), max_size=8),
        st.sampled_from(["", "not json", "[1, 2]", '{"ticket_id": "x"', "null", "7", *NOT_ONE_OBJECT]),
    ),
    min_size=1, max_size=20)


def _render(pairs):
    import json

    return "{" + ",".join(json.dumps(k) + ":" + json.dumps(v, ensure_ascii=False, separators=(",", ":"))
                          for k, v in pairs) + "}"


def _expected(payload):
    import json

    if isinstance(payload, str):
        return (None,) * 6
    last = dict(payload)
    out = []
    for f in FIELDS:
        v = last.get(f)
        if v is None:
            out.append(None)
        elif isinstance(v, str):
            out.append(v)
        else:
            out.append(json.dumps(v, ensure_ascii=False, separators=(",", ":")))
    return tuple(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=payloads)
def test_decoder_matches_python_json(spark, items):
    from tests.test_tickets_edge import make_log
    from tideline.operators.tickets import decode_tickets

    texts = [p if isinstance(p, str) else _render(p) for p in items]
    got = [tuple(r)[1:] for r in decode_tickets(make_log(spark, texts), keep=("offset",)).orderBy("offset").collect()]
    assert got == [_expected(p) for p in items]
