"""Property tests: the window-based trend report against a plain-Python reading of it."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewatch.operators import profile, trend
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA

BASE = dt.date(2024, 1, 20)  # series run over the end of a month
AS_OF = BASE + dt.timedelta(days=21)
REPORT_DAY = AS_OF - dt.timedelta(days=1)


def half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_report(rows, baseline, include_stale):
    series = defaultdict(list)
    for s, t, n, day, _cond, _month in rows:
        if day <= REPORT_DAY:
            series[(s, t)].append((day, n))
    out = []
    for (s, t), items in series.items():
        items.sort()
        trails = []
        for i in range(len(items)):
            prev = [n for _d, n in items[max(0, i - 7):i]]
            trails.append(half_up(sum(prev) / len(prev)) if prev else None)
        peak = max((x for x in trails if x is not None), default=None)
        first, last = items[0][0], items[-1][0]
        start = last if include_stale else first
        for (day, n), trail in zip(items, trails):
            if day != REPORT_DAY:
                continue
            base = peak if baseline == "peak" else trail
            pct = None
            if base:
                pct = half_up(n / base * 100)
            out.append((s, t, n, base, pct, (AS_OF - start).days))
        if include_stale and last < REPORT_DAY:
            out.append((s, t, None, peak if baseline == "peak" else trails[-1], None, (AS_OF - last).days))
    return out


history_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "b"]),
        st.integers(min_value=0, max_value=21),
        st.integers(min_value=0, max_value=40),
        st.integers(min_value=1, max_value=2),
    ),
    min_size=1,
    max_size=60,
)


def to_rows(draw):
    rows = []
    for name, offset, n, copies in draw:
        day = BASE + dt.timedelta(days=offset)
        rows += [("s", name, n, day, day, day.strftime("%Y-%m"))] * copies
    return rows


def key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draw=history_rows, baseline=st.sampled_from(["peak", "latest"]), stale=st.booleans())
def test_trend_report_matches_plain_python(spark, draw, baseline, stale):
    rows = to_rows(draw)
    df = spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA)
    got = [
        tuple(r)[:6]
        for r in trend.trend_report(df, AS_OF, baseline=baseline, include_stale=stale).collect()
    ]
    assert sorted(got, key=key) == sorted(brute_report(rows, baseline, stale), key=key)
    # input order does not matter
    shuffled = spark.createDataFrame(list(reversed(rows)), COUNT_HISTORY_SCHEMA).repartition(3)
    again = [tuple(r)[:6] for r in trend.trend_report(shuffled, AS_OF, baseline=baseline, include_stale=stale).collect()]
    assert sorted(again, key=key) == sorted(got, key=key)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=30), threshold=st.integers(-5, 5))
def test_ratio_is_a_share(spark, values, threshold):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    row = profile.rule_profile(df, F.col("x") > threshold).collect()[0]
    passing = sum(1 for v in values if v is not None and v > threshold)
    assert row["record_count"] == len(values)
    assert 0.0 <= row["condition_ratio"] <= 1.0
    assert row["condition_ratio"] == (passing / len(values) if values else 0.0)
