"""Daily distinct series checked against a brute-force count in plain Python."""

import datetime as dt
import random

import pytest

from tablewatch.operators import activity
from tablewatch.sources.schemas import ACTIVITY_LOG_SCHEMA

START = dt.date(2024, 1, 1)


def make_rows(n=2000, seed=7):
    rnd = random.Random(seed)
    features = ["report.open", "REPORT.OPEN", "search.filter ", "search.filter", "Ünïcode", "x" * 300]
    rows = []
    for i in range(n):
        day = START + dt.timedelta(days=rnd.randrange(10))
        ts = dt.datetime.combine(day, dt.time(rnd.randrange(24), rnd.randrange(60)))
        party = None if rnd.random() < 0.05 else (999 if rnd.random() < 0.3 else rnd.randrange(200))
        feature = None if rnd.random() < 0.05 else rnd.choice(features)
        event_ts = None if rnd.random() < 0.01 else ts
        loaded = ts + dt.timedelta(hours=rnd.choice([0, 0, 0, 30, 24 * 5, -30]))
        rows.append((i, party, feature, "web", event_ts, loaded, None))
    rows += rows[:50]  # double loads repeat whole rows
    rows.append((n + 1, 1, "only.late", "web", dt.datetime(1970, 1, 1), dt.datetime(2024, 1, 3), None))
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA)


def brute_daily(rows):
    days = {}
    for _i, party, feature, _c, ts, _l, _p in rows:
        if ts is None:
            continue
        p, f = days.setdefault(ts.date(), (set(), set()))
        if party is not None:
            p.add(party)
        if feature is not None:
            f.add(feature)
    return {day: (len(p), len(f)) for day, (p, f) in days.items()}


def test_daily_distinct_matches_brute_force(log, rows):
    got = {r["date"]: (r["unique_party_count"], r["unique_feature_count"]) for r in activity.daily_distinct(log).collect()}
    assert got == brute_daily(rows)


def test_approx_within_ten_percent(log, rows):
    exact = brute_daily(rows)
    got = {r["date"]: (r[1], r[2]) for r in activity.daily_distinct_approx(log).collect()}
    assert set(got) == set(exact)
    for day, (p, f) in exact.items():
        for est, real in zip(got[day], (p, f)):
            assert abs(est - real) <= 0.1 * real, day


def test_activity_trend_fills_days_and_flags_one_peak(spark, log, rows):
    end = START + dt.timedelta(days=12)
    trend = activity.activity_trend(log, START, end).collect()
    assert len(trend) == 13
    exact = brute_daily(rows)
    for r in trend:
        assert (r["unique_party_count"], r["unique_feature_count"]) == exact.get(r["date"], (0, 0))
    assert sum(r["party_peak"] for r in trend) == 1
    assert sum(r["feature_peak"] for r in trend) == 1
    best = max(trend, key=lambda r: (r["unique_party_count"], -r["date"].toordinal()))
    assert [r["date"] for r in trend if r["party_peak"]] == [best["date"]]
    assert activity.activity_trend(log, end, START).count() == 0


def test_peak_ties_go_to_earliest_day(spark):
    d = dt.date
    trend = spark.createDataFrame(
        [(d(2024, 1, 1), 5, 1), (d(2024, 1, 2), 9, 1), (d(2024, 1, 3), 9, 1), (d(2024, 1, 4), None, 1)],
        "date date, unique_party_count long, unique_feature_count long",
    )
    got = {r["measure"]: (r["peak_value"], r["peak_date"]) for r in activity.series_peaks(trend).collect()}
    assert got == {"unique_party_count": (9, d(2024, 1, 2)), "unique_feature_count": (1, d(2024, 1, 1))}


def test_late_arrival_parts_sum_up(log, rows):
    out = activity.late_arrival_audit(log).collect()
    for r in out:
        assert r["total_rows"] == r["same_day_rows"] + r["next_day_rows"] + r["later_rows"] + r["early_rows"]
    early = {r["event_date"]: r["early_rows"] for r in out}
    assert early[dt.date(1970, 1, 1)] == 0
    assert sum(r["total_rows"] for r in out) == sum(1 for x in rows if x[4] is not None)
