"""Trend reports on a small hand-checked history."""

import datetime as dt
import random
import uuid
from collections import Counter

import pytest

from tablewatch.operators import trend
from tablewatch.plans import series_state
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA

AS_OF = dt.date(2024, 2, 5)  # report day 2024-02-04


def d(month, day):
    return dt.date(2024, month, day)


def series(name, points):
    return [("t", name, n, day, day, day.strftime("%Y-%m")) for day, n in points]


def history_rows():
    rows = []
    rows += series("drop", [(d(1, 27) + dt.timedelta(days=i), 100) for i in range(8)] + [(d(2, 4), 50)])
    rows += series("spike", [(d(1, 27), 1000)] + [(d(1, 28) + dt.timedelta(days=i), 100) for i in range(8)])
    rows += series("gappy", [(d(1, 1), 10), (d(1, 31), 30), (d(2, 4), 40)])
    rows += series("thirds", [(d(2, 1), 1), (d(2, 2), 0), (d(2, 3), 0), (d(2, 4), 1)])
    rows += series("zero", [(d(2, 3), 0), (d(2, 4), 7)])
    rows += series("new", [(d(2, 4), 5)])
    rows += series("stale", [(d(1, 30), 10), (d(1, 31), 20)])
    # rows after the report day are ignored
    rows += series("drop", [(d(2, 9), 999999)])
    return rows


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(history_rows(), COUNT_HISTORY_SCHEMA)


def by_table(df):
    return {r["table_name"]: r for r in df.collect()}


# table -> (peak baseline, peak %, oldest age, latest baseline, latest %, latest baseline by days)
EXPECTED = {
    "drop": (100.0, 50.0, 9, 100.0, 50.0, 100.0),
    "spike": (1000.0, 10.0, 9, 100.0, 100.0, 100.0),
    "gappy": (20.0, 200.0, 35, 20.0, 200.0, 30.0),
    "thirds": (1.0, 100.0, 4, 0.33, 303.03, 0.33),
    "zero": (0.0, None, 2, 0.0, None, 0.0),
    "new": (None, None, 1, None, None, None),
}


def test_peak_baseline_report(history):
    got = by_table(trend.volume_trend_report(history, AS_OF))
    assert set(got) == set(EXPECTED)
    for name, (peak, pct, age, *_rest) in EXPECTED.items():
        row = got[name]
        assert row["latest_7_day_avg"] == peak, name
        assert row["percent_of_average"] == pct, name
        assert row["days_since_last_count"] == age, name
        assert row["condition_date"] == d(2, 4)


def test_latest_baseline_report(history):
    got = by_table(trend.volume_trend_report(history, AS_OF, baseline="latest"))
    for name, (_p, _pp, _a, latest, pct, _days) in EXPECTED.items():
        assert got[name]["latest_7_day_avg"] == latest, name
        assert got[name]["percent_of_average"] == pct, name


def test_days_frame_latest_baseline(history):
    got = by_table(trend.volume_trend_report(history, AS_OF, baseline="latest", frame="days"))
    for name, expected in EXPECTED.items():
        assert got[name]["latest_7_day_avg"] == expected[5], name


def test_stale_series_listed_with_newest_age(history):
    got = by_table(trend.volume_trend_report(history, AS_OF, include_stale=True))
    assert set(got) == set(EXPECTED) | {"stale"}
    stale = got["stale"]
    assert stale["record_count"] is None and stale["percent_of_average"] is None
    assert stale["condition_date"] is None
    assert stale["days_since_last_count"] == 5
    assert stale["latest_7_day_avg"] == 10.0
    assert got["drop"]["days_since_last_count"] == 1
    assert got["zero"]["percent_of_average"] is None


def test_outage_is_zero_percent_with_and_without_stale(spark):
    rows = spark.createDataFrame(series("down", [(d(2, 3), 8), (d(2, 4), 0)]), COUNT_HISTORY_SCHEMA)
    for stale in (False, True):
        assert by_table(trend.volume_trend_report(rows, AS_OF, include_stale=stale))["down"]["percent_of_average"] == 0.0


def test_rule_report_uses_as_of_as_report_day(history):
    got = by_table(trend.rule_trend_report(history, d(2, 4)))
    assert got["drop"]["days_since_last_count"] == 8
    assert "condition_date" not in trend.rule_trend_report(history, d(2, 4)).columns


def test_history_summary(history):
    got = by_table(trend.history_summary(history, AS_OF))
    assert got["stale"]["days_since_newest_count"] == 5
    assert got["stale"]["last_count_date"] == d(1, 31)
    assert got["drop"]["history_rows"] == 9
    assert got["new"]["latest_7_day_avg"] is None


def test_backfill_matches_report_for_each_day(spark, history):
    back = trend.trend_report_backfill(history.where("count_date <= DATE'2024-02-04'"))
    rows = {(r["table_name"], r["count_date"]): r for r in back.collect()}
    for r in trend.volume_trend_report(history, AS_OF).collect():
        b = rows[(r["table_name"], d(2, 4))]
        assert (b["latest_7_day_avg"], b["percent_of_average"], b["days_since_last_count"]) == (
            r["latest_7_day_avg"],
            r["percent_of_average"],
            r["days_since_last_count"],
        )
    # an earlier day's report only sees rows up to that day
    for day in (d(1, 30), d(2, 1)):
        earlier = by_table(trend.volume_trend_report(history, day + dt.timedelta(days=1)))
        for name, r in earlier.items():
            assert rows[(name, day)]["latest_7_day_avg"] == r["latest_7_day_avg"]


def test_repeated_rows_count_separately(spark):
    rows = series("dup", [(d(1, 1), 10), (d(1, 1), 10), (d(1, 2), 40), (d(1, 3), 20)])
    out = trend.trailing_average_series(spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA))
    got = sorted(
        ((r["count_date"], r["trailing_7_day_avg"]) for r in out.collect()),
        key=lambda t: (t[0], t[1] is not None, t[1] or 0.0),
    )
    assert got == [(d(1, 1), None), (d(1, 1), 10.0), (d(1, 2), 10.0), (d(1, 3), 20.0)]


def test_key_audit(spark):
    rows = series("a", [(d(1, 1), 5), (d(1, 1), 5), (d(1, 2), 3), (d(1, 2), 4), (d(1, 2), 4), (d(1, 3), 1)])
    rows += series("A", [(d(1, 1), 5)])  # another series, told apart by case
    out = trend.history_key_audit(spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA))
    got = sorted(tuple(r)[1:] for r in out.collect())
    assert got == [("a", d(1, 1), 2, 1, 5, 5), ("a", d(1, 2), 3, 2, 3, 4)]


def test_flagship_plan_is_small_and_pushes_filter(history, tmp_path):
    path = str(tmp_path / "h")
    history.write.parquet(path)
    df = trend.trend_report(history.sparkSession.read.parquet(path), AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(count_date,2024-02-04)" in plan
    assert plan.count("Exchange") <= 3


def shaken_history(seed):
    """A made-up history with reruns, gaps and one series that holds most rows, many of them in one month."""
    rng = random.Random(seed)
    rows = []
    for name, days, reruns in (("large", 60, 12), ("small", 20, 2), ("single", 1, 1)):
        for n in sorted(rng.sample(range(70), days)):
            day = d(1, 1) + dt.timedelta(days=n)
            rows += series(name, [(day, rng.randint(0, 9))] * rng.randint(1, 3) + [(day, rng.randint(0, 9)) for _ in range(rng.randint(0, reruns))])
    return rows


@pytest.mark.parametrize("chunk_rows", [1, 7, 40])
def test_chunks_of_any_size_give_the_same_averages(spark, chunk_rows):
    frame = spark.createDataFrame(shaken_history(chunk_rows), COUNT_HISTORY_SCHEMA)
    whole, cut = (Counter(map(tuple, trend.trailing_average(frame, chunk_rows=size).collect())) for size in (10**6, chunk_rows))
    assert whole == cut


def test_large_month_of_a_series_spreads_over_tasks(spark):
    rows = [row for n in range(1, 29) for row in series("hot", [(d(2, n), k) for k in range(50)])]
    frame = spark.createDataFrame(rows + series("cold", [(d(2, 1), 1)]), COUNT_HISTORY_SCHEMA)
    chunks = trend._day_chunks(frame, trend.SERIES_KEYS, "count_date", 200)
    sizes = [row["count"] for row in frame.join(chunks, [*trend.SERIES_KEYS, "count_date"]).groupBy("table_name", "_chunk").count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 250
    plan = trend.trailing_average(frame, chunk_rows=200)._jdf.queryExecution().executedPlan().toString()
    # windows over raw rows span one chunk of a series; by series only days and the ends of chunks meet
    assert sum("_chunk" in line.rsplit("], [", 2)[1] for line in plan.splitlines() if "- Window [" in line) == 2


@pytest.mark.parametrize("seed", range(3))
def test_state_equals_the_whole_history(spark, workdir, seed):
    """Day by day, with days that are filled, rerun or removed after the state has passed them."""
    rng = random.Random(seed)
    rows = shaken_history(seed)
    late = set(rng.sample(range(len(rows)), 12))
    early = [row for n, row in enumerate(rows) if n not in late]
    state = series_state.series_state(spark.createDataFrame(early, COUNT_HISTORY_SCHEMA), d(1, 20)).checkpoint()
    for day, known in ((d(1, 21), early), (d(2, 10), early), (d(2, 10), rows), (d(2, 29), rows), (d(3, 9), early[5:])):
        path = f"{workdir}/{uuid.uuid4().hex}"
        spark.createDataFrame(known, COUNT_HISTORY_SCHEMA).write.partitionBy("month").parquet(path)
        history = spark.read.schema(COUNT_HISTORY_SCHEMA).parquet(path)
        state = series_state.advance_state(history, state, day).checkpoint()
        as_of = day + dt.timedelta(days=1)
        from_state = series_state.trend_report_from_state(history, state, as_of).collect()
        assert Counter(map(tuple, from_state)) == Counter(map(tuple, trend.volume_trend_report(history, as_of).collect()))
        anew = {row.table_name: row for row in series_state.series_state(history, day).collect()}
        assert {row.table_name: row for row in state.collect()} == anew


def test_trailing_average_crosses_thin_months(spark):
    days = [d(1, 30), d(1, 31), d(3, 1), d(4, 1), d(6, 1), *[d(7, n) for n in range(1, 10)]]
    rows = series("thin", [(day, n * n) for n, day in enumerate(days)])
    got = {r.count_date: r.trailing_7_day_avg for r in trend.trailing_average_series(spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA)).collect()}
    for n, day in enumerate(days):
        before = [m * m for m in range(max(0, n - 7), n)]
        assert got[day] == (round(sum(before) / len(before) + 1e-9, 2) if before else None), day
