"""Streams fed file by file: late rows, replays and a restart from saved progress."""

import datetime as dt

from pyspark.sql import functions as F

from tablewatch.operators import activity
from tablewatch.sources.schemas import ACTIVITY_LOG_SCHEMA
from tablewatch.streaming import activity_stream


def batch(day, hour, rows, loaded_day=None):
    loaded = dt.datetime.combine(loaded_day or day, dt.time(23))
    return [
        (eid, party, feature, "web", dt.datetime.combine(day, dt.time(hour)), loaded, None)
        for eid, party, feature in rows
    ]


def files():
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    return [
        batch(d1, 1, [(1, 10, "a"), (2, 11, "b"), (3, None, None)]),
        batch(d2, 2, [(4, 10, "a"), (5, 12, "A")]),
        # late rows for day 1, a replay of event 1 and a double load of event 5
        batch(d1, 5, [(6, 13, "c"), (1, 10, "a")], loaded_day=d3) + batch(d2, 2, [(5, 12, "A")]),
        batch(d3, 3, [(7, 10, "a")]) + [(8, 99, "z", "web", None, dt.datetime(2024, 1, 3), None)],
    ]


def write_file(spark, source_dir, i, rows):
    spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA).coalesce(1).write.parquet(f"{source_dir}/part{i}")


def test_daily_distinct_stream_with_late_rows_and_restart(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    all_rows = []
    for i, rows in enumerate(files()):
        write_file(spark, source, i, rows)
        all_rows += rows
        # each run resumes from the checkpoint: earlier files are not read again
        result = activity_stream.run_daily_distinct_stream(spark, f"{source}/*", out, ckpt)
        expected = activity.daily_distinct(spark.createDataFrame(all_rows, ACTIVITY_LOG_SCHEMA))
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    final = {r["date"]: (r[1], r[2]) for r in result.collect()}
    assert final[dt.date(2024, 1, 1)] == (3, 3)
    # a run with nothing new changes nothing
    again = activity_stream.run_daily_distinct_stream(spark, f"{source}/*", out, ckpt)
    assert {r["date"]: (r[1], r[2]) for r in again.collect()} == final


def test_day_counts_stream(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    all_rows = []
    for i, rows in enumerate(files()):
        write_file(spark, source, i, rows)
        all_rows += rows
        result = activity_stream.run_day_counts_stream(spark, f"{source}/*", out, ckpt)
    got = {r["count_date"]: (r["record_count"], r["distinct_events"]) for r in result.collect()}
    batch_df = spark.createDataFrame(all_rows, ACTIVITY_LOG_SCHEMA).where("event_ts IS NOT NULL")
    expected = {
        r[0]: (r[1], r[2])
        for r in batch_df.groupBy(F.to_date("event_ts")).agg(F.count(F.lit(1)), F.count_distinct("event_id")).collect()
    }
    assert got == expected
    assert got[dt.date(2024, 1, 1)] == (5, 4)
