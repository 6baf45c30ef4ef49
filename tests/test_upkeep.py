"""Results that are kept up to date from summaries and changes equal those from all rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablewatch.operators import filters, report
from tablewatch.plans import activity_summaries, sales_changes
from tablewatch.plans import directory_jobs as jobs
from tablewatch.sources.catalog import replace_external_table


def exact_periods(log):
    rows = log.where("event_ts is not null")
    return {
        (name, row.start): (row.parties, row.features)
        for name in ("week", "month")
        for row in rows.groupBy(F.trunc("event_ts", name).alias("start")).agg(F.countDistinct("party_id").alias("parties"), F.countDistinct("feature_name").alias("features")).collect()
    }


def close(summaries, exact):
    found = {(r.period, r.period_start): (r.unique_party_count, r.unique_feature_count) for r in activity_summaries.period_distinct(summaries).collect()}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(abs(a - b) <= 0.1 * b for a, b in zip(found[key], counts)), (key, found[key], counts)


def test_periods_from_daily_summaries_follow_late_rows(spark, data_root, workdir):
    log = jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "activity_log")
    late = F.xxhash64("event_id") % 10 == 0
    path = f"{workdir}/summaries"
    activity_summaries.save_summaries(log.where(~late), path)
    day = F.to_date("event_ts") == F.lit(dt.date(2026, 3, 2))
    before = {file: os.path.getmtime(file) for file in spark.read.parquet(path).where("date <> '2026-03-02'").select(F.regexp_replace(F.input_file_name(), "^file://", "")).distinct().toPandas().iloc[:, 0]}
    activity_summaries.add_rows(log.where(late & day), path)
    assert all(os.path.getmtime(file) == time for file, time in before.items())  # other days keep their files
    activity_summaries.add_rows(log.where(late), path)
    close(activity_summaries.add_rows(log.where(late), path), exact_periods(log))  # a replay changes nothing


def test_empty_names_are_counted_and_missing_ones_are_not(spark, workdir):
    log = spark.createDataFrame([(None, "", dt.datetime(2026, 3, 2)), (None, None, dt.datetime(2026, 4, 2)), (1, "a", None)], "party_id long, feature_name string, event_ts timestamp_ntz")
    found = activity_summaries.period_distinct(activity_summaries.save_summaries(log, f"{workdir}/s")).where("period = 'month'").collect()
    assert sorted((r.period_start.month, r.unique_party_count, r.unique_feature_count) for r in found) == [(3, 0, 1), (4, 0, 0)]


def test_changes_alone_keep_a_stored_table_current(spark, data_root, workdir):
    changes = jobs.sales_change_log(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    middle = changes.orderBy("load_date").select("load_date").collect()[changes.count() // 2][0]
    table = f"sales_{os.path.basename(workdir).replace('-', '_')}"
    replace_external_table(sales_changes.apply_changes(changes.where("false").select("sale_id", *sales_changes.STATE), changes.where(F.col("load_date") <= middle)), table, f"{workdir}/current")
    current = sales_changes.update_current_sales(changes.where(F.col("load_date") > middle), table, f"{workdir}/current")
    source = jobs.read_table(spark, os.path.join(data_root, "sf0.001"), "sale_events")
    newest = source.groupBy("sale_id").agg(F.max(F.struct("loaded_at", "sales", "quantity", "event_date", "region")).alias("n")).select("sale_id", *(f"n.{c}" for c in sales_changes.STATE))
    assert current.exceptAll(newest).count() == newest.exceptAll(current).count() == 0


def test_row_helpers(spark):
    rows = spark.createDataFrame([("b", "t", dt.date(2026, 3, 2), 1), ("a", "u", dt.date(2026, 3, 1), 2)], "schema_name string, table_name string, day date, n int")
    assert filters.project_columns(rows, ["n", "day"]).columns == ["n", "day"]
    assert [r.n for r in filters.filter_as_of(rows, "2026-03-01", "day").collect()] == [2]
    assert [r.schema_name for r in report.sort_by_table(rows).collect()] == ["a", "b"]
