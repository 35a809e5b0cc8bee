"""Jobs that are run again after more has arrived, on small feeds made up for the tests."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourglass.operators.differences import row_differences
from hourglass.operators.lifecycle import unused_files
from hourglass.operators.logs import error_records
from hourglass.plans import daily_runs, dimensions, gated, loads, reach
from hourglass.sources.landed import read_interval
from hourglass.sources.tables import SCHEMAS
from hourglass.streaming import jobs

DAY = dt.datetime(2024, 3, 1)


@pytest.fixture
def database():
    return f"over_time_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def feeds(spark, tmp_path):
    """Adds publications (dataset, hour, rows, status, listed at, created on day) and their records."""

    def add(*publications, feed="imp_traffic_s000", **values):
        datasets, records = [], []
        for dataset, hour, rows, status, position, created in publications:
            start = DAY + dt.timedelta(hours=hour)
            filled = {
                "dataset_id": dataset, "feed_name": feed, "listing_pos": position, "serial": dataset, "revision": 1, "status": status,
                "readable_interval": start.strftime("%Y-%m-%d_%H"), "start_timestamp": start, "end_timestamp": start + dt.timedelta(hours=1),
                "date_created": DAY + dt.timedelta(days=created), "record_count": rows, "data_size": rows, "schema": (1, "x", "x"),
                "parts": [("x", rows, rows, None, 0, "none", None)],
            }
            datasets.append(tuple(filled[c] for c in SCHEMAS["feed_datasets"].names))
            for k in range(rows):
                row = {"record_id": 100 * dataset + k, "dataset_id": dataset, "part_index": 0, "platform_id": "p", "currency": "USD", "tot_clicks": 1, "page_url": f"u{k}", **values}
                records.append(tuple(row.get(c) for c in SCHEMAS["feed_records"].names))
        for name, rows in (("feed_datasets", datasets), ("feed_records", records)):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return add


def test_stream_takes_back_what_a_later_listing_rules_out(spark, feeds, database):
    folder = feeds((1, 0, 2, "READY", 1, 0), (2, 1, 3, "READY", 2, 0), (3, 1, 1, "READY", 3, 0))

    def held(db):
        return {r["dataset_id"]: r["count"] for r in jobs.feed_load_stream(spark, folder, db).groupBy("dataset_id").count().collect()}

    assert held(database) == {1: 2, 3: 1}
    # The third is listed again as failed: the second takes its hour back.
    feeds((3, 1, 0, "FAILED", 3, 0))
    assert held(database) == {1: 2, 2: 3}
    # Now the second fails as well, and nothing is left of the hour.
    feeds((2, 1, 0, "FAILED", 2, 0))
    assert held(database) == {1: 2}
    feeds((2, 1, 0, "READY", 2, 0), (3, 1, 0, "READY", 3, 0))
    assert held(database) == {1: 2, 3: 1} == held(f"{database}_at_once")


def test_totals_of_a_day_without_rows_go(spark, feeds, database):
    folder = feeds(*[(1 + h, h, 1, "READY", 1 + h, 0) for h in range(49)])
    spark.createDataFrame([], SCHEMAS["load_ledger"]).write.parquet(f"{folder}/load_ledger.parquet")
    loads.hourly_feed_load(spark, folder, database)
    days = [r[0] for r in spark.table(f"{database}.utc_daily").select("utc_date_sid").orderBy("utc_date_sid").collect()]
    assert days == [20240301, 20240302]
    feeds(*[(101 + h, h, 0, "READY", 101 + h, 3) for h in range(24)])
    assert loads.hourly_feed_load(spark, folder, database).count() == 25
    assert [r[0] for r in spark.table(f"{database}.utc_daily").select("utc_date_sid").collect()] == [20240302]


def test_each_date_takes_up_only_what_is_new(spark, feeds, database):
    folder = feeds(*[(1 + h, h, 1, "READY", 1 + h, 0) for h in range(26)], (50, 2, 0, "READY", 50, 1), (51, 3, 4, "READY", 51, 1))
    first = sorted(daily_runs.successive_daily_loads(spark, folder, database).collect())
    assert [(r.run_date_sid, r.utc_date_sid, r.datasets_loaded, r.rows_loaded, r.day_rows) for r in first] == [
        (20240301, 20240301, 24, 24, 24), (20240301, 20240302, 2, 2, 2), (20240302, 20240301, 2, 4, 26)
    ]
    assert [(r.utc_date_sid, r.tot_clicks) for r in spark.table(f"{database}.utc_daily").collect()] == [(20240301, 26)]
    assert sorted(daily_runs.successive_daily_loads(spark, folder, database).collect()) == first
    assert spark.table(f"{database}.loaded_datasets").count() == 28


def test_dates_planned_together_load_what_single_runs_load(spark, feeds, database):
    # The third date lists an hour anew with a lower serial, and an entry that isn't ready hides those behind it.
    folder = feeds((11, 0, 1, "READY", 1, 0), (12, 1, 2, "READY", 2, 0), (13, 1, 3, "READY", 3, 1), (10, 0, 4, "READY", 4, 2), (14, 2, 5, "PENDING", 5, 2), (15, 3, 6, "READY", 6, 2), (16, 0, 0, "READY", 0, 3))
    dates = [DAY.date() + dt.timedelta(days=n) for n in range(4)]
    together = sorted(daily_runs.successive_daily_loads(spark, folder, database, dates).collect())
    assert [(r.run_date_sid, r.datasets_loaded, r.rows_loaded, r.day_rows) for r in together] == [(20240301, 2, 3, 3), (20240302, 1, 3, 4), (20240304, 1, 0, 3)]
    for date in dates:
        single = daily_runs.successive_daily_loads(spark, folder, f"{database}_single", [date])
    assert sorted(single.collect()) == together


def test_states_of_days_need_no_join(spark, feeds, database, monkeypatch):
    folder, append, plans = feeds((1, 0, 2, "READY", 1, 0)), daily_runs.append_partitions, []

    def planned(rows, table):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(rows, table)

    monkeypatch.setattr(daily_runs, "append_partitions", planned)
    assert [r.day_rows for r in daily_runs.successive_daily_loads(spark, folder, database).collect()] == [2]
    assert len(plans) == 2 and not any("Join" in plan or "BroadcastExchange" in plan for plan in plans)


def test_a_further_date_takes_few_spark_jobs(spark, feeds, database):
    folder = feeds(*[(1 + h, h, 1, "READY", 1 + h, h // 24) for h in range(96)])
    spark.createDataFrame([("p", "P", "Asia/Tokyo", "USD", 1, DAY)], SCHEMAS["tenants"]).write.parquet(f"{folder}/tenants.parquet")

    def jobs_of(days):
        group = f"{database}_{days}"
        spark.sparkContext.setJobGroup(group, group)
        daily_runs.successive_local_rollups(spark, folder, group, [DAY.date() + dt.timedelta(days=n) for n in range(days)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert (jobs_of(4) - jobs_of(2)) / 2 <= 20
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_rows_of_a_month_do_not_meet_in_one_task(spark, feeds, database, large_sides, monkeypatch):
    folder = feeds(*[(1 + h, h, 2, "READY", 1 + h, 0) for h in (0, 1, 30)])
    wh = loads._warehouse(spark, "months", database)
    loads.load_datasets(spark, spark.read.parquet(f"{folder}/feed_datasets.parquet"), spark.read.parquet(f"{folder}/feed_records.parquet"), wh["fact"], wh["ledger"], "months")
    write, plans = loads.overwrite_dynamic_partitions, []

    def planned(rows, table):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, table)

    monkeypatch.setattr(loads, "overwrite_dynamic_partitions", planned)
    due = spark.createDataFrame([("day", 20240301), ("month", 20240301)], "grain string, period_sid int")
    loads.refresh_rollups(spark, wh["fact"], due, wh["daily"], wh["monthly"])
    assert [r.tot_clicks for r in spark.table(wh["monthly"]).collect()] == [6]
    assert len(plans) == 2 and not [line for plan in plans for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]


def test_blocked_day_keeps_its_partition_and_its_reason(spark, feeds, database):
    folder = feeds((1, 23, 2, "READY", 1, 0), tot_spend=Decimal(3))
    quotes = [("fx-20240302-EUR", "EUR", "USD", "2024-03-02 00:00:00", rate, None) for rate in ("NaN", "n/a")]
    spark.createDataFrame(quotes, SCHEMAS["fx_quotes"]).write.parquet(f"{folder}/fx_quotes.parquet")
    assert [r.spend_usd for r in gated.gated_usd_revenue_load(spark, folder, database).collect()] == [6.0]
    # A new version of the day has rows in a currency without a usable rate; the next day lacks its last hour too.
    feeds((2, 23, 5, "READY", 2, 1), (3, 30, 1, "READY", 3, 1), currency="EUR", tot_spend=Decimal(3))
    assert [r.spend_usd for r in gated.gated_usd_revenue_load(spark, folder, database).collect()] == [6.0]
    assert {(r.utc_date_sid, r.precondition) for r in spark.table(f"{database}.blocked_days").collect()} == {
        (20240301, "a rate for every currency"), (20240302, "a rate for every currency"), (20240302, "rows in the last hour")
    }


def test_only_named_parts_are_opened(spark, feeds):
    folder = feeds((1, 0, 2, "READY", 1, 0), (2, 1, 3, "READY", 2, 0), (3, 2, 1, "PENDING", 3, 0))
    records = spark.read.parquet(f"{folder}/feed_records.parquet")
    records.write.partitionBy("dataset_id", "part_index").parquet(f"{folder}/landed")
    manifest = spark.read.parquet(f"{folder}/feed_datasets.parquet")
    rows, missing = read_interval(manifest, f"{folder}/landed")
    assert {r.record_id for r in rows.collect()} == {200, 201, 202} and missing.isEmpty()
    assert all("dataset_id=2/" in path for path in rows.inputFiles())
    assert read_interval(manifest, f"{folder}/landed", "2024-03-01_00")[0].count() == 2
    rows, missing = read_interval(manifest, f"{folder}/elsewhere")
    assert rows.isEmpty() and [(r.dataset_id, r.part_key) for r in missing.collect()] == [(2, "000")]


def test_reach_reads_only_new_and_changed_days(spark, feeds, database):
    folder = feeds((1, 0, 40, "READY", 1, 0), (2, 24, 60, "READY", 2, 0))

    def redone():
        manifest = spark.read.parquet(f"{folder}/feed_datasets.parquet").where("status = 'READY'")
        return reach.update_day_sketches(spark, manifest, spark.read.parquet(f"{folder}/feed_records.parquet"), database)[1]

    spark.sql(f"CREATE DATABASE {database}")
    assert redone() == [20240301, 20240302] and redone() == []
    feeds((3, 24 * 9, 10, "READY", 3, 9), (4, 25, 5, "READY", 4, 9))
    assert redone() == [20240302, 20240310]
    found = {r.utc_date_sid: (r.row_count, round(r.distinct_pages)) for r in reach.rolling_page_reach(spark, folder).collect()}
    assert found[20240301] == (40, 40) and found[20240302] == (105, 60) and found[20240308] == (65, 60)
    assert 20240309 not in found and found[20240310] == (10, 10)


def test_reach_stays_near_the_exact_number(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    fact = reach.table(spark, source, "feed_records").join(reach.chosen_datasets(spark, source), "dataset_id")
    days = fact.select(F.to_date("start_timestamp").alias("day"), "platform_id", "page_url").distinct()
    spread = days.select("platform_id", "page_url", F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"))
    exact = {(int(r.day.strftime("%Y%m%d")), r.platform_id): r.n for r in spread.groupBy("day", "platform_id").agg(F.count_distinct("page_url").alias("n")).collect()}
    found = reach.rolling_page_reach(spark, source).collect()
    assert len(found) > 100 and all(abs(r.distinct_pages / exact[r.utc_date_sid, r.platform_id] - 1) < 0.05 for r in found)


def test_differing_rows_are_named_even_if_totals_agree(spark):
    schema = "day int, hour int, id long, a long, b string"
    left = [(d, h, i, i, None if i % 3 else "x") for d in (1, 2) for h in (0, 1) for i in range(30)]
    right = [r for r in left if r[:3] not in {(1, 0, 3), (1, 0, 4), (2, 1, 9)}]
    # Two rows swap their values, one is lost, one repeated and one loses its text.
    right = [(1, 0, 3, 4, "x"), (1, 0, 4, 3, None), *[r if r[:3] != (2, 0, 6) else (2, 0, 6, 6, None) for r in right], right[-1], (2, 1, None, 5, "new")]
    frames = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    found = {tuple(r) for r in row_differences(*frames, ["day", "hour"], "id", ["b", "a"], buckets=4).collect()}
    assert found == {(1, 0, 3, 1, 1, "a"), (1, 0, 4, 1, 1, "a"), (2, 0, 6, 1, 1, "b"), (2, 1, 9, 1, 0, ""), (2, 1, 29, 1, 2, ""), (2, 1, None, 0, 1, "")}
    assert row_differences(frames[1], frames[1], ["day", "hour"], "id", ["a", "b"]).isEmpty()


def test_folders_cover_whole_names_only(spark):
    old, new = DAY, DAY + dt.timedelta(days=5)
    files = [("w/t/data_1/a.parquet", old), ("w/t/data_1/sub/b.parquet", old), ("w/t/data_12/c.parquet", old), ("w/t/data_12/_SUCCESS", old),
             ("w/t/data_2//d.parquet", old), ("w/t/data_3/e.parquet", new), ("w/t/f.parquet", old)]
    files = spark.createDataFrame([(p, 1, t) for p, t in files], "file_path string, size_bytes long, modified_at timestamp_ntz")
    used = spark.createDataFrame([("w/t/data_1/",), ("w/t/data_2",), ("w/t/data",)], "location string")
    found = unused_files(files, used, dt.timedelta(days=1), new).collect()
    assert {r.file_path for r in found} == {"w/t/data_12/c.parquet", "w/t/f.parquet"}


def test_later_run_reports_only_new_errors(spark, tmp_path, database):
    # Log lines made up for the test.
    def run(*lines):
        rows = spark.createDataFrame([(name, n, t) for name, n, t in lines], SCHEMAS["job_log_lines"])
        rows.write.mode("append").parquet(str(tmp_path / "job_log_lines.parquet"))
        return {(r.file_name, r.line_no) for r in jobs.log_error_tail(spark, str(tmp_path), database).collect()}

    old, new = "[2024-03-01 00:00:00] ERROR: Error: one", "[2024-03-02 00:00:00] ERROR: Error: two"
    assert run(("a", 1, old), ("a", 2, "[2024-03-01 00:00:01] INFO: done")) == {("a", 1)}
    assert run(("a", 1, old), ("a", 2, "[2024-03-01 00:00:01] INFO: done"), ("a", 3, new), ("b", 1, new)) == {("a", 3), ("b", 1)}


def test_impossible_stamps_stop_nothing(spark):
    # A log line made up for the test.
    lines = spark.createDataFrame([("a", 1, "[2024-13-45 99:00:00] Error: odd clock")], SCHEMAS["job_log_lines"])
    assert [(r.line_no, r.logged_at) for r in error_records(lines).collect()] == [(1, None)]


def test_sync_takes_rows_at_the_marker_and_none_before(spark, tmp_path):
    columns = "advertiser_account_nk long, platform_id string, advertiser_name string, epoch long"
    for name, rows in (("advertisers", [(1, "p", "kept", 9), (2, "p", "old", 5)]), ("advertiser_source", [(1, "p", "stale", 8), (2, "p", "new", 9)])):
        spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = dimensions.dimension_sync(spark, str(tmp_path)).collect()
    assert {r.advertiser_name for r in found} == {"kept", "new"}
