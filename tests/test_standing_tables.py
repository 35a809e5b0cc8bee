"""Jobs that go on from what earlier runs stored, and the tables they keep on the side."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators.revenue import sync_actions
from hourglass.plans import dimensions, loads, rollups
from hourglass.streaming import jobs


@pytest.fixture
def database():
    return f"standing_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """Copies of the smallest tables, each a folder to which files can be added."""

    def copy(*names):
        for name in names:
            source = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
            source.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return copy


def sums(rows, key):
    return {r[key]: (r.i, r.s) for r in rows.groupBy(key).agg(F.sum("tot_impressions").alias("i"), F.sum("tot_spend").alias("s")).collect()}


def test_days_and_months_equal_the_loaded_fact(spark, data_root, database):
    source = os.path.join(data_root, "sf0.001")
    fact = loads.hourly_feed_load(spark, source, database=database)
    first = fact.count()
    stored = spark.table(f"{database}.hourly_fact").withColumn("utc_month_sid", tk.month_sid(tk.sid_to_date("utc_date_sid").cast("timestamp_ntz")))
    for table, key in (("utc_daily", "utc_date_sid"), ("utc_monthly", "utc_month_sid")):
        held, whole = sums(spark.table(f"{database}.{table}"), key), sums(stored, key)
        assert held and all(whole[k] == v for k, v in held.items())
    ledger = spark.table(f"{database}.load_ledger").count()
    assert loads.hourly_feed_load(spark, source, database=database).count() == first
    assert spark.table(f"{database}.load_ledger").count() == ledger


def test_refreshed_months_hold_all_their_days(spark, database):
    spark.sql(f"CREATE DATABASE {database}")
    rows = [(f"2024-0{m}-{d:02} 05:00:00", 20240000 + 100 * m + d, 20240001 + 100 * m, d) for m in (2, 3) for d in (1, 2, 9)]
    fact = spark.createDataFrame(rows, "t string, utc_date_sid int, utc_month_sid int, tot_clicks long").withColumn("interval_start", F.col("t").cast("timestamp_ntz")).drop("t")
    fact = fact.withColumns({"platform_id": F.lit("p"), "ad_unit_nk": F.lit(1), "advertiser_account_nk": F.lit(1), "currency": F.lit("USD")})
    days = spark.createDataFrame([(20240302,)], "utc_date_sid int")
    got = rollups.refresh_days_and_months(fact, days, ["tot_clicks"], database, "t").collect()
    assert [(r.utc_date_sid, r.tot_clicks) for r in got] == [(20240302, 2)]
    assert [(r.utc_month_sid, r.tot_clicks) for r in spark.table(f"{database}.t_monthly").collect()] == [(20240301, 12)]


def test_blocked_days_are_not_written(spark, database):
    spark.sql(f"CREATE DATABASE {database}")
    keys = {"platform_id": F.lit("p"), "ad_unit_nk": F.lit(1), "advertiser_account_nk": F.lit(1), "currency": F.lit("USD")}
    fact = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_dt_interval(id) AS interval_start, CAST(20240301 + id AS INT) AS utc_date_sid FROM range(3)")
    fact = fact.withColumns({**keys, **{m: F.lit(1).cast("long") for m in rollups.FACT_MEASURES}})
    checks = [("a", 20240301, 1, True), ("b", 20240301, 0, False), ("a", 20240302, 2, True), ("b", 20240302, 1, True)]
    checks = spark.createDataFrame(checks, "feed_name string, utc_date_sid int, check_value long, passed boolean")
    rollups.load_ready_days(fact, checks, f"{database}.daily")
    assert [r.utc_date_sid for r in spark.table(f"{database}.daily").collect()] == [20240302]


def test_pending_publications_load_once_ready(spark, tables, database):
    folder = tables("feed_datasets", "feed_records")
    manifest = spark.read.parquet(f"{folder}/feed_datasets.parquet")
    before = jobs.feed_load_stream(spark, folder, database).select("dataset_id").distinct().count()
    now_ready = manifest.where("status != 'READY'").withColumn("status", F.lit("READY")).checkpoint()
    now_ready.write.mode("append").parquet(f"{folder}/feed_datasets.parquet")
    after = jobs.feed_load_stream(spark, folder, database).select("dataset_id").distinct()
    records = spark.read.parquet(f"{folder}/feed_records.parquet").select("dataset_id").distinct()
    assert after.count() >= before
    waiting = now_ready.select("dataset_id").join(records, "dataset_id")
    latest = manifest.groupBy("feed_name", "start_timestamp").agg(F.max_by("dataset_id", "serial").alias("dataset_id"))
    assert waiting.join(latest, "dataset_id").join(after, "dataset_id", "left_anti").count() == 0


def test_progress_is_the_same_for_a_file_and_a_folder(spark, tables, data_root):
    folder = jobs.load_progress_stream(spark, tables("load_ledger")).collect()
    assert folder and sorted(folder) == sorted(jobs.load_progress_stream(spark, os.path.join(data_root, "sf0.001")).collect())


def test_log_that_grows_completes_its_last_record(spark, tmp_path, database):
    # Log lines made up for the test.
    def add(*lines):
        rows = spark.createDataFrame([("a.log", n, t) for n, t in lines], "file_name string, line_no long, line string")
        rows.write.mode("append").parquet(str(tmp_path / "job_log_lines.parquet"))
        return {r.line_no: r.message for r in jobs.log_error_tail(spark, str(tmp_path), database).collect()}

    first, second = "[2024-03-01 00:00:00] ERROR: Error: one", "[2024-03-01 00:00:05] ERROR: Error: two"
    assert add((1, first), (2, "  at x")) == {1: f"{first}\n  at x"}
    assert add((1, first), (2, "  at x"), (3, "  at y"), (4, second)) == {1: f"{first}\n  at x\n  at y", 4: second}


def test_new_source_column_arrives(spark, tables):
    folder = tables("advertisers", "advertiser_source")
    wider = spark.read.parquet(f"{folder}/advertiser_source.parquet").withColumn("region", F.lit("north")).drop("agency_name").checkpoint()
    wider.write.mode("overwrite").parquet(f"{folder}/advertiser_source.parquet")
    assert {(r.column_name, r.change, r.action) for r in dimensions.schema_change_detection(spark, folder).collect()} == {("region", "added", "widen")}
    assert dimensions.dimension_full_mirror(spark, folder).where("region = 'north'").count() == wider.count()
    assert "region" in dimensions.dimension_sync(spark, folder).columns


def test_sync_labels(spark):
    names = "fact_name string, rs_utc_hour int, new_input_data int, has_traffic int, has_conversions int, needs_rs_run int, new_rollup_data int, republishing_data int"
    source = [("f", 1, 0, 1, 1, 0, 0, 1), ("f", 2, 0, 1, 1, 0, 0, 0), ("f", 3, 1, 1, 1, 0, 0, 0), ("f", 4, 0, 1, 1, 0, 0, 0),
              ("f", 5, 0, 1, 0, 0, 0, 0), ("f", 6, 0, 1, 1, 0, 0, 0), ("f", 7, 0, 1, 1, 0, 0, 0), ("g", 2, 0, 1, 1, 1, 0, 0)]
    target = [("f", 1, 0, 1, 1, 0, 0, 0), ("f", 2, 0, 1, 1, 1, 0, 0), ("f", 3, 0, 1, 1, 0, 0, 0), ("f", 6, 0, 1, 1, 0, 0, 0), ("f", 7, 0, 1, 0, 0, 0, 0)]
    got = {(r.fact_name, r.rs_utc_hour): r.action for r in sync_actions(spark.createDataFrame(source, names), spark.createDataFrame(target, names)).collect()}
    assert got == {("f", 1): "reload", ("f", 2): "restate", ("f", 3): "reload", ("f", 4): "reload_restate", ("f", 5): "reload", ("f", 7): "reload", ("g", 2): "reload"}
