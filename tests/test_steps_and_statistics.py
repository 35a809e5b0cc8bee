"""SQL steps and hooks, repeated rows, statistics, inventory, CRM records and the daily adjustment."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourglass.operators.lifecycle import refresh_statistics
from hourglass.operators.profile import approximate_stats, merged_stats, refresh_sketches
from hourglass.operators.quality import repeated_rows
from hourglass.operators.steps import Hooks, SqlStep, run_sql_steps, run_with_hooks
from hourglass.plans import steps, tables
from hourglass.plans.common import hourly_fact
from hourglass.sources.crm import load_described_records


def test_steps_see_earlier_results_and_their_parameters(spark):
    out = run_sql_steps(spark, [
        SqlStep("numbers", "SELECT id FROM range(10) WHERE id >= :least", {"least": 7}),
        SqlStep("total", "SELECT sum(id) AS s FROM numbers"),
    ])
    assert out.first().s == 24


def test_hooks_run_around_the_load(spark):
    staged = spark.createDataFrame([(" A",), ("a",), ("b",)], "device string")
    hooks = Hooks(
        pre_sql=[SqlStep("names", "SELECT 'a' AS device, 'Phone' AS name")],
        transform=lambda rows: rows.withColumn("device", F.lower(F.trim("device"))),
        post_sql=[SqlStep("summary", "SELECT name, count(*) AS n FROM loaded LEFT JOIN names USING (device) GROUP BY name")],
    )
    assert {tuple(r) for r in run_with_hooks(spark, staged, hooks).collect()} == {("Phone", 2), (None, 1)}


def test_transformation_covers_the_latest_hour_only(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    out = steps.transform_sql_step(spark, source)
    fact = hourly_fact(spark, source)
    hours = [r[0] for r in out.select("interval_start").distinct().collect()]
    assert len(hours) == 1 and hours[0] == fact.agg(F.max("interval_start")).first()[0]
    assert out.agg(F.sum("row_count")).first()[0] == fact.where(F.col("interval_start") == hours[0]).count()


def test_repeated_rows_are_equal_in_every_column(spark):
    rows = spark.createDataFrame(
        [(1, 1, "x"), (1, 1, "x"), (1, 2, "x"), (2, 1, "x"), (2, 1, "y"), (None, 1, None), (None, 1, None), (None, 1, None)],
        "a int, b int, c string",
    )
    once, sets = repeated_rows(rows, ["a", "b"])
    assert {tuple(r) for r in once.collect()} == {(1, 2, "x"), (2, 1, "x"), (2, 1, "y")}
    assert {tuple(r) for r in sets.collect()} == {(1, 1, "x", 2), (None, 1, None, 3)}


def test_finding_repeated_rows_shuffles_no_others(spark, large_sides):
    rows = spark.range(1000).selectExpr("id % 990 AS a", "'wide' AS b")
    sets = repeated_rows(rows, ["a"])[1]
    assert sets.count() == 10
    assert "SortMergeJoin" not in sets._jdf.queryExecution().executedPlan().toString()


def test_rows_that_occur_once_stay_where_they_are(spark, large_sides):
    rows = spark.range(1000).selectExpr("id % 990 AS a", "'wide' AS b")
    once = repeated_rows(rows, ["a"])[0]
    assert once.count() == 980
    assert "SortMergeJoin" not in once._jdf.queryExecution().executedPlan().toString()


def test_distinct_estimates_stay_near_and_nulls_are_exact(spark):
    rows = spark.range(20000).selectExpr("id", "IF(id % 4 = 0, NULL, id % 100) AS few", "CAST(NULL AS STRING) AS `no.ne`")
    found = {r.column_name: (r.approx_distinct, r.null_count) for r in approximate_stats(rows).collect()}
    assert abs(found["id"][0] - 20000) < 1000 and found["id"][1] == 0
    assert abs(found["few"][0] - 75) < 3 and found["few"][1] == 5000
    assert found["no.ne"] == (0, 20000)


def test_statistics_are_computed_where_missing(spark):
    table = f"stats_{uuid.uuid4().hex[:8]}"
    spark.range(6).selectExpr("id", "id * 2 AS twice", "CAST(id % 2 AS INT) AS day").write.partitionBy("day").saveAsTable(table)
    first = refresh_statistics(spark, table)
    assert [x[1:] for x in first] == [("day=1", "partition"), ("day=0", "partition"), ("id", "column"), ("twice", "column")]
    assert refresh_statistics(spark, table) == []
    spark.sql(f"INSERT INTO {table} PARTITION (day = 2) VALUES (7, 14)")
    assert (table, "day=2", "partition") in refresh_statistics(spark, table)


def test_sketches_follow_changed_partitions_only(spark):
    table = f"sketched_{uuid.uuid4().hex[:8]}"
    sketches = f"{table}_sketches"
    rows = spark.range(9000).selectExpr("id % 4000 AS user", "IF(id % 3 = 0, NULL, 'a b') AS name", "CAST(NULL AS STRING) AS nothing", "CAST(id % 3 AS INT) AS day", "IF(id % 2 = 0, 'x/y', 'é=1 %2F') AS region")
    rows.write.partitionBy("day", "region").saveAsTable(table)

    def stats():
        return {r.column_name: (r.row_count, r.null_count, r.approx_distinct) for r in merged_stats(spark.table(sketches)).collect()}

    assert len(refresh_sketches(spark, table, sketches)) == 6
    assert stats() == {"user": (9000, 0, pytest.approx(4000, rel=0.05)), "name": (9000, 3000, pytest.approx(1)), "nothing": (9000, 9000, 0)}
    assert refresh_sketches(spark, table, sketches) == []
    spark.sql(f"INSERT INTO {table} PARTITION (day = 7, region = 'x/y') SELECT id + 50000, 'new', NULL FROM range(2000)")
    spark.sql(f"INSERT INTO {table} PARTITION (day = 1, region = 'x/y') VALUES (1, 'late', NULL)")
    assert refresh_sketches(spark, table, sketches) == ["day=1/region=x/y", "day=7/region=x/y"]
    assert stats()["user"] == (11001, 0, pytest.approx(6000, rel=0.05)) and stats()["name"][2] == pytest.approx(3)
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = 7, region = 'x/y')")
    assert refresh_sketches(spark, table, sketches) == [] and stats()["user"][0] == 9001


def test_standing_column_statistics_equal_those_of_the_whole_fact(spark, data_root):
    database = f"column_stats_{uuid.uuid4().hex[:8]}"
    source = os.path.join(data_root, "sf0.001")
    fact = hourly_fact(spark, source)
    for _ in range(2):
        found = {r.column_name: r for r in tables.standing_column_stats(spark, source, database=database).collect()}
        for column in ("dataset_id", "platform_id", "device_type"):
            rows, held, distinct = fact.agg(F.count("*"), F.count(column), F.countDistinct(column)).first()
            assert (found[column].row_count, found[column].null_count) == (rows, rows - held)
            assert found[column].approx_distinct == pytest.approx(distinct, rel=0.05)


def test_inventory_is_merged_into_the_standing_status_table(spark, data_root):
    database = f"inventory_{uuid.uuid4().hex[:8]}"
    source = os.path.join(data_root, "sf0.001")
    partitions = tables.partition_inventory(spark, source, database=database).count()
    spark.sql(f"CREATE TABLE {database}.first_status AS SELECT * FROM {database}.partition_status")
    assert tables.partition_inventory(spark, source, database=database).count() == partitions
    status = spark.table(f"{database}.partition_status")
    assert status.count() == status.select("partition_spec").distinct().count() == partitions
    before = spark.table(f"{database}.first_status").agg(F.max("modified_datetime")).first()[0]
    assert status.agg(F.min("modified_datetime")).first()[0] > before


def test_crm_records_take_the_types_of_their_fields(spark):
    # Made-up records and field metadata.
    fields = spark.createDataFrame(
        [("Name", "string", 0, 0), ("Amount", "currency", 10, 2), ("Active", "boolean", 0, 0), ("Since", "date", 0, 0), ("Office", "address", 0, 0)],
        "name string, type string, precision int, scale int",
    )
    records = spark.createDataFrame(
        [('{"Name": "Acme", "Amount": "12.5", "Active": "true", "Since": "2024-03-01", "Office": {"street": "1 Main St", "city": "Springfield"}}',),
         ('{"Name": null, "Amount": "many", "Active": null, "Since": "soon"}',)],
        "record string",
    )
    full, bare = sorted(load_described_records(records, fields).collect(), key=lambda r: r.name is None)
    assert tuple(full) == ("Acme", Decimal("12.50"), True, dt.date(2024, 3, 1), "1 Main St, Springfield")
    assert (bare.name, bare.amount, bare.active, bare.since) == (None, None, None, None)


def test_daily_adjustment_spends_each_cost_once(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = steps.daily_revenue_adjustment(spark, source).collect()
    days = {r.instance_date_sid for r in rows}
    assert len(days) == 1
    midnight = dt.datetime.strptime(str(days.pop()), "%Y%m%d")
    in_force = {}
    for s in spark.read.parquet(os.path.join(source, "cost_schedules.parquet")).collect():
        if s.valid_from <= midnight:
            in_force[s.line_item_nk] = max(in_force.get(s.line_item_nk, (dt.datetime.min, 0, None)), (s.valid_from, s.version, s.daily_amount), key=lambda x: x[:2])
    spent = {}
    for r in rows:
        if r.line_item_nk in in_force and in_force[r.line_item_nk][2] is not None:
            spent[r.line_item_nk] = spent.get(r.line_item_nk, 0) + r.allocated_cost
        else:
            assert r.allocated_cost is None
        if r.tot_publisher_revenue is not None:
            assert r.tot_publisher_revenue + r.tot_network_revenue == r.tot_spend
    assert spent and all(amount == in_force[item][2] for item, amount in spent.items())
