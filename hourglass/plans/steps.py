"""Jobs built from SQL steps and hooks, the daily revenue adjustment and the fact-sync plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators import revenue as rv
from hourglass.operators import rollup as ru
from hourglass.operators.facts import assign_keys
from hourglass.operators.steps import Hooks, SqlStep, run_sql_steps, run_with_hooks, transform_sql
from hourglass.plans.common import chosen_datasets, hourly_fact, table

# A feed's transformation: hourly traffic per tenant, with the interval start
# standing in for missing event times, limited to the bound interval span.
TRAFFIC_TRANSFORM_SQL = """
SELECT feed_name, interval_start,
       coalesce(utc_timestamp, interval_start) AS utc_timestamp,
       platform_id, device_type,
       count(*) AS row_count, sum(tot_impressions) AS tot_impressions, sum(tot_spend) AS tot_spend
FROM staged
WHERE interval_start >= :interval_from AND interval_start < :interval_to
GROUP BY feed_name, interval_start, coalesce(utc_timestamp, interval_start), platform_id, device_type
"""


def transform_sql_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed transformation over the latest staged hour, its time bounds bound in."""
    latest = chosen_datasets(spark, tables_dir).agg(F.max("start_timestamp")).first()[0]
    bounds = {"interval_from": latest, "interval_to": latest and latest + dt.timedelta(hours=1)}
    return transform_sql(hourly_fact(spark, tables_dir), TRAFFIC_TRANSFORM_SQL, bounds)


def sql_step_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable listing, chosen datasets, fact rows and daily totals as four named SQL steps."""
    table(spark, tables_dir, "feed_datasets").createOrReplaceTempView("feed_datasets_in")
    table(spark, tables_dir, "feed_records").createOrReplaceTempView("feed_records_in")
    steps = [
        SqlStep("usable", """
            SELECT d.* FROM feed_datasets_in d
            LEFT JOIN (SELECT feed_name, min(CASE WHEN status <> :ready THEN listing_pos END) AS cut
                       FROM feed_datasets_in GROUP BY feed_name) c ON d.feed_name = c.feed_name
            WHERE c.cut IS NULL OR d.listing_pos < c.cut""", {"ready": "READY"}),
        SqlStep("chosen", """
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_name, start_timestamp
                                                     ORDER BY serial DESC, listing_pos DESC) AS pick FROM usable)
            WHERE pick = 1"""),
        SqlStep("fact", """
            SELECT r.*, c.feed_name, c.start_timestamp AS interval_start
            FROM feed_records_in r JOIN chosen c ON r.dataset_id = c.dataset_id"""),
        SqlStep("daily", """
            SELECT feed_name, CAST(date_format(interval_start, 'yyyyMMdd') AS INT) AS utc_date_sid,
                   count(*) AS row_count, sum(tot_spend) AS tot_spend
            FROM fact WHERE tot_spend IS NULL OR tot_spend >= :min_spend
            GROUP BY feed_name, CAST(date_format(interval_start, 'yyyyMMdd') AS INT)""", {"min_spend": -1e18}),
    ]
    return run_sql_steps(spark, steps)


def _normalize_devices(df: DataFrame) -> DataFrame:
    """Feed-specific pre-processing: device values trimmed and lower-cased."""
    return df.withColumn("device_type", F.lower(F.trim("device_type")))


def transform_hooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A traffic load with hooks: zone view before, device cleanup, summary SQL after."""
    table(spark, tables_dir, "tenants").createOrReplaceTempView("tenants_in")
    hooks = Hooks(
        pre_sql=[SqlStep("tenant_zones", "SELECT platform_id, coalesce(timezone, 'UTC') AS zone FROM tenants_in")],
        transform=_normalize_devices,
        post_sql=[
            SqlStep("loaded_summary", """
                SELECT l.feed_name, coalesce(z.zone, 'UTC') AS platform_timezone, l.device_type,
                       count(*) AS row_count, sum(l.tot_impressions) AS tot_impressions
                FROM loaded l LEFT JOIN tenant_zones z ON l.platform_id = z.platform_id
                GROUP BY l.feed_name, coalesce(z.zone, 'UTC'), l.device_type""")
        ],
    )
    return run_with_hooks(spark, hourly_fact(spark, tables_dir), hooks)


def daily_revenue_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate fixed line-item costs, then apply deal shares, for the one ready local day.

    The ready day is the latest local date completed in every tenant's zone;
    traffic rows whose tenant-local date is that day are adjusted.
    """
    fact = hourly_fact(spark, tables_dir).where(F.col("feed_name").startswith("imp_traffic"))
    tenants = table(spark, tables_dir, "tenants")
    local = ru.localize(ru.attach_zone(fact, tenants))
    cutoff = ru.latest_fact_hour(hourly_fact(spark, tables_dir)) + F.expr("INTERVAL 1 HOUR")
    zones = tenants.select(tk.zone_or_utc("timezone").alias("z")).distinct().union(
        spark.range(1).select(F.lit("UTC").alias("z"))
    ).distinct()
    # Latest completed local date per zone: the day before the last local midnight at or before the cutoff.
    last_local = zones.select("z", F.to_date(tk.utc_to_local(cutoff, "z")).alias("d"))
    ready_day = last_local.agg(F.min(F.date_sub("d", 1))).scalar()
    rows = assign_keys(
        local.where(F.col("instance_date_sid") == tk.date_sid(ready_day)).select(
            "dataset_id", "record_id", "platform_id", "instance_date_sid", "line_item_nk", "ad_unit_nk",
            "interval_start", "tot_impressions", "tot_spend",
        ),
        current_max=0,
    ).checkpoint(eager=True)
    day_start = F.to_date(tk.sid_to_date("instance_date_sid")).cast("timestamp_ntz")
    ranges = rv.in_force(table(spark, tables_dir, "cost_schedules").select("line_item_nk", "version", "valid_from", "daily_amount"), "line_item_nk")
    priced = rv.as_of_join(rows.withColumn("_day_start", day_start), ranges.select("line_item_nk", "valid_from", "valid_to", "daily_amount"),
                           "line_item_nk", F.col("_day_start")).where(F.col("daily_amount").isNotNull())
    allocated = rv.allocate_pro_rata(priced, ["line_item_nk", "instance_date_sid"], "daily_amount", "tot_impressions",
                                     ["record_id", "dataset_id"], out_col="allocated_cost").select("rowid", "allocated_cost")
    shared = rv.apply_revenue_share(rows, table(spark, tables_dir, "deal_terms")).select(
        "rowid", "publisher_share", "tot_publisher_revenue", "tot_network_revenue"
    )
    out = rows.join(allocated, "rowid", "left").join(shared, "rowid", "left")
    return out.select(
        "dataset_id", "record_id", "platform_id", "instance_date_sid", "line_item_nk", "allocated_cost",
        "publisher_share", "tot_spend", "tot_publisher_revenue", "tot_network_revenue",
    )


def fact_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each fact's changed hours reload, restate or reload_restate.

    Compares the hour states kept at the source with those kept here.
    """
    states = table(spark, tables_dir, "hour_state")
    source, target = (states.where(F.col("side") == side).drop("side") for side in ("source", "target"))
    return rv.sync_actions(source, target)
