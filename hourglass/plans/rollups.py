"""Rollup jobs: hourly fact to UTC and tenant-local days and months.

Each job computes its periods from the hourly fact, writes them to a table
partitioned by period (replacing only the partitions it computed) and
returns the table as read back.  Months are rolled up from days, never from
the hourly fact again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import rollup as ru
from hourglass.operators.quality import blocked_days
from hourglass.operators.schema import validate_schema
from hourglass.functions import timekeys as tk
from hourglass.plans.common import HOURLY_FACT_SQL, chosen_datasets, hourly_fact, table
from hourglass.session import scratch_database
from hourglass.sinks.partitions import clear_partitions, create_table, overwrite_dynamic_partitions

MEASURE_SUMS_SQL = """
    sum(tot_requests) AS tot_requests, sum(tot_impressions) AS tot_impressions,
    sum(tot_clicks) AS tot_clicks, sum(tot_view_conversions) AS tot_view_conversions,
    sum(tot_click_conversions) AS tot_click_conversions, sum(tot_spend) AS tot_spend,
    sum(tot_publisher_revenue) AS tot_publisher_revenue,
    sum(tot_network_revenue) AS tot_network_revenue
"""

FACT_MEASURES = (
    "tot_requests",
    "tot_impressions",
    "tot_clicks",
    "tot_view_conversions",
    "tot_click_conversions",
    "tot_spend",
    "tot_publisher_revenue",
    "tot_network_revenue",
)


def _fact_for_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_fact(spark, tables_dir).select("interval_start", *ru.ROLLUP_KEYS, *FACT_MEASURES)


def publish(df: DataFrame, table_name: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` into a (new) partitioned table, replacing only its partitions."""
    spark = df.sparkSession
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    part_cols = [df.schema[c] for c in partition_by]
    schema = T.StructType(data_cols + part_cols)
    create_table(spark, table_name, schema, partition_by)
    overwrite_dynamic_partitions(df, table_name)
    return spark.table(table_name).select(*df.columns)


def utc_daily_rollup_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ru.rollup_utc_day(_fact_for_rollup(spark, tables_dir))


def utc_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fact to UTC days per tenant, ad unit, advertiser and currency."""
    db = scratch_database(spark, "utc_rollup")
    return publish(utc_daily_rollup_frame(spark, tables_dir), f"{db}.utc_daily", ["utc_date_sid"])


UTC_DAILY_ROLLUP_SQL = HOURLY_FACT_SQL + f"""
SELECT CAST(CAST(interval_start AS DATE) AS TIMESTAMP) AS utc_rollup_date,
       CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       platform_id, ad_unit_nk, advertiser_account_nk, currency, {MEASURE_SUMS_SQL}
FROM fact GROUP BY ALL
"""


def utc_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC daily rollup to UTC months; writes both levels."""
    db = scratch_database(spark, "utc_rollup")
    daily = publish(utc_daily_rollup_frame(spark, tables_dir), f"{db}.utc_daily", ["utc_date_sid"])
    monthly = ru.rollup_utc_month(daily)
    return publish(monthly, f"{db}.utc_monthly", ["utc_month_sid"])


UTC_MONTHLY_ROLLUP_SQL = HOURLY_FACT_SQL + f"""
SELECT CAST(date_trunc('month', interval_start) AS TIMESTAMP) AS utc_rollup_date,
       CAST(strftime(interval_start, '%Y%m01') AS INTEGER) AS utc_month_sid,
       platform_id, ad_unit_nk, advertiser_account_nk, currency, {MEASURE_SUMS_SQL}
FROM fact GROUP BY ALL
"""


def _local_fact(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _fact_for_rollup(spark, tables_dir), table(spark, tables_dir, "tenants")


def local_daily_rollup_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, tenants = _local_fact(spark, tables_dir)
    return ru.rollup_local_day(fact, tenants)


def local_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fact to each tenant's completed local days, partitioned by day then zone."""
    db = scratch_database(spark, "local_rollup")
    return publish(
        local_daily_rollup_frame(spark, tables_dir),
        f"{db}.local_daily",
        ["instance_date_sid", "platform_timezone"],
    )


LOCAL_FACT_SQL = HOURLY_FACT_SQL + """
, zoned AS (
    SELECT f.*, coalesce(t.timezone, 'UTC') AS platform_timezone,
           timezone(coalesce(t.timezone, 'UTC'), timezone('UTC', f.interval_start)) AS local_start
    FROM fact f LEFT JOIN tenants t ON f.platform_id = t.platform_id
), cutoff AS (
    SELECT max(interval_start) + INTERVAL 1 HOUR AS c FROM fact
)
"""

LOCAL_DAILY_ROLLUP_SQL = LOCAL_FACT_SQL + f"""
SELECT CAST(strftime(local_start, '%Y%m%d') AS INTEGER) AS instance_date_sid,
       platform_timezone, platform_id, ad_unit_nk, advertiser_account_nk, currency,
       {MEASURE_SUMS_SQL}
FROM zoned
WHERE timezone('UTC', timezone(platform_timezone,
        CAST(CAST(local_start AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))) <= (SELECT c FROM cutoff)
GROUP BY ALL
"""


def local_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local daily rollup to completed local months, partitioned by month then zone."""
    db = scratch_database(spark, "local_rollup")
    fact, tenants = _local_fact(spark, tables_dir)
    daily = publish(
        ru.rollup_local_day(fact, tenants),
        f"{db}.local_daily",
        ["instance_date_sid", "platform_timezone"],
    )
    cutoff = ru.latest_fact_hour(fact) + F.expr("INTERVAL 1 HOUR")
    monthly = ru.rollup_local_month(daily, cutoff)
    return publish(monthly, f"{db}.local_monthly", ["instance_month_sid", "platform_timezone"])


LOCAL_MONTHLY_ROLLUP_SQL = LOCAL_FACT_SQL + f"""
SELECT CAST(strftime(local_start, '%Y%m01') AS INTEGER) AS instance_month_sid,
       platform_timezone, platform_id, ad_unit_nk, advertiser_account_nk, currency,
       {MEASURE_SUMS_SQL}
FROM zoned
WHERE timezone('UTC', timezone(platform_timezone,
        CAST(date_trunc('month', local_start) + INTERVAL 1 MONTH AS TIMESTAMP))) <= (SELECT c FROM cutoff)
GROUP BY ALL
"""


def load_ready_days(fact: DataFrame, checks: DataFrame, target: str) -> DataFrame:
    """Roll up the UTC days on which every check passed; blocked days keep what ``target`` has."""
    open_days = checks.select("utc_date_sid").distinct().join(blocked_days(checks), "utc_date_sid", "left_anti")
    ready = fact.join(open_days, "utc_date_sid", "left_semi")
    return publish(ru.rollup_utc_day(ready.select("interval_start", *ru.ROLLUP_KEYS, *FACT_MEASURES)), target, ["utc_date_sid"])


def late_rollup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute only the UTC days (and their months) holding republished hours.

    Republished hours are interval starts where some feed's chosen dataset has a
    revision above 1, with or without rows.  Their day partitions are rewritten, and so
    are the months that hold them, each summed from all of its days.
    """
    republished = chosen_datasets(spark, tables_dir).where(F.col("revision") > 1)
    days = republished.select(tk.date_sid("start_timestamp").alias("utc_date_sid")).distinct()
    fact = hourly_fact(spark, tables_dir).select("interval_start", "utc_date_sid", "utc_month_sid", *ru.ROLLUP_KEYS, *FACT_MEASURES)
    return refresh_days_and_months(fact, days, list(FACT_MEASURES), scratch_database(spark, "late_rollup"), "utc").drop("utc_rollup_date")


def refresh_days_and_months(fact: DataFrame, days: DataFrame, measures: list[str], db: str, label: str) -> DataFrame:
    """Rewrite the UTC day partitions ``days`` and the months holding them; returns those days' totals.

    ``fact`` is read once: the days of all touched months are totalled, kept, and then
    written as days where they are asked for and summed to months as a whole.
    """
    months = days.select((F.floor(F.col("utc_date_sid") / 100) * 100 + 1).cast("int").alias("utc_month_sid")).distinct()
    totals = ru.rollup_utc_day(fact.join(months, "utc_month_sid", "left_semi").drop("utc_date_sid", "utc_month_sid"), measures=measures)
    totals = totals.checkpoint(eager=True)
    publish(ru.rollup_utc_month(totals), f"{db}.{label}_monthly", ["utc_month_sid"])
    written = publish(totals.join(days, "utc_date_sid", "left_semi").select(*totals.columns), f"{db}.{label}_daily", ["utc_date_sid"])
    # Periods that have no rows left lose their old totals.
    held = totals.select("utc_date_sid", tk.month_sid("utc_rollup_date").alias("utc_month_sid")).distinct().checkpoint(eager=True)
    for due, name in ((days, "daily"), (months, "monthly")):
        emptied = due.join(held, due.columns, "left_anti").distinct().collect()
        clear_partitions(fact.sparkSession, f"{db}.{label}_{name}", [row.asDict() for row in emptied])
    return written


LATE_ROLLUP_REFRESH_SQL = HOURLY_FACT_SQL + f"""
, days AS (SELECT DISTINCT CAST(start_timestamp AS DATE) AS d FROM chosen WHERE revision > 1)
SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       platform_id, ad_unit_nk, advertiser_account_nk, currency, {MEASURE_SUMS_SQL}
FROM fact WHERE CAST(interval_start AS DATE) IN (SELECT d FROM days)
GROUP BY ALL
"""


# Destination of the device-level daily rollup, in order; partitioned by day.
DEVICE_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("utc_rollup_date", T.TimestampNTZType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("tot_impressions", T.LongType()),
        T.StructField("tot_clicks", T.LongType()),
        T.StructField("tot_spend", T.DecimalType(18, 2)),
        T.StructField("utc_date_sid", T.IntegerType()),
    ]
)


def rollup_by_target_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the hourly fact up to the keys and measures a destination declares."""
    fact = hourly_fact(spark, tables_dir)
    rolled = ru.rollup_to_schema(fact, DEVICE_DAILY_SCHEMA, grain="day")
    validate_schema(rolled.schema, DEVICE_DAILY_SCHEMA)
    db = scratch_database(spark, "target_rollup")
    return publish(rolled, f"{db}.device_daily", ["utc_date_sid"])


ROLLUP_BY_TARGET_SCHEMA_SQL = HOURLY_FACT_SQL + """
SELECT CAST(CAST(interval_start AS DATE) AS TIMESTAMP) AS utc_rollup_date,
       platform_id, device_type,
       sum(tot_impressions) AS tot_impressions, sum(tot_clicks) AS tot_clicks,
       CAST(sum(tot_spend) AS DECIMAL(18,2)) AS tot_spend,
       CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid
FROM fact GROUP BY ALL
"""


def hour_day_month_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that totals agree across the hourly fact, UTC days and UTC months."""
    fact = hourly_fact(spark, tables_dir)
    slim = fact.select("interval_start", "utc_month_sid", *ru.ROLLUP_KEYS, "tot_impressions", "tot_spend")
    slim = slim.withColumn("tot_rowcount", F.lit(1).cast("long"))
    # Each level is read back from its table, so that what was stored is compared.
    db = scratch_database(spark, "consistency")
    daily = publish(ru.rollup_utc_day(slim.drop("utc_month_sid")), f"{db}.utc_daily", ["utc_date_sid"])
    monthly = publish(ru.rollup_utc_month(daily), f"{db}.utc_monthly", ["utc_month_sid"])

    def totals(df: DataFrame, month_col, level: str) -> DataFrame:
        agg = df.groupBy(month_col.alias("utc_month_sid")).agg(
            F.sum("tot_rowcount").cast("decimal(38,6)").alias("rowcount"),
            F.sum("tot_impressions").cast("decimal(38,6)").alias("tot_impressions"),
            F.sum("tot_spend").cast("decimal(38,6)").alias("tot_spend"),
        )
        return agg.unpivot("utc_month_sid", ["rowcount", "tot_impressions", "tot_spend"], "metric", level)

    hourly = totals(slim, F.col("utc_month_sid"), "hourly_total")
    day_tot = totals(daily, tk.month_sid("utc_rollup_date"), "daily_total")
    month_tot = totals(monthly, F.col("utc_month_sid"), "monthly_total")
    joined = hourly.join(day_tot, ["utc_month_sid", "metric"], "full").join(
        month_tot, ["utc_month_sid", "metric"], "full"
    )
    agree = (
        F.col("hourly_total").eqNullSafe(F.col("daily_total"))
        & F.col("daily_total").eqNullSafe(F.col("monthly_total"))
    )
    return joined.select(
        "utc_month_sid", "metric", "hourly_total", "daily_total", "monthly_total", agree.alias("consistent")
    )
