"""Tenant time-zone jobs: local time keys, completed local days, period bounds.

A tenant's local day lasts 23, 24 or 25 hours across daylight-saving
changes, and in half-hour zones it starts at minute 30 of a UTC hour, so
every bound here is computed from local midnights converted to UTC rather
than from fixed offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators import rollup as ru
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact, table

RUN_FIRST_HOUR = dt.datetime(2024, 3, 29, 0, 0)
RUN_LAST_HOUR = dt.datetime(2024, 4, 1, 23, 0)
CALENDAR_FIRST_DAY = dt.date(2024, 3, 1)
CALENDAR_LAST_DAY = dt.date(2024, 4, 30)


def tenant_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's fact hours with its zone and local date, hour and month keys."""
    hours = hourly_fact(spark, tables_dir).select("platform_id", "interval_start").distinct()
    local = ru.localize(ru.attach_zone(hours, table(spark, tables_dir, "tenants")))
    return local.select(
        "platform_id",
        F.col("interval_start").alias("start_timestamp"),
        "platform_timezone",
        "local_start",
        "instance_date_sid",
        "instance_hour_sid",
        "instance_month_sid",
    )


TENANT_LOCAL_TIME_SQL = HOURLY_FACT_SQL + """
, h AS (SELECT DISTINCT platform_id, interval_start FROM fact)
, z AS (
    SELECT h.platform_id, h.interval_start AS start_timestamp, coalesce(t.timezone, 'UTC') AS platform_timezone,
           timezone(coalesce(t.timezone, 'UTC'), timezone('UTC', h.interval_start)) AS local_start
    FROM h LEFT JOIN tenants t ON h.platform_id = t.platform_id
)
SELECT *, CAST(strftime(local_start, '%Y%m%d') AS INTEGER) AS instance_date_sid,
       CAST(hour(local_start) AS INTEGER) AS instance_hour_sid,
       CAST(strftime(local_start, '%Y%m01') AS INTEGER) AS instance_month_sid
FROM z
"""


def ready_tenants(tenants: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime) -> DataFrame:
    """For each UTC hour in range, the tenants whose local day ends in it.

    Each tenant contributes its local midnights near the range; the hour
    holding a midnight is ready for the local day ending there.
    """
    lo = F.lit(first_hour).cast("timestamp_ntz")
    hi = F.lit(last_hour).cast("timestamp_ntz")
    zoned = tenants.select("platform_id", tk.zone_or_utc("timezone").alias("platform_timezone"))
    dates = zoned.withColumn(
        "_date", F.explode(F.sequence(F.date_sub(F.to_date(lo), 1), F.date_add(F.to_date(hi), 2)))
    )
    midnight = tk.local_day_start_utc("_date", "platform_timezone")
    ready = dates.withColumn("utc_hour", F.date_trunc("hour", midnight).cast("timestamp_ntz")).where(
        F.col("utc_hour").between(lo, hi)
    )
    completed = F.date_sub("_date", 1)
    return ready.select(
        "utc_hour",
        "platform_id",
        "platform_timezone",
        tk.date_sid(completed).alias("completed_date_sid"),
        (F.dayofmonth("_date") == 1).alias("month_completed"),
    )


def ready_tenant_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC run hour, the tenants whose local day (and maybe month) just completed."""
    return ready_tenants(table(spark, tables_dir, "tenants"), RUN_FIRST_HOUR, RUN_LAST_HOUR)


READY_TENANTS_SQL = """
WITH z AS (SELECT platform_id, coalesce(timezone, 'UTC') AS tz FROM tenants),
d AS (SELECT platform_id, tz, CAST(unnest(generate_series(DATE '2024-03-28', DATE '2024-04-03', INTERVAL 1 DAY)) AS DATE) AS d FROM z),
m AS (SELECT *, timezone('UTC', timezone(tz, CAST(d AS TIMESTAMP))) AS midnight FROM d),
r AS (
    SELECT date_trunc('hour', midnight) AS utc_hour, platform_id, tz AS platform_timezone,
           CAST(strftime(d - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS completed_date_sid,
           day(d) = 1 AS month_completed, d
    FROM m
    WHERE date_trunc('hour', midnight) BETWEEN TIMESTAMP '2024-03-29 00:00:00' AND TIMESTAMP '2024-04-01 23:00:00'
)
"""

READY_TENANT_DAYS_SQL = READY_TENANTS_SQL + """
SELECT utc_hour, platform_id, platform_timezone, completed_date_sid, month_completed FROM r
"""


def period_bounds(ready: DataFrame) -> DataFrame:
    """Per run hour: local and UTC key ranges and the zones of the ready tenants.

    Bounds are taken per zone first (each zone's own local midnights), then
    combined across zones.
    """
    per_zone = ready.groupBy("utc_hour", "platform_timezone").agg(
        F.min("completed_date_sid").alias("_min_d"),
        F.max("completed_date_sid").alias("_max_d"),
        F.count(F.lit(1)).alias("_tenants"),
    )
    per_zone = per_zone.withColumns(
        {
            "_first": tk.datehour_sid(
                tk.local_day_start_utc(tk.sid_to_date("_min_d"), "platform_timezone")
            ),
            "_last": tk.datehour_sid(
                tk.local_day_end_utc(tk.sid_to_date("_max_d"), "platform_timezone")
                - F.expr("INTERVAL 1 HOUR")
            ),
        }
    )
    return per_zone.groupBy("utc_hour").agg(
        F.min("_min_d").alias("min_instance_date_sid"),
        F.max("_max_d").alias("max_instance_date_sid"),
        F.min("_first").alias("first_utc_datehour_sid"),
        F.max("_last").alias("last_utc_datehour_sid"),
        F.sort_array(F.collect_set("platform_timezone")).alias("zones"),
        F.sum("_tenants").cast("long").alias("tenants_ready"),
    )


def local_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run hour: key ranges and zones of the tenants whose day completes, for pruning reads."""
    return period_bounds(ready_tenants(table(spark, tables_dir, "tenants"), RUN_FIRST_HOUR, RUN_LAST_HOUR))


LOCAL_PERIOD_BOUNDS_SQL = READY_TENANTS_SQL + """
, pz AS (
    SELECT utc_hour, platform_timezone, min(d - INTERVAL 1 DAY) AS dmin, max(d - INTERVAL 1 DAY) AS dmax, count(*) AS n
    FROM r GROUP BY ALL
), b AS (
    SELECT *,
        CAST(strftime(timezone('UTC', timezone(platform_timezone, CAST(dmin AS TIMESTAMP))), '%Y%m%d%H') AS INTEGER) AS f,
        CAST(strftime(timezone('UTC', timezone(platform_timezone, CAST(dmax + INTERVAL 1 DAY AS TIMESTAMP))) - INTERVAL 1 HOUR, '%Y%m%d%H') AS INTEGER) AS l
    FROM pz
)
SELECT utc_hour, CAST(strftime(min(dmin), '%Y%m%d') AS INTEGER) AS min_instance_date_sid,
       CAST(strftime(max(dmax), '%Y%m%d') AS INTEGER) AS max_instance_date_sid,
       min(f) AS first_utc_datehour_sid, max(l) AS last_utc_datehour_sid,
       list_sort(list(DISTINCT platform_timezone)) AS zones, CAST(sum(n) AS BIGINT) AS tenants_ready
FROM b GROUP BY utc_hour
"""


def period_ends(zones: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per zone and local date: UTC start and end of the day, its hours, and the month end."""
    days = zones.withColumn("_d", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    start = tk.local_day_start_utc("_d", "platform_timezone")
    end = tk.local_day_end_utc("_d", "platform_timezone")
    return days.select(
        "platform_timezone",
        tk.date_sid("_d").alias("instance_date_sid"),
        start.alias("day_start_utc"),
        end.alias("day_end_utc"),
        tk.hours_between(start, end).cast("int").alias("hours"),
        tk.local_month_end_utc("_d", "platform_timezone").alias("month_end_utc"),
    )


def local_period_end_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant zone and local date, the UTC instants where the day and month begin and end."""
    zones = table(spark, tables_dir, "tenants").select(tk.zone_or_utc("timezone").alias("platform_timezone")).distinct()
    return period_ends(zones, CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY)


LOCAL_PERIOD_END_HOURS_SQL = """
WITH z AS (SELECT DISTINCT coalesce(timezone, 'UTC') AS tz FROM tenants),
d AS (SELECT tz, CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS d FROM z),
b AS (
    SELECT tz, d,
           timezone('UTC', timezone(tz, CAST(d AS TIMESTAMP))) AS s,
           timezone('UTC', timezone(tz, CAST(d + INTERVAL 1 DAY AS TIMESTAMP))) AS e,
           timezone('UTC', timezone(tz, CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP))) AS m
    FROM d
)
SELECT tz AS platform_timezone, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS instance_date_sid,
       s AS day_start_utc, e AS day_end_utc, CAST(floor(epoch(e - s) / 3600) AS INTEGER) AS hours, m AS month_end_utc
FROM b
"""

PERIOD_FIRST_DAY = 20240330
PERIOD_LAST_DAY = 20240331
PERIOD_ZONES = ("America/New_York", "Asia/Kolkata", "UTC")


def period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows in a day range, in listed zones, with positive spend.

    The day range is a condition on the interval start, which Spark pushes to
    the manifest side of the fact's join, so only those days' datasets are
    joined.
    """
    fact = hourly_fact(spark, tables_dir).where(
        F.col("utc_date_sid").between(PERIOD_FIRST_DAY, PERIOD_LAST_DAY)
    )
    zoned = ru.attach_zone(fact, table(spark, tables_dir, "tenants"))
    kept = zoned.where(F.col("platform_timezone").isin(*PERIOD_ZONES) & (F.col("tot_spend") > 0))
    return kept.select("dataset_id", "record_id", "utc_date_sid", "platform_timezone", "tot_spend")


PERIOD_FILTER_SQL = HOURLY_FACT_SQL + """
SELECT f.dataset_id, f.record_id, CAST(strftime(f.interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       coalesce(t.timezone, 'UTC') AS platform_timezone, f.tot_spend
FROM fact f LEFT JOIN tenants t ON f.platform_id = t.platform_id
WHERE CAST(strftime(f.interval_start, '%Y%m%d') AS INTEGER) BETWEEN 20240330 AND 20240331
  AND coalesce(t.timezone, 'UTC') IN ('America/New_York', 'Asia/Kolkata', 'UTC')
  AND f.tot_spend > 0
"""
