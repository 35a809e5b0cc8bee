"""Revenue jobs: restatements, deal shares, fixed costs, advertiser-clock spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators import revenue as rv
from hourglass.operators import rollup as ru
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact, table
from hourglass.plans.rollups import publish, refresh_days_and_months
from hourglass.session import scratch_database
from hourglass.sinks.partitions import overwrite_dynamic_partitions

TRAFFIC_PREFIX = "imp_traffic"

RESTATEMENT_COLUMNS = (
    "feed_name", "dataset_id", "record_id", "utc_date_sid", "utc_hour_sid", "restated",
    "tot_publisher_revenue", "tot_network_revenue", "tot_publisher_cpd_revenue",
    "tot_network_cpd_revenue", "tot_spend",
)


def traffic_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("feed_name").startswith(TRAFFIC_PREFIX))


def _fact_with_cpd(fact: DataFrame) -> DataFrame:
    return fact.withColumns({m: F.lit(None).cast(rv.MONEY) for m in rv.SUPPLIED_MEASURES}).withColumn(
        "restated", F.lit(False)
    )


def restated_partitions(fact: DataFrame, restatements: DataFrame, keep_unrestated: bool = True) -> DataFrame:
    """Every fact row of each UTC hour holding a restated row, restatements applied."""
    applied = rv.restate(fact, restatements, keep_unrestated=True)
    hours = applied.where("restated").select("utc_date_sid", "utc_hour_sid").distinct()
    touched = applied.join(hours, ["utc_date_sid", "utc_hour_sid"], "left_semi")
    return touched if keep_unrestated else touched.where("restated")


def revenue_restatement(spark: SparkSession, tables_dir: str, keep_unrestated: bool = True) -> DataFrame:
    """Replace restated revenue in the hourly fact, rewriting only the hours that change."""
    fact = hourly_fact(spark, tables_dir).select(*[c for c in RESTATEMENT_COLUMNS if c not in ("restated", *rv.SUPPLIED_MEASURES)])
    db = scratch_database(spark, "restatement")
    fact_table = f"{db}.hourly_fact"
    publish(_fact_with_cpd(fact).select(*RESTATEMENT_COLUMNS), fact_table, ["utc_date_sid", "utc_hour_sid"])
    rewritten = restated_partitions(
        spark.table(fact_table).drop(*rv.SUPPLIED_MEASURES, "restated"),
        table(spark, tables_dir, "revenue_restatements"),
        keep_unrestated,
    ).select(*RESTATEMENT_COLUMNS).checkpoint(eager=True)
    overwrite_dynamic_partitions(rewritten, fact_table)
    hours = rewritten.select("utc_date_sid", "utc_hour_sid").distinct()
    return spark.table(fact_table).join(hours, ["utc_date_sid", "utc_hour_sid"], "left_semi").select(*RESTATEMENT_COLUMNS)


LATEST_RESTATEMENT_SQL = """
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY restated_at DESC, restatement_id DESC) AS rn
        FROM revenue_restatements) WHERE rn = 1
), applied AS (
    SELECT f.feed_name, f.dataset_id, f.record_id,
           CAST(strftime(f.interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
           CAST(hour(f.interval_start) AS INTEGER) AS utc_hour_sid,
           f.platform_id, f.ad_unit_nk, f.advertiser_account_nk, f.currency,
           l.record_id IS NOT NULL AS restated,
           CASE WHEN l.record_id IS NOT NULL THEN CAST(l.tot_publisher_revenue AS DECIMAL(18,6)) ELSE f.tot_publisher_revenue END AS tot_publisher_revenue,
           CASE WHEN l.record_id IS NOT NULL THEN CAST(l.tot_network_revenue AS DECIMAL(18,6)) ELSE f.tot_network_revenue END AS tot_network_revenue,
           CAST(l.tot_publisher_cpd_revenue AS DECIMAL(18,6)) AS tot_publisher_cpd_revenue,
           CAST(l.tot_network_cpd_revenue AS DECIMAL(18,6)) AS tot_network_cpd_revenue,
           CASE WHEN l.record_id IS NOT NULL THEN CAST(l.tot_spend AS DECIMAL(18,6)) ELSE f.tot_spend END AS tot_spend
    FROM fact f LEFT JOIN latest l ON f.record_id = l.record_id
)
"""

REVENUE_RESTATEMENT_SQL = HOURLY_FACT_SQL + LATEST_RESTATEMENT_SQL + """
SELECT feed_name, dataset_id, record_id, utc_date_sid, utc_hour_sid, restated, tot_publisher_revenue,
       tot_network_revenue, tot_publisher_cpd_revenue, tot_network_cpd_revenue, tot_spend
FROM applied
WHERE (utc_date_sid, utc_hour_sid) IN (SELECT (utc_date_sid, utc_hour_sid) FROM applied WHERE restated)
"""

RESTATED_DAILY_COLUMNS = ("utc_date_sid", *ru.ROLLUP_KEYS, "tot_publisher_revenue", "tot_network_revenue",
                          "tot_publisher_cpd_revenue", "tot_network_cpd_revenue", "tot_spend")


def restated_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute UTC daily revenue totals of the days restatements touched."""
    fact = hourly_fact(spark, tables_dir)
    restatements = table(spark, tables_dir, "revenue_restatements")
    # Which days are touched is known from ids alone, without restating any row.
    days = fact.select("record_id", "utc_date_sid").join(restatements.select("record_id"), "record_id", "left_semi").select("utc_date_sid").distinct()
    measures = ["tot_publisher_revenue", "tot_network_revenue", "tot_publisher_cpd_revenue",
                "tot_network_cpd_revenue", "tot_spend"]
    applied = rv.restate(fact, restatements).select("interval_start", "utc_date_sid", "utc_month_sid", *ru.ROLLUP_KEYS, *measures)
    db = scratch_database(spark, "restated_rollup")
    return refresh_days_and_months(applied, days.checkpoint(eager=True), measures, db, "revenue").select(*RESTATED_DAILY_COLUMNS)


RESTATED_DAILY_ROLLUP_SQL = HOURLY_FACT_SQL + LATEST_RESTATEMENT_SQL + """
SELECT utc_date_sid, platform_id, ad_unit_nk, advertiser_account_nk, currency,
       sum(tot_publisher_revenue) AS tot_publisher_revenue, sum(tot_network_revenue) AS tot_network_revenue,
       sum(tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
       sum(tot_network_cpd_revenue) AS tot_network_cpd_revenue, sum(tot_spend) AS tot_spend
FROM applied WHERE utc_date_sid IN (SELECT utc_date_sid FROM applied WHERE restated)
GROUP BY ALL
"""


def revenue_share_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher and network revenue of traffic rows from the deal share in force."""
    traffic = traffic_rows(hourly_fact(spark, tables_dir))
    shared = rv.apply_revenue_share(traffic, table(spark, tables_dir, "deal_terms"))
    return shared.select(
        "dataset_id", "record_id", "utc_date_sid", "utc_hour_sid", "publisher_share", "tot_spend",
        "tot_publisher_revenue", "tot_network_revenue",
    )


REVENUE_SHARE_APPLICATION_SQL = HOURLY_FACT_SQL + """
, terms AS (SELECT DISTINCT ad_unit_nk, version, valid_from, publisher_share FROM deal_terms)
, matched AS (
    SELECT f.dataset_id, f.record_id, f.interval_start, f.tot_spend, t.publisher_share,
           row_number() OVER (PARTITION BY f.rowid_ ORDER BY t.valid_from DESC, t.version DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM fact WHERE feed_name LIKE 'imp_traffic%') f
    JOIN terms t ON f.ad_unit_nk = t.ad_unit_nk AND t.valid_from <= f.interval_start
)
SELECT dataset_id, record_id, CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid, publisher_share, tot_spend,
       CAST(round(tot_spend * publisher_share, 6) AS DECIMAL(18,6)) AS tot_publisher_revenue,
       CAST(tot_spend - CAST(round(tot_spend * publisher_share, 6) AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS tot_network_revenue
FROM matched WHERE rn = 1
"""


def fixed_cost_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread each line item's fixed daily cost over its traffic rows, exact to the cent."""
    traffic = traffic_rows(hourly_fact(spark, tables_dir)).select(
        "line_item_nk", "dataset_id", "record_id", "interval_start", "tot_impressions"
    )
    allocated = rv.allocate_fixed_costs(traffic, table(spark, tables_dir, "cost_schedules"))
    return allocated.select("line_item_nk", "utc_date_sid", "dataset_id", "record_id", "allocated_cost")


FIXED_COST_ALLOCATION_SQL = HOURLY_FACT_SQL + """
, traffic AS (
    SELECT line_item_nk, dataset_id, record_id, tot_impressions, CAST(interval_start AS DATE) AS d
    FROM fact WHERE feed_name LIKE 'imp_traffic%'
)
, sched AS (SELECT DISTINCT line_item_nk, version, valid_from, daily_amount FROM cost_schedules)
, cand AS (
    SELECT i.line_item_nk, i.d, s.daily_amount,
           row_number() OVER (PARTITION BY i.line_item_nk, i.d ORDER BY s.valid_from DESC, s.version DESC) AS rn
    FROM (SELECT DISTINCT line_item_nk, d FROM traffic) i
    JOIN sched s ON i.line_item_nk = s.line_item_nk AND s.valid_from <= CAST(i.d AS TIMESTAMP)
)
, priced AS (
    SELECT t.*, CAST(c.daily_amount * 100 AS HUGEINT) AS cents
    FROM traffic t JOIN cand c ON t.line_item_nk = c.line_item_nk AND t.d = c.d
    WHERE c.rn = 1 AND c.daily_amount IS NOT NULL
)
, g AS (
    SELECT *, sum(coalesce(tot_impressions, 0)) OVER w AS wt, count(*) OVER w AS n
    FROM priced WINDOW w AS (PARTITION BY line_item_nk, d)
)
, s AS (
    SELECT *, CASE WHEN wt > 0 THEN coalesce(tot_impressions, 0) ELSE 1 END AS ew,
           CASE WHEN wt > 0 THEN wt ELSE n END AS tw
    FROM g
)
, b AS (SELECT *, CAST(floor(cents * ew / tw) AS HUGEINT) AS base FROM s)
, r AS (SELECT *, cents * ew - base * tw AS rem FROM b)
, k AS (
    SELECT *, cents - sum(base) OVER (PARTITION BY line_item_nk, d) AS k,
           row_number() OVER (PARTITION BY line_item_nk, d ORDER BY rem DESC, record_id, dataset_id) AS rk
    FROM r
)
SELECT line_item_nk, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS utc_date_sid, dataset_id, record_id,
       CAST(CAST(base + CASE WHEN rk <= k THEN 1 ELSE 0 END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS allocated_cost
FROM k
"""


def advertiser_zones(advertisers: DataFrame) -> DataFrame:
    """Per advertiser: the zone of its row with the greatest epoch (ties: smallest zone, NULL last)."""
    z = F.col("advertiser_account_timezone")
    return advertisers.groupBy("advertiser_account_nk").agg(
        F.min_by(z, F.struct((-F.col("epoch")).alias("e"), z.isNull().alias("n"), z.alias("z"))).alias("_zone")
    )


def advertiser_local_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic spend per advertiser on the advertiser's own clock."""
    traffic = traffic_rows(hourly_fact(spark, tables_dir)).where(F.col("advertiser_account_nk").isNotNull())
    zones = advertiser_zones(table(spark, tables_dir, "advertisers"))
    zoned = traffic.join(zones, "advertiser_account_nk", "left").withColumn(
        "advertiser_timezone", tk.zone_or_utc("_zone")
    )
    local = zoned.withColumn("advt_date_sid", tk.date_sid(tk.utc_to_local("interval_start", "advertiser_timezone")))
    return local.groupBy("advertiser_account_nk", "advt_date_sid", "advertiser_timezone").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("tot_impressions").alias("tot_impressions"),
        F.sum("tot_clicks").alias("tot_clicks"),
        F.sum("tot_spend").alias("tot_spend"),
    )


ADVERTISER_LOCAL_DAILY_SPEND_SQL = HOURLY_FACT_SQL + """
, z AS (
    SELECT advertiser_account_nk,
           arg_min(advertiser_account_timezone, (-epoch, advertiser_account_timezone IS NULL, advertiser_account_timezone)) AS tz
    FROM advertisers GROUP BY advertiser_account_nk
)
, t AS (
    SELECT f.*, coalesce(z.tz, 'UTC') AS advertiser_timezone
    FROM fact f LEFT JOIN z ON f.advertiser_account_nk = z.advertiser_account_nk
    WHERE f.feed_name LIKE 'imp_traffic%' AND f.advertiser_account_nk IS NOT NULL
)
SELECT advertiser_account_nk,
       CAST(strftime(timezone(advertiser_timezone, timezone('UTC', interval_start)), '%Y%m%d') AS INTEGER) AS advt_date_sid,
       advertiser_timezone, count(*) AS row_count, sum(tot_impressions) AS tot_impressions,
       sum(tot_clicks) AS tot_clicks, sum(tot_spend) AS tot_spend
FROM t GROUP BY ALL
"""


STATEMENT_MEASURES = ("tot_spend", "tot_publisher_revenue", "tot_network_revenue")


def publisher_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publisher's revenue per finished month on its own calendar, restatements applied.

    Rows of unknown publishers are left out.  A month is stated once it has ended in the
    publisher's zone by the end of the latest loaded hour.
    """
    fact = hourly_fact(spark, tables_dir).select("record_id", "platform_id", "currency", "interval_start", *STATEMENT_MEASURES)
    tenants = table(spark, tables_dir, "tenants").select("platform_id", "platform_name", F.coalesce("timezone", F.lit("UTC")).alias("zone"))
    sums = [F.sum(m).cast("decimal(28,6)").alias(m) for m in STATEMENT_MEASURES]
    # Hours are totalled first; zones then apply to few rows.
    hourly = rv.restate(fact, table(spark, tables_dir, "revenue_restatements")).groupBy("platform_id", "currency", "interval_start")
    hourly = hourly.agg(F.count("*").alias("row_count"), F.count_if("restated").alias("restated_rows"), *sums)
    month = F.trunc(F.convert_timezone(F.lit("UTC"), "zone", "interval_start"), "month")
    ended = F.convert_timezone("zone", F.lit("UTC"), F.add_months("month", 1).cast("timestamp_ntz"))
    cutoff = ru.latest_fact_hour(fact) + F.expr("INTERVAL 1 HOUR")
    return (
        hourly.join(tenants, "platform_id")
        .withColumn("month", month)
        .where(ended <= cutoff)
        .groupBy("platform_id", tk.month_sid("month").alias("instance_month_sid"), "currency", "platform_name")
        .agg(F.sum("row_count").alias("row_count"), F.sum("restated_rows").alias("restated_rows"), *sums)
    )


PUBLISHER_MONTHLY_STATEMENT_SQL = HOURLY_FACT_SQL + """
, latest AS (
    SELECT * FROM revenue_restatements
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY restated_at DESC, restatement_id DESC) = 1
), stated AS (
    SELECT f.platform_id, t.platform_name, f.currency, l.record_id IS NOT NULL AS restated, coalesce(t.timezone, 'UTC') AS zone,
           date_trunc('month', timezone(coalesce(t.timezone, 'UTC'), timezone('UTC', f.interval_start))) AS m,
           CASE WHEN l.record_id IS NULL THEN f.tot_spend ELSE l.tot_spend END AS spend,
           CASE WHEN l.record_id IS NULL THEN f.tot_publisher_revenue ELSE l.tot_publisher_revenue END AS publisher,
           CASE WHEN l.record_id IS NULL THEN f.tot_network_revenue ELSE l.tot_network_revenue END AS network
    FROM fact f JOIN tenants t ON f.platform_id = t.platform_id LEFT JOIN latest l ON f.record_id = l.record_id
)
SELECT platform_id, CAST(strftime(m, '%Y%m01') AS INTEGER) AS instance_month_sid, currency, platform_name, count(*) AS row_count,
       count(*) FILTER (WHERE restated) AS restated_rows, sum(spend) AS tot_spend,
       sum(publisher) AS tot_publisher_revenue, sum(network) AS tot_network_revenue
FROM stated
WHERE timezone('UTC', timezone(zone, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP))) <= (SELECT max(interval_start) + INTERVAL 1 HOUR FROM fact)
GROUP BY ALL
"""
