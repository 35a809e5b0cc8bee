"""Loads that wait for their inputs: a day is written whole or left as it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import timekeys as tk
from hourglass.plans.common import HOURLY_FACT_SQL, chosen_datasets, table
from hourglass.plans.fx import file_day
from hourglass.session import job_database
from hourglass.sinks.partitions import append_partitions, create_table, overwrite_dynamic_partitions

DAY = ["feed_name", "utc_date_sid"]
BLOCKED = "feed_name string, utc_date_sid int, precondition string, blocked_at timestamp_ntz"
USD_SPEND = "advertiser_account_nk long, row_count long, spend_usd double, feed_name string, utc_date_sid int"


def unmet(periods: DataFrame, keys: list[str], preconditions: dict[str, Column]) -> DataFrame:
    """A row for each period and precondition that it doesn't meet; NULL is not met."""
    failed = F.filter(F.array(*[F.when(F.coalesce(met, F.lit(False)), None).otherwise(F.lit(name)) for name, met in preconditions.items()]), F.isnotnull)
    return periods.select(*keys, F.explode(failed).alias("precondition"))


def daily_rates(quotes: DataFrame, currency: str) -> DataFrame:
    """Per base and day, its latest finite rate to ``currency``; of equally late ones the greatest."""
    rate = F.trim("exchange_rate").try_cast("double")
    finite = quotes.where(F.col("currency") == currency).select("base", tk.date_sid(file_day(F.col("file_name"))).alias("utc_date_sid"), "last_updated", rate.alias("rate"))
    finite = finite.where("rate IS NOT NULL AND abs(rate) < double('Infinity') AND base IS NOT NULL")
    return finite.where(F.col("base") != currency).groupBy("base", "utc_date_sid").agg(F.max(F.struct("last_updated", "rate")).getField("rate").alias("rate"))


def gated_usd_revenue_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load each traffic feed's spend per UTC day and advertiser in US dollars, complete days only.

    A day needs rows in its last hour and a dollar rate for every currency in its rows.  One
    that lacks either is recorded with the reason, and its partition stays as it is.  With
    ``database`` the tables are kept from run to run.
    """
    db = job_database(spark, "gated_revenue", database)
    target, blocked = f"{db}.usd_spend", f"{db}.blocked_days"
    create_table(spark, target, T.StructType.fromDDL(USD_SPEND), DAY)
    create_table(spark, blocked, T.StructType.fromDDL(BLOCKED))
    chosen = chosen_datasets(spark, tables_dir).where(F.col("feed_name").startswith("imp_traffic"))
    chosen = chosen.select("dataset_id", "feed_name", tk.date_sid("start_timestamp").alias("utc_date_sid"), tk.hour_sid("start_timestamp").alias("hour"))
    rows = table(spark, tables_dir, "feed_records").select("dataset_id", "advertiser_account_nk", "currency", "tot_spend").join(chosen, "dataset_id")
    # Totals by currency are all that the gate and the load need.
    totals = rows.groupBy(*DAY, "advertiser_account_nk", "currency").agg(
        F.count("*").alias("row_count"), F.sum("tot_spend").alias("spend"), F.max("hour").alias("last_hour")
    )
    rates = daily_rates(table(spark, tables_dir, "fx_quotes"), "USD").withColumnRenamed("base", "currency")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("rate"))
    priced = totals.join(rates, ["currency", "utc_date_sid"], "left").withColumn("rate", rate).checkpoint(eager=True)

    days = priced.groupBy(*DAY).agg(F.max("last_hour").alias("last_hour"), F.count_if(F.col("rate").isNull()).alias("unpriced"))
    failed = unmet(days, DAY, {"rows in the last hour": F.col("last_hour") == 23, "a rate for every currency": F.col("unpriced") == 0}).checkpoint(eager=True)
    append_partitions(failed.withColumn("blocked_at", F.localtimestamp()), blocked)
    loadable = priced.join(failed, DAY, "left_anti")
    usd = F.sum(F.col("spend").cast("double") * F.col("rate")).alias("spend_usd")
    overwrite_dynamic_partitions(loadable.groupBy(*DAY, "advertiser_account_nk").agg(F.sum("row_count").alias("row_count"), usd), target)
    return spark.table(target).select(*DAY, "advertiser_account_nk", "row_count", "spend_usd")


GATED_USD_REVENUE_LOAD_SQL = HOURLY_FACT_SQL + """
, quotes AS (
    SELECT base, strptime(regexp_extract(file_name, '^fx-(\\d{8})-', 1), '%Y%m%d') AS day, last_updated, TRY_CAST(trim(exchange_rate) AS DOUBLE) AS rate
    FROM fx_quotes WHERE currency = 'USD' AND base <> 'USD'
), rates AS (
    SELECT base, day, arg_max(rate, (last_updated, rate)) AS rate FROM quotes WHERE isfinite(rate) GROUP BY ALL
    UNION ALL SELECT DISTINCT 'USD', CAST(CAST(interval_start AS DATE) AS TIMESTAMP), 1 FROM fact
), priced AS (
    SELECT f.*, CAST(interval_start AS DATE) AS day, r.rate
    FROM fact f LEFT JOIN rates r ON r.base = f.currency AND r.day = CAST(interval_start AS DATE)
    WHERE starts_with(feed_name, 'imp_traffic')
), open_days AS (
    SELECT feed_name, day FROM priced GROUP BY ALL HAVING max(hour(interval_start)) = 23 AND count(*) = count(rate)
)
SELECT feed_name, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS utc_date_sid, advertiser_account_nk, sum(n) AS row_count,
       sum(CAST(spend AS DOUBLE) * rate) AS spend_usd
FROM (SELECT feed_name, day, advertiser_account_nk, currency, rate, count(*) AS n, sum(tot_spend) AS spend
      FROM priced JOIN open_days USING (feed_name, day) GROUP BY ALL)
GROUP BY ALL
"""
