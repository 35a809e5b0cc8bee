"""Exchange-rate jobs: load a day's quotes and find incomplete days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.plans.common import table
from hourglass.plans.rollups import publish
from hourglass.session import scratch_database

# Quote files are named fx-yyyyMMdd-<base>...; the day comes from the name.
FILE_DAY_PATTERN = r"^fx-(\d{8})-"


def file_day(file_name) -> F.Column:
    return F.to_date(F.regexp_extract(file_name, FILE_DAY_PATTERN, 1), "yyyyMMdd")


def typed_rates(quotes: DataFrame) -> DataFrame:
    """Quotes as typed rows, stamped with their file's day, plus a rate-1 row per base.

    Rates that are not numbers (``N/A``, empty) become NULL; exponent
    notation is read.  ``ask`` is dropped.  Repeated quotes stay repeated.
    """
    day = file_day(F.col("file_name"))
    typed = quotes.select(
        "base",
        "currency",
        day.cast("timestamp_ntz").alias("date"),
        F.trim("exchange_rate").try_cast("double").cast("float").alias("exchange_rate"),
        F.when(
            F.col("last_updated").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
            F.try_to_timestamp("last_updated", F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
        ).alias("last_updated"),
    )
    identity = typed.select("base", "date").distinct().select(
        "base",
        F.col("base").alias("currency"),
        "date",
        F.lit(1.0).cast("float").alias("exchange_rate"),
        F.col("date").alias("last_updated"),
    )
    out = typed.unionByName(identity)
    return out.withColumn("date_sid", tk.date_sid("date"))


def fx_rate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the quotes as typed daily rates and replace each loaded day's partition."""
    rates = typed_rates(table(spark, tables_dir, "fx_quotes"))
    db = scratch_database(spark, "fx")
    return publish(rates, f"{db}.exchange_rates", ["date_sid"])


FX_RATE_LOAD_SQL = """
WITH q AS (
    SELECT base, currency,
           CAST(strptime(regexp_extract(file_name, '^fx-(\\d{8})-', 1), '%Y%m%d') AS TIMESTAMP) AS date,
           CAST(TRY_CAST(trim(exchange_rate) AS DOUBLE) AS FLOAT) AS exchange_rate,
           CASE WHEN regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') END AS last_updated
    FROM fx_quotes
), ids AS (
    SELECT DISTINCT base, base AS currency, date, CAST(1 AS FLOAT) AS exchange_rate, date AS last_updated FROM q
), u AS (SELECT * FROM q UNION ALL SELECT * FROM ids)
SELECT *, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sid FROM u
"""


def fx_incomplete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose loaded rate count is not the full base-by-currency matrix, and the next day to load."""
    quotes = table(spark, tables_dir, "fx_quotes").withColumn("_day", file_day(F.col("file_name")))
    per_day = quotes.groupBy("_day").agg(
        (F.count(F.lit(1)) + F.count_distinct("base")).alias("row_count")
    )
    n = quotes.agg(F.count_distinct("base")).scalar()
    bounds = per_day.agg(F.min("_day").alias("first"), F.max("_day").alias("last"))
    spine = bounds.select(F.explode(F.sequence("first", "last")).alias("_day"), "last")
    full = spine.join(per_day, "_day", "left")
    out = full.select(
        tk.date_sid("_day").alias("date_sid"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        (n * n).cast("long").alias("expected"),
        tk.date_sid(F.date_add("last", 1)).alias("next_date_sid"),
    )
    return out.where(F.col("row_count") != F.col("expected"))


FX_INCOMPLETE_DAYS_SQL = """
WITH q AS (SELECT *, CAST(strptime(regexp_extract(file_name, '^fx-(\\d{8})-', 1), '%Y%m%d') AS DATE) AS d FROM fx_quotes),
per AS (SELECT d, count(*) + count(DISTINCT base) AS n FROM q GROUP BY d),
nb AS (SELECT count(DISTINCT base) AS nb FROM q),
b AS (SELECT min(d) AS a, max(d) AS z FROM per),
days AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS d, z FROM b)
SELECT CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS date_sid, CAST(coalesce(per.n, 0) AS BIGINT) AS row_count,
       CAST((SELECT nb * nb FROM nb) AS BIGINT) AS expected,
       CAST(strftime(days.z + INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS next_date_sid
FROM days LEFT JOIN per ON days.d = per.d
WHERE coalesce(per.n, 0) <> (SELECT nb * nb FROM nb)
"""


def fx_monthly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and closing rate of each currency pair per finished month, straight from daily quotes.

    A pair has one rate a day, its latest quote, so a file delivered again counts once.  A
    month is finished once its last calendar day has quotes; each month is one partition,
    which alone is replaced when one of its days comes again.
    """
    quotes = table(spark, tables_dir, "fx_quotes").withColumn("day", file_day(F.col("file_name"))).where("day IS NOT NULL")
    rate = F.trim("exchange_rate").try_cast("double")
    finite = quotes.withColumn("rate", rate).where("rate IS NOT NULL AND NOT isnan(rate) AND abs(rate) < double('Infinity')")
    daily = finite.groupBy("base", "currency", "day").agg(F.max(F.struct("last_updated", "rate")).alias("latest"))
    finished = quotes.where("day = last_day(day)").select(tk.month_sid("day").alias("utc_month_sid")).distinct()
    monthly = (
        daily.withColumn("utc_month_sid", tk.month_sid("day"))
        .join(finished, "utc_month_sid", "left_semi")
        .groupBy("utc_month_sid", "base", "currency")
        .agg(F.count("*").alias("day_count"), F.avg("latest.rate").alias("avg_rate"), F.max_by("latest.rate", "day").alias("closing_rate"))
    )
    return publish(monthly, f"{scratch_database(spark, 'fx_months')}.monthly_rates", ["utc_month_sid"])


FX_MONTHLY_RATES_SQL = r"""
WITH q AS (
    SELECT base, currency, last_updated, TRY_CAST(trim(exchange_rate) AS DOUBLE) AS rate,
           CAST(strptime(regexp_extract(file_name, '^fx-(\d{8})-', 1), '%Y%m%d') AS DATE) AS day
    FROM fx_quotes
), daily AS (
    SELECT base, currency, day, arg_max(rate, (last_updated, rate)) AS rate
    FROM q WHERE isfinite(rate) GROUP BY ALL
)
SELECT CAST(strftime(day, '%Y%m01') AS INTEGER) AS utc_month_sid, base, currency,
       count(*) AS day_count, avg(rate) AS avg_rate, arg_max(rate, day) AS closing_rate
FROM daily WHERE last_day(day) IN (SELECT day FROM q) GROUP BY ALL
"""
