"""Carrier code lists: resolve names, keep the carrier-list dimension, summarise traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import dimensions as dim
from hourglass.operators.facts import assign_keys
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact, table
from hourglass.session import scratch_database
from hourglass.sinks.partitions import append_partitions, create_table

CARRIER_LIST_SCHEMA = T.StructType(
    [
        T.StructField("carrier_sid", T.LongType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("carrier_codes", T.StringType()),
        T.StructField("created_datetime", T.TimestampNTZType()),
        T.StructField("modified_datetime", T.TimestampNTZType()),
    ]
)


def add_new_code_lists(resolved: DataFrame, dimension_table: str) -> None:
    """Append lists the carrier-list dimension lacks, with keys above its largest."""
    spark = resolved.sparkSession
    current = spark.table(dimension_table)
    new = resolved.join(current.select("carrier_codes"), "carrier_codes", "left_anti")
    current_max = current.agg(F.max("carrier_sid")).first()[0] or 0
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    keyed = assign_keys(new.select("carrier_name", "carrier_codes"), current_max=current_max, out_col="carrier_sid")
    append_partitions(
        keyed.select("carrier_sid", "carrier_name", "carrier_codes", now.alias("created_datetime"),
                     now.alias("modified_datetime")),
        dimension_table,
    )


def _resolved_lists(spark: SparkSession, tables_dir: str, records: DataFrame) -> DataFrame:
    lists = records.select("carrier_codes").where(F.col("carrier_codes").isNotNull()).distinct()
    return dim.resolve_code_lists(lists, table(spark, tables_dir, "carriers"))


def _carrier_dimension(spark: SparkSession) -> str:
    db = scratch_database(spark, "carriers")
    name = f"{db}.carrier_lists"
    create_table(spark, name, CARRIER_LIST_SCHEMA)
    return name


def carrier_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name each distinct carrier code list and add new lists to the dimension."""
    resolved = _resolved_lists(spark, tables_dir, table(spark, tables_dir, "feed_records")).checkpoint(eager=True)
    add_new_code_lists(resolved, _carrier_dimension(spark))
    return resolved


CODE_LIST_SQL = """
, lists AS (SELECT DISTINCT carrier_codes FROM feed_records WHERE carrier_codes IS NOT NULL)
, pieces AS (SELECT DISTINCT carrier_codes, unnest(string_split(carrier_codes, ',')) AS code FROM lists)
, votes AS (
    SELECT p.carrier_codes, c.carrier_name, count(*) AS v
    FROM pieces p JOIN carriers c ON p.code = c.carrier_code GROUP BY ALL
)
, best AS (
    SELECT carrier_codes, arg_min(carrier_name, (-v, carrier_name)) AS carrier_name, sum(v) AS known
    FROM votes GROUP BY carrier_codes
)
, resolved AS (
    SELECT l.carrier_codes, coalesce(b.carrier_name, 'Unknown - Unknown') AS carrier_name,
           CAST(coalesce(b.known, 0) AS BIGINT) AS known_codes
    FROM lists l LEFT JOIN best b ON l.carrier_codes = b.carrier_codes
)
"""

CARRIER_NAME_RESOLUTION_SQL = "WITH dummy AS (SELECT 1)" + CODE_LIST_SQL + "SELECT * FROM resolved"


def carrier_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic totals by resolved carrier name, after adding new lists."""
    fact = hourly_fact(spark, tables_dir).where(F.col("feed_name").startswith("imp_traffic"))
    resolved = _resolved_lists(spark, tables_dir, table(spark, tables_dir, "feed_records")).checkpoint(eager=True)
    add_new_code_lists(resolved, _carrier_dimension(spark))
    names = resolved.select("carrier_codes", "carrier_name")
    named = fact.join(names, "carrier_codes", "left")
    return named.groupBy("utc_datehour_sid", "carrier_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("tot_requests").alias("tot_requests"),
        F.sum("tot_impressions").alias("tot_impressions"),
        F.sum("tot_spend").alias("tot_spend"),
    )


CARRIER_HOURLY_SUMMARY_SQL = HOURLY_FACT_SQL + CODE_LIST_SQL + """
SELECT CAST(strftime(f.interval_start, '%Y%m%d%H') AS INTEGER) AS utc_datehour_sid, r.carrier_name,
       count(*) AS row_count, sum(tot_requests) AS tot_requests, sum(tot_impressions) AS tot_impressions,
       sum(tot_spend) AS tot_spend
FROM fact f LEFT JOIN resolved r ON f.carrier_codes = r.carrier_codes
WHERE f.feed_name LIKE 'imp_traffic%'
GROUP BY ALL
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values, NULLs, maximum and mean length of each text column of the landed records."""
    from hourglass.operators.profile import profile_text_columns

    return profile_text_columns(table(spark, tables_dir, "feed_records"))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count,
       count(*) - count({c}) AS null_count, CAST(max(length({c})) AS INTEGER) AS max_length,
       avg(length({c})) AS avg_length FROM feed_records"""
    for c in ("platform_id", "carrier_codes", "device_type", "page_url", "currency")
)


def approximate_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts (within 5%) and exact NULL counts of every landed-record column."""
    from hourglass.operators.profile import approximate_stats

    return approximate_stats(table(spark, tables_dir, "feed_records"))
