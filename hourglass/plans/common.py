"""Inputs shared by the jobs in ``plans``: tables and the hourly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators.datasets import latest_revisions
from hourglass.operators.facts import build_hourly_fact
from hourglass.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def chosen_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and interval, the publication to load."""
    return latest_revisions(table(spark, tables_dir, "feed_datasets"))


def hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly fact: landed records of each feed interval's chosen publication."""
    return build_hourly_fact(
        table(spark, tables_dir, "feed_records"), table(spark, tables_dir, "feed_datasets")
    )


# Reference SQL (DuckDB dialect) for the hourly fact, shared by the reference
# queries of the jobs built on it.  Views are named after the input tables.
HOURLY_FACT_SQL = """
WITH cut AS (
    SELECT feed_name, min(CASE WHEN status <> 'READY' THEN listing_pos END) AS first_not_ready
    FROM feed_datasets GROUP BY feed_name
), usable AS (
    SELECT d.* FROM feed_datasets d JOIN cut ON d.feed_name = cut.feed_name
    WHERE cut.first_not_ready IS NULL OR d.listing_pos < cut.first_not_ready
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY feed_name, start_timestamp
                              ORDER BY serial DESC, listing_pos DESC) AS pick,
           count(*) OVER (PARTITION BY feed_name, start_timestamp) AS revisions_seen
    FROM usable
), chosen AS (
    SELECT * EXCLUDE (pick) FROM ranked WHERE pick = 1
), fact AS (
    SELECT r.*, c.feed_name, c.start_timestamp AS interval_start, c.revision,
           c.schema.version AS schema_version
    FROM feed_records r JOIN chosen c ON r.dataset_id = c.dataset_id
)
"""
