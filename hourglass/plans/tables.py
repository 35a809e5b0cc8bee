"""Table-writing and lifecycle jobs on the hourly fact.

Each job builds its table from the hourly fact in a fresh catalog database
under the checkpoint root, performs its write or lifecycle step through the
catalog, and returns what the table holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import lifecycle as lc
from hourglass.operators import rollup as ru
from hourglass.operators.datasets import usable_listing
from hourglass.operators.facts import FACT_COLUMNS, attach_datasets, stamp_time_keys
from hourglass.operators.profile import merged_stats, refresh_sketches
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact, table
from hourglass.session import database_folder, job_database, scratch_database, scratch_path
from hourglass.sinks.partitions import (
    append_partitions,
    clear_partitions,
    create_table,
    overwrite_dynamic_partitions,
    overwrite_partition,
    size_output_files,
    switch_partitions,
)


def _fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_fact(spark, tables_dir).select(*FACT_COLUMNS)


def _day_table(spark: SparkSession, fact: DataFrame, db: str, name: str = "hourly_fact",
               location: str | None = None) -> str:
    full = f"{db}.{name}"
    data = [f for f in fact.schema.fields if f.name != "utc_date_sid"]
    create_table(spark, full, T.StructType(data + [fact.schema["utc_date_sid"]]), ["utc_date_sid"], location)
    return full


def _per_partition(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("tot_spend").cast("decimal(28,6)").alias("tot_spend")
    )


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace one named day partition (twice, safely), then another, and read back."""
    fact = _fact_rows(spark, tables_dir)
    db = scratch_database(spark, "overwrite")
    t = _day_table(spark, fact, db)
    for day in (20240331, 20240331, 20240401):
        overwrite_partition(fact.where(F.col("utc_date_sid") == day).drop("utc_date_sid"), t, {"utc_date_sid": day})
    return _per_partition(spark.table(t), ["utc_date_sid"])


DAY_PARTITIONS_SQL = HOURLY_FACT_SQL + """
SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid, count(*) AS row_count,
       sum(tot_spend) AS tot_spend
FROM fact WHERE CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) IN (20240331, 20240401)
GROUP BY 1
"""
PARTITION_OVERWRITE_SQL = DAY_PARTITIONS_SQL


def partition_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a day's rows twice and another day's once, then read back per partition."""
    fact = _fact_rows(spark, tables_dir)
    db = scratch_database(spark, "append")
    t = _day_table(spark, fact, db)
    for day in (20240331, 20240331, 20240401):
        append_partitions(fact.where(F.col("utc_date_sid") == day), t)
    return _per_partition(spark.table(t), ["utc_date_sid"])


PARTITION_APPEND_SQL = HOURLY_FACT_SQL + """
SELECT utc_date_sid, row_count * k AS row_count, tot_spend * k AS tot_spend FROM (
    SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid, count(*) AS row_count,
           sum(tot_spend) AS tot_spend,
           CASE WHEN CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) = 20240331 THEN 2 ELSE 1 END AS k
    FROM fact WHERE CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) IN (20240331, 20240401)
    GROUP BY 1, 4)
"""


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load first deliveries, then let republished hours replace only their partitions."""
    manifest = table(spark, tables_dir, "feed_datasets")
    records = table(spark, tables_dir, "feed_records")
    usable = usable_listing(manifest)
    keys = ["utc_date_sid", "utc_hour_sid", "feed_name"]
    cols = ["dataset_id", "record_id", "tot_spend", *keys]
    first = stamp_time_keys(attach_datasets(records, usable.where(F.col("revision") == 1))).select(*cols)
    db = scratch_database(spark, "dynamic")
    t = f"{db}.hourly_fact"
    create_table(spark, t, first.schema, keys)
    overwrite_dynamic_partitions(first, t)

    from hourglass.operators.datasets import latest_revisions

    republished = latest_revisions(manifest).where(F.col("revision") > 1)
    rows = stamp_time_keys(attach_datasets(records, republished)).select(*cols)
    # Republished hours without rows are emptied by name.
    empty = (
        stamp_time_keys(republished.withColumnRenamed("start_timestamp", "interval_start"))
        .join(records.select("dataset_id").distinct(), "dataset_id", "left_anti")
        .select(*keys)
        .collect()
    )
    switch_partitions(rows, t, [row.asDict() for row in empty])
    return _per_partition(spark.table(t), keys)


DYNAMIC_PARTITION_OVERWRITE_SQL = HOURLY_FACT_SQL.split(", ranked AS")[0] + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name, start_timestamp ORDER BY serial DESC, listing_pos DESC) AS pick
    FROM usable
), rep AS (SELECT * FROM ranked WHERE pick = 1 AND revision > 1)
, firsts AS (SELECT * FROM usable u WHERE revision = 1
             AND NOT EXISTS (SELECT 1 FROM rep WHERE rep.feed_name = u.feed_name AND rep.start_timestamp = u.start_timestamp))
, rows AS (
    SELECT d.feed_name, d.start_timestamp, r.tot_spend FROM feed_records r JOIN firsts d ON r.dataset_id = d.dataset_id
    UNION ALL
    SELECT d.feed_name, d.start_timestamp, r.tot_spend FROM feed_records r JOIN rep d ON r.dataset_id = d.dataset_id
)
SELECT CAST(strftime(start_timestamp, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       CAST(hour(start_timestamp) AS INTEGER) AS utc_hour_sid, feed_name,
       count(*) AS row_count, sum(tot_spend) AS tot_spend
FROM rows GROUP BY ALL
"""

# Target output files per local zone partition; any other zone gets one.
ZONE_FILE_TARGETS = {
    "America/New_York": 45,
    "America/Los_Angeles": 40,
    "UTC": 15,
    "America/Chicago": 5,
    "Asia/Tokyo": 5,
    "Europe/London": 5,
}


def output_file_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact by zone with a per-zone file count, then count files per zone."""
    fact = ru.attach_zone(_fact_rows(spark, tables_dir), table(spark, tables_dir, "tenants"))
    sized = size_output_files(fact, "platform_timezone", ZONE_FILE_TARGETS, default_files=1)
    path = scratch_path(spark, "sized_fact")
    sized.write.mode("errorifexists").partitionBy("platform_timezone").parquet(path)
    written = spark.read.schema(fact.schema).parquet(path)
    return written.groupBy("platform_timezone").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )


OUTPUT_FILE_SIZING_SQL = HOURLY_FACT_SQL + """
, z AS (SELECT coalesce(t.timezone, 'UTC') AS platform_timezone FROM fact f LEFT JOIN tenants t ON f.platform_id = t.platform_id)
SELECT platform_timezone, count(*) AS row_count,
       CAST(least(count(*), CASE platform_timezone WHEN 'America/New_York' THEN 45 WHEN 'America/Los_Angeles' THEN 40
            WHEN 'UTC' THEN 15 WHEN 'America/Chicago' THEN 5 WHEN 'Asia/Tokyo' THEN 5 WHEN 'Europe/London' THEN 5
            ELSE 1 END) AS BIGINT) AS file_count
FROM z GROUP BY 1
"""


def partition_inventory(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Rows, files, bytes and folder of every hour partition, merged into a status table.

    With ``database``, the status table there is kept from run to run.
    """
    from hourglass.operators.dimensions import upsert
    from hourglass.sinks.partitions import replace_table

    fact = _fact_rows(spark, tables_dir)
    db = job_database(spark, "inventory", database)
    t = f"{db}.inventoried_fact"
    keys = ["utc_date_sid", "utc_hour_sid"]
    data = [f for f in fact.schema.fields if f.name not in keys]
    if not spark.catalog.tableExists(t):
        create_table(spark, t, T.StructType(data + [fact.schema[k] for k in keys]), keys)
    overwrite_dynamic_partitions(fact, t)
    inventory = lc.partition_inventory(spark.table(t), keys).checkpoint(eager=True)
    status = f"{db}.partition_status"
    stamped = inventory.select(
        F.lit(t).alias("table_name"),
        F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys]).alias("partition_spec"),
        "row_count", "file_count", "total_bytes", "location",
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("modified_datetime"),
    )
    root = database_folder(spark, db, "inventory_status")
    if spark.catalog.tableExists(status):
        merged = upsert(spark.table(status), stamped, ["table_name", "partition_spec"])
    else:
        merged = stamped
    replace_table(merged, status, root)
    return inventory


def standing_column_stats(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Rows, NULLs and estimated distinct values of the fact's columns, from sketches kept per day.

    Days whose publications differ from those in the standing fact are written anew, and
    only they are read for the statistics; other days give their stored sketches.
    """
    fact = _fact_rows(spark, tables_dir)
    db = job_database(spark, "column_stats", database)
    t, sketches = _day_table(spark, fact, db, "sketched_fact"), f"{db}.column_sketches"
    wanted, loaded = (rows.select("utc_date_sid", "dataset_id").distinct() for rows in (fact, spark.table(t)))
    changed = [r[0] for r in wanted.exceptAll(loaded).union(loaded.exceptAll(wanted)).select("utc_date_sid").distinct().collect()]
    renewed = fact.where(F.col("utc_date_sid").isin(changed))
    left = {r[0] for r in renewed.select("utc_date_sid").distinct().collect()}
    overwrite_dynamic_partitions(renewed, t)
    clear_partitions(spark, t, [{"utc_date_sid": day} for day in changed if day not in left])
    refresh_sketches(spark, t, sketches)
    return merged_stats(spark.table(sketches))


PARTITION_INVENTORY_SQL = HOURLY_FACT_SQL + """
SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid, CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid,
       count(*) AS row_count
FROM fact GROUP BY ALL
"""

RETENTION_AS_OF = dt.date(2024, 4, 2)
RETENTION_POLICY = "2 days"


def partition_retention(spark: SparkSession, tables_dir: str, remove: bool = True) -> DataFrame:
    """Expire day partitions older than the policy: preview, then remove with their data."""
    fact = _fact_rows(spark, tables_dir)
    db = scratch_database(spark, "retention")
    t = _day_table(spark, fact, db)
    overwrite_dynamic_partitions(fact, t)
    cutoff = lc.retention_cutoff_key(RETENTION_AS_OF, RETENTION_POLICY, "date")
    lc.expire_partitions(spark, t, "utc_date_sid", cutoff, remove=False)
    return lc.expire_partitions(spark, t, "utc_date_sid", cutoff, remove=remove)


PARTITION_RETENTION_SQL = HOURLY_FACT_SQL + """
SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid, count(*) AS row_count
FROM fact WHERE CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) < 20240331 GROUP BY 1
"""


def partition_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move old day partitions of an external fact table to its archive table."""
    fact = _fact_rows(spark, tables_dir)
    db = scratch_database(spark, "archive")
    t = _day_table(spark, fact, db, location=scratch_path(spark, "external_fact"))
    overwrite_dynamic_partitions(fact, t)
    cutoff = lc.retention_cutoff_key(RETENTION_AS_OF, RETENTION_POLICY, "date")
    archive = lc.archive_partitions(spark, t, "utc_date_sid", cutoff)
    return spark.table(archive).groupBy("utc_date_sid").agg(F.count(F.lit(1)).alias("row_count"))


PARTITION_ARCHIVE_SQL = PARTITION_RETENTION_SQL


def orphan_file_scan(spark: SparkSession, tables_dir: str, grace_hours: int = 48, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored data files that no live partition uses and that can be removed.

    A file must be older than ``grace_hours`` at ``as_of``, by default the latest change in
    the listing: a running load writes its files before its partition points to them.
    """
    files = table(spark, tables_dir, "storage_files")
    as_of = as_of or files.agg(F.max("modified_at")).first()[0] or dt.datetime.min + dt.timedelta(hours=grace_hours)
    return lc.unused_files(files, table(spark, tables_dir, "partition_locations"), dt.timedelta(hours=grace_hours), as_of)


ORPHAN_FILE_SCAN_SQL = """
SELECT f.* FROM storage_files f
WHERE modified_at <= (SELECT max(modified_at) FROM storage_files) - INTERVAL 48 HOUR
  AND NOT regexp_matches(file_path, '/[_.][^/]*$')
  AND NOT EXISTS (SELECT 1 FROM partition_locations p WHERE starts_with(f.file_path, rtrim(p.location, '/') || '/'))
"""


def column_statistics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute planner statistics for day partitions lacking them, newest first, then columns."""
    fact = _fact_rows(spark, tables_dir)
    db = scratch_database(spark, "stats")
    t = _day_table(spark, fact, db)
    overwrite_dynamic_partitions(fact, t)
    runs = lc.refresh_statistics(spark, t)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("partition_or_column", T.StringType()),
            T.StructField("action", T.StringType()),
        ]
    )
    return spark.createDataFrame(runs, schema)
