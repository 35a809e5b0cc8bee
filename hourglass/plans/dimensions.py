"""Dimension jobs: sync, mirror, schema evolution, key checks, code lists.

The warehouse keeps its dimensions as unpartitioned catalog tables.  Jobs
start from a warehouse copy of the given dimension, apply their change and
return the table as read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import dimensions as dim
from hourglass.operators.facts import assign_keys
from hourglass.operators.schema import normalize_columns, schema_changes
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact, table
from hourglass.sources.tables import read_as_declared
from hourglass.session import scratch_database, scratch_path
from hourglass.sinks.partitions import append_partitions, create_table, replace_table


@dataclass(frozen=True)
class DimensionSync:
    """How to sync one dimension: tables, key (empty for full copies), marker."""

    name: str
    source: DataFrame
    target_table: str
    keys: tuple[str, ...] = ()
    marker_col: str = "epoch"
    full_sync: bool = False


def _marker_table(spark: SparkSession, db: str) -> str:
    name = f"{db}.sync_markers"
    create_table(
        spark,
        name,
        T.StructType(
            [
                T.StructField("dimension", T.StringType()),
                T.StructField("marker", T.LongType()),
                T.StructField("saved_at", T.TimestampNTZType()),
            ]
        ),
    )
    return name


def sync_dimension(spark: SparkSession, job: DimensionSync, root: str, marker_table: str) -> str:
    """Sync one dimension; returns the action taken ('upsert', 'full', 'none').

    Reads the target's marker before the data, evolves the target's schema,
    merges, replaces the table, and saves the new marker only after the write.
    """
    target = spark.table(job.target_table)
    marker = target.agg(F.max(job.marker_col)).scalar()
    changes_plan, action = schema_changes(job.source.schema, target.schema)
    if action == "widen":
        added = [c for c in changes_plan if c.change == "added"]
        cols = ", ".join(f"`{c.column_name}` {c.source_type}" for c in added)
        spark.sql(f"ALTER TABLE {job.target_table} ADD COLUMNS ({cols})")
        spark.sql(f"REFRESH TABLE {job.target_table}")
        target = spark.table(job.target_table)
    full = job.full_sync or not job.keys or action == "rebuild"
    if full:
        merged = job.source
    else:
        # Rows at the marker are taken again: some may have been written after it was read.
        changes = job.source.where(marker.isNull() | (F.col(job.marker_col) >= marker))
        merged = dim.upsert(target, changes, list(job.keys))
    merged = merged.select(*[c for c in job.source.columns], *[c for c in target.columns if c not in job.source.columns])
    # Dropped or retyped columns: the table is rebuilt in the source's shape.
    replace_table(merged, job.target_table, root, rebuild=(action == "rebuild"))
    new_marker = spark.table(job.target_table).agg(F.max(job.marker_col)).first()[0]
    saved = spark.createDataFrame(
        [(job.name, new_marker, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        spark.table(marker_table).schema,
    )
    append_partitions(saved, marker_table)
    return "full" if full else "upsert"


def sync_dimensions(spark: SparkSession, jobs: list[DimensionSync], root: str, marker_table: str) -> list[tuple[str, str, str | None]]:
    """Sync dimensions one after another; a failure is reported and the rest go on."""
    results = []
    for job in jobs:
        try:
            results.append((job.name, sync_dimension(spark, job, root, marker_table), None))
        except Exception as exc:  # one dimension's failure must not stop the others
            results.append((job.name, "failed", f"{type(exc).__name__}: {exc}"))
    return results


def _warehouse_copy(spark: SparkSession, df: DataFrame, db: str, name: str, root: str) -> str:
    full = f"{db}.{name}"
    replace_table(df, full, root)
    return full


ADVERTISER_KEYS = ("advertiser_account_nk", "platform_id")


def dimension_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the warehouse advertiser dimension up to date from its source."""
    db = scratch_database(spark, "dimensions")
    root = scratch_path(spark, "dimensions")
    target = _warehouse_copy(spark, read_as_declared(spark, tables_dir, "advertisers"), db, "advertisers", root)
    job = DimensionSync("advertisers", read_as_declared(spark, tables_dir, "advertiser_source"), target, ADVERTISER_KEYS)
    results = sync_dimensions(spark, [job], root, _marker_table(spark, db))
    failed = [r for r in results if r[1] == "failed"]
    if failed:
        raise RuntimeError(f"dimension sync failed: {failed}")
    return spark.table(target)


DIMENSION_SYNC_SQL = """
WITH m AS (SELECT max(epoch) AS marker FROM advertisers),
changes AS (
    SELECT * FROM advertiser_source WHERE (SELECT marker FROM m) IS NULL OR epoch >= (SELECT marker FROM m)
)
SELECT * FROM changes
UNION ALL
SELECT t.*, NULL AS agency_name FROM advertisers t
WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.advertiser_account_nk IS NOT DISTINCT FROM t.advertiser_account_nk
                  AND c.platform_id IS NOT DISTINCT FROM t.platform_id)
"""


def change_marker_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows changed since the last sync's marker, or nothing if it has not moved."""
    target = read_as_declared(spark, tables_dir, "advertisers")
    marker = target.agg(F.max("epoch")).scalar()
    return dim.changed_rows(read_as_declared(spark, tables_dir, "advertiser_source"), marker)


CHANGE_MARKER_SCAN_SQL = """
WITH m AS (SELECT max(epoch) AS marker FROM advertisers),
s AS (SELECT max(epoch) AS s FROM advertiser_source)
SELECT * FROM advertiser_source
WHERE (SELECT marker FROM m) IS NULL
   OR ((SELECT s FROM s) <> (SELECT marker FROM m) AND epoch >= least((SELECT marker FROM m), (SELECT s FROM s)))
"""


def dimension_full_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy a whole source dimension into the warehouse with normalized column names.

    The target is replaced even while a reader holds it: the mirror is
    written to a new folder and the table switches to it afterwards.
    """
    db = scratch_database(spark, "mirror")
    root = scratch_path(spark, "mirror")
    source = normalize_columns(read_as_declared(spark, tables_dir, "advertiser_source"))
    target = _warehouse_copy(spark, source, db, "advertiser_mirror", root)
    return spark.table(target)


DIMENSION_FULL_MIRROR_SQL = "SELECT * FROM advertiser_source"


def schema_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, dropped or retyped between the source and the warehouse copy."""
    source = read_as_declared(spark, tables_dir, "advertiser_source").schema
    target = read_as_declared(spark, tables_dir, "advertisers").schema
    changes, action = schema_changes(source, target)
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("change", T.StringType()),
            T.StructField("source_type", T.StringType()),
            T.StructField("target_type", T.StringType()),
            T.StructField("action", T.StringType()),
        ]
    )
    rows = [(c.column_name, c.change, c.source_type, c.target_type, action) for c in changes]
    return spark.createDataFrame(rows, schema)


def key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per key of the deal-terms history, keys picked by naming convention."""
    return dim.key_counts(table(spark, tables_dir, "deal_terms"))


KEY_COUNTS_SQL = """
SELECT coalesce(ad_unit_deal_type_history_id, -1) AS ad_unit_deal_type_history_id, ad_unit_nk, platform_id,
       count(*) AS rowcount
FROM deal_terms GROUP BY ALL
"""


def dimension_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser keys whose row counts differ between warehouse copy and source."""
    diff = dim.key_count_diff(read_as_declared(spark, tables_dir, "advertisers"), read_as_declared(spark, tables_dir, "advertiser_source"))
    db = scratch_database(spark, "key_diff")
    long = diff.select(
        F.lit("advertisers").alias("table_name"),
        "side",
        F.to_json(F.struct("advertiser_account_nk", "platform_id")).alias("key_value"),
        F.lit("rowcount").alias("metric"),
        F.col("rowcount").cast("decimal(38,6)").alias("value"),
    )
    create_table(spark, f"{db}.dimension_comparison", long.schema)
    append_partitions(long, f"{db}.dimension_comparison")
    return diff


DIMENSION_KEY_DIFF_SQL = """
WITH t AS (SELECT coalesce(advertiser_account_nk, -1) AS advertiser_account_nk, platform_id, count(*) AS rowcount
           FROM advertisers GROUP BY ALL),
s AS (SELECT coalesce(advertiser_account_nk, -1) AS advertiser_account_nk, platform_id, count(*) AS rowcount
      FROM advertiser_source GROUP BY ALL)
SELECT 'target' AS side, * FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM s)
UNION ALL
SELECT 'source', * FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM t)
"""


def record_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source advertisers with free-text names cleaned for flat files."""
    src = read_as_declared(spark, tables_dir, "advertiser_source")
    return src.withColumns(
        {c: dim.sanitize_text(F.col(c)) for c in ("advertiser_name", "agency_name")}
    )


RECORD_SANITIZE_SQL = """
SELECT advertiser_account_nk, platform_id,
       replace(regexp_replace(advertiser_name, '[\\r\\n\\t]', ' ', 'g'), chr(0), '') AS advertiser_name,
       advertiser_account_timezone, status, epoch, modified_datetime,
       replace(regexp_replace(agency_name, '[\\r\\n\\t]', ' ', 'g'), chr(0), '') AS agency_name
FROM advertiser_source
"""


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the advertiser table with its distinct rows, computed from itself."""
    db = scratch_database(spark, "replace")
    root = scratch_path(spark, "replace")
    target = _warehouse_copy(spark, read_as_declared(spark, tables_dir, "advertisers"), db, "advertisers", root)
    replace_table(spark.table(target).distinct(), target, root)
    return spark.table(target)


TABLE_REPLACE_SQL = "SELECT DISTINCT * FROM advertisers"


def new_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers the facts reference but the dimension lacks, appended as placeholders."""
    fact = hourly_fact(spark, tables_dir).where(F.col("advertiser_account_nk").isNotNull())
    advertisers = read_as_declared(spark, tables_dir, "advertisers")
    known = advertisers.select("advertiser_account_nk").distinct()
    missing = (
        fact.join(known, "advertiser_account_nk", "left_anti")
        .groupBy("advertiser_account_nk")
        .agg(F.min("interval_start").alias("first_interval"), F.count(F.lit(1)).alias("fact_rows"))
    ).checkpoint(eager=True)
    # The member table carries a surrogate key per advertiser; placeholders
    # continue above its current largest key.
    db = scratch_database(spark, "members")
    members = f"{db}.advertiser_members"
    existing = assign_keys(advertisers.select("advertiser_account_nk", "platform_id", "advertiser_name"),
                           current_max=0, out_col="advertiser_sid")
    create_table(spark, members, existing.schema)
    append_partitions(existing, members)
    current_max = spark.table(members).agg(F.max("advertiser_sid")).first()[0] or 0
    placeholders = assign_keys(
        missing.select(
            "advertiser_account_nk",
            F.lit(None).cast("string").alias("platform_id"),
            F.lit(dim.UNKNOWN_NAME).alias("advertiser_name"),
        ),
        current_max=current_max,
        out_col="advertiser_sid",
    )
    append_partitions(placeholders, members)
    return missing


NEW_DIMENSION_MEMBERS_SQL = HOURLY_FACT_SQL + """
SELECT advertiser_account_nk, min(interval_start) AS first_interval, count(*) AS fact_rows
FROM fact
WHERE advertiser_account_nk IS NOT NULL
  AND advertiser_account_nk NOT IN (SELECT advertiser_account_nk FROM advertisers WHERE advertiser_account_nk IS NOT NULL)
GROUP BY advertiser_account_nk
"""


def surrogate_key_assignment(spark: SparkSession, tables_dir: str, current_max: int = 1000) -> DataFrame:
    """New fact rows keyed current_max + 1 .. current_max + N, without collisions."""
    fact = hourly_fact(spark, tables_dir).select("dataset_id", "record_id")
    return assign_keys(fact, current_max=current_max)
