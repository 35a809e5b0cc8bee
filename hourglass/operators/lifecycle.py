"""Partition lifecycle: inventory, retention, archiving, orphan files, statistics.

Partition lists are catalog metadata, so choosing partitions collects a
small list of partition values to the driver; the data itself never moves
there.  Removing partitions always goes through the catalog, so Spark (not
this code) decides which files belong to a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.sinks.partitions import _literal, partition_columns


def table_type(spark: SparkSession, table: str) -> str:
    """'MANAGED' or 'EXTERNAL'."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Type":
            return row[1].strip().upper()
    raise ValueError(f"cannot tell whether {table} is managed")


def partition_inventory(df_table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows, files, bytes and location per partition, from the files' own metadata."""
    files = df_table.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("_size"),
    )
    per_file = files.groupBy(*partition_cols, "_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_size").alias("_size")
    )
    return per_file.groupBy(*partition_cols).agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("file_count"),
        F.sum("_size").cast("long").alias("total_bytes"),
        F.first(F.regexp_replace("_path", "/[^/]*$", "")).alias("location"),
    )


def expired_partitions(spark: SparkSession, table: str, key: str, cutoff: int) -> DataFrame:
    """Partitions whose integer key is strictly below ``cutoff``, with their row counts."""
    return (
        spark.table(table)
        .where(F.col(key) < F.lit(cutoff))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def retention_cutoff_key(as_of: dt.date, policy: str, key_kind: str = "date") -> int:
    """The integer partition key below which a policy expires data."""
    days = tk.retention_days(policy)
    cut = as_of - dt.timedelta(days=days)
    if key_kind == "date":
        return int(cut.strftime("%Y%m%d"))
    if key_kind == "datehour":
        return int(cut.strftime("%Y%m%d")) * 100
    if key_kind == "month":
        return int(cut.strftime("%Y%m01"))
    raise ValueError(f"unknown key kind {key_kind!r}")


def drop_partitions(spark: SparkSession, table: str, key: str, values: list) -> None:
    """Drop the named partitions through the catalog."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({key}={_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def expire_partitions(spark: SparkSession, table: str, key: str, cutoff: int, remove: bool = False) -> DataFrame:
    """Partitions older than the cutoff, with row counts; removed only when asked.

    The default is a preview: the selection is returned and nothing changes.
    """
    chosen = expired_partitions(spark, table, key, cutoff).checkpoint(eager=True)
    if remove:
        values = [r[0] for r in chosen.select(key).collect()]
        drop_partitions(spark, table, key, values)
    return chosen


def partition_locations(spark: SparkSession, table: str) -> DataFrame:
    """Partition values and the folders holding their files."""
    parts = partition_columns(spark, table)
    return spark.table(table).select(
        *parts, F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("location")
    ).distinct()


def archive_partitions(spark: SparkSession, table: str, key: str, cutoff: int) -> str:
    """Move partitions below the cutoff to ``<table>_archive`` without copying files.

    Refuses managed tables, whose dropped partitions would lose their files.
    The archive table registers each moved partition at its existing folder;
    the source then forgets the partition and keeps the files.
    """
    if table_type(spark, table) != "EXTERNAL":
        raise PermissionError(f"{table} is managed; archiving would delete its files")
    archive = f"{table}_archive"
    if not spark.catalog.tableExists(archive):
        schema_sql = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema.fields
        )
        location = _table_location(spark, table).rstrip("/") + "_archive"
        spark.sql(
            f"CREATE TABLE {archive} ({schema_sql}) USING parquet PARTITIONED BY ({key}) LOCATION '{location}'"
        )
    moving = partition_locations(spark, table).where(F.col(key) < F.lit(cutoff)).collect()
    if moving:
        specs = " ".join(f"PARTITION ({key}={_literal(row[key])}) LOCATION '{row['location']}'" for row in moving)
        spark.sql(f"ALTER TABLE {archive} ADD IF NOT EXISTS {specs}")
    drop_partitions(spark, table, key, [row[key] for row in moving])
    spark.sql(f"REFRESH TABLE {archive}")
    return archive


def _table_location(spark: SparkSession, table: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"table {table} has no location")


def orphan_files(spark: SparkSession, table: str, grace: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Data files under a table's folder that no live partition uses, past a grace period.

    The folder listing is a distributed ``binaryFile`` scan that never reads
    file contents; live files come from the table's own file metadata.
    """
    root = _table_location(spark, table)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    live = spark.table(table).select(F.col("_metadata.file_path").alias("path")).distinct()
    cutoff = F.lit(as_of - grace).cast("timestamp")
    return listing.join(live, "path", "left_anti").where(F.col("modificationTime") <= cutoff).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("file_bytes"),
    )


def unused_files(files: DataFrame, locations: DataFrame, grace: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Listed data files that lie below no live partition's folder and are older than a grace period.

    ``files`` is a storage listing (file_path, size_bytes, modified_at), ``locations`` the
    folders in use.  A folder covers what lies below it at any depth, by whole names:
    ``data_1`` doesn't cover ``data_12``.  Slashes at the end or doubled make no difference.
    Names that begin with an underscore or a dot are markers, not data.
    """
    def parts(path: str) -> F.Column:
        return F.filter(F.split(path, "/+"), lambda part: part != "")

    data = files.where((F.col("modified_at") <= F.lit(as_of - grace)) & ~F.element_at(parts("file_path"), -1).rlike("^[_.]"))
    used = locations.select(F.array_join(parts("location"), "/").alias("folder")).distinct()
    # Each folder above a file is looked up by its name, so this stays an equality join.
    above = data.select("file_path", parts("file_path").alias("parts")).select(
        "file_path", F.explode(F.expr("transform(sequence(1, size(parts)), n -> array_join(slice(parts, 1, n), '/'))")).alias("folder")
    )
    live = above.join(used, "folder").select("file_path").distinct()
    return data.join(live, "file_path", "left_anti")


def refresh_statistics(spark: SparkSession, table: str, newest_first: int | None = None) -> list[tuple]:
    """Compute planner statistics where they are missing: partitions newest first, then columns.

    Returns (table, partition or column, action) for everything computed; a table with
    all its statistics gives none.  If every partition lacks them, one statement serves all.
    """
    parts = partition_columns(spark, table)
    done = []
    if parts:
        specs = sorted({r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}, reverse=True)
        clauses = {
            spec: ", ".join(f"{k}={_literal(v)}" for k, v in (p.split("=", 1) for p in spec.split("/")))
            for spec in specs[:newest_first]
        }
        missing = [spec for spec, clause in clauses.items() if not _described(spark, f"{table} PARTITION ({clause})").get("Partition Statistics")]
        at_once = [", ".join(parts)] if missing and len(missing) == len(specs) else [clauses[spec] for spec in missing]
        for clause in at_once:
            spark.sql(f"ANALYZE TABLE {table} PARTITION ({clause}) COMPUTE STATISTICS")
        done += [(table, spec, "partition") for spec in missing]
    columns = [f.name for f in spark.table(table).schema.fields if f.name not in parts]
    bare = [c for c in columns if _described(spark, f"{table} `{c}`").get("distinct_count", "NULL") == "NULL"]
    if bare:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(f'`{c}`' for c in bare)}")
    return done + [(table, c, "column") for c in bare]


def _described(spark: SparkSession, what: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {what}").collect()}
