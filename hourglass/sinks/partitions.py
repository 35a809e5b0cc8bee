"""Writers for partitioned Parquet tables in the session catalog.

All writers go through catalog tables, so partition values are escaped by
Spark, old files are replaced by Spark's own commit protocol, and readers
resolve partitions through the catalog.

* :func:`overwrite_partition`          replace one named partition (K1)
* :func:`overwrite_dynamic_partitions` replace only partitions present in the data (K2)
* :func:`switch_partitions`            the same, by pointing partitions to new folders
* :func:`append_partitions`            add files, creating partitions as needed (K3)
* :func:`replace_table`                swap an unpartitioned table to a new version (K4)
* :func:`size_output_files`            per-value output file counts (K5)
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators.schema import conform_schema, validate_schema


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def _quote(name: str) -> str:
    return f"`{name}`"


def _literal(value) -> str:
    if value is None:
        raise ValueError("a static partition value cannot be NULL")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: list[str] | tuple[str, ...] = (),
    location: str | None = None,
) -> None:
    """Create a Parquet table whose partition columns follow the data columns."""
    cols = ", ".join(f"{_quote(f.name)} {_sql_type(f.dataType)}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(_quote(c) for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    return spark.table(table).schema


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    rows = spark.sql(f"DESCRIBE TABLE {table}").collect()
    cols, in_part = [], False
    for r in rows:
        name = (r[0] or "").strip()
        if name == "# Partition Information":
            in_part = True
            continue
        if in_part:
            if not name or name.startswith("#"):
                if cols:
                    break
                continue
            cols.append(name)
    return cols


def _staged_view(df: DataFrame) -> str:
    view = f"_hg_stage_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    return view


def overwrite_partition(df: DataFrame, table: str, spec: dict, strict: bool = True) -> None:
    """Replace the partition named by ``spec`` with ``df``'s rows.

    The partition is cleared even when ``df`` is empty, and rerunning the
    write leaves exactly one copy.  ``df`` is conformed to the table schema
    first; the static partition columns are taken from ``spec``.
    """
    spark = df.sparkSession
    target = table_schema(spark, table)
    data_fields = [f for f in target.fields if f.name not in spec]
    body = conform_schema(df, T.StructType(data_fields), strict=strict)
    validate_schema(body.schema, T.StructType(data_fields))
    view = _staged_view(body)
    part = ", ".join(f"{_quote(k)}={_literal(v)}" for k, v in spec.items())
    cols = ", ".join(_quote(f.name) for f in data_fields)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def clear_partitions(spark: SparkSession, table: str, specs: list[dict]) -> None:
    """Drop the partitions named by ``specs`` in one statement; a managed table's files go with them."""
    if specs:
        named = [", ".join(f"{_quote(k)}={_literal(v)}" for k, v in spec.items()) for spec in specs]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in named))


def listed_values(spark: SparkSession, table: str, column: str) -> set[str]:
    """The values that a partition column has, from the catalog alone."""
    specs = [row[0].split("/") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return {value for spec in specs for key, value in (part.split("=", 1) for part in spec) if key == column}


def switch_partitions(df: DataFrame, table: str, emptied: list[dict] | None = None) -> list[dict]:
    """Replace the partitions present in ``df`` by new folders, and drop the ``emptied`` ones.

    All rows are written beside the old ones first.  Only then do the partitions point to
    their new folders, which touches no data: a write that stops leaves the old partitions
    as they were, and no reader sees half of one.  The old folders stay until a scan for
    unused files finds them.  Partition values must not be NULL.  Returns the partitions
    that were switched.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, table)
    body = conform_schema(df, table_schema(spark, table))
    folder = f"{table_location(spark, table).rstrip('/')}-versions/{uuid.uuid4().hex}"
    rebalance_for_partitions(body, parts).write.partitionBy(*parts).parquet(folder)
    found = spark.read.schema(body.schema).parquet(folder).inputFiles()
    switched = []
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = []
    for path in sorted({file.rpartition("/")[0] for file in found}):
        name = "/".join(path.split("/")[-len(parts):])
        # File listings are URIs, so names are escaped once more than in the catalog.
        name, location = unquote(name), unquote(path)
        spec = {key: unquote(value) for key, value in (part.split("=", 1) for part in name.split("/"))}
        clause = f"PARTITION ({', '.join(f'{_quote(k)}={_literal(v)}' for k, v in spec.items())})"
        if name in known:
            spark.sql(f"ALTER TABLE {table} {clause} SET LOCATION '{location}'")
        else:
            new.append(f"{clause} LOCATION '{location}'")
        switched.append(spec)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    clear_partitions(spark, table, emptied or [])
    spark.catalog.refreshTable(table)
    return switched


def rebalance_for_partitions(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without this every write task opens a file in every partition it holds
    rows for.  The rebalance hint shuffles by the partition columns and lets
    adaptive execution split a hot partition over several tasks and merge
    small ones, so file counts follow data size.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def overwrite_dynamic_partitions(
    df: DataFrame, table: str, static: dict | None = None, strict: bool = True
) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    ``static`` optionally fixes a leading prefix of the partition columns.
    An empty ``df`` changes nothing: to empty partitions, use
    :func:`clear_partitions`.
    """
    spark = df.sparkSession
    static = static or {}
    target = table_schema(spark, table)
    fields = [f for f in target.fields if f.name not in static]
    parts = partition_columns(spark, table)
    body = conform_schema(df, T.StructType(fields), strict=strict)
    validate_schema(body.schema, T.StructType(fields))
    body = rebalance_for_partitions(body, [c for c in parts if c not in static])
    view = _staged_view(body)
    spec = ", ".join(
        f"{_quote(c)}={_literal(static[c])}" if c in static else _quote(c) for c in parts
    )
    cols = ", ".join(_quote(f.name) for f in fields)
    with _dynamic_overwrite(spark):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def append_partitions(df: DataFrame, table: str, strict: bool = True) -> None:
    """Append ``df`` to ``table``, creating any partitions it lacks."""
    spark = df.sparkSession
    target = table_schema(spark, table)
    body = conform_schema(df, target, strict=strict)
    validate_schema(body.schema, target)
    body = rebalance_for_partitions(body, partition_columns(spark, table))
    body.write.insertInto(table, overwrite=False)


class _dynamic_overwrite:
    # Opening a partition's file takes far longer than writing a few rows, so small writes use all cores too.
    SETTINGS = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.old = {key: self.spark.conf.get(key, None) for key in self.SETTINGS}
        for key, value in self.SETTINGS.items():
            self.spark.conf.set(key, value)

    def __exit__(self, *exc):
        for key, value in self.old.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


def table_location(spark: SparkSession, table: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"table {table} has no location")


def replace_table(df: DataFrame, table: str, root: str, rebuild: bool = False) -> str:
    """Replace an unpartitioned table with ``df``, even one ``df`` reads from.

    The new version is written completely to a fresh folder under ``root``
    and only then does the table switch to it, so readers see the old rows or
    the new ones, never a mix.  With ``rebuild`` the table takes ``df``'s
    schema (for dropped or retyped columns); otherwise ``df`` is conformed to
    the table's schema.  Returns the new location.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    if rebuild and spark.catalog.tableExists(table):
        df.write.mode("errorifexists").parquet(location)
        spark.sql(f"DROP TABLE {table}")
        create_table(spark, table, df.schema, location=location)
    elif spark.catalog.tableExists(table):
        target = table_schema(spark, table)
        body = conform_schema(df, target)
        body.write.mode("errorifexists").parquet(location)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        df.write.mode("errorifexists").parquet(location)
        create_table(spark, table, df.schema, location=location)
    return location


def size_output_files(
    df: DataFrame,
    partition_col: str,
    targets: dict[str, int],
    default_files: int = 1,
) -> DataFrame:
    """Repartition so each ``partition_col`` value is written as its own files.

    A value gets ``targets[value]`` files (``default_files`` otherwise),
    capped by its row count so no file is empty.  Each value owns a distinct
    range of output partitions; its rows are dealt round-robin over that range
    by their dense position within the value, so a value with N slots yields
    exactly N non-empty files, a hot value is split evenly, and a retried task
    rebuilds the same files.
    """
    from pyspark.sql import Window

    from hourglass.operators.positions import group_positions

    target_map = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(int(v)))])
    positioned = group_positions(df, [partition_col], out_col="_position")
    counts = positioned.groupBy(partition_col).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn(
        "_files",
        F.least(F.coalesce(target_map[F.col(partition_col)], F.lit(default_files)), F.col("_rows")).cast("int"),
    )
    # One row per partition value: give each value a contiguous slot range.
    slots = counts.withColumn(
        "_first_slot",
        F.coalesce(
            F.sum("_files").over(Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("int"),
    ).select(partition_col, "_files", "_first_slot")
    total = slots.agg(F.sum("_files")).first()[0] or 1
    dealt = positioned.join(slots, partition_col).withColumn(
        "_slot", (F.col("_first_slot") + F.pmod(F.col("_position"), F.col("_files"))).cast("int")
    )
    return dealt.repartitionById(int(total), F.col("_slot")).drop("_files", "_first_slot", "_slot", "_position")
