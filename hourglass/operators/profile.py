"""Column profiles: exact text-column statistics, cheap approximate ones, and sketches kept per partition."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.sinks.partitions import clear_partitions, create_table, overwrite_dynamic_partitions, partition_columns

# Base-2 logarithm of a distinct-count sketch's size.  At 14 its standard error is
# below 1%, so an estimate stays within 5% with overwhelming probability.
SKETCH_LOG_SIZE = 14


def profile_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per string column: distinct non-NULL values, NULLs, max and mean length.

    The table is first reduced to (column, value, rows) with a map-side
    combined group-by, so frequent values cost one row per task; the second
    aggregate then works on distinct values only.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    length = F.length("value")
    stats = per_value.groupBy("column_name").agg(
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_count"),
        F.max(length).cast("int").alias("max_length"),
        (F.sum(length * F.col("rows")) / F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))).cast("double").alias("avg_length"),
    )
    return stats


def approximate_stats(df: DataFrame) -> DataFrame:
    """Per column: approximate distinct non-NULL count and exact NULL count.

    One aggregate over the rows as they are keeps a sketch and a counter for every
    column; tasks pass on only these.
    """
    cells = [F.col(f"`{c}`") for c in df.columns]
    totals = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), F.lit(SKETCH_LOG_SIZE))).alias(f"d{i}") for i, c in enumerate(cells)],
        *[F.count_if(c.isNull()).alias(f"n{i}") for i, c in enumerate(cells)],
    )
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("double").alias("approx_distinct"),
            F.col(f"n{i}").cast("long").alias("null_count"),
        )
        for i, name in enumerate(df.columns)
    ]
    return totals.select(F.inline(F.array(*rows)))


def partition_sketches(df: DataFrame, keys: list[str], log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per partition and column: rows, NULLs and a sketch of the distinct values that merges with others."""
    columns = [c for c in df.columns if c not in keys]
    totals = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), F.lit(log_size)).alias(f"_d{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"), F.col(f"_d{i}").alias("sketch"))
        for i, c in enumerate(columns)
    ]
    return totals.select(*keys, F.inline(F.array(*cells)))


def merged_stats(sketches: DataFrame) -> DataFrame:
    """Per column: rows, exact NULLs and estimated distinct values of all partitions together."""
    return sketches.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("approx_distinct"),
    )


def refresh_sketches(spark: SparkSession, table: str, sketch_table: str) -> list[str]:
    """Bring a table's stored sketches up to date, reading only partitions whose files changed.

    ``sketch_table`` has the same partitions as ``table`` and is created if it doesn't exist.
    A partition is read if the names of its files differ from those noted with its sketches;
    one that has gone loses them.  Partition folders must be named ``key=value``, as Spark
    writes them, and values must not be NULL.  Returns the partitions that were read.
    """
    keys = partition_columns(spark, table)
    rows = spark.table(table)
    files = defaultdict(list)
    for path in rows.inputFiles():
        folder, _, name = path.rpartition("/")
        # File listings are URIs, so names are escaped once more than in the catalog.
        files["/".join(unquote(unquote(part)) for part in folder.split("/")[-len(keys):])].append(name)
    state = {spec: hashlib.sha256("/".join(sorted(names)).encode()).hexdigest() for spec, names in files.items()}
    spec = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
    if not spark.catalog.tableExists(sketch_table):
        body = partition_sketches(rows, keys).withColumn("files_sha256", F.lit(""))
        create_table(spark, sketch_table, T.StructType([f for f in body.schema.fields if f.name not in keys] + [rows.schema[k] for k in keys]), keys)
    known = spark.table(sketch_table).select(*keys, spec.alias("_spec"), "files_sha256").distinct().collect()
    noted = {row["_spec"]: row["files_sha256"] for row in known}
    clear_partitions(spark, sketch_table, [{k: row[k] for k in keys} for row in known if row["_spec"] not in state])
    changed = sorted(s for s, digest in state.items() if noted.get(s) != digest)
    if changed:
        digests = spark.createDataFrame([(s, state[s]) for s in changed], "_spec string, files_sha256 string")
        # The condition is on partition columns alone, so other partitions' files aren't opened.
        fresh = partition_sketches(rows.where(spec.isin(changed)), keys).withColumn("_spec", spec)
        overwrite_dynamic_partitions(fresh.join(digests, "_spec").drop("_spec"), sketch_table)
    return changed
