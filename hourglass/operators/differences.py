"""Comparing two copies of a table down to the row, by sums of row hashes.

Each copy is summed once into small buckets of rows.  Coarser sums follow from these, and
a period is only looked into where its own sums differ: days first, then hours, then
buckets.  Rows are compared one by one in the buckets that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets into which the rows of one hour are dealt by their key.
BUCKETS = 64


def row_sums(rows: DataFrame, levels: list[str], key: str, values: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Per bucket of the finest level, the number of rows and the sum of their hashes.

    Neither depends on the order of rows; copies of a row count each time.
    """
    digest = F.xxhash64(key, *[F.struct(F.col(v), F.col(v).isNull()) for v in values]).cast("decimal(38,0)")
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    return rows.groupBy(*levels, bucket).agg(F.count("*").alias("n"), F.sum(digest).alias("digest"))


def differing_buckets(left: DataFrame, right: DataFrame, levels: list[str]) -> DataFrame:
    """Buckets of :func:`row_sums` whose sums differ, found from the coarsest level down."""
    both = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(-1))).checkpoint(eager=True)
    found = both
    for depth in range(1, len(levels) + 2):
        keys = [*levels, "bucket"][:depth]
        sums = found.groupBy(*keys).agg(F.sum(F.col("side") * F.col("n")).alias("n"), F.sum(F.col("side") * F.col("digest")).alias("digest"))
        differ = sums.where("n != 0 OR digest != 0").select([F.col(k).alias(f"_{k}") for k in keys])
        found = found.join(differ, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
    return found.select(*levels, "bucket").distinct()


def row_differences(left: DataFrame, right: DataFrame, levels: list[str], key: str, values: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows that two copies don't share, matched by ``levels`` and ``key``.

    Returns these columns, left_rows and right_rows (how often each copy has the row) and
    changed_columns, the names of differing ``values`` in alphabetical order.  NULL equals
    NULL.  Rows of one copy that repeat a key are taken to be equal.
    """
    differ = differing_buckets(*[row_sums(side, levels, key, values, buckets) for side in (left, right)], levels).checkpoint(eager=True)

    def kept(side: DataFrame, name: str) -> DataFrame:
        rows = side.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).join(differ, [*levels, "bucket"], "left_semi")
        return rows.groupBy(*levels, key).agg(F.count("*").alias(f"{name}_rows"), F.first(F.struct(*values)).alias(name))

    both = kept(left, "left").join(kept(right, "right"), [*levels, key], "full")
    changed = [F.when(~F.col(f"left.{v}").eqNullSafe(F.col(f"right.{v}")), F.lit(v)) for v in sorted(values)]
    both = both.withColumn("changed_columns", F.when(F.expr("left IS NOT NULL AND right IS NOT NULL"), F.array_join(F.array(*changed), ",")).otherwise(""))
    both = both.select(*levels, key, *[F.coalesce(f"{s}_rows", F.lit(0)).cast("long").alias(f"{s}_rows") for s in ("left", "right")], "changed_columns")
    return both.where("left_rows != right_rows OR changed_columns != ''")
