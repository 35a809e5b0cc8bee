"""Reading tables and keeping intermediate results for the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hourglass.session import scratch_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them back.

    Later steps then read the same rows however often they run, also after an
    executor is lost.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pieces(batch, column: str, most_bytes: int = 4 << 20):
    """Cut an Arrow batch so that each piece holds about ``most_bytes`` of one text column, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for first, end in zip(edges, edges[1:]):
        if end > first:
            yield batch.slice(first, end - first)
