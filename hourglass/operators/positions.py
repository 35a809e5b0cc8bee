"""Dense row positions within groups, without putting a whole group in one task.

``row_number()`` over a window partitioned by a group sends the group to a
single task; when one key holds a large share of the rows that task becomes
the job.  :func:`group_positions` numbers rows from the layout the data
already has instead: each input partition sorts its own rows by group and
numbers them, a small table of per-(partition, group) blocks gives every
block an offset, and a row's position is its block offset plus its place in
the block.  The big side is never shuffled by the group key, so a hot group
is spread over as many tasks as it has partitions.

The input is checkpointed first: a retried task then sees the same rows in
the same order and reproduces the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def group_positions(
    df: DataFrame,
    group_cols: list[str] | tuple[str, ...] = (),
    out_col: str = "position",
    stable: bool = False,
    order_cols: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Add ``out_col``: 0-based, dense, distinct positions of rows within each group.

    Pass ``stable=True`` when ``df`` is already checkpointed, to skip the
    checkpoint.  NULL group values form a group of their own.  When ``df`` is
    globally sorted by (group, ``order_cols``) -- e.g. by ``orderBy``, which
    range-partitions and so splits a hot group over several tasks -- the
    positions are exactly the ranks in that order.
    """
    group_cols = list(group_cols)
    base = df if stable else df.checkpoint(eager=True)
    if group_cols or order_cols:
        base = base.sortWithinPartitions(*group_cols, *order_cols)
    pid = F.spark_partition_id()
    numbered = base.withColumns(
        {
            "_pid": pid,
            "_seq": F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
        }
    )
    keys = ["_pid", *group_cols]
    blocks = numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq")
    )
    # Rows of the same group in earlier partitions.  One row per block, so at
    # most (partitions x groups) rows; it is sorted per group, not per row.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = blocks.select(
        *[F.col(k).alias(f"_b{i}") for i, k in enumerate(keys)], "_offset", "_first_seq"
    )
    if not group_cols:
        # One row per partition: no row of the big side needs to move.
        blocks = F.broadcast(blocks)
    cond = None
    for i, k in enumerate(keys):
        c = numbered[k].eqNullSafe(blocks[f"_b{i}"])
        cond = c if cond is None else cond & c
    joined = numbered.join(blocks, cond)
    position = F.col("_offset") + F.col("_seq") - F.col("_first_seq")
    return joined.withColumn(out_col, position.cast("long")).drop(
        "_pid", "_seq", "_offset", "_first_seq", *[f"_b{i}" for i in range(len(keys))]
    )
