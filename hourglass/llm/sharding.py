"""Uniform random shards of exact size through a communication matrix.

How many rows of each input partition go to each shard is drawn exactly, as if all
rows were dealt from one well-mixed deck: a multivariate hypergeometric draw per
partition from what the shards still lack.  Each partition then deals its own rows at
random by these counts, rows move once, and every shard is shuffled again in blocks of
bounded size.  Every order of the rows is equally likely.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp, lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.common import read, staged

#: Rows that are put in order together within a shard, on average.
BLOCK_ROWS = 20_000
#: numpy's generator draws from urns of fewer balls than this.
_NUMPY_BALLS = 10**9


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int, numpy_balls: int = _NUMPY_BALLS) -> int:
    """Good balls among those drawn without replacement, for urns of any size.

    Large urns: draw with replacement, and accept in proportion to how much likelier the
    count is without replacement than with it.
    """
    if good + bad < numpy_balls:
        return int(rng.hypergeometric(good, bad, drawn))
    if 2 * drawn > good + bad:
        return good - hypergeometric(rng, good, bad, good + bad - drawn, numpy_balls)
    share = good / (good + bad)
    if not 0 < share < 1:
        return drawn if bad == 0 else 0

    def ratio(k: int) -> float:
        return _log_choose(good, k) + _log_choose(bad, drawn - k) - _log_choose(drawn, k) - k * np.log(share) - (drawn - k) * np.log1p(-share)

    middle = min(max(round(drawn * share), drawn - bad, 0), good)
    highest = max(ratio(k) for k in range(max(middle - 2, drawn - bad, 0), min(middle + 2, good, drawn) + 1))
    while True:
        k = int(rng.binomial(drawn, share))
        if drawn - bad <= k <= good and rng.random() < exp(ratio(k) - highest):
            return k


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (row) to each shard (column); shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    lacking = [sum(partition_rows) // shards + (k < sum(partition_rows) % shards) for k in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for at, rows in enumerate(partition_rows):
        rest = sum(lacking)
        for shard in range(shards):
            rest -= lacking[shard]
            count = hypergeometric(rng, lacking[shard], rest, rows) if rows else 0
            matrix[at, shard] = count
            lacking[shard] -= count
            rows -= count
    return matrix


@lru_cache(4)
def dealt_rows(seed: int, partition: int, counts: tuple[int, ...]) -> np.ndarray:
    """The shard of each row of one partition: a random order of as many as each shard gets."""
    return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))


def shard_rows(rows: DataFrame, shards: int = 16, seed: int = 17, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal all rows into ``shards`` shards at random, row counts at most one apart.

    Returns each whole input row as the struct ``row``, with ``shard`` (from 0) and
    ``slot`` (its place there, gapless from 0).  Rows are told apart by where they are
    stored, so nulls, repeated rows and any column names are allowed.  Input rows are
    written once, so that a repeated task deals as before.
    """
    spark = rows.sparkSession
    placed = staged(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "to-shard")
    # The place holds the partition in its upper bits and the row's number there in the lower 33.
    sizes = dict(placed.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    parts = sorted(sizes)
    matrix = spark.sparkContext.broadcast(dict(zip(parts, communication_matrix([sizes[p] for p in parts], shards, seed))))

    @F.pandas_udf("int")
    def shard_of(place: pd.Series) -> pd.Series:
        part, number = place.to_numpy() >> 33, place.to_numpy() & (2**33 - 1)
        out = np.empty(len(part), np.int32)
        for p in np.unique(part).tolist():
            out[part == p] = dealt_rows(seed, p, tuple(matrix.value[p].tolist()))[number[part == p]]
        return pd.Series(out)

    blocks = 1 + sum(sizes.values()) // (shards * block_rows)
    dealt = placed.withColumn("shard", shard_of("place")).withColumn("block", F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "block").orderBy(F.xxhash64("place", F.lit(seed + 1)), "place")
    return (
        dealt.withColumn("number", F.row_number().over(own))
        .join(starts, ["shard", "block"])
        .select("row", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards, with the size and checksum of each text."""
    text = F.coalesce("row.text", F.lit(""))
    return shard_rows(read(spark, tables_dir, "documents")).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
