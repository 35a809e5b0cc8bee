"""Exact duplicate texts by two passes over a Bloom filter.

The first pass counts how often each filter bit is hit and keeps the bits hit more
than once.  The second pass asks that filter about every row: only rows whose bits are
all kept can have an equal text elsewhere.  These rows alone shuffle, by their full
SHA-256, and all others pass straight through.  The filter decides only which rows
shuffle, never which are duplicates, so its size changes the speed and not the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import read, staged

#: 64-bit words of the filter, a power of two; the broadcast filter has at most so many rows.
FILTER_WORDS = 1 << 20
#: Parts that the rows of one text are dealt over when they learn which of them stays.
GROUP_PARTS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text as it stands, in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def mark_possible_repeats(rows: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Add ``repeats`` to rows with a ``digest``: false only if no other row has the same digest."""
    hashed = rows.withColumn("hash", F.xxhash64("digest")).withColumn("word", F.expr(f"hash & {filter_words - 1}L"))
    first, second = "shiftrightunsigned(hash, 58)", "(shiftrightunsigned(hash, 58) + 1 + pmod(shiftrightunsigned(hash, 32), 63)) % 64"
    hits = hashed.select("word", F.explode(F.expr(f"array({first}, {second})")).alias("bit"))
    kept = hits.groupBy("word", "bit").agg(F.count("*").alias("n")).where("n > 1")
    kept = kept.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, CAST(bit AS INT)))").alias("bits"))
    mask = f"(shiftleft(1L, CAST({first} AS INT)) | shiftleft(1L, CAST({second} AS INT)))"
    return (
        hashed.join(F.broadcast(kept), "word", "left")
        .withColumn("repeats", F.expr(f"coalesce(bits & {mask} = {mask}, false)"))
        .drop("hash", "word", "bits")
    )


def exact_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Say for every document which of the equal texts stays: that of the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row.
    Null and empty texts are equal to each other.  A null doc_id counts as the smallest;
    rows that repeat both text and doc_id are all marked kept if that doc_id stays.
    Columns other than doc_id and text are not read.
    """
    rows = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    rows = mark_possible_repeats(rows, filter_words)
    # A text's rows are dealt over parts, so that no task holds all copies of a very common one.
    repeated = rows.where("repeats").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_PARTS)))
    parts = repeated.groupBy("digest", "part").agg(F.max("doc_id").alias("last"), F.count("*").alias("n"))
    groups = parts.groupBy("digest").agg(F.max("last").alias("keep_id"), F.sum("n").alias("group_size"))
    judged = repeated.join(parts.select("digest", "part").join(groups, "digest"), ["digest", "part"])
    judged = judged.select("doc_id", "keep_id", "group_size", "digest")
    single = rows.where("NOT repeats").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return judged.unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Keep one whole row of each text, that of the largest doc_id; columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    rows = mark_possible_repeats(rows, filter_words)
    single = rows.where("NOT repeats").select("row")
    last = F.max_by("row", F.struct("row.doc_id")).alias("row")
    return single.unionByName(rows.where("repeats").groupBy("digest").agg(last).select("row")).select("row.*")


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal text that stays and the size of its group."""
    return exact_duplicates(read(spark, tables_dir, "documents"))


EXACT_DUPLICATE_REPORT_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
