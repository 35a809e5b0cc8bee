"""Job-log parsing: error records with their continuation lines, and digests.

Log lines arrive as (file_name, line_no, line).  A header starts with a
``[yyyy-MM-dd HH:mm:ss]`` stamp; the lines after it without a stamp continue
it.  Each line's header is found without ordering a whole file in one task:
lines are cut into fixed-size blocks, each block finds the last header within
itself, and a small per-block table carries the last header of earlier blocks
forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAMP = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]"
ERROR_MARK = "Error:"
BLOCK_LINES = 4096
DIGEST_KEEP = 5
DIGEST_CHARS = 2000


def attach_headers(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``header_line_no``: the line_no of the header each line belongs to.

    Lines before a file's first header get NULL.
    """
    is_header = F.col("line").rlike(STAMP)
    staged = lines.withColumns(
        {
            "_block": F.floor(F.col("line_no") / block_lines),
            "_hdr": F.when(is_header, F.col("line_no")),
        }
    )
    within = (
        Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    )
    staged = staged.withColumn("_hdr_in", F.max("_hdr").over(within))
    blocks = staged.groupBy("file_name", "_block").agg(F.max("_hdr").alias("_last"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_last").over(earlier)).select("file_name", "_block", "_carry")
    joined = staged.join(blocks, ["file_name", "_block"])
    return joined.withColumn("header_line_no", F.coalesce("_hdr_in", "_carry")).drop(
        "_block", "_hdr", "_hdr_in", "_carry"
    )


def error_records(lines: DataFrame) -> DataFrame:
    """One row per error record: file_name, line_no, logged_at, message.

    An error record is a header with ``Error:`` after its stamp, plus its
    continuation lines, joined by line feeds in line order.  A stamp that names no real
    instant gives a NULL ``logged_at``.
    """
    headed = attach_headers(lines).where(F.col("header_line_no").isNotNull())
    after_stamp = F.regexp_replace(F.col("line"), STAMP, "")
    errors = lines.where(F.col("line").rlike(STAMP) & after_stamp.contains(ERROR_MARK)).select(
        "file_name",
        F.col("line_no").alias("header_line_no"),
        F.try_to_timestamp(F.regexp_extract("line", STAMP, 1), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("logged_at"),
    )
    body = headed.join(errors.select("file_name", "header_line_no"), ["file_name", "header_line_no"], "left_semi")
    records = body.groupBy("file_name", "header_line_no").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"
        ).alias("message")
    )
    return records.join(errors, ["file_name", "header_line_no"]).select(
        "file_name", F.col("header_line_no").alias("line_no"), "logged_at", "message"
    )


def error_digest(records: DataFrame, keep: int = DIGEST_KEEP, chars: int = DIGEST_CHARS,
                 salt_buckets: int = 64) -> DataFrame:
    """Per file, the ``keep`` most recent distinct error texts, stamps removed.

    A text is the record with its leading stamp removed and white space
    trimmed.  Texts rank by first occurrence, latest first.  The top-k runs
    in two rounds -- within hash buckets of texts, then per file over at most
    ``keep`` x buckets survivors -- so a file with very many errors never
    sorts them all in one task.
    """
    text = F.regexp_replace(F.regexp_replace("message", STAMP, ""), r"^\s+|\s+$", "")
    distinct = records.withColumn("_text", text).groupBy("file_name", "_text").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("occurrences")
    )
    salted = distinct.withColumn("_bucket", F.pmod(F.xxhash64("_text"), F.lit(salt_buckets)))
    first = Window.partitionBy("file_name", "_bucket").orderBy(F.col("first_line_no").desc())
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= keep)
    final = Window.partitionBy("file_name").orderBy(F.col("first_line_no").desc())
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= keep)
    return ranked.select(
        "file_name", "rank", "first_line_no", "occurrences", F.substring("_text", 1, chars).alias("message")
    )
