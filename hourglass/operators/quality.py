"""Data-quality building blocks: checks, gauges, checksums and reconciliation.

Checks are expressed as DataFrames and unioned into one plan, so a suite runs
as one Spark job rather than one round trip per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators.datasets import latest_revisions


def day_end_preconditions(datasets: DataFrame, hour: int = 23) -> DataFrame:
    """Per feed and UTC day: chosen publications at ``hour`` with parts.

    A day's downstream loads may run only when ``passed``; a count of 0
    blocks them.
    """
    days = datasets.select("feed_name", tk.date_sid("start_timestamp").alias("utc_date_sid")).distinct()
    chosen = latest_revisions(datasets)
    hits = (
        chosen.where((F.hour("start_timestamp") == hour) & (F.coalesce(F.size("parts"), F.lit(0)) > 0))
        .groupBy("feed_name", tk.date_sid("start_timestamp").alias("utc_date_sid"))
        .agg(F.count(F.lit(1)).alias("check_value"))
    )
    out = days.join(hits, ["feed_name", "utc_date_sid"], "left").withColumn(
        "check_value", F.coalesce("check_value", F.lit(0)).cast("long")
    )
    return out.select("feed_name", "utc_date_sid", "check_value", (F.col("check_value") > 0).alias("passed"))


def blocked_days(preconditions: DataFrame) -> DataFrame:
    """Days whose loads are blocked: any precondition of the day failed."""
    return preconditions.groupBy("utc_date_sid").agg(F.bool_and("passed").alias("ready")).where(~F.col("ready"))


def gauges(wide: DataFrame, label_col: str, names: list[str]) -> DataFrame:
    """Turn one row per label with a column per gauge into (label, name, value) rows."""
    long = wide.select(F.col(label_col).alias("label"), *[F.col(n).cast("long").alias(n) for n in names])
    return long.unpivot("label", names, "name", "value")


@dataclass(frozen=True)
class Check:
    """A quality check: ``rows`` are the offending rows; the value is their count."""

    check_id: str
    priority: int
    rows: DataFrame


def count_check(check_id: str, priority: int, value: Column | DataFrame) -> DataFrame:
    """One summary row for a check given a one-row frame holding its value."""
    return value.select(
        F.lit(check_id).alias("check_id"),
        F.lit(priority).cast("int").alias("priority"),
        F.coalesce(F.col("check_value"), F.lit(0)).cast("long").alias("check_value"),
    )


#: 64-bit words of the filter that tells which keys may repeat; its broadcast has at most so many rows.
FILTER_WORDS = 1 << 20


def repeated_rows(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that occur once, and one row with its number of ``copies`` for each that occurs more often.

    Copies are equal in every column.  Only rows whose ``keys`` repeat, and few others, are
    compared as a whole; the rest never shuffle with their wide columns.  A filter of bounded
    size tells them apart, so that holds for any number of repeated keys.
    """
    place = F.xxhash64(*keys)
    word = place.bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, 58).cast("int"))
    again = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    held = again.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    may_repeat = (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    sets = rows.join(F.broadcast(held), may_repeat, "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    once = rows.join(F.broadcast(held), may_repeat, "left_anti").unionByName(sets.where(F.col("copies") == 1).drop("copies"))
    return once, sets.where(F.col("copies") > 1)


def run_checks(checks: list[Check]) -> DataFrame:
    """Evaluate every check in one plan: check_id, priority, check_value, failed.

    A check fails when its value is above 0; an empty result counts as 0.
    """
    summaries = None
    for c in checks:
        one = count_check(c.check_id, c.priority, c.rows.agg(F.count(F.lit(1)).alias("check_value")))
        summaries = one if summaries is None else summaries.unionByName(one)
    return summaries.withColumn("failed", F.col("check_value") > 0)


def offending_rows_json(checks: list[Check], failed_ids: set[str] | None = None) -> DataFrame:
    """Offending rows of (failed) checks as JSON text: check_id, row_json."""
    out = None
    for c in checks:
        if failed_ids is not None and c.check_id not in failed_ids:
            continue
        rows = c.rows.select(F.lit(c.check_id).alias("check_id"), F.to_json(F.struct("*")).alias("row_json"))
        out = rows if out is None else out.unionByName(rows)
    return out


def long_checksums(df: DataFrame, group_cols: list[str], measures: list[str], period_key: str,
                   period_col: str) -> DataFrame:
    """Row count and every measure's sum per group, in long format.

    Output: group columns, period_key (the period column's name),
    period_value, metric ('rowcount' or a measure name), value decimal(38,6).
    """
    aggs = [F.count(F.lit(1)).cast("decimal(38,6)").alias("rowcount")] + [
        F.sum(m).cast("decimal(38,6)").alias(m) for m in measures
    ]
    wide = df.groupBy(*group_cols, F.col(period_col).alias("period_value")).agg(*aggs)
    long = wide.unpivot([*group_cols, "period_value"], ["rowcount", *measures], "metric", "value")
    return long.select(
        *group_cols,
        F.lit(period_key).alias("period_key"),
        F.col("period_value").cast("int").alias("period_value"),
        "metric",
        "value",
    )


def relative_difference(a: Column, b: Column) -> Column:
    """|a - b| / b, NULL when b is 0."""
    return F.when(b != 0, F.abs(a - b).cast("double") / b.cast("double"))
