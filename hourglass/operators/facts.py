"""Building and maintaining the hourly fact table.

The hourly fact holds every landed record of each feed interval's chosen
publication.  A row's hour is its dataset's interval start, never the event
time inside the record: late event times stay in the hour that delivered them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators.datasets import latest_revisions
from hourglass.operators.positions import group_positions
from hourglass.sources.tables import MEASURES

# Column order of the hourly fact table written by the loader (without rowid).
FACT_COLUMNS = (
    "utc_date_sid",
    "utc_hour_sid",
    "feed_name",
    "dataset_id",
    "record_id",
    "utc_timestamp",
    "platform_id",
    "ad_unit_nk",
    "line_item_nk",
    "advertiser_account_nk",
    "deal_nk",
    "carrier_codes",
    "device_type",
    *MEASURES,
    "currency",
)


def dataset_hours(chosen: DataFrame) -> DataFrame:
    """The per-dataset columns a fact row inherits from its publication."""
    return chosen.select(
        "dataset_id",
        "feed_name",
        F.col("start_timestamp").alias("interval_start"),
        "revision",
        F.col("schema.version").alias("schema_version"),
    )


def attach_datasets(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Landed records of the chosen datasets, with their feed and interval.

    The dataset side has one row per feed interval.  Spark broadcasts it if its size in
    bytes allows, and else shuffles both sides on ``dataset_id``.
    """
    return records.join(dataset_hours(chosen), "dataset_id")


def stamp_time_keys(df: DataFrame, interval_col: str = "interval_start") -> DataFrame:
    """Add UTC date, hour, date-hour and month keys taken from the interval."""
    ts = F.col(interval_col)
    return df.withColumns(
        {
            "utc_date_sid": tk.date_sid(ts),
            "utc_hour_sid": tk.hour_sid(ts),
            "utc_datehour_sid": tk.datehour_sid(ts),
            "utc_month_sid": tk.month_sid(ts),
        }
    )


def build_hourly_fact(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Hourly fact rows of every feed interval's chosen publication.

    Columns: :data:`FACT_COLUMNS` plus ``interval_start``, ``utc_datehour_sid``,
    ``utc_month_sid``, ``revision``, ``schema_version`` and ``part_index``.
    Repeated landed rows stay repeated.
    """
    chosen = latest_revisions(datasets)
    fact = stamp_time_keys(attach_datasets(records, chosen))
    return fact.withColumnRenamed("event_time", "utc_timestamp")


def union_schema_versions(frames: list[DataFrame]) -> DataFrame:
    """Union intervals delivered under different feed schemas by column name.

    Columns a frame lacks become typed NULLs, so older intervals read
    alongside newer ones.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def conversion_total(df: DataFrame) -> Column:
    """Conversions of a row, NULL counted as 0."""
    return F.coalesce(F.col("tot_view_conversions"), F.lit(0)) + F.coalesce(
        F.col("tot_click_conversions"), F.lit(0)
    )


def assign_keys(df: DataFrame, current_max: int | None = None, current_min: int | None = None,
                negative: bool = False, out_col: str = "rowid") -> DataFrame:
    """Give every row a new surrogate key, continuing past the table's keys.

    Positive keys run ``current_max + 1 .. current_max + N``; negative keys run
    down from ``min(current_min, 0) - 1``.  Keys come from dense row positions
    (see :func:`hourglass.operators.positions.group_positions`), so no row
    moves between executors, repeated rows get different keys, and a retried
    task reassigns the same keys.
    """
    numbered = group_positions(df, (), out_col="_position")
    ordinal = F.col("_position") + 1
    if negative:
        key = F.lit(min(current_min or 0, 0)) - ordinal
    else:
        key = F.lit(current_max or 0) + ordinal
    return numbered.withColumn(out_col, key.cast("long")).drop("_position")
