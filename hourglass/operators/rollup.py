"""Rolling facts up to coarser periods: UTC days and months, tenant-local ones.

Every rollup is a plain group-by, so Spark runs it as a partial aggregate on
each executor followed by a final aggregate after the shuffle: a hot tenant
is combined map-side before any data moves.

Measures are columns whose name contains ``tot_``; they are summed (NULLs
skipped, NULL when every input is NULL).  Everything else in the destination
is a group key, and NULL is a key value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import timekeys as tk

ROLLUP_KEYS = ("platform_id", "ad_unit_nk", "advertiser_account_nk", "currency")

# Time columns a rollup derives from the period itself rather than grouping on.
UTC_PERIOD_COLUMNS = ("utc_rollup_date", "utc_date_sid", "utc_month_sid")
UTC_DROPPED_COLUMNS = ("utc_timestamp", "utc_datehour_sid", "utc_hour_sid")


def is_measure(name: str) -> bool:
    """Additive measures carry ``tot_`` anywhere in their name."""
    return "tot_" in name


def measure_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_measure(c)]


def sum_measures(measures: list[str], types: dict[str, T.DataType] | None = None) -> list[Column]:
    """``sum`` of each measure, optionally cast back to a declared type.

    Casting a decimal sum to a smaller scale rounds half away from zero.
    """
    out = []
    for m in measures:
        agg = F.sum(m)
        if types and m in types:
            agg = agg.cast(types[m])
        out.append(agg.alias(m))
    return out


def rollup_to_schema(
    df: DataFrame,
    target: T.StructType,
    grain: str = "day",
    time_col: str = "interval_start",
) -> DataFrame:
    """Aggregate ``df`` to the keys and measures ``target`` declares.

    ``utc_rollup_date`` (the period start), ``utc_date_sid`` and
    ``utc_month_sid`` come from ``time_col`` at ``grain`` ('day' or 'month');
    ``utc_timestamp``, ``utc_datehour_sid`` and ``utc_hour_sid`` are left out;
    every other non-measure column is a group key.  Source columns absent from
    the target are aggregated away.  The result has the target's column order
    and types.
    """
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    start = tk.day_start(time_col) if grain == "day" else tk.month_start(time_col)
    staged = df.withColumn("_period", start)
    keys: list[Column] = [F.col("_period")]
    aggs: list[Column] = []
    for field in target.fields:
        name = field.name
        if is_measure(name):
            aggs.append(F.sum(name).cast(field.dataType).alias(name))
        elif name in UTC_PERIOD_COLUMNS or name in UTC_DROPPED_COLUMNS:
            continue
        else:
            keys.append(F.col(name).cast(field.dataType).alias(name))
    rolled = staged.groupBy(*keys).agg(*aggs)
    derived = {
        "utc_rollup_date": F.col("_period").cast("timestamp_ntz"),
        "utc_date_sid": tk.date_sid("_period"),
        "utc_month_sid": tk.month_sid("_period"),
    }
    cols = []
    for field in target.fields:
        if field.name in derived:
            cols.append(derived[field.name].cast(field.dataType).alias(field.name))
        elif field.name in UTC_DROPPED_COLUMNS:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return rolled.select(*cols)


def rollup_utc_day(fact: DataFrame, keys=ROLLUP_KEYS, measures: list[str] | None = None) -> DataFrame:
    """Hourly fact to UTC days: ``utc_rollup_date``, ``utc_date_sid``, keys, sums."""
    measures = measures or measure_columns(fact)
    rolled = fact.groupBy(tk.date_sid("interval_start").alias("utc_date_sid"), *keys).agg(
        *sum_measures(measures)
    )
    return rolled.select(
        tk.sid_to_date("utc_date_sid").cast("timestamp_ntz").alias("utc_rollup_date"),
        "utc_date_sid",
        *keys,
        *measures,
    )


def rollup_utc_month(daily: DataFrame, keys=ROLLUP_KEYS) -> DataFrame:
    """UTC daily rollup to UTC months; sums keep the daily sums' types."""
    measures = measure_columns(daily)
    types = {f.name: f.dataType for f in daily.schema.fields}
    rolled = daily.groupBy(tk.month_sid("utc_rollup_date").alias("utc_month_sid"), *keys).agg(
        *sum_measures(measures, types)
    )
    return rolled.select(
        tk.sid_to_date("utc_month_sid").cast("timestamp_ntz").alias("utc_rollup_date"),
        "utc_month_sid",
        *keys,
        *measures,
    )


def attach_zone(
    df: DataFrame,
    zones: DataFrame,
    key: str = "platform_id",
    zone_col: str = "timezone",
    out_col: str = "platform_timezone",
) -> DataFrame:
    """Add each row's time zone from a dimension; NULL or missing means UTC."""
    lookup = zones.select(F.col(key).alias("_zone_key"), F.col(zone_col).alias("_zone"))
    joined = df.join(lookup, df[key] == F.col("_zone_key"), "left")
    return joined.withColumn(out_col, tk.zone_or_utc("_zone")).drop("_zone_key", "_zone")


def localize(df: DataFrame, zone_col: str = "platform_timezone", time_col: str = "interval_start",
             prefix: str = "instance") -> DataFrame:
    """Derive local start and ``<prefix>_date/hour/month_sid`` keys in each row's zone."""
    local = tk.utc_to_local(time_col, zone_col)
    return df.withColumn("local_start", local).withColumns(
        {
            f"{prefix}_date_sid": tk.date_sid("local_start"),
            f"{prefix}_hour_sid": tk.hour_sid("local_start"),
            f"{prefix}_month_sid": tk.month_sid("local_start"),
        }
    )


def latest_fact_hour(fact: DataFrame, time_col: str = "interval_start") -> Column:
    """Scalar subquery: the latest hour start holding fact rows."""
    return fact.agg(F.max(time_col)).scalar()


def rollup_local_day(fact: DataFrame, tenants: DataFrame, keys=ROLLUP_KEYS) -> DataFrame:
    """Hourly fact to each tenant's completed local days.

    A local day is complete when its next local midnight, in UTC, is at or
    before the latest fact hour plus one hour; a partial first day counts.
    The completion test is a filter on grouped rows, so it costs one extra
    scalar aggregate and no join.
    """
    measures = measure_columns(fact)
    zoned = localize(attach_zone(fact, tenants))
    rolled = zoned.groupBy("instance_date_sid", "platform_timezone", *keys).agg(*sum_measures(measures))
    cutoff = latest_fact_hour(fact) + F.expr("INTERVAL 1 HOUR")
    day_end = tk.local_day_end_utc(tk.sid_to_date("instance_date_sid"), "platform_timezone")
    return rolled.where(day_end <= cutoff).select(
        "instance_date_sid", "platform_timezone", *keys, *measures
    )


def rollup_local_month(local_daily: DataFrame, cutoff: Column, keys=ROLLUP_KEYS) -> DataFrame:
    """Local daily rollup to completed local months, per zone.

    ``cutoff`` is the latest fact hour plus one hour; a month is complete when
    its next local month start, in UTC, is at or before it.
    """
    measures = measure_columns(local_daily)
    types = {f.name: f.dataType for f in local_daily.schema.fields}
    month = tk.month_sid(tk.sid_to_date("instance_date_sid"))
    rolled = local_daily.groupBy(month.alias("instance_month_sid"), "platform_timezone", *keys).agg(
        *sum_measures(measures, types)
    )
    month_end = tk.local_month_end_utc(tk.sid_to_date("instance_month_sid"), "platform_timezone")
    return rolled.where(month_end <= cutoff).select(
        "instance_month_sid", "platform_timezone", *keys, *measures
    )
