"""Declared schemas of the warehouse's raw inputs and a reader that applies them.

Reading with a declared schema (rather than inferring one per file) keeps a
job's plan stable when a new file adds or reorders columns, lets Parquet prune
columns at the scan, and makes a missing column a typed NULL instead of an
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_MONEY6 = T.DecimalType(18, 6)
_MONEY2 = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PART_TYPE = T.StructType(
    [
        T.StructField("locator", _STR),
        T.StructField("record_count", _LONG),
        T.StructField("data_size", _LONG),
        T.StructField("part_key", _STR),
        T.StructField("index", _INT),
        T.StructField("compression_type", _STR),
        T.StructField("digest", _STR),
    ]
)

SCHEMA_REF_TYPE = T.StructType(
    [
        T.StructField("version", _INT),
        T.StructField("locator", _STR),
        T.StructField("name", _STR),
    ]
)

MEASURES = (
    "tot_requests",
    "tot_impressions",
    "tot_clicks",
    "tot_view_conversions",
    "tot_click_conversions",
    "tot_spend",
    "tot_publisher_revenue",
    "tot_network_revenue",
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_records": _schema(
        ("record_id", _LONG),
        ("dataset_id", _LONG),
        ("part_index", _INT),
        ("event_time", _TS),
        ("platform_id", _STR),
        ("ad_unit_nk", _LONG),
        ("line_item_nk", _LONG),
        ("advertiser_account_nk", _LONG),
        ("deal_nk", _LONG),
        ("carrier_codes", _STR),
        ("device_type", _STR),
        ("page_url", _STR),
        ("tot_requests", _LONG),
        ("tot_impressions", _LONG),
        ("tot_clicks", _LONG),
        ("tot_view_conversions", _LONG),
        ("tot_click_conversions", _LONG),
        ("tot_spend", _MONEY6),
        ("tot_publisher_revenue", _MONEY6),
        ("tot_network_revenue", _MONEY6),
        ("currency", _STR),
    ),
    "feed_datasets": _schema(
        ("dataset_id", _LONG),
        ("feed_name", _STR),
        ("listing_pos", _LONG),
        ("serial", _LONG),
        ("revision", _INT),
        ("status", _STR),
        ("readable_interval", _STR),
        ("start_timestamp", _TS),
        ("end_timestamp", _TS),
        ("date_created", _TS),
        ("record_count", _LONG),
        ("data_size", _LONG),
        ("schema", SCHEMA_REF_TYPE),
        ("parts", T.ArrayType(PART_TYPE)),
    ),
    "load_ledger": _schema(
        ("ledger_id", _LONG),
        ("job_name", _STR),
        ("feed_name", _STR),
        ("interval_start", _TS),
        ("serial", _LONG),
        ("dataset_id", _LONG),
        ("revision", _INT),
        ("record_count", _LONG),
        ("data_size", _LONG),
        ("load_start", _TS),
        ("load_end", _TS),
        ("created_at", _TS),
    ),
    "revenue_restatements": _schema(
        ("restatement_id", _LONG),
        ("record_id", _LONG),
        ("restated_at", _TS),
        ("tot_publisher_revenue", _MONEY2),
        ("tot_network_revenue", _MONEY2),
        ("tot_publisher_cpd_revenue", _MONEY2),
        ("tot_network_cpd_revenue", _MONEY2),
        ("tot_spend", _MONEY2),
    ),
    "advertisers": _schema(
        ("advertiser_account_nk", _LONG),
        ("platform_id", _STR),
        ("advertiser_name", _STR),
        ("advertiser_account_timezone", _STR),
        ("status", _STR),
        ("epoch", _LONG),
        ("modified_datetime", _TS),
    ),
    "advertiser_source": _schema(
        ("advertiser_account_nk", _LONG),
        ("platform_id", _STR),
        ("advertiser_name", _STR),
        ("advertiser_account_timezone", _STR),
        ("status", _STR),
        ("epoch", _LONG),
        ("modified_datetime", _TS),
        ("agency_name", _STR),
    ),
    "deal_terms": _schema(
        ("ad_unit_deal_type_history_id", _LONG),
        ("ad_unit_nk", _LONG),
        ("version", _INT),
        ("platform_id", _STR),
        ("deal_type", _STR),
        ("publisher_share", T.DecimalType(5, 4)),
        ("valid_from", _TS),
        ("epoch", _LONG),
    ),
    "cost_schedules": _schema(
        ("cpd_line_item_history_id", _LONG),
        ("line_item_nk", _LONG),
        ("version", _INT),
        ("platform_id", _STR),
        ("valid_from", _TS),
        ("daily_amount", _MONEY2),
        ("currency", _STR),
        ("epoch", _LONG),
    ),
    "tenants": _schema(
        ("platform_id", _STR),
        ("platform_name", _STR),
        ("timezone", _STR),
        ("currency", _STR),
        ("epoch", _LONG),
        ("modified_datetime", _TS),
    ),
    "carriers": _schema(("carrier_code", _STR), ("carrier_name", _STR)),
    "fx_quotes": _schema(
        ("file_name", _STR),
        ("base", _STR),
        ("currency", _STR),
        ("last_updated", _STR),
        ("exchange_rate", _STR),
        ("ask", _STR),
    ),
    "job_log_lines": _schema(("file_name", _STR), ("line_no", _LONG), ("line", _STR)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_as_declared(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with the columns and types that its own files declare.

    For copies and schema comparisons, where a column added at the source must arrive.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` under its declared schema.

    The tables' timestamps are UTC by convention, so the session's clock is set to it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
