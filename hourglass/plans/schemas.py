"""Schema jobs: conform fact rows to a destination, read intervals across feed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourglass.operators.facts import union_schema_versions
from hourglass.operators.schema import conform_schema, normalize_columns, validate_schema
from hourglass.plans.common import HOURLY_FACT_SQL, hourly_fact

# Destination of the conformed fact rows, in order; the last two columns are
# the partition keys.
CONFORMED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("utc_timestamp", T.TimestampNTZType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("ad_unit_nk", T.LongType()),
        T.StructField("tot_impressions", T.IntegerType()),
        T.StructField("tot_spend", T.DecimalType(18, 2)),
        T.StructField("tot_publisher_revenue", T.DecimalType(18, 2)),
        T.StructField("utc_date_sid", T.IntegerType()),
        T.StructField("utc_hour_sid", T.IntegerType()),
    ]
)


def schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows ordered and cast to the destination schema, checked before writing."""
    conformed = conform_schema(hourly_fact(spark, tables_dir), CONFORMED_FACT_SCHEMA)
    validate_schema(conformed.schema, CONFORMED_FACT_SCHEMA)
    return conformed


SCHEMA_CONFORMANCE_SQL = HOURLY_FACT_SQL + """
SELECT record_id, event_time AS utc_timestamp, platform_id, ad_unit_nk, CAST(tot_impressions AS INTEGER) AS tot_impressions,
       CAST(tot_spend AS DECIMAL(18,2)) AS tot_spend, CAST(tot_publisher_revenue AS DECIMAL(18,2)) AS tot_publisher_revenue,
       CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid, CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid
FROM fact
"""


def read_across_schema_versions(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Union intervals delivered under different feed schemas; later columns become typed NULLs."""
    return union_schema_versions(frames).select(*columns)


def normalize_external_columns(df: DataFrame) -> DataFrame:
    """Lower-case names, dots to underscores, dates to midnight timestamps."""
    return normalize_columns(df)
