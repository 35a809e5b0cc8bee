"""Distinct pages over trailing days, from sketches that are kept per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import timekeys as tk
from hourglass.plans.common import HOURLY_FACT_SQL, chosen_datasets, table
from hourglass.session import database_folder, job_database
from hourglass.sinks.partitions import clear_partitions, create_table, overwrite_dynamic_partitions, replace_table

#: Logarithm of a sketch's registers: a standard error of 0.8 %.
SKETCH_BITS = 14
SKETCHES = "platform_id string, row_count long, pages binary, utc_date_sid int"


def update_day_sketches(spark: SparkSession, chosen: DataFrame, records: DataFrame, db: str) -> tuple[str, list[int]]:
    """Bring a table of one sketch per UTC day and tenant in line with the chosen publications.

    Only days whose publications differ from those that their sketches were made of are
    read.  Returns the table's name and the days that were redone.
    """
    sketches, sources = f"{db}.page_sketches", f"{db}.sketch_sources"
    create_table(spark, sketches, T.StructType.fromDDL(SKETCHES), ["utc_date_sid"])
    create_table(spark, sources, T.StructType.fromDDL("utc_date_sid int, publications string"))
    day = tk.date_sid("start_timestamp").alias("utc_date_sid")
    now = chosen.groupBy(day).agg(F.sha2(F.array_join(F.sort_array(F.collect_list("dataset_id")), ","), 256).alias("publications"))
    now = now.checkpoint(eager=True)
    before = spark.table(sources).withColumnRenamed("publications", "known")
    stale = [row[0] for row in now.join(before, "utc_date_sid", "full").where("NOT publications <=> known").select("utc_date_sid").collect()]
    if stale:
        datasets = chosen.select("dataset_id", day).where(F.col("utc_date_sid").isin(stale)).checkpoint(eager=True)
        low, high = datasets.agg(F.min("dataset_id"), F.max("dataset_id")).first()
        rows = records.where(F.col("dataset_id").between(low, high)).join(datasets, "dataset_id")
        made = rows.groupBy("utc_date_sid", "platform_id").agg(F.count("*").alias("row_count"), F.hll_sketch_agg("page_url", SKETCH_BITS).alias("pages"))
        made = made.checkpoint(eager=True)
        overwrite_dynamic_partitions(made, sketches)
        full = {row[0] for row in made.select("utc_date_sid").distinct().collect()}
        clear_partitions(spark, sketches, [{"utc_date_sid": d} for d in stale if d not in full])
        replace_table(now, sources, database_folder(spark, db, "versions"))
    return sketches, sorted(stale)


def rolling_page_reach(spark: SparkSession, tables_dir: str, days: int = 7, database: str | None = None) -> DataFrame:
    """Estimate each tenant's distinct pages over the trailing ``days``, for every UTC day.

    With ``database``, a later run reads only the records of days that are new or changed.
    """
    db = job_database(spark, "page_reach", database)
    records = table(spark, tables_dir, "feed_records").select("dataset_id", "platform_id", "page_url")
    sketches, _ = update_day_sketches(spark, chosen_datasets(spark, tables_dir), records, db)
    held = spark.table(sketches).withColumn("day", tk.sid_to_date("utc_date_sid"))
    # Each day's sketch counts on its own day and the ones after it, up to the last.
    until = F.least(F.date_add("day", days - 1), held.agg(F.max("day")).scalar())
    spread = held.select("platform_id", "row_count", "pages", F.explode(F.sequence("day", until)).alias("day"))
    return spread.groupBy(tk.date_sid("day").alias("utc_date_sid"), "platform_id").agg(
        F.sum("row_count").alias("row_count"), F.hll_sketch_estimate(F.hll_union_agg("pages")).cast("double").alias("distinct_pages")
    )


# The same days and tenants with exact numbers of pages, which the estimates approach.
EXACT_PAGE_REACH_SQL = HOURLY_FACT_SQL + """
, days AS (SELECT CAST(unnest(generate_series(min(CAST(interval_start AS DATE)), max(CAST(interval_start AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d FROM fact)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS utc_date_sid, platform_id, count(*) AS row_count, count(DISTINCT page_url) AS distinct_pages
FROM days JOIN fact ON CAST(interval_start AS DATE) BETWEEN d - 6 AND d GROUP BY ALL
"""
