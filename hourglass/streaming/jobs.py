"""Structured Streaming versions of the incremental jobs.

Every stream reads its table's files with ``readStream``, keeps its progress
in a checkpoint under the shared checkpoint root, and runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, and
a restart resumes from the checkpoint.  Sinks are idempotent: a replayed
micro-batch finds its rows already written and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import datasets as ds
from hourglass.operators import logs as lg
from hourglass.operators.dimensions import upsert as merge
from hourglass.operators.facts import stamp_time_keys
from hourglass.plans.common import HOURLY_FACT_SQL
from hourglass.session import database_folder, job_database
from hourglass.sinks.partitions import append_partitions, create_table, replace_table
from hourglass.sources.tables import SCHEMAS, table_path

LOAD_PROGRESS_STREAM_SQL = """
SELECT feed_name, max(interval_start) AS mark, count(DISTINCT dataset_id) AS datasets_loaded, max(serial) AS last_serial
FROM load_ledger WHERE load_end IS NOT NULL GROUP BY feed_name
"""


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 100, like: str | None = None) -> DataFrame:
    """A table's files as a stream, under the schema declared for ``like`` or its own name.

    The table is one file or a folder to which files are added; at most
    ``files_per_batch`` of them make a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[like or name]).option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a file; a plain path must be a folder.
    return reader.parquet(table_path(tables_dir, name).removesuffix("t") + "[t]")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _written(spark: SparkSession, table: str) -> DataFrame:
    """A table that a stream wrote to: it does so in a session of its own, so this one's view of the files is renewed."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_new(batch: DataFrame, target: str, keys: list[str]) -> None:
    """Append rows whose key the target lacks: replaying a batch adds nothing."""
    spark = batch.sparkSession
    seen = spark.table(target).select(*keys)
    new = batch.dropDuplicates(keys).join(seen, keys, "left_anti")
    append_partitions(new, target)


def put_rows(batch: DataFrame, target: str, keys: list[str]) -> None:
    """Add rows to a small table, each in place of the row that had its key.

    Of rows with one key in the same batch the one that ``arrived`` last counts.
    """
    spark = batch.sparkSession
    if "arrived" in batch.columns:
        rows = F.struct(*[c for c in batch.columns if c != "arrived"])
        batch = batch.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max_by(rows, "arrived").alias("row")).select("row.*")
    merged = merge(spark.table(target), batch.dropDuplicates(keys), keys)
    replace_table(merged, target, database_folder(spark, target.partition(".")[0], "versions"))


def load_progress_stream(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Keep each feed's load high-water mark current from the ledger stream.

    Here and in the other streams, a run with the same ``database`` goes on where the
    last one stopped.
    """
    db = job_database(spark, "progress", database)
    finished = f"{db}.finished_loads"
    cols = ["feed_name", "dataset_id", "interval_start", "serial"]
    create_table(spark, finished, _fields(cols, "load_ledger"))
    ledger = stream_table(spark, tables_dir, "load_ledger")
    done = ledger.where(F.col("load_end").isNotNull()).select(*cols)
    _run(done.writeStream.foreachBatch(lambda b, _: append_new(b, finished, cols)), database_folder(spark, db, "progress"))
    return _written(spark, finished).groupBy("feed_name").agg(
        F.max("interval_start").alias("mark"),
        F.count_distinct("dataset_id").alias("datasets_loaded"),
        F.max("serial").alias("last_serial"),
    )


def _fields(cols: list[str], name: str):
    return T.StructType([SCHEMAS[name][c] for c in cols])


STREAM_MEASURES = (
    "tot_requests", "tot_impressions", "tot_clicks", "tot_view_conversions", "tot_click_conversions",
    "tot_spend", "tot_publisher_revenue", "tot_network_revenue",
)


def streaming_hourly_rollup(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Hourly totals per feed and tenant, kept current while records stream in.

    The stream keeps running totals per (dataset, tenant) in the state store
    and upserts them into a table; hourly totals then take, per feed hour,
    only the chosen publication's totals, so a newer revision replaces the
    earlier one.  Late event times count in their dataset's hour.
    """
    db = job_database(spark, "stream_rollup", database)
    totals = f"{db}.dataset_totals"
    records = stream_table(spark, tables_dir, "feed_records")
    running = records.groupBy("dataset_id", "platform_id").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.sum(m).alias(m) for m in STREAM_MEASURES]
    )
    root = database_folder(spark, db, "versions")

    def upsert(batch: DataFrame, _epoch: int) -> None:
        if not spark.catalog.tableExists(totals):
            replace_table(batch, totals, root)
            return
        merged = merge(batch.sparkSession.table(totals), batch, ["dataset_id", "platform_id"]).checkpoint(eager=True)
        replace_table(merged, totals, root)

    _run(running.writeStream.outputMode("update").foreachBatch(upsert), database_folder(spark, db, "rollup_progress"))
    chosen = ds.latest_revisions(_static(spark, tables_dir, "feed_datasets"))
    hours = stamp_time_keys(chosen.select("dataset_id", "feed_name", F.col("start_timestamp").alias("interval_start")))
    joined = _written(spark, totals).join(hours, "dataset_id")
    return joined.groupBy("feed_name", "utc_datehour_sid", "platform_id").agg(
        F.sum("row_count").cast("long").alias("row_count"),
        *[F.sum(m).cast("decimal(28,6)" if isinstance(SCHEMAS["feed_records"][m].dataType, T.DecimalType) else "long").alias(m) for m in STREAM_MEASURES],
    )


def _static(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


FEED_STREAM_COLUMNS = ("feed_name", "dataset_id", "record_id", "utc_date_sid", "utc_hour_sid", "platform_id",
                       *STREAM_MEASURES)


def feed_load_stream(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The hourly fact load driven by a stream of arriving manifest entries.

    Each micro-batch puts its entries into the warehouse's manifest table, where an entry
    listed before takes its new status.  What should then be loaded, judged over all
    entries so far, is compared with what the ledger says is: missing publications are
    loaded in place of their feed's rows for the hour, and ones that a later entry rules
    out are taken back.  So any number of batches ends with the same rows.  Publications
    are loaded once across restarts because the ledger is written after the rows.
    """
    from hourglass.plans.loads import _warehouse, load_datasets

    wh = _warehouse(spark, "feed_stream", database)
    db = wh["fact"].partition(".")[0]
    manifest_table = f"{db}.feed_manifest"
    create_table(spark, manifest_table, SCHEMAS["feed_datasets"])

    def load(batch: DataFrame, _epoch: int) -> None:
        put_rows(batch, manifest_table, ["dataset_id"])
        # The stream's own session sees what it has just written.
        own = batch.sparkSession
        records = _static(own, tables_dir, "feed_records")
        wanted = ds.latest_revisions(own.table(manifest_table)).drop("revisions_seen")
        held = ds.held_datasets(own.table(wh["ledger"]))
        withdrawn = held.join(wanted.select("feed_name", F.col("start_timestamp").alias("interval_start")), ["feed_name", "interval_start"], "left_anti")
        owed = wanted.join(held.select("dataset_id"), "dataset_id", "left_anti")
        load_datasets(own, owed, records, wh["fact"], wh["ledger"], "feed_load_stream", withdrawn)

    arriving = stream_table(spark, tables_dir, "feed_datasets").withColumn("arrived", F.col("_metadata.file_modification_time"))
    _run(arriving.writeStream.foreachBatch(load), database_folder(spark, db, "feed_progress"))
    return _written(spark, wh["fact"]).select(*FEED_STREAM_COLUMNS)


ERROR_SCHEMA = "file_name string, line_no long, logged_at timestamp_ntz, message string, found_in long"


def log_error_tail(spark: SparkSession, tables_dir: str, database: str | None = None, log_table: str = "job_log_lines") -> DataFrame:
    """Error records of job logs that were logged since the last run.

    A log file can arrive in parts or grow between runs.  Its lines are kept, and when new
    ones come its records are read again as a whole.  Each record is kept with the run that
    found it; one whose end was missing counts as new again when it is completed.
    """
    db = job_database(spark, "log_tail", database)
    lines, reported = f"{db}.log_lines", f"{db}.reported_errors"
    create_table(spark, lines, SCHEMAS["job_log_lines"])
    create_table(spark, reported, T.StructType.fromDDL(ERROR_SCHEMA))
    run = (spark.table(reported).agg(F.max("found_in")).first()[0] or 0) + 1

    def report(batch: DataFrame, _epoch: int) -> None:
        append_new(batch, lines, ["file_name", "line_no"])
        grown = batch.sparkSession.table(lines).join(batch.select("file_name").distinct(), "file_name", "left_semi")
        known = batch.sparkSession.table(reported).select("file_name", "line_no", "message")
        new = lg.error_records(grown).join(known, ["file_name", "line_no", "message"], "left_anti")
        put_rows(new.withColumn("found_in", F.lit(run).cast("long")), reported, ["file_name", "line_no"])

    arriving = stream_table(spark, tables_dir, log_table, like="job_log_lines")
    _run(arriving.writeStream.foreachBatch(report), database_folder(spark, db, f"{log_table}_progress"))
    return _written(spark, reported).where(F.col("found_in") == run).drop("found_in")


STREAMING_HOURLY_ROLLUP_SQL = HOURLY_FACT_SQL + """
SELECT feed_name, CAST(strftime(interval_start, '%Y%m%d%H') AS INTEGER) AS utc_datehour_sid, platform_id,
       count(*) AS row_count, sum(tot_requests) AS tot_requests, sum(tot_impressions) AS tot_impressions,
       sum(tot_clicks) AS tot_clicks, sum(tot_view_conversions) AS tot_view_conversions,
       sum(tot_click_conversions) AS tot_click_conversions, sum(tot_spend) AS tot_spend,
       sum(tot_publisher_revenue) AS tot_publisher_revenue, sum(tot_network_revenue) AS tot_network_revenue
FROM fact GROUP BY ALL
"""

FEED_LOAD_STREAM_SQL = HOURLY_FACT_SQL + """
SELECT feed_name, dataset_id, record_id, CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid, platform_id, tot_requests, tot_impressions, tot_clicks,
       tot_view_conversions, tot_click_conversions, tot_spend, tot_publisher_revenue, tot_network_revenue
FROM fact
"""
