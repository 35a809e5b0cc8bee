"""The hourly fact load: owed publications into hour partitions, with a ledger.

One run loads every owed publication in one plan: it rewrites each touched
hour partition with the new rows plus the rows other feeds already hold for
that hour, appends one ledger row per loaded dataset (datasets without parts
included), and re-rolls the UTC days and months the batch closes or reopens.
Rerunning after a stop loads exactly what the ledger does not record as
finished, so the final table equals one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import timekeys as tk
from hourglass.operators import datasets as ds
from hourglass.operators import rollup as ru
from hourglass.operators.facts import FACT_COLUMNS, assign_keys, attach_datasets, stamp_time_keys
from hourglass.plans.common import HOURLY_FACT_SQL, table
from hourglass.session import job_database, scratch_database
from hourglass.sinks.partitions import (
    append_partitions,
    clear_partitions,
    create_table,
    listed_values,
    overwrite_dynamic_partitions,
)
from hourglass.sources.tables import SCHEMAS

HOUR_KEYS = ["utc_date_sid", "utc_hour_sid"]
LOADED_FACT_COLUMNS = ("rowid", *FACT_COLUMNS)


def fact_table_schema() -> T.StructType:
    fields = {
        "rowid": T.LongType(),
        "utc_date_sid": T.IntegerType(),
        "utc_hour_sid": T.IntegerType(),
        "feed_name": T.StringType(),
        "utc_timestamp": T.TimestampNTZType(),
    }
    src = SCHEMAS["feed_records"]
    cols = []
    for name in LOADED_FACT_COLUMNS:
        if name in HOUR_KEYS:
            continue
        cols.append(T.StructField(name, fields.get(name) or src[name].dataType))
    return T.StructType(cols + [T.StructField(k, T.IntegerType()) for k in HOUR_KEYS])


def _fact_rows(records: DataFrame, datasets: DataFrame) -> DataFrame:
    rows = stamp_time_keys(attach_datasets(records, datasets)).withColumnRenamed("event_time", "utc_timestamp")
    return rows.select(*FACT_COLUMNS)


def load_datasets(
    spark: SparkSession,
    to_load: DataFrame,
    records: DataFrame,
    fact_table: str,
    ledger_table: str,
    job_name: str,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Load ``to_load`` (manifest rows) into the fact table and record them.

    ``withdrawn`` are ledger rows of datasets that must leave the fact.  Each gets a new
    ledger row without an end, so that its feed hour counts as not loaded.

    Returns one row per loaded dataset with its landed row count.  Every
    touched hour is rewritten as a whole: new rows plus the rows of feeds not
    loaded for that hour, so reruns are idempotent and the other feed of a
    shared table keeps its rows.
    """
    batch = to_load.checkpoint(eager=True)
    hours = stamp_time_keys(batch.withColumnRenamed("start_timestamp", "interval_start")).select(
        "feed_name", *HOUR_KEYS
    )
    new_rows = _fact_rows(records, batch)
    if withdrawn is not None:
        withdrawn = withdrawn.checkpoint(eager=True)
        hours = hours.unionByName(stamp_time_keys(withdrawn).select("feed_name", *HOUR_KEYS))
    current = spark.table(fact_table)
    current_max = current.agg(F.max("rowid")).first()[0] or 0
    keyed = assign_keys(new_rows, current_max=current_max)
    touched = hours.select(*HOUR_KEYS).distinct()
    others = current.join(touched, HOUR_KEYS, "left_semi").join(
        hours, ["feed_name", *HOUR_KEYS], "left_anti"
    )
    merged = keyed.select(*LOADED_FACT_COLUMNS).unionByName(others.select(*LOADED_FACT_COLUMNS))
    merged = merged.checkpoint(eager=True)
    overwrite_dynamic_partitions(merged, fact_table)
    # Hours left without any row (a republish that emptied its only feed)
    # are dropped: a dynamic overwrite would keep their old files.
    emptied = hours.select(*HOUR_KEYS).distinct().join(merged.select(*HOUR_KEYS).distinct(), HOUR_KEYS, "left_anti")
    clear_partitions(spark, fact_table, [row.asDict() for row in emptied.collect()])

    landed = records.join(batch.select("dataset_id"), "dataset_id", "left_semi").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    summary = batch.join(landed, "dataset_id", "left").withColumn(
        "rows_loaded", F.coalesce("rows_loaded", F.lit(0)).cast("long")
    )
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger_max = spark.table(ledger_table).agg(F.max("ledger_id")).first()[0] or 0
    recorded = summary.select(
        F.lit(job_name).alias("job_name"),
        "feed_name",
        F.col("start_timestamp").alias("interval_start"),
        "serial",
        "dataset_id",
        "revision",
        "record_count",
        "data_size",
        F.lit(now).cast("timestamp_ntz").alias("load_start"),
        F.lit(now).cast("timestamp_ntz").alias("load_end"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
    )
    if withdrawn is not None:
        ended = {"load_start": F.lit(now), "load_end": F.lit(None), "created_at": F.lit(now)}
        ended = {name: value.cast("timestamp_ntz") for name, value in ended.items()}
        recorded = recorded.unionByName(withdrawn.withColumns({"job_name": F.lit(job_name), **ended}).select(recorded.columns))
    entries = assign_keys(recorded, current_max=ledger_max, out_col="ledger_id")
    append_partitions(entries.select(*SCHEMAS["load_ledger"].fieldNames()), ledger_table)
    return summary


def _daily_totals(fact: DataFrame) -> DataFrame:
    measures = [c for c in fact.columns if ru.is_measure(c)]
    rows = fact.withColumn("interval_start", tk.sid_to_date("utc_date_sid").cast("timestamp_ntz"))
    return ru.rollup_utc_day(rows.select("interval_start", *ru.ROLLUP_KEYS, *measures), measures=measures)


def refresh_rollups(spark: SparkSession, fact_table: str, due: DataFrame, daily_table: str, monthly_table: str) -> None:
    """Recompute the due UTC days from the fact table, and the due months from all their days.

    Every loaded day of a due month must be in the fact; days missing from the daily
    table, of hours loaded before they were due, are added for the sum.  The periods are
    few and go to the rows: shuffled on them, all rows of a month would meet in one task.
    """
    days = due.where(F.col("grain") == "day").select(F.col("period_sid").alias("utc_date_sid")).distinct()
    months = due.where(F.col("grain") == "month").select(F.col("period_sid").alias("utc_month_sid")).distinct()
    near_months = F.broadcast(months)
    fact = spark.table(fact_table)
    in_due_month = tk.month_sid(tk.sid_to_date("utc_date_sid").cast("timestamp_ntz")) == months["utc_month_sid"]
    unrolled = fact.join(near_months, in_due_month, "left_semi").select("utc_date_sid").distinct()
    unrolled = unrolled.join(spark.table(daily_table).select("utc_date_sid").distinct(), "utc_date_sid", "left_anti")
    refreshed = days.unionByName(unrolled).distinct()
    overwrite_dynamic_partitions(_daily_totals(fact.join(F.broadcast(refreshed), "utc_date_sid", "left_semi")), daily_table)
    _clear_empty(spark, fact_table, daily_table, "utc_date_sid", days)
    month_rows = spark.table(daily_table).join(
        near_months, tk.month_sid("utc_rollup_date") == months["utc_month_sid"], "left_semi"
    )
    overwrite_dynamic_partitions(ru.rollup_utc_month(month_rows), monthly_table)
    held = {int(day) // 100 * 100 + 1 for day in listed_values(spark, daily_table, "utc_date_sid")}
    clear_partitions(spark, monthly_table, [r.asDict() for r in months.collect() if r["utc_month_sid"] not in held])


def _clear_empty(spark: SparkSession, source: str, target: str, key: str, due: DataFrame) -> None:
    """Drop the due partitions of ``target`` for which ``source`` has no partition any more."""
    held = listed_values(spark, source, key)
    clear_partitions(spark, target, [r.asDict() for r in due.collect() if str(r[key]) not in held])


def _warehouse(spark: SparkSession, label: str, database: str | None = None) -> dict:
    db = job_database(spark, label, database)
    names = {
        "fact": f"{db}.hourly_fact",
        "ledger": f"{db}.load_ledger",
        "daily": f"{db}.utc_daily",
        "monthly": f"{db}.utc_monthly",
    }
    create_table(spark, names["fact"], fact_table_schema(), HOUR_KEYS)
    create_table(spark, names["ledger"], SCHEMAS["load_ledger"])
    measures = [(m, SCHEMAS["feed_records"][m].dataType) for m in SCHEMAS["feed_records"].fieldNames() if ru.is_measure(m)]

    def rollup_schema(period: str) -> T.StructType:
        sums = [
            T.StructField(m, T.DecimalType(28, 6) if isinstance(t, T.DecimalType) else T.LongType())
            for m, t in measures
        ]
        keys = [T.StructField(k, SCHEMAS["feed_records"][k].dataType) for k in ru.ROLLUP_KEYS]
        return T.StructType([T.StructField("utc_rollup_date", T.TimestampNTZType()), *keys, *sums,
                             T.StructField(period, T.IntegerType())])

    create_table(spark, names["daily"], rollup_schema("utc_date_sid"), ["utc_date_sid"])
    create_table(spark, names["monthly"], rollup_schema("utc_month_sid"), ["utc_month_sid"])
    return names


def run_load(spark: SparkSession, tables_dir: str, wh: dict, job_name: str = "hourly_fact_load") -> DataFrame:
    """One load run against warehouse tables ``wh``; returns the loaded datasets."""
    manifest = table(spark, tables_dir, "feed_datasets")
    records = table(spark, tables_dir, "feed_records")
    ledger = spark.table(wh["ledger"])
    due = ds.due_periods(manifest, ledger).checkpoint(eager=True)
    owed = ds.owed_datasets(ds.latest_revisions(manifest), ledger)
    loaded = load_datasets(spark, owed, records, wh["fact"], wh["ledger"], job_name)
    refresh_rollups(spark, wh["fact"], due, wh["daily"], wh["monthly"])
    return loaded


def _restore_ledger(spark: SparkSession, tables_dir: str, wh: dict) -> None:
    """Start from the recorded ledger, and the rows of the datasets it finished.

    Tables that an earlier run has filled are left as they are.
    """
    if not spark.table(wh["ledger"]).isEmpty():
        return
    ledger = table(spark, tables_dir, "load_ledger")
    append_partitions(ledger, wh["ledger"])
    manifest = table(spark, tables_dir, "feed_datasets")
    chosen = ds.latest_revisions(manifest)
    finished = chosen.join(ledger.where(F.col("load_end").isNotNull()).select("dataset_id").distinct(), "dataset_id", "left_semi")
    rows = assign_keys(_fact_rows(table(spark, tables_dir, "feed_records"), finished), current_max=0)
    overwrite_dynamic_partitions(rows.select(*LOADED_FACT_COLUMNS), wh["fact"])
    # The days so far are rolled up too: months are summed from them.
    overwrite_dynamic_partitions(_daily_totals(spark.table(wh["fact"])), wh["daily"])


def hourly_feed_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load every owed hourly publication into the hourly fact and return the table.

    With ``database``, the tables there are kept from run to run, and each run takes up
    what was published since the last.
    """
    wh = _warehouse(spark, "feed_load", database)
    _restore_ledger(spark, tables_dir, wh)
    run_load(spark, tables_dir, wh)
    return spark.table(wh["fact"]).select(*LOADED_FACT_COLUMNS)


# Every column of the loaded fact but ``rowid``, whose values are open.
HOURLY_FEED_LOAD_ROWS_SQL = HOURLY_FACT_SQL + """
SELECT CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid, feed_name, dataset_id, record_id,
       event_time AS utc_timestamp, platform_id, ad_unit_nk, line_item_nk, advertiser_account_nk, deal_nk,
       carrier_codes, device_type, tot_requests, tot_impressions, tot_clicks, tot_view_conversions,
       tot_click_conversions, tot_spend, tot_publisher_revenue, tot_network_revenue, currency
FROM fact
"""


def resume_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the load after a stop: load exactly the unfinished publications.

    A second run right after finds nothing owed, which shows the resume is
    idempotent.
    """
    wh = _warehouse(spark, "resume")
    _restore_ledger(spark, tables_dir, wh)
    loaded = run_load(spark, tables_dir, wh, job_name="hourly_fact_resume").checkpoint(eager=True)
    again = run_load(spark, tables_dir, wh, job_name="hourly_fact_resume")
    if again.limit(1).count():
        raise RuntimeError("a second resume found more work; the ledger was not updated")
    order = Window.partitionBy("feed_name").orderBy("serial")
    return loaded.select(
        "feed_name",
        "dataset_id",
        "serial",
        F.col("start_timestamp").alias("interval_start"),
        "revision",
        "record_count",
        "rows_loaded",
        F.row_number().over(order).cast("int").alias("load_order"),
    )


RESUME_FEED_LOAD_SQL = HOURLY_FACT_SQL.split(", fact AS")[0] + """
, owed AS (SELECT * FROM chosen WHERE dataset_id NOT IN (SELECT dataset_id FROM load_ledger WHERE load_end IS NOT NULL))
, landed AS (SELECT dataset_id, count(*) AS n FROM feed_records GROUP BY dataset_id)
SELECT o.feed_name, o.dataset_id, o.serial, o.start_timestamp AS interval_start, o.revision, o.record_count,
       CAST(coalesce(l.n, 0) AS BIGINT) AS rows_loaded,
       CAST(row_number() OVER (PARTITION BY o.feed_name ORDER BY o.serial) AS INTEGER) AS load_order
FROM owed o LEFT JOIN landed l ON o.dataset_id = l.dataset_id
"""


def partner_feed(feed: F.Column) -> F.Column:
    """The other feed of a shard: traffic pairs with conversions and back."""
    return F.when(feed.startswith("imp_traffic_"), F.regexp_replace(feed, "^imp_traffic_", "imp_conv_")).when(
        feed.startswith("imp_conv_"), F.regexp_replace(feed, "^imp_conv_", "imp_traffic_")
    )


SHARED_COLUMNS = ("republish_dataset_id", "feed_name", "dataset_id", "record_id", "interval_start",
                  "tot_view_conversions", "tot_click_conversions", "tot_impressions", "tot_spend")


def shared_fact_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each republished shared hour: the republish plus the partner feed's kept rows."""
    manifest = table(spark, tables_dir, "feed_datasets")
    records = table(spark, tables_dir, "feed_records")
    chosen = ds.latest_revisions(manifest)
    reps = chosen.where(F.col("revision") > 1).select(
        F.col("dataset_id").alias("republish_dataset_id"),
        F.col("feed_name").alias("_rep_feed"),
        F.col("start_timestamp").alias("_start"),
    )
    partners = chosen.select("dataset_id", "feed_name", F.col("start_timestamp").alias("_start"))
    own = reps.join(records, reps["republish_dataset_id"] == records["dataset_id"]).withColumn(
        "feed_name", F.col("_rep_feed")
    )
    pairs = reps.join(
        partners, (partner_feed(reps["_rep_feed"]) == partners["feed_name"]) & (reps["_start"] == partners["_start"])
    ).select("republish_dataset_id", "_rep_feed", reps["_start"], "dataset_id", "feed_name")
    partner_rows = pairs.join(records, "dataset_id")
    traffic_rep = F.col("_rep_feed").startswith("imp_traffic_")
    total = F.coalesce("tot_view_conversions", F.lit(0)) + F.coalesce("tot_click_conversions", F.lit(0))
    kept = partner_rows.where(F.when(traffic_rep, total > 0).otherwise(total == 0))
    cols = [F.col(c) for c in ("republish_dataset_id", "feed_name", "dataset_id", "record_id")] + [
        F.col("_start").alias("interval_start"),
        *[F.col(c) for c in ("tot_view_conversions", "tot_click_conversions", "tot_impressions", "tot_spend")],
    ]
    result = own.select(*cols).unionByName(kept.select(*cols)).checkpoint(eager=True)
    # Rewrite only the republished hours of a shared fact table.
    db = scratch_database(spark, "shared_fact")
    shared = f"{db}.shared_hours"
    staged = stamp_time_keys(result).drop("utc_datehour_sid", "utc_month_sid")
    create_table(spark, shared, staged.schema, HOUR_KEYS)
    overwrite_dynamic_partitions(staged, shared)
    return spark.table(shared).select(*SHARED_COLUMNS)


SHARED_FACT_REPUBLISH_SQL = HOURLY_FACT_SQL.split(", fact AS")[0] + """
, reps AS (SELECT dataset_id AS rid, feed_name AS rfeed, start_timestamp AS st FROM chosen WHERE revision > 1)
, own AS (
    SELECT reps.rid AS republish_dataset_id, reps.rfeed AS feed_name, r.dataset_id, r.record_id, reps.st AS interval_start,
           r.tot_view_conversions, r.tot_click_conversions, r.tot_impressions, r.tot_spend
    FROM reps JOIN feed_records r ON r.dataset_id = reps.rid
)
, partner AS (
    SELECT reps.rid AS republish_dataset_id, c.feed_name, r.dataset_id, r.record_id, reps.st AS interval_start,
           r.tot_view_conversions, r.tot_click_conversions, r.tot_impressions, r.tot_spend, reps.rfeed
    FROM reps JOIN chosen c ON c.start_timestamp = reps.st AND c.feed_name = CASE
            WHEN starts_with(reps.rfeed, 'imp_traffic_') THEN replace(reps.rfeed, 'imp_traffic_', 'imp_conv_')
            WHEN starts_with(reps.rfeed, 'imp_conv_') THEN replace(reps.rfeed, 'imp_conv_', 'imp_traffic_') END
    JOIN feed_records r ON r.dataset_id = c.dataset_id
)
SELECT * FROM own
UNION ALL
SELECT republish_dataset_id, feed_name, dataset_id, record_id, interval_start, tot_view_conversions,
       tot_click_conversions, tot_impressions, tot_spend
FROM partner
WHERE CASE WHEN starts_with(rfeed, 'imp_traffic_')
           THEN coalesce(tot_view_conversions, 0) + coalesce(tot_click_conversions, 0) > 0
           ELSE coalesce(tot_view_conversions, 0) + coalesce(tot_click_conversions, 0) = 0 END
"""


def date_range_reload(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-03-20", last_day: str = "2024-03-31", database: str | None = None
) -> DataFrame:
    """Load a range of UTC days again, loaded before or not, and leave all other hours as they are.

    Returns each feed hour's dataset after the run, whether it was loaded just now, and its
    rows and spend.  An hour without a loadable publication keeps what it holds.
    """
    wh = _warehouse(spark, "reload", database)
    manifest, records = table(spark, tables_dir, "feed_datasets"), table(spark, tables_dir, "feed_records")
    if spark.table(wh["ledger"]).isEmpty():
        append_partitions(table(spark, tables_dir, "load_ledger"), wh["ledger"])
        rows = _fact_rows(records, manifest.join(_held(spark.table(wh["ledger"])), "dataset_id", "left_semi"))
        overwrite_dynamic_partitions(assign_keys(rows, current_max=0).select(*LOADED_FACT_COLUMNS), wh["fact"])
    held = _held(spark.table(wh["ledger"])).checkpoint(eager=True)
    wanted = F.to_date("start_timestamp").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    asked = ds.latest_revisions(manifest).where(wanted)
    load_datasets(spark, asked, records, wh["fact"], wh["ledger"], "date_range_reload")
    days = asked.select(F.lit("day").alias("grain"), tk.date_sid("start_timestamp").alias("period_sid"))
    months = asked.select(F.lit("month").alias("grain"), tk.month_sid("start_timestamp").alias("period_sid"))
    refresh_rollups(spark, wh["fact"], days.unionByName(months).distinct(), wh["daily"], wh["monthly"])
    reloaded = asked.select("feed_name", "start_timestamp", F.col("dataset_id").alias("new_id"))
    hours = held.join(reloaded, ["feed_name", "start_timestamp"], "full").select(
        "feed_name", "start_timestamp", F.coalesce("new_id", "dataset_id").alias("dataset_id"), F.col("new_id").isNotNull().alias("reloaded")
    )
    totals = spark.table(wh["fact"]).groupBy("dataset_id").agg(F.count("*").alias("row_count"), F.sum("tot_spend").cast("decimal(28,6)").alias("tot_spend"))
    return hours.join(totals, "dataset_id", "left").select(
        "feed_name", "start_timestamp", "dataset_id", "reloaded", F.coalesce("row_count", F.lit(0)).alias("row_count"), "tot_spend"
    )


def _held(ledger: DataFrame) -> DataFrame:
    """Per feed hour, the dataset of the highest serial whose load was finished."""
    hours = ledger.where("load_end IS NOT NULL").groupBy("feed_name", F.col("interval_start").alias("start_timestamp"))
    return hours.agg(F.max_by("dataset_id", "serial").alias("dataset_id"))


DATE_RANGE_RELOAD_SQL = HOURLY_FACT_SQL + """
, held AS (
    SELECT feed_name, interval_start AS start_timestamp, arg_max(dataset_id, serial) AS dataset_id
    FROM load_ledger WHERE load_end IS NOT NULL GROUP BY ALL
), asked AS (
    SELECT feed_name, start_timestamp, dataset_id AS new_id FROM chosen
    WHERE CAST(start_timestamp AS DATE) BETWEEN DATE '2024-03-20' AND DATE '2024-03-31'
), hours AS (
    SELECT feed_name, start_timestamp, coalesce(new_id, dataset_id) AS dataset_id, new_id IS NOT NULL AS reloaded
    FROM held FULL JOIN asked USING (feed_name, start_timestamp)
), totals AS (
    SELECT dataset_id, count(*) AS row_count, sum(tot_spend) AS tot_spend FROM feed_records GROUP BY ALL
)
SELECT feed_name, start_timestamp, dataset_id, reloaded, coalesce(row_count, 0) AS row_count, tot_spend
FROM hours LEFT JOIN totals USING (dataset_id)
"""
