"""Loads that go on day after day on the same standing tables.

A run sees the manifest as it stood at the end of its date.  It loads what is newer than
the feed hours' present datasets, each hour of a feed being one partition of the fact,
and rolls up the days that the load completes or reopens.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import timekeys as tk
from hourglass.operators import datasets as ds
from hourglass.operators import rollup as ru
from hourglass.operators.facts import stamp_time_keys
from hourglass.plans.common import table
from hourglass.plans.rollups import FACT_MEASURES
from hourglass.session import job_database
from hourglass.sinks.partitions import append_partitions, clear_partitions, create_table, listed_values, overwrite_dynamic_partitions
from hourglass.sources.tables import SCHEMAS

HOUR_PARTITIONS = ["utc_date_sid", "utc_hour_sid", "feed_name"]
LOADED = "run_date_sid int, feed_name string, start_timestamp timestamp_ntz, dataset_id long, serial long, row_count long, tot_spend decimal(28,6)"


def new_publications(manifest: DataFrame, ledger: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The datasets that runs on ``dates``, one after another, take up: those newer than what their feed hour then holds.

    A run sees the entries created by the end of its date.  An entry is taken up by the first
    run that sees it or by none, as later runs only see more that is newer or not ready.  So
    one pass over the manifest serves all runs.
    """
    runs = F.array(*[F.lit(d) for d in sorted(dates)])
    seen = manifest.withColumn("run", F.array_min(F.filter(runs, lambda d: d >= F.to_date("date_created")))).where("run IS NOT NULL")
    cuts = seen.groupBy("feed_name", "run").agg(F.min(F.when(F.col("status") != ds.READY, F.col("listing_pos"))).alias("cut"))
    cuts = cuts.withColumn("cut", F.min("cut").over(Window.partitionBy("feed_name").orderBy("run")))
    usable = seen.join(cuts, ["feed_name", "run"]).where("cut IS NULL OR listing_pos < cut")
    hour = ["feed_name", "start_timestamp"]
    best = usable.groupBy(*hour, "run").agg(F.max_by("dataset_id", F.struct("serial", "listing_pos")).alias("dataset_id"), F.max("serial").alias("serial"))
    earlier = Window.partitionBy(*hour).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    held = ledger.groupBy(*hour).agg(F.max("serial").alias("held"))
    best = best.withColumn("before", F.max("serial").over(earlier)).join(held, hour, "left").withColumn("held", F.greatest("held", "before"))
    return best.where("held IS NULL OR serial > held").select(tk.date_sid("run").alias("run_date_sid"), *hour, "dataset_id", "serial")


class Load(NamedTuple):
    """What one run takes up."""

    run_date_sid: int
    planned: DataFrame  # the ledger's new rows, those of all planned runs
    ids: tuple[int, int]  # the lowest and highest dataset
    emptied: list[dict]  # hours whose new dataset has no rows
    touched: set[dt.date]  # UTC days of its hours
    known: set[dt.date]  # UTC days of hours loaded before
    before: dt.datetime | None  # end of the latest hour loaded before
    after: dt.datetime  # end of the latest hour loaded then

    @property
    def rows(self) -> DataFrame:
        """The ledger's new rows of this run."""
        return self.planned.where(F.col("run_date_sid") == self.run_date_sid)


class StandingFact:
    """The hourly fact of one database with its ledger, kept from run to run."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str, database: str | None):
        self.spark, self.database = spark, job_database(spark, label, database)
        self.manifest, self.records = (table(spark, tables_dir, name) for name in ("feed_datasets", "feed_records"))
        self.fact, self.ledger = f"{self.database}.hourly_fact", f"{self.database}.loaded_datasets"
        columns = [SCHEMAS["feed_records"][c] for c in ("dataset_id", "record_id", *ru.ROLLUP_KEYS, *FACT_MEASURES)]
        keys = [T.StructField(k, T.StringType() if k == "feed_name" else T.IntegerType()) for k in HOUR_PARTITIONS]
        self.schema = T.StructType(columns + keys)
        create_table(spark, self.fact, self.schema, HOUR_PARTITIONS)
        create_table(spark, self.ledger, T.StructType.fromDDL(LOADED))

    def dates(self) -> list[dt.date]:
        """Every date from the manifest's first publication to its last."""
        first, last = self.manifest.agg(F.to_date(F.min("date_created")), F.to_date(F.max("date_created"))).first()
        return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)] if first else []

    def plan(self, dates: list[dt.date] | None) -> list[Load]:
        """The loads of the runs on ``dates``, by default all, without those that find nothing new."""
        dates = self.dates() if dates is None else dates
        if not dates:
            return []
        ledger, day = self.spark.table(self.ledger), F.to_date("start_timestamp")
        new = new_publications(self.manifest, ledger, dates).checkpoint(eager=True)
        runs = new.groupBy("run_date_sid").agg(
            F.min("dataset_id").alias("low"), F.max("dataset_id").alias("high"), F.max("start_timestamp").alias("last"), F.collect_set(day).alias("days")
        ).orderBy("run_date_sid").collect()
        if not runs:
            return []
        # The range of ids lets Parquet skip the records of earlier loads.
        records = self.records.where(F.col("dataset_id").between(min(r["low"] for r in runs), max(r["high"] for r in runs)))
        sizes = records.groupBy("dataset_id").agg(F.count("*").alias("row_count"), F.sum("tot_spend").cast("decimal(28,6)").alias("tot_spend"))
        rows = new.join(sizes, "dataset_id", "left").fillna(0, ["row_count"]).select(T.StructType.fromDDL(LOADED).names).coalesce(1).checkpoint(eager=True)
        emptied: dict[int, list[dict]] = {}
        for hour in self._hours(rows.where("row_count = 0")).select("run_date_sid", *HOUR_PARTITIONS).collect():
            emptied.setdefault(hour["run_date_sid"], []).append({k: hour[k] for k in HOUR_PARTITIONS})
        last, known = ledger.agg(F.max("start_timestamp"), F.collect_set(day)).first()
        before, known, loads = last and last + dt.timedelta(hours=1), set(known), []
        for r in runs:
            after, run = max(filter(None, (before, r["last"] + dt.timedelta(hours=1)))), r["run_date_sid"]
            loads.append(Load(run, rows, (r["low"], r["high"]), emptied.get(run, []), set(r["days"]), known, before, after))
            before, known = after, known | set(r["days"])
        return loads

    @staticmethod
    def _hours(rows: DataFrame) -> DataFrame:
        return stamp_time_keys(rows.withColumnRenamed("start_timestamp", "interval_start"))

    def load(self, load: Load) -> None:
        """Replace the load's feed hours in the fact."""
        hours = self._hours(load.rows).select("dataset_id", *HOUR_PARTITIONS)
        rows = self.records.where(F.col("dataset_id").between(*load.ids)).join(F.broadcast(hours), "dataset_id")
        overwrite_dynamic_partitions(rows.select(self.schema.names), self.fact)
        # An overwrite leaves an hour without new rows as it was.
        clear_partitions(self.spark, self.fact, load.emptied)

    def record(self, load: Load) -> None:
        """Write the load to the ledger.  This comes last, so that a run that was stopped loads the same again."""
        append_partitions(load.rows, self.ledger)


def _roll_up(fact: StandingFact, load: Load) -> None:
    """Rewrite the UTC days, and their months, that a load completes or that were complete and changed."""
    spark = fact.spark

    def ended(day: dt.date, at: dt.datetime | None) -> bool:
        return at is not None and dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) <= at

    due = sorted(d for d in load.touched | load.known if ended(d, load.after) and (d in load.touched or not ended(d, load.before)))
    daily, monthly = f"{fact.database}.utc_daily", f"{fact.database}.utc_monthly"
    days = [int(d.strftime("%Y%m%d")) for d in due]
    totals = spark.table(fact.fact).where(F.col("utc_date_sid").isin(days))
    totals = ru.rollup_utc_day(totals.withColumn("interval_start", tk.sid_to_date("utc_date_sid")), measures=list(FACT_MEASURES))
    create_table(spark, daily, T.StructType([f for f in totals.schema if f.name != "utc_date_sid"] + [totals.schema["utc_date_sid"]]), ["utc_date_sid"])
    if days:
        overwrite_dynamic_partitions(totals, daily)
        held = listed_values(spark, fact.fact, "utc_date_sid")
        clear_partitions(spark, daily, [{"utc_date_sid": d} for d in days if str(d) not in held])
    # A month is summed from its days once its last day has ended.
    months = {d.replace(day=1) for d in due}
    months = [int(m.strftime("%Y%m%d")) for m in months if ended((m + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1), load.after)]
    in_month = (F.floor(F.col("utc_date_sid") / 100) * 100 + 1).isin(months)
    sums = ru.rollup_utc_month(spark.table(daily).where(in_month))
    create_table(spark, monthly, T.StructType([f for f in sums.schema if f.name != "utc_month_sid"] + [sums.schema["utc_month_sid"]]), ["utc_month_sid"])
    if months:
        overwrite_dynamic_partitions(sums, monthly)
        held = {int(d) // 100 * 100 + 1 for d in listed_values(spark, daily, "utc_date_sid")}
        clear_partitions(spark, monthly, [{"utc_month_sid": m} for m in months if m not in held])


DAY_STATES = "run_date_sid int, feed_name string, utc_date_sid int, day_rows long, day_spend decimal(28,6)"


def successive_daily_loads(spark: SparkSession, tables_dir: str, database: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Run the feed load for one date after another, each taking up only what was published since the last.

    ``dates`` are by default all on which something was published.  With ``database`` the
    tables are kept, and a date that has run before loads nothing.  Returns, per run, feed
    and UTC day, what was loaded and what the day then held.
    """
    fact = StandingFact(spark, tables_dir, "daily_loads", database)
    states = f"{fact.database}.day_states"
    create_table(spark, states, T.StructType.fromDDL(DAY_STATES))
    day = tk.date_sid("start_timestamp").alias("utc_date_sid")
    for load in fact.plan(dates):
        fact.load(load)
        _roll_up(fact, load)
        days = [int(d.strftime("%Y%m%d")) for d in sorted(load.touched)]
        held = spark.table(fact.fact).where(F.col("utc_date_sid").isin(days)).select("feed_name", "utc_date_sid", "tot_spend", F.lit(1).alias("row"))
        # The load's own rows name the days that changed, also those left without rows.
        changed = load.rows.select("run_date_sid", "feed_name", day, F.lit(0).alias("row"))
        state = held.unionByName(changed, allowMissingColumns=True).groupBy("feed_name", "utc_date_sid").agg(
            F.max("run_date_sid").alias("run_date_sid"), F.sum("row").alias("day_rows"), F.sum("tot_spend").cast("decimal(28,6)").alias("day_spend")
        )
        append_partitions(state.where("run_date_sid IS NOT NULL"), states)
        fact.record(load)
    runs = spark.table(fact.ledger).groupBy("run_date_sid", "feed_name", day).agg(
        F.count("*").alias("datasets_loaded"), F.sum("row_count").alias("rows_loaded")
    )
    # Of a run that was stopped and repeated, the same state is stored twice.
    return runs.join(spark.table(states).distinct(), ["run_date_sid", "feed_name", "utc_date_sid"]).select(
        "run_date_sid", "feed_name", "utc_date_sid", "datasets_loaded", "rows_loaded", "day_rows", "day_spend"
    )


SUCCESSIVE_DAILY_LOADS_SQL = """
WITH runs AS (
    SELECT CAST(unnest(generate_series(min(CAST(date_created AS DATE)), max(CAST(date_created AS DATE)), INTERVAL 1 DAY)) AS DATE) AS run
    FROM feed_datasets
), seen AS (
    SELECT run, d.*, min(CASE WHEN status <> 'READY' THEN listing_pos END) OVER (PARTITION BY run, feed_name) AS cut
    FROM runs JOIN feed_datasets d ON d.date_created < run + INTERVAL 1 DAY
), best AS (
    SELECT run, feed_name, start_timestamp, max(serial) AS serial FROM seen WHERE cut IS NULL OR listing_pos < cut GROUP BY ALL
), held AS (
    SELECT run, feed_name, start_timestamp, serial,
           max(serial) OVER (PARTITION BY feed_name, start_timestamp ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM best
), loads AS (
    SELECT h.run, h.feed_name, h.start_timestamp, h.serial, d.dataset_id
    FROM held h JOIN feed_datasets d USING (feed_name, start_timestamp, serial) WHERE before IS NULL OR h.serial > before
), sums AS (
    SELECT dataset_id, count(*) AS n, sum(tot_spend) AS spend FROM feed_records GROUP BY 1
), changed AS (
    SELECT run, feed_name, CAST(start_timestamp AS DATE) AS day, count(*) AS datasets_loaded, coalesce(sum(n), 0) AS rows_loaded
    FROM loads LEFT JOIN sums USING (dataset_id) GROUP BY ALL
), present AS (
    SELECT c.run, c.feed_name, c.day, l.start_timestamp, arg_max(l.dataset_id, l.serial) AS dataset_id
    FROM changed c JOIN loads l ON l.feed_name = c.feed_name AND CAST(l.start_timestamp AS DATE) = c.day AND l.run <= c.run GROUP BY ALL
), states AS (
    SELECT run, feed_name, day, coalesce(sum(n), 0) AS day_rows, sum(spend) AS day_spend
    FROM present LEFT JOIN sums USING (dataset_id) GROUP BY ALL
)
SELECT CAST(strftime(run, '%Y%m%d') AS INTEGER) AS run_date_sid, feed_name, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       datasets_loaded, rows_loaded, day_rows, day_spend
FROM changed JOIN states USING (run, feed_name, day)
"""


LOCAL_RUNS = "run_date_sid int, platform_timezone string, instance_date_sid int, reopened boolean, row_count long, tot_spend decimal(28,6)"
ZONE_DAY = ["instance_date_sid", "platform_timezone"]


def due_local_days(hours: DataFrame, zones: list[str], loads: list[Load]) -> DataFrame:
    """Per load, the local days that are complete and either hold a new hour or were not complete before.

    ``hours`` are all loaded hours (start_timestamp) with their load's run_date_sid, 0 for
    those from before.  A day is complete once it has ended in its zone by the end of the
    latest loaded hour.  ``utc_hours`` are the day's hours (utc_date_sid, utc_hour_sid).
    """
    spans = hours.sparkSession.createDataFrame([(x.run_date_sid, x.before, x.after) for x in loads], "run int, before timestamp_ntz, after timestamp_ntz")
    zoned = hours.withColumn("platform_timezone", F.explode(F.array(*map(F.lit, zones))))
    local = F.to_date(tk.utc_to_local("start_timestamp", "platform_timezone"))
    hour = F.struct(tk.date_sid("start_timestamp").alias("utc_date_sid"), tk.hour_sid("start_timestamp").alias("utc_hour_sid"))
    days = zoned.groupBy("platform_timezone", local.alias("day")).agg(
        F.collect_set("run_date_sid").alias("runs"), F.min("run_date_sid").alias("first"), F.collect_set(hour).alias("utc_hours")
    ).withColumns({"end": tk.local_day_end_utc("day", "platform_timezone"), "month_end": tk.local_month_end_utc("day", "platform_timezone")})
    due = days.join(F.broadcast(spans), F.expr("first <= run AND end <= after AND (array_contains(runs, run) OR before IS NULL OR end > before)"))
    return due.select(
        F.col("run").alias("run_date_sid"), "platform_timezone", tk.date_sid("day").alias("instance_date_sid"),
        F.expr("coalesce(end <= before, false)").alias("reopened"), F.expr("month_end <= after").alias("month_ended"), "utc_hours",
    )


def _roll_up_local(fact: StandingFact, tenants: DataFrame, due: DataFrame, days: list[Row], after: dt.datetime) -> dict[tuple, Row]:
    """Rewrite the due local days and the complete months that hold them; returns the totals of the days with rows."""
    spark, daily, monthly = fact.spark, f"{fact.database}.local_daily", f"{fact.database}.local_monthly"
    measures = ["tot_rows", *FACT_MEASURES]
    rows = spark.table(fact.fact).where(F.col("utc_date_sid").isin(sorted({d for day in days for d in day["utc_dates"]})))
    # The hours of the due days are few, so rows of other days go before anything is shuffled.
    hours = due.select(*ZONE_DAY, F.inline("utc_hours"))
    zoned = ru.attach_zone(rows.withColumn("tot_rows", F.lit(1).cast("long")), tenants).join(F.broadcast(hours), ["utc_date_sid", "utc_hour_sid", "platform_timezone"])
    totals = zoned.groupBy(*ru.ROLLUP_KEYS, *ZONE_DAY).agg(*ru.sum_measures(measures))
    create_table(spark, daily, totals.schema, ZONE_DAY)
    totals = totals.checkpoint(eager=True)
    overwrite_dynamic_partitions(totals, daily)
    held = {(r[0], r[1]): r for r in totals.groupBy(*ZONE_DAY).agg(F.sum("tot_rows").alias("row_count"), F.sum("tot_spend").cast("decimal(28,6)").alias("tot_spend")).collect()}
    clear_partitions(spark, daily, [{k: d[k] for k in ZONE_DAY} for d in days if tuple(d[k] for k in ZONE_DAY) not in held])
    months = sorted({(d["instance_date_sid"] // 100 * 100 + 1, d["platform_timezone"]) for d in days if d["month_ended"]})
    of_month = spark.table(daily).withColumn("month", (F.floor(F.col("instance_date_sid") / 100) * 100 + 1).cast("int"))
    sums = ru.rollup_local_month(of_month.where(F.struct("month", "platform_timezone").isin([F.struct(F.lit(m), F.lit(z)) for m, z in months])).drop("month"), F.lit(after).cast("timestamp_ntz"))
    keys = ["instance_month_sid", "platform_timezone"]
    create_table(spark, monthly, T.StructType([f for f in sums.schema if f.name not in keys] + [sums.schema[k] for k in keys]), keys)
    if months:
        sums = sums.checkpoint(eager=True)
        overwrite_dynamic_partitions(sums, monthly)
        kept = {tuple(row) for row in sums.select(keys).distinct().collect()}
        clear_partitions(spark, monthly, [dict(zip(keys, m)) for m in months if m not in kept])
    return held


def successive_local_rollups(spark: SparkSession, tables_dir: str, database: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Keep every zone's local days and months right while loads go on, date after date.

    Each run adds the local days that its hours complete and redoes complete ones that they
    touch.  Returns one row per run and rewritten local day, with its totals then.  See
    :func:`successive_daily_loads` for ``database`` and ``dates``.
    """
    fact, tenants = StandingFact(spark, tables_dir, "local_rollups", database), table(spark, tables_dir, "tenants")
    report = f"{fact.database}.local_day_runs"
    create_table(spark, report, T.StructType.fromDDL(LOCAL_RUNS))
    zones = sorted({"UTC"} | {row[0] for row in tenants.select("timezone").where("timezone IS NOT NULL").distinct().collect()})
    loads = fact.plan(dates)
    if loads:
        hours = spark.table(fact.ledger).select("start_timestamp", F.lit(0).alias("run_date_sid"))
        hours = hours.unionByName(loads[0].planned.select("start_timestamp", "run_date_sid"))
        all_due = due_local_days(hours.distinct(), zones, loads).coalesce(1).checkpoint(eager=True)
        listed = all_due.withColumn("utc_dates", F.array_distinct("utc_hours.utc_date_sid")).drop("utc_hours").collect()
    for load in loads:
        fact.load(load)
        if days := [d for d in listed if d["run_date_sid"] == load.run_date_sid]:
            held = _roll_up_local(fact, tenants, all_due.where(F.col("run_date_sid") == load.run_date_sid), days, load.after)
            done = [(load.run_date_sid, d["platform_timezone"], d["instance_date_sid"], d["reopened"], *(held[key][2:] if (key := tuple(d[k] for k in ZONE_DAY)) in held else (0, None))) for d in days]
            append_partitions(spark.createDataFrame(done, LOCAL_RUNS).coalesce(1), report)
        fact.record(load)
    return spark.table(report).distinct()


SUCCESSIVE_LOCAL_ROLLUPS_SQL = SUCCESSIVE_DAILY_LOADS_SQL.split(", changed AS")[0] + """
, marks AS (
    SELECT r.run, max(l.start_timestamp) + INTERVAL 1 HOUR AS after, max(l.start_timestamp) FILTER (l.run < r.run) + INTERVAL 1 HOUR AS before
    FROM runs r JOIN loads l ON l.run <= r.run GROUP BY ALL
), zones AS (SELECT 'UTC' AS zone UNION SELECT timezone FROM tenants WHERE timezone IS NOT NULL)
, hours AS (
    SELECT m.run, m.after, m.before, zone, l.feed_name, l.start_timestamp, l.run = m.run AS new, l.dataset_id, l.serial,
           CAST(timezone(zone, timezone('UTC', l.start_timestamp)) AS DATE) AS day
    FROM marks m JOIN loads l ON l.run <= m.run CROSS JOIN zones
), due AS (
    SELECT run, zone, day, timezone('UTC', timezone(zone, CAST(day + INTERVAL 1 DAY AS TIMESTAMP))) AS ends, any_value(before) AS before
    FROM hours GROUP BY ALL
    HAVING ends <= any_value(after) AND (bool_or(new) OR any_value(before) IS NULL OR ends > any_value(before))
), present AS (
    SELECT run, zone, day, feed_name, start_timestamp, arg_max(dataset_id, serial) AS dataset_id FROM hours GROUP BY ALL
), zoned_sums AS (
    SELECT dataset_id, coalesce(t.timezone, 'UTC') AS zone, count(*) AS n, sum(tot_spend) AS spend
    FROM feed_records r LEFT JOIN tenants t ON t.platform_id = r.platform_id GROUP BY ALL
)
SELECT CAST(strftime(d.run, '%Y%m%d') AS INTEGER) AS run_date_sid, d.zone AS platform_timezone,
       CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS instance_date_sid, coalesce(d.ends <= d.before, false) AS reopened,
       coalesce(sum(n), 0) AS row_count, sum(spend) AS tot_spend
FROM due d LEFT JOIN present p ON p.run = d.run AND p.zone = d.zone AND p.day = d.day
LEFT JOIN zoned_sums s ON s.dataset_id = p.dataset_id AND s.zone = d.zone
GROUP BY d.run, d.zone, d.day, d.ends, d.before
"""
