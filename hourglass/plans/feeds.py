"""Feed manifest and ledger jobs: what to load next, and how loading is going."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators import datasets as ds
from hourglass.operators.quality import day_end_preconditions, gauges
from hourglass.plans.common import HOURLY_FACT_SQL, chosen_datasets, hourly_fact, table
from hourglass.plans.rollups import load_ready_days
from hourglass.session import scratch_database

# Reference SQL for the usable listing and chosen datasets alone.
CHOSEN_SQL = HOURLY_FACT_SQL.split(", fact AS")[0] + "\n"


def latest_dataset_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and interval, the publication to load and how many revisions were seen."""
    return chosen_datasets(spark, tables_dir).select(
        "feed_name", "start_timestamp", "dataset_id", "serial", "revision", "record_count",
        F.col("revisions_seen").cast("long"),
    )


LATEST_DATASET_REVISION_SQL = CHOSEN_SQL + """
SELECT feed_name, start_timestamp, dataset_id, serial, revision, record_count, revisions_seen
FROM chosen
"""


def pending_dataset_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable publications after each loader's last finished serial that it still owes."""
    return ds.pending_datasets(table(spark, tables_dir, "feed_datasets"), table(spark, tables_dir, "load_ledger"))


PENDING_DATASET_LIST_SQL = CHOSEN_SQL + """
, done AS (SELECT DISTINCT feed_name, dataset_id, serial FROM load_ledger WHERE load_end IS NOT NULL)
, marks AS (SELECT feed_name, max(serial) AS m FROM done GROUP BY feed_name)
SELECT c.feed_name, c.dataset_id, c.serial, c.start_timestamp, c.revision, c.record_count,
       len(c.parts) > 0 AS has_parts
FROM chosen c LEFT JOIN marks ON c.feed_name = marks.feed_name
WHERE (marks.m IS NULL OR c.serial > marks.m)
  AND c.dataset_id NOT IN (SELECT dataset_id FROM done)
"""


def manifest_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per dataset part, parts in index order, default part key '000'."""
    from hourglass.sources.manifest import manifest_parts

    return manifest_parts(table(spark, tables_dir, "feed_datasets"))


MANIFEST_PARSE_SQL = """
WITH p AS (
    SELECT dataset_id, feed_name, serial, revision, status, start_timestamp,
           schema.version AS schema_version, unnest(parts) AS part
    FROM feed_datasets
)
SELECT dataset_id, feed_name, serial, revision, status, start_timestamp, schema_version,
       part.index AS part_index,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY part.index) AS INTEGER) AS part_rank,
       part.locator AS locator, coalesce(part.part_key, '000') AS part_key,
       part.record_count AS record_count, part.data_size AS data_size,
       part.compression_type AS compression_type, part.digest AS digest
FROM p
"""


def arrival_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each READY publication first, next, gap or republish."""
    return ds.classify_arrivals(table(spark, tables_dir, "feed_datasets"))


ARRIVAL_CLASSIFICATION_SQL = """
WITH r AS (
    SELECT *, max(start_timestamp) OVER (PARTITION BY feed_name ORDER BY serial
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM feed_datasets WHERE status = 'READY'
), d AS (
    SELECT *, CAST(date_diff('minute', mark, start_timestamp) AS BIGINT) AS dmin FROM r
)
SELECT feed_name, dataset_id, serial, start_timestamp, revision,
       CASE WHEN mark IS NULL THEN 'first' WHEN dmin = 60 THEN 'next'
            WHEN dmin > 60 THEN 'gap' ELSE 'republish' END AS arrival,
       dmin AS minutes_after_mark
FROM d
"""


def load_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: loaded high-water mark, finished loads, last serial and load end."""
    return ds.load_marks(table(spark, tables_dir, "load_ledger"))


LOAD_HIGH_WATER_MARK_SQL = """
SELECT feed_name, max(interval_start) AS mark, count(DISTINCT dataset_id) AS datasets_loaded,
       max(serial) AS last_serial, max(load_end) AS last_load_end
FROM load_ledger WHERE load_end IS NOT NULL GROUP BY feed_name
"""


def next_interval_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the next ten owed publications, oldest interval first."""
    return ds.next_batches(table(spark, tables_dir, "feed_datasets"), table(spark, tables_dir, "load_ledger"))


NEXT_INTERVAL_BATCH_SQL = CHOSEN_SQL + """
, owed AS (
    SELECT * FROM chosen WHERE dataset_id NOT IN
        (SELECT dataset_id FROM load_ledger WHERE load_end IS NOT NULL)
), n AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name ORDER BY start_timestamp, serial) AS pos FROM owed
)
SELECT feed_name, CAST(pos AS INTEGER) AS batch_pos, dataset_id, start_timestamp, serial, revision
FROM n WHERE pos <= 10
"""


def due_rollup_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days and months a batch of newly loaded hours closes or reopens."""
    return ds.due_periods(table(spark, tables_dir, "feed_datasets"), table(spark, tables_dir, "load_ledger"))


DUE_ROLLUP_PERIODS_SQL = CHOSEN_SQL + """
, old AS (SELECT feed_name, max(interval_start) AS old_mark FROM load_ledger
          WHERE load_end IS NOT NULL GROUP BY feed_name)
, batch AS (SELECT feed_name, start_timestamp FROM chosen WHERE dataset_id NOT IN
            (SELECT dataset_id FROM load_ledger WHERE load_end IS NOT NULL))
, span AS (
    SELECT c.feed_name, min(c.start_timestamp) AS first_start, any_value(o.old_mark) AS old_mark,
           greatest(any_value(o.old_mark), (SELECT max(start_timestamp) FROM batch b WHERE b.feed_name = c.feed_name)) AS new_mark
    FROM chosen c LEFT JOIN old o ON c.feed_name = o.feed_name GROUP BY c.feed_name
)
, days AS (
    SELECT feed_name, old_mark, new_mark, CAST(unnest(generate_series(
        CAST(coalesce(old_mark, first_start) AS DATE), CAST(new_mark AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM span WHERE new_mark IS NOT NULL
    UNION
    SELECT b.feed_name, s.old_mark, s.new_mark, CAST(b.start_timestamp AS DATE)
    FROM batch b JOIN span s ON b.feed_name = s.feed_name
)
, flagged AS (
    SELECT DISTINCT d.feed_name, d.day, d.old_mark, d.new_mark,
        EXISTS (SELECT 1 FROM batch b WHERE b.feed_name = d.feed_name
                AND CAST(b.start_timestamp AS DATE) = d.day) AS touched
    FROM days d
)
, months AS (
    SELECT feed_name, date_trunc('month', day) AS day, any_value(old_mark) AS old_mark,
           any_value(new_mark) AS new_mark, bool_or(touched) AS touched
    FROM flagged GROUP BY feed_name, date_trunc('month', day)
)
SELECT feed_name, 'day' AS grain, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS period_sid, touched
FROM flagged
WHERE day + INTERVAL 1 DAY <= new_mark + INTERVAL 1 HOUR
  AND (touched OR NOT coalesce(day + INTERVAL 1 DAY <= old_mark + INTERVAL 1 HOUR, false))
UNION ALL
SELECT feed_name, 'month', CAST(strftime(day, '%Y%m01') AS INTEGER), touched
FROM months
WHERE last_day(day) + INTERVAL 1 DAY <= new_mark + INTERVAL 1 HOUR
  AND (touched OR NOT coalesce(last_day(day) + INTERVAL 1 DAY <= old_mark + INTERVAL 1 HOUR, false))
"""


BACKLOG_AS_OF = dt.datetime(2024, 4, 2, 6, 0)


def feed_backlog_status(spark: SparkSession, tables_dir: str, as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """Per feed: consecutive non-empty overdue intervals waiting after the last load."""
    return ds.feed_backlog(
        table(spark, tables_dir, "feed_datasets"), table(spark, tables_dir, "load_ledger"), as_of
    )


FEED_BACKLOG_STATUS_SQL = CHOSEN_SQL + """
, cp AS (SELECT feed_name, max(interval_start) AS checkpoint FROM load_ledger
         WHERE load_end IS NOT NULL GROUP BY feed_name)
, walk AS (
    SELECT c.feed_name, cp.checkpoint, c.start_timestamp,
           row_number() OVER (PARTITION BY c.feed_name ORDER BY c.start_timestamp) AS k,
           c.record_count > 0
             AND date_diff('minute', c.date_created, TIMESTAMP '2024-04-02 06:00:00') > 60 AS ok
    FROM chosen c JOIN cp ON c.feed_name = cp.feed_name
    WHERE c.start_timestamp > cp.checkpoint
)
, per AS (
    SELECT feed_name,
           min(CASE WHEN NOT (ok AND start_timestamp = checkpoint + k * INTERVAL 1 HOUR) THEN k END) AS miss,
           count(*) AS n
    FROM walk GROUP BY feed_name
)
SELECT cp.feed_name, cp.checkpoint,
       CAST(coalesce(per.miss - 1, per.n, 0) AS BIGINT) AS backlog,
       CASE WHEN coalesce(per.miss - 1, per.n, 0) > 0
            THEN cp.checkpoint + coalesce(per.miss - 1, per.n, 0) * INTERVAL 1 HOUR END AS last_counted
FROM cp LEFT JOIN per ON cp.feed_name = per.feed_name
"""


def interval_label_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the manifest's interval labels and the quotes' update stamps."""
    labels = (
        table(spark, tables_dir, "feed_datasets").select(F.col("readable_interval").alias("label"))
        .unionByName(table(spark, tables_dir, "fx_quotes").select(F.col("last_updated").alias("label")))
        .distinct()
    )
    return labels.select(
        "label", tk.parse_interval("label").alias("parsed"), tk.interval_grain("label").alias("grain")
    )


INTERVAL_LABEL_PARSE_SQL = """
WITH l AS (
    SELECT readable_interval AS label FROM feed_datasets
    UNION SELECT last_updated FROM fx_quotes
), p AS (
    SELECT label,
        CASE WHEN regexp_full_match(label, '\\d{4}-\\d{2}-\\d{2}_\\d{2}') THEN try_strptime(label, '%Y-%m-%d_%H') END AS h,
        CASE WHEN regexp_full_match(label, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(label, '%Y-%m-%d') END AS d,
        CASE WHEN regexp_full_match(label, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(label, '%Y-%m-%d %H:%M:%S') END AS f
    FROM l
)
SELECT label, coalesce(h, d, f) AS parsed,
       CASE WHEN h IS NOT NULL THEN 'hour' WHEN d IS NOT NULL THEN 'day' WHEN f IS NOT NULL THEN 'full' END AS grain
FROM p
"""


def day_spine_split(spark: SparkSession, tables_dir: str, step_days: int = 3) -> DataFrame:
    """Split the manifest's span of UTC days into step-sized reload ranges."""
    span = table(spark, tables_dir, "feed_datasets").agg(
        F.to_date(F.min("start_timestamp")).alias("first"), F.to_date(F.max("start_timestamp")).alias("last")
    )
    pairs = span.select(F.posexplode(tk.day_pairs("first", "last", step_days)).alias("i", "pair"))
    return pairs.select(
        (F.col("i") + 1).cast("int").alias("pair_no"), "pair.pair_start", "pair.pair_end"
    )


DAY_SPINE_SPLIT_SQL = """
WITH s AS (SELECT CAST(min(start_timestamp) AS DATE) AS a, CAST(max(start_timestamp) AS DATE) AS b FROM feed_datasets),
starts AS (
    SELECT CAST(unnest(generate_series(a, b - INTERVAL 1 DAY, INTERVAL 3 DAY)) AS DATE) AS ps, b FROM s WHERE a < b
)
SELECT CAST(row_number() OVER (ORDER BY ps) AS INTEGER) AS pair_no, ps AS pair_start,
       CAST(least(ps + INTERVAL 3 DAY, b) AS DATE) AS pair_end
FROM starts
"""


def time_key_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with integer date, hour, date-hour and month keys of their interval."""
    return hourly_fact(spark, tables_dir).select(
        "dataset_id", "record_id", "utc_timestamp", "utc_date_sid", "utc_hour_sid",
        "utc_datehour_sid", "utc_month_sid",
    )


TIME_KEY_STAMP_SQL = HOURLY_FACT_SQL + """
SELECT dataset_id, record_id, event_time AS utc_timestamp,
       CAST(strftime(interval_start, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       CAST(hour(interval_start) AS INTEGER) AS utc_hour_sid,
       CAST(strftime(interval_start, '%Y%m%d%H') AS INTEGER) AS utc_datehour_sid,
       CAST(strftime(interval_start, '%Y%m01') AS INTEGER) AS utc_month_sid
FROM fact
"""


def load_preconditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day: does the chosen 23:00 publication with parts exist?

    The day's load that waits for these checks, its UTC rollup, is run for every day on
    which all feeds pass, and for no other.
    """
    checks = day_end_preconditions(table(spark, tables_dir, "feed_datasets")).checkpoint(eager=True)
    load_ready_days(hourly_fact(spark, tables_dir), checks, f"{scratch_database(spark, 'gated')}.utc_daily")
    return checks


LOAD_PRECONDITIONS_SQL = CHOSEN_SQL + """
, days AS (SELECT DISTINCT feed_name, CAST(start_timestamp AS DATE) AS d FROM feed_datasets)
, hits AS (
    SELECT feed_name, CAST(start_timestamp AS DATE) AS d, count(*) AS n FROM chosen
    WHERE hour(start_timestamp) = 23 AND len(parts) > 0 GROUP BY ALL
)
SELECT days.feed_name, CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS utc_date_sid,
       coalesce(hits.n, 0) AS check_value, coalesce(hits.n, 0) > 0 AS passed
FROM days LEFT JOIN hits ON days.feed_name = hits.feed_name AND days.d = hits.d
"""


def metric_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: ready, not-ready and loaded dataset gauges as (label, name, value)."""
    manifest = table(spark, tables_dir, "feed_datasets")
    ledger = table(spark, tables_dir, "load_ledger")
    per_feed = manifest.groupBy("feed_name").agg(
        F.count_if(F.col("status") == ds.READY).alias("datasets_ready"),
        F.count_if(F.col("status") != ds.READY).alias("datasets_not_ready"),
    )
    loaded = ledger.where(F.col("load_end").isNotNull()).groupBy("feed_name").agg(
        F.count_distinct("dataset_id").alias("datasets_loaded")
    )
    wide = per_feed.join(loaded, "feed_name", "left").fillna(0, ["datasets_loaded"])
    return gauges(wide, "feed_name", ["datasets_ready", "datasets_not_ready", "datasets_loaded"])


METRIC_GAUGES_SQL = """
WITH f AS (
    SELECT feed_name, count(*) FILTER (WHERE status = 'READY') AS datasets_ready,
           count(*) FILTER (WHERE status <> 'READY') AS datasets_not_ready
    FROM feed_datasets GROUP BY feed_name
), l AS (
    SELECT feed_name, count(DISTINCT dataset_id) AS datasets_loaded FROM load_ledger
    WHERE load_end IS NOT NULL GROUP BY feed_name
)
SELECT f.feed_name AS label, 'datasets_ready' AS name, datasets_ready AS value FROM f
UNION ALL SELECT f.feed_name, 'datasets_not_ready', datasets_not_ready FROM f
UNION ALL SELECT f.feed_name, 'datasets_loaded', coalesce(l.datasets_loaded, 0)
FROM f LEFT JOIN l ON f.feed_name = l.feed_name
"""
