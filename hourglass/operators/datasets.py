"""Feed manifest and load-ledger logic: which publications to load, and when.

A feed publishes one dataset per interval; an interval may be republished
with a higher serial.  The feed service lists datasets in ``listing_pos``
order, and only entries before the first one that is not ``READY`` may be
trusted.  The load ledger records which datasets a loader finished
(``load_end`` set); a row with a NULL ``load_end`` is an interrupted load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk

READY = "READY"


def usable_listing(datasets: DataFrame) -> DataFrame:
    """Manifest rows listed before their feed's first entry that is not READY."""
    cut = datasets.groupBy("feed_name").agg(
        F.min(F.when(F.col("status") != READY, F.col("listing_pos"))).alias("_first_not_ready")
    )
    joined = datasets.join(cut, "feed_name")
    return joined.where(
        F.col("_first_not_ready").isNull() | (F.col("listing_pos") < F.col("_first_not_ready"))
    ).drop("_first_not_ready")


def latest_revisions(datasets: DataFrame) -> DataFrame:
    """One row per (feed, interval): the usable dataset with the highest serial.

    Ties on serial go to the later listing position.  ``revisions_seen``
    counts the usable rows of the interval.
    """
    usable = usable_listing(datasets)
    interval = Window.partitionBy("feed_name", "start_timestamp")
    ranked = usable.withColumns(
        {
            "_pick": F.row_number().over(
                interval.orderBy(F.col("serial").desc(), F.col("listing_pos").desc())
            ),
            "revisions_seen": F.count(F.lit(1)).over(interval),
        }
    )
    return ranked.where(F.col("_pick") == 1).drop("_pick")


def finished_loads(ledger: DataFrame) -> DataFrame:
    """Ledger rows of loads that completed; replayed copies collapse to one."""
    return ledger.where(F.col("load_end").isNotNull()).dropDuplicates()


def load_marks(ledger: DataFrame) -> DataFrame:
    """Per feed: high-water mark, finished dataset count, last serial and load end."""
    done = ledger.where(F.col("load_end").isNotNull())
    return done.groupBy("feed_name").agg(
        F.max("interval_start").alias("mark"),
        F.count_distinct("dataset_id").alias("datasets_loaded"),
        F.max("serial").alias("last_serial"),
        F.max("load_end").alias("last_load_end"),
    )


def held_datasets(ledger: DataFrame) -> DataFrame:
    """Per feed hour the ledger's last row, if its load was finished: what the fact holds."""
    last = ledger.groupBy("feed_name", "interval_start").agg(F.max_by(F.struct(*ledger.columns), "ledger_id").alias("last"))
    return last.select("last.*").where(F.col("load_end").isNotNull())


def owed_datasets(chosen: DataFrame, ledger: DataFrame) -> DataFrame:
    """Chosen datasets that no finished ledger row records."""
    done_ids = ledger.where(F.col("load_end").isNotNull()).select("dataset_id").distinct()
    return chosen.join(done_ids, "dataset_id", "left_anti")


def pending_datasets(datasets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loadable datasets after each feed's last finished serial that the ledger lacks."""
    chosen = latest_revisions(datasets)
    marks = ledger.where(F.col("load_end").isNotNull()).groupBy("feed_name").agg(
        F.max("serial").alias("_mark_serial")
    )
    owed = owed_datasets(chosen, ledger).join(marks, "feed_name", "left")
    owed = owed.where(F.col("_mark_serial").isNull() | (F.col("serial") > F.col("_mark_serial")))
    return owed.select(
        "feed_name",
        "dataset_id",
        "serial",
        "start_timestamp",
        "revision",
        "record_count",
        (F.coalesce(F.size("parts"), F.lit(0)) > 0).alias("has_parts"),
    )


def next_batches(datasets: DataFrame, ledger: DataFrame, batch_size: int = 10) -> DataFrame:
    """Per feed, the oldest ``batch_size`` owed datasets (start, then serial)."""
    owed = owed_datasets(latest_revisions(datasets), ledger)
    order = Window.partitionBy("feed_name").orderBy("start_timestamp", "serial")
    ranked = owed.withColumn("batch_pos", F.row_number().over(order))
    return ranked.where(F.col("batch_pos") <= batch_size).select(
        "feed_name",
        F.col("batch_pos").cast("int").alias("batch_pos"),
        "dataset_id",
        "start_timestamp",
        "serial",
        "revision",
    )


def classify_arrivals(datasets: DataFrame, grain_minutes: int = 60) -> DataFrame:
    """Label each READY publication first, next, gap or republish.

    Publications arrive in serial order.  The mark is the latest interval
    start seen before the publication; ``d`` is its distance from the mark.
    """
    ready = datasets.where(F.col("status") == READY)
    before = (
        Window.partitionBy("feed_name")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = ready.withColumn("_mark", F.max("start_timestamp").over(before))
    d = tk.minutes_between(F.col("_mark"), F.col("start_timestamp"))
    arrival = (
        F.when(F.col("_mark").isNull(), F.lit("first"))
        .when(d == grain_minutes, F.lit("next"))
        .when(d > grain_minutes, F.lit("gap"))
        .otherwise(F.lit("republish"))
    )
    return marked.select(
        "feed_name",
        "dataset_id",
        "serial",
        "start_timestamp",
        "revision",
        arrival.alias("arrival"),
        F.when(F.col("_mark").isNotNull(), d).alias("minutes_after_mark"),
    )


def feed_backlog(
    datasets: DataFrame, ledger: DataFrame, as_of, overdue_minutes: int = 60, grain_hours: int = 1
) -> DataFrame:
    """Per feed with a checkpoint: consecutive non-empty overdue intervals after it.

    Walking the chosen datasets after the checkpoint in start order, an
    interval counts when it has rows, was created more than
    ``overdue_minutes`` whole minutes before ``as_of`` and starts exactly one
    grain after the last counted one; the first that does not count ends the
    walk.
    """
    chosen = latest_revisions(datasets)
    checkpoints = ledger.where(F.col("load_end").isNotNull()).groupBy("feed_name").agg(
        F.max("interval_start").alias("checkpoint")
    )
    after = chosen.join(checkpoints, "feed_name").where(
        F.col("start_timestamp") > F.col("checkpoint")
    )
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    step = Window.partitionBy("feed_name").orderBy("start_timestamp")
    walked = after.withColumn("_k", F.row_number().over(step)).withColumn(
        "_counts",
        (F.col("record_count") > 0)
        & (tk.minutes_between(F.col("date_created"), as_of_col) > overdue_minutes)
        & (
            F.col("start_timestamp")
            == F.col("checkpoint") + F.make_dt_interval(hours=F.col("_k") * grain_hours)
        ),
    )
    per_feed = walked.groupBy("feed_name").agg(
        F.min(F.when(~F.col("_counts"), F.col("_k"))).alias("_first_miss"),
        F.count(F.lit(1)).alias("_n"),
    )
    result = checkpoints.join(per_feed, "feed_name", "left").withColumn(
        "backlog",
        F.coalesce(F.col("_first_miss") - 1, F.col("_n"), F.lit(0)).cast("long"),
    )
    return result.select(
        "feed_name",
        "checkpoint",
        "backlog",
        F.when(
            F.col("backlog") > 0,
            F.col("checkpoint") + F.make_dt_interval(hours=F.col("backlog") * grain_hours),
        ).alias("last_counted"),
    )


def due_periods(datasets: DataFrame, ledger: DataFrame) -> DataFrame:
    """UTC days and months that a batch of newly loaded hours closes or reopens.

    Per feed, the batch is the chosen datasets the ledger has not finished;
    the old mark is the greatest finished interval start and the new mark also
    covers the batch.  Under mark ``m`` a day is closed when its end is at or
    before ``m`` + 1 hour, and a month when its last day is.  A period is due
    when it is closed under the new mark and either holds a batch interval or
    was not closed under the old mark.
    """
    chosen = latest_revisions(datasets)
    old = ledger.where(F.col("load_end").isNotNull()).groupBy("feed_name").agg(
        F.max("interval_start").alias("old_mark")
    )
    batch = owed_datasets(chosen, ledger).select("feed_name", "start_timestamp")
    span = (
        chosen.groupBy("feed_name")
        .agg(F.min("start_timestamp").alias("first_start"))
        .join(old, "feed_name", "left")
        .join(batch.groupBy("feed_name").agg(F.max("start_timestamp").alias("batch_max")), "feed_name", "left")
        .withColumn("new_mark", F.greatest("old_mark", "batch_max"))
        .where(F.col("new_mark").isNotNull())
    )
    one_hour = F.expr("INTERVAL 1 HOUR")

    # Candidate days: every day from the old mark's day (or the feed's first
    # interval when it has no mark) to the new mark's day, plus touched days.
    first_day = F.to_date(F.coalesce("old_mark", "first_start"))
    days = span.select(
        "feed_name",
        "old_mark",
        "new_mark",
        F.explode(F.sequence(first_day, F.to_date("new_mark"))).alias("day"),
    )
    touched_days = batch.select("feed_name", F.to_date("start_timestamp").alias("day")).distinct()
    days = (
        days.join(touched_days.withColumn("touched", F.lit(True)), ["feed_name", "day"], "full")
        .groupBy("feed_name", "day")
        .agg(F.max(F.coalesce("touched", F.lit(False))).alias("touched"))
        .join(span.select("feed_name", "old_mark", "new_mark"), "feed_name")
    )
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    days = days.withColumns(
        {
            "_closed_new": day_end <= F.col("new_mark") + one_hour,
            "_closed_old": F.coalesce(day_end <= F.col("old_mark") + one_hour, F.lit(False)),
        }
    )
    due_days = days.where(F.col("_closed_new") & (F.col("touched") | ~F.col("_closed_old")))

    month_last_day_end = F.date_add(F.last_day("day"), 1).cast("timestamp_ntz")
    months = (
        days.groupBy("feed_name", F.trunc("day", "month").alias("month"))
        .agg(
            F.max("touched").alias("touched"),
            F.first("old_mark").alias("old_mark"),
            F.first("new_mark").alias("new_mark"),
        )
        .withColumn("day", F.col("month"))
    )
    months = months.withColumns(
        {
            "_closed_new": month_last_day_end <= F.col("new_mark") + one_hour,
            "_closed_old": F.coalesce(month_last_day_end <= F.col("old_mark") + one_hour, F.lit(False)),
        }
    )
    due_months = months.where(F.col("_closed_new") & (F.col("touched") | ~F.col("_closed_old")))
    return due_days.select(
        "feed_name", F.lit("day").alias("grain"), tk.date_sid("day").alias("period_sid"), "touched"
    ).unionByName(
        due_months.select(
            "feed_name", F.lit("month").alias("grain"), tk.month_sid("month").alias("period_sid"), "touched"
        )
    )
