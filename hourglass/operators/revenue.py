"""Revenue restatement, deal shares, fixed-cost allocation and fact-sync planning.

Money is decimal throughout; allocations work in whole cents with integer
arithmetic so totals are preserved exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators.positions import group_positions

# Measures a restatement replaces (revenue and spend) and supplies (fixed-cost revenue).
RESTATED_MEASURES = ("tot_publisher_revenue", "tot_network_revenue", "tot_spend")
SUPPLIED_MEASURES = ("tot_publisher_cpd_revenue", "tot_network_cpd_revenue")
MONEY = "decimal(18,6)"


def latest_restatements(restatements: DataFrame) -> DataFrame:
    """Per record: its latest restatement (greatest restated_at, then restatement_id)."""
    measures = [*RESTATED_MEASURES, *SUPPLIED_MEASURES]
    best = restatements.groupBy("record_id").agg(
        F.max(F.struct("restated_at", "restatement_id", *measures)).alias("r")
    )
    return best.select(
        "record_id", F.lit(True).alias("_matched"), *[F.col(f"r.{m}").alias(f"_new_{m}") for m in measures]
    )


def restate(fact: DataFrame, restatements: DataFrame, keep_unrestated: bool = True) -> DataFrame:
    """Apply each record's latest restatement to its fact rows.

    Restated rows take the new revenue and spend and gain the fixed-cost
    revenues; others keep their values, with NULL fixed-cost revenues and
    ``restated`` false.  With ``keep_unrestated=False`` they are dropped.
    """
    latest = latest_restatements(restatements)
    joined = fact.join(latest, "record_id", "left" if keep_unrestated else "inner")
    restated = F.coalesce(F.col("_matched"), F.lit(False))
    cols = {"restated": restated}
    for m in RESTATED_MEASURES:
        cols[m] = F.when(restated, F.col(f"_new_{m}").cast(MONEY)).otherwise(F.col(m))
    for m in SUPPLIED_MEASURES:
        cols[m] = F.when(restated, F.col(f"_new_{m}").cast(MONEY))
    out = joined.withColumns(cols)
    return out.drop("_matched", *[f"_new_{m}" for m in (*RESTATED_MEASURES, *SUPPLIED_MEASURES)])


def in_force(history: DataFrame, key: str, valid_from: str = "valid_from", version: str = "version") -> DataFrame:
    """Validity ranges of a versioned history: one row per (key, valid_from).

    Replayed copies collapse; versions sharing a ``valid_from`` resolve to the
    greater version.  ``valid_to`` is the next range's start (NULL for the
    last).  The window runs per key over that key's history only.
    """
    per_start = Window.partitionBy(key, valid_from).orderBy(F.col(version).desc())
    winners = (
        history.dropDuplicates()
        .withColumn("_pick", F.row_number().over(per_start))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
    nxt = Window.partitionBy(key).orderBy(valid_from)
    return winners.withColumn("valid_to", F.lead(valid_from).over(nxt))


def as_of_join(facts: DataFrame, ranges: DataFrame, key: str, at: Column, how: str = "inner") -> DataFrame:
    """Join each fact row to the range of its key in force at ``at``.

    An equi-join on ``key`` plus a range condition; Spark picks a broadcast or a shuffle
    by the ranges' size in bytes.
    """
    r = ranges.withColumnRenamed(key, "_r_key")
    cond = (
        (facts[key] == F.col("_r_key"))
        & (at >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    return facts.join(r, cond, how).drop("_r_key")


def apply_revenue_share(traffic: DataFrame, deal_terms: DataFrame) -> DataFrame:
    """Publisher revenue = spend x share in force at the row's hour; network gets the rest.

    Rows whose ad unit has no share in force are dropped.  Publisher revenue
    is rounded half away from zero to 6 decimals, so publisher plus network
    revenue equals spend exactly.
    """
    ranges = in_force(deal_terms.select("ad_unit_nk", "version", "valid_from", "publisher_share"), "ad_unit_nk")
    joined = as_of_join(traffic, ranges.select("ad_unit_nk", "valid_from", "valid_to", "publisher_share"),
                        "ad_unit_nk", F.col("interval_start"))
    pub = F.round(F.col("tot_spend") * F.col("publisher_share"), 6).cast(MONEY)
    return joined.withColumn("tot_publisher_revenue", pub).withColumn(
        "tot_network_revenue", (F.col("tot_spend") - F.col("tot_publisher_revenue")).cast(MONEY)
    )


def allocate_pro_rata(
    rows: DataFrame,
    group_cols: list[str],
    amount_col: str,
    weight_col: str,
    tie_cols: list[str],
    out_col: str = "allocated",
) -> DataFrame:
    """Spread each group's amount over its rows by weight, exact to the cent.

    Every row gets its share rounded down to the cent; the leftover cents go
    one each to the rows with the largest remainders, ties to the smallest
    ``tie_cols``.  NULL weights count as 0, and a group whose weights are all
    0 is split equally.  Allocations sum to the amount exactly.

    Rows with the same weight have the same remainder, so leftover cents are
    first handed out to whole (group, remainder) classes by cumulative count;
    only the one class per group that gets cents for part of its rows is
    ranked, by a range-partitioned sort that spreads a hot group over many
    tasks.  No step puts a whole group in one task.
    """
    w = F.coalesce(F.col(weight_col), F.lit(0)).cast("decimal(38,0)")
    staged = rows.withColumn("_w", w).withColumn(
        "_cents", (F.col(amount_col) * 100).cast("decimal(38,0)")
    )
    groups = staged.groupBy(*group_cols).agg(F.sum("_w").alias("_wsum"), F.count(F.lit(1)).alias("_n"))
    staged = staged.join(groups, group_cols)
    eff_w = F.when(F.col("_wsum") > 0, F.col("_w")).otherwise(F.lit(1))
    tot_w = F.when(F.col("_wsum") > 0, F.col("_wsum")).otherwise(F.col("_n").cast("decimal(38,0)"))
    num = (F.col("_cents") * eff_w).cast("decimal(38,0)")
    staged = staged.withColumns(
        {
            "_base": F.floor(num / tot_w).cast("decimal(38,0)"),
            "_rem": (num - F.floor(num / tot_w) * tot_w).cast("decimal(38,0)"),
        }
    )
    leftover = staged.groupBy(*group_cols).agg(
        (F.first("_cents") - F.sum("_base")).cast("long").alias("_k")
    )
    classes = staged.groupBy(*group_cols, "_rem").agg(F.count(F.lit(1)).alias("_c"))
    # One row per distinct remainder of a group: cumulative counts by
    # remainder, largest first, decide which classes take a cent.
    by_rem = Window.partitionBy(*group_cols).orderBy(F.col("_rem").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    classes = classes.join(leftover, group_cols).withColumn(
        "_before", F.coalesce(F.sum("_c").over(by_rem), F.lit(0))
    ).withColumn(
        "_share",
        F.when(F.col("_before") + F.col("_c") <= F.col("_k"), F.lit(-1))  # every row gets a cent
        .when(F.col("_before") >= F.col("_k"), F.lit(0))  # no row does
        .otherwise(F.col("_k") - F.col("_before")),  # the first _share rows do
    )
    marked = staged.join(classes.select(*group_cols, "_rem", "_share"), [*group_cols, "_rem"])
    whole = marked.where(F.col("_share") <= 0).withColumn(
        "_extra", F.when(F.col("_share") == -1, F.lit(1)).otherwise(F.lit(0))
    )
    partial = marked.where(F.col("_share") > 0).orderBy(*group_cols, *tie_cols)
    ranked = group_positions(partial, group_cols, out_col="_pos", order_cols=tie_cols)
    ranked = ranked.withColumn("_extra", F.when(F.col("_pos") < F.col("_share"), F.lit(1)).otherwise(F.lit(0))).drop("_pos")
    out = whole.unionByName(ranked)
    allocated = ((F.col("_base") + F.col("_extra")) / 100).cast("decimal(18,2)")
    return out.withColumn(out_col, allocated).drop(
        "_w", "_cents", "_wsum", "_n", "_base", "_rem", "_share", "_extra"
    )


def allocate_fixed_costs(traffic: DataFrame, schedules: DataFrame) -> DataFrame:
    """Spread each line item's fixed daily cost over its traffic rows of the UTC day.

    The schedule version in force on day D has the greatest ``valid_from`` at
    or before D's midnight (ties to the greater version).  Days without a
    version, with a NULL amount or without rows get nothing.
    """
    days = traffic.withColumn("_day", F.to_date("interval_start")).withColumn("utc_date_sid", tk.date_sid("interval_start"))
    item_days = days.select("line_item_nk", "_day").distinct()
    ranges = in_force(schedules.select("line_item_nk", "version", "valid_from", "daily_amount"), "line_item_nk")
    amounts = as_of_join(
        item_days, ranges.select("line_item_nk", "valid_from", "valid_to", "daily_amount"), "line_item_nk",
        F.col("_day").cast("timestamp_ntz"),
    ).where(F.col("daily_amount").isNotNull()).select("line_item_nk", "_day", "daily_amount")
    priced = days.join(amounts, ["line_item_nk", "_day"])
    return allocate_pro_rata(
        priced, ["line_item_nk", "_day"], "daily_amount", "tot_impressions", ["record_id", "dataset_id"],
        out_col="allocated_cost",
    ).drop("_day")


def sync_actions(source_state: DataFrame, target_state: DataFrame, keys: tuple[str, ...] = ("fact_name", "rs_utc_hour")) -> DataFrame:
    """Label each changed hour of the source state reload, restate or reload_restate.

    An hour changed when no identical target row exists.  Settled means the source has
    traffic and conversions, awaits no input and owes no revenue run.  Present in the
    target: republishing -> reload; settled and the target has both inputs -> restate;
    else reload.  Absent: settled -> reload_restate; else reload.
    """
    changed = source_state.join(target_state, source_state.columns, "left_anti")
    both = (F.col("has_traffic") == 1) & (F.col("has_conversions") == 1)
    known = target_state.select(*keys, both.alias("complete_here"))
    settled = both & (F.col("new_input_data") == 0) & (F.col("needs_rs_run") == 0)
    here = F.col("complete_here")
    action = (
        F.when(here.isNull(), F.when(settled, "reload_restate").otherwise("reload"))
        .when((F.col("republishing_data") == 0) & settled & here, "restate")
        .otherwise("reload")
    )
    return changed.join(known, list(keys), "left").select(*source_state.columns, action.alias("action"))
