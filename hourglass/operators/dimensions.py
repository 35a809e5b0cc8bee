"""Dimension maintenance: change scans, upserts, key conventions, code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


UNKNOWN_NAME = "Unknown - Unknown"

# Name fragments that disqualify a column from being picked as a key column.
KEY_EXCLUDED_FRAGMENTS = ("external_id", "timezone", "secondary", "parent", "_uol", "name")
# Suffixes that mark key columns: surrogate keys, natural keys, identifiers.
KEY_SUFFIXES = ("_nk", "_id", "_sid")


def changed_rows(source: DataFrame, target_marker: Column, marker_col: str = "epoch") -> DataFrame:
    """Source rows changed since the target's marker.

    Nothing when the source's own largest marker equals the target's; rows at
    or above the target marker when the source moved ahead; rows at or above
    the source's marker when it moved back.  Without a target marker, every
    row.  Both markers are scalar subqueries, so this stays one lazy plan.
    """
    source_marker = source.agg(F.max(marker_col)).scalar()
    start = F.least(target_marker, source_marker)
    keep = target_marker.isNull() | (
        (source_marker != target_marker) & (F.col(marker_col) >= start)
    )
    return source.where(keep)


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 merge: target rows whose key no change row holds, plus every change row.

    Keys compare NULL-safe.  Duplicate change keys all survive; target rows
    missing from the source stay (deletes are not carried over).  Columns only
    one side has become NULL on the other; the column order is the change
    rows' order followed by target-only columns.
    """
    if not keys:
        raise ValueError("an upsert needs key columns")
    change_keys = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(change_keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(change_keys, cond, "left_anti")
    merged = changes.unionByName(kept, allowMissingColumns=True)
    return merged


def key_columns(columns: list[str], limit: int = 3) -> list[str]:
    """Pick up to ``limit`` key columns by naming convention, in table order.

    A key column ends in ``_nk``, ``_id`` or ``_sid`` and contains none of the
    excluded fragments; with none, the first column is the key.
    """
    picked = [
        c
        for c in columns
        if c.lower().endswith(KEY_SUFFIXES) and not any(x in c.lower() for x in KEY_EXCLUDED_FRAGMENTS)
    ][:limit]
    return picked or columns[:1]


def _null_lead_as_minus_one(df: DataFrame, lead: str) -> Column:
    dtype = df.schema[lead].dataType
    fill = F.lit(-1).cast(dtype) if isinstance(dtype, T.NumericType) else F.lit("-1")
    return F.coalesce(F.col(lead), fill).alias(lead)


def key_counts(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows per key; a NULL leading key is reported as -1."""
    keys = keys or key_columns(df.columns)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rowcount"))
    return counted.select(_null_lead_as_minus_one(counted, keys[0]), *keys[1:], "rowcount")


def key_count_diff(target: DataFrame, source: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Two-way difference of (key, rowcount) rows, tagged 'target' or 'source'."""
    keys = keys or key_columns(target.columns)
    t = key_counts(target, keys)
    s = key_counts(source, keys)
    only_t = t.exceptAll(s).withColumn("side", F.lit("target"))
    only_s = s.exceptAll(t).withColumn("side", F.lit("source"))
    return only_t.unionByName(only_s).select("side", *keys, "rowcount")


def sanitize_text(col: Column) -> Column:
    """Line breaks and tabs become spaces, NUL characters are removed."""
    return F.regexp_replace(F.regexp_replace(col, "[\\r\\n\\t]", " "), "\\x00", "")


def resolve_code_lists(lists: DataFrame, codes: DataFrame, list_col: str = "carrier_codes",
                       code_col: str = "carrier_code", name_col: str = "carrier_name") -> DataFrame:
    """Name each comma-separated code list by majority vote of its codes' names.

    ``lists`` holds distinct non-NULL lists.  Pieces are matched exactly as
    written; repeated codes vote once and unknown codes do not vote.  The
    name with most votes wins, ties to the smallest name; a list without
    known codes is named ``Unknown - Unknown``.  Output: the list, its name
    and ``known_codes``.
    """
    pieces = lists.select(
        list_col, F.explode(F.array_distinct(F.split(F.col(list_col), ",", -1))).alias("_code")
    )
    lookup = codes.select(F.col(code_col).alias("_code"), F.col(name_col).alias("_name"))
    votes = pieces.join(lookup, "_code").groupBy(list_col, "_name").agg(F.count(F.lit(1)).alias("_votes"))
    best = votes.groupBy(list_col).agg(
        F.min_by("_name", F.struct((-F.col("_votes")).alias("v"), F.col("_name").alias("n"))).alias(name_col),
        F.sum("_votes").alias("known_codes"),
    )
    out = lists.select(list_col).join(best, list_col, "left")
    return out.select(
        list_col,
        F.coalesce(F.col(name_col), F.lit(UNKNOWN_NAME)).alias(name_col),
        F.coalesce(F.col("known_codes"), F.lit(0)).cast("long").alias("known_codes"),
    )
