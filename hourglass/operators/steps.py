"""Running user SQL and hooks inside a load: transformation, step sequences, hooks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def transform_sql(staged: DataFrame, sql_text: str, params: dict, view: str = "staged") -> DataFrame:
    """Run a feed's transformation query over the staged rows with parameters bound.

    The staged rows are visible as ``view``; parameters are bound as named
    SQL parameters (``:name``), never pasted into the text.
    """
    staged.createOrReplaceTempView(view)
    return staged.sparkSession.sql(sql_text, args=params)


@dataclass(frozen=True)
class SqlStep:
    name: str
    sql: str
    params: dict = field(default_factory=dict)


def run_sql_steps(spark: SparkSession, steps: list[SqlStep]) -> DataFrame:
    """Run parameterized SQL steps in order; each result is visible to later steps by name."""
    result = None
    for step in steps:
        result = spark.sql(step.sql, args=step.params or None)
        result.createOrReplaceTempView(step.name)
    return result


@dataclass(frozen=True)
class Hooks:
    """Feed-specific code around a load: SQL before, a DataFrame transform, SQL after."""

    pre_sql: list[SqlStep] = field(default_factory=list)
    transform: Callable[[DataFrame], DataFrame] | None = None
    post_sql: list[SqlStep] = field(default_factory=list)


def run_with_hooks(spark: SparkSession, staged: DataFrame, hooks: Hooks, loaded_view: str = "loaded") -> DataFrame:
    """Run the pre-load SQL, transform the staged rows, then the post-load SQL.

    The transformed rows are visible to the post-load SQL as ``loaded_view``;
    the result is the last post-load step's, or the transformed rows.
    """
    if hooks.pre_sql:
        run_sql_steps(spark, hooks.pre_sql)
    out = staged.transform(hooks.transform) if hooks.transform else staged
    out.createOrReplaceTempView(loaded_view)
    if hooks.post_sql:
        return run_sql_steps(spark, hooks.post_sql)
    return out
