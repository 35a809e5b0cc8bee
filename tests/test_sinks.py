import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators.schema import SchemaMismatch, conform_schema, validate_schema
from hourglass.session import scratch_database
from hourglass.sinks.partitions import (
    append_partitions,
    create_table,
    overwrite_dynamic_partitions,
    overwrite_partition,
    replace_table,
    switch_partitions,
)

SCHEMA = T.StructType([T.StructField("v", T.LongType()), T.StructField("zone", T.StringType())])


def rows(spark, t):
    return sorted(tuple(r) for r in spark.table(t).collect())


def test_overwrite_partition_is_repeatable_and_clears(spark):
    db = scratch_database(spark, "t1")
    t = f"{db}.f"
    create_table(spark, t, SCHEMA, ["zone"])
    data = spark.createDataFrame([(1,), (2,)], "v long")
    for _ in range(2):
        overwrite_partition(data, t, {"zone": "a/b"})
    overwrite_partition(data, t, {"zone": "c"})
    assert rows(spark, t) == [(1, "a/b"), (1, "c"), (2, "a/b"), (2, "c")]
    overwrite_partition(spark.createDataFrame([], "v long"), t, {"zone": "c"})
    assert rows(spark, t) == [(1, "a/b"), (2, "a/b")]


def test_dynamic_overwrite_leaves_other_partitions(spark):
    db = scratch_database(spark, "t2")
    t = f"{db}.f"
    create_table(spark, t, SCHEMA, ["zone"])
    append_partitions(spark.createDataFrame([(1, "x"), (2, "y")], "v long, zone string"), t)
    overwrite_dynamic_partitions(spark.createDataFrame([(9, "x")], "v long, zone string"), t)
    assert rows(spark, t) == [(2, "y"), (9, "x")]
    append_partitions(spark.createDataFrame([(3, "y")], "v long, zone string"), t)
    assert rows(spark, t) == [(2, "y"), (3, "y"), (9, "x")]


def test_replace_table_from_itself(spark):
    db = scratch_database(spark, "t3")
    t = f"{db}.d"
    root = f"{spark.sparkContext.getCheckpointDir()}/replace-test"
    replace_table(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "v long, zone string"), t, root)
    replace_table(spark.table(t).distinct(), t, root)
    assert rows(spark, t) == [(1, "a"), (2, None)]


def test_schema_checks(spark):
    df = spark.createDataFrame([(1.5, "a", "extra")], "v double, zone string, other string")
    conformed = conform_schema(df, SCHEMA)
    validate_schema(conformed.schema, SCHEMA)
    assert conformed.columns == ["v", "zone"]
    with pytest.raises(SchemaMismatch):
        validate_schema(df.schema, SCHEMA)
    with pytest.raises(SchemaMismatch):
        conform_schema(df.drop("zone"), SCHEMA)


def test_switched_partitions_are_old_or_new(spark):
    t = f"{scratch_database(spark, 't9')}.f"
    create_table(spark, t, T.StructType.fromDDL("v long, zone string, day int"), ["zone", "day"])
    old = [(1, "a/b c", 1), (2, "a/b c", 2), (3, "é%", 1), (4, "gone", 1)]
    overwrite_dynamic_partitions(spark.createDataFrame(old, "v long, zone string, day int"), t)
    failing = spark.createDataFrame([(5, "a/b c", 1)], "v long, zone string, day int").withColumn("v", F.expr("v + CAST(raise_error('stopped') AS LONG)"))
    with pytest.raises(Exception, match="stopped"):
        switch_partitions(failing, t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == sorted(old)
    new = [(6, "a/b c", 1), (7, "é%", 1), (8, "new", 3)]
    assert len(switch_partitions(spark.createDataFrame(new, "v long, zone string, day int"), t, [{"zone": "gone", "day": 1}])) == 3
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(2, "a/b c", 2), *new]
