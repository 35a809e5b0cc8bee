"""Reading landed feed files by the parts that the manifest names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.datasets import latest_revisions
from hourglass.sources.tables import SCHEMAS

#: Where a part's files lie below the landing folder.
PART_FOLDER = "dataset_id={}/part_index={}"


def interval_parts(manifest: DataFrame, interval: str | None = None) -> DataFrame:
    """The listed parts of one interval per feed: that of the given label, or the latest one with parts.

    A part without a key has the key '000'.
    """
    chosen = latest_revisions(manifest).where(F.size("parts") > 0)
    if interval is None:
        latest = chosen.groupBy("feed_name").agg(F.max("start_timestamp").alias("start_timestamp"))
        chosen = chosen.join(latest, ["feed_name", "start_timestamp"], "left_semi")
    else:
        chosen = chosen.where(F.col("readable_interval") == interval)
    parts = chosen.select("feed_name", "readable_interval", "dataset_id", F.explode("parts").alias("part"))
    return parts.select(
        "feed_name", "readable_interval", "dataset_id", F.col("part.index").alias("part_index"),
        F.coalesce("part.part_key", F.lit("000")).alias("part_key"), F.col("part.record_count").alias("record_count"),
    )


def read_interval(manifest: DataFrame, folder: str, interval: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one interval of each feed from just the files of its listed parts.

    ``folder`` holds the landed records by dataset and part.  Returns the records with their
    part's columns, and the listed parts that should have records but have no file.  Only
    the listed folders are looked at, however many others there are.
    """
    spark = manifest.sparkSession
    parts = interval_parts(manifest, interval).checkpoint(eager=True)
    # One row for each part of an interval: as many as files to open.
    named = {PART_FOLDER.format(row["dataset_id"], row["part_index"]) for row in parts.select("dataset_id", "part_index").collect()}
    schema = SCHEMAS["feed_records"]
    records, present = spark.createDataFrame([], schema), set()
    try:
        # A pattern, unlike a list of paths, may name folders that don't exist.
        found = spark.read.schema(schema).option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{','.join(sorted(named) or ['none'])}}}")
        records, present = found, {"/".join(path.split("/")[-3:-1]) for path in found.inputFiles()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    folders = F.format_string(PART_FOLDER.replace("{}", "%d"), "dataset_id", "part_index")
    absent = parts.where(folders.isin(sorted(named - present)) & (F.col("record_count") > 0))
    return records.join(parts.drop("record_count"), ["dataset_id", "part_index"]), absent
