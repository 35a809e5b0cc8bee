"""Feed manifests: dataset listings with their parts.

A manifest row describes one dataset publication and carries its parts as an
array of structs.  :func:`manifest_parts` turns that into one typed row per
part, in index order, with the default part key filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PART_KEY = "000"


def manifest_parts(manifest: DataFrame) -> DataFrame:
    """One row per dataset part; ``part_rank`` numbers parts 1, 2, ... by index."""
    keyed = F.transform("parts", lambda p: F.struct(p["index"].alias("i"), p.alias("p")))
    exploded = manifest.select(
        "dataset_id",
        "feed_name",
        "serial",
        "revision",
        "status",
        "start_timestamp",
        F.col("schema.version").alias("schema_version"),
        F.posexplode(F.sort_array(keyed)).alias("pos", "part"),
    )
    return exploded.select(
        "dataset_id",
        "feed_name",
        "serial",
        "revision",
        "status",
        "start_timestamp",
        "schema_version",
        F.col("part.p.index").alias("part_index"),
        (F.col("pos") + 1).cast("int").alias("part_rank"),
        F.col("part.p.locator").alias("locator"),
        F.coalesce(F.col("part.p.part_key"), F.lit(DEFAULT_PART_KEY)).alias("part_key"),
        F.col("part.p.record_count").alias("record_count"),
        F.col("part.p.data_size").alias("data_size"),
        F.col("part.p.compression_type").alias("compression_type"),
        F.col("part.p.digest").alias("digest"),
    )
