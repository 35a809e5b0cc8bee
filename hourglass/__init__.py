"""hourglass: jobs for a time-partitioned advertising warehouse, written on Spark.

The package loads hourly feed publications into Parquet fact tables, absorbs
republished and late data, rolls facts up to UTC and tenant-local days and
months, keeps dimensions current, restates revenue, reconciles copies, runs
quality and freshness checks and manages partition lifecycles.

Layout:

* ``sources``   readers with declared schemas (Parquet, CSV, JDBC, manifests)
* ``sinks``     partition-aware writers (static, dynamic, append, replace)
* ``functions`` Column expressions (time keys, interval labels, text cleanup)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     complete jobs, one function of ``(spark, tables_dir)`` each
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
