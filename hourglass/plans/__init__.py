"""Complete jobs: one function of (spark, tables_dir) per job."""
