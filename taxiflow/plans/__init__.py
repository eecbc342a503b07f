"""Ready-to-run queries and jobs. Each takes (spark, folder) where ``folder``
holds the project's tables as ``<name>.parquet``."""
