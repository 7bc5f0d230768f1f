"""The named jobs. Each is a function ``(spark, data_dir) -> DataFrame`` over the
tables kept as ``<data_dir>/<table>.parquet``."""
