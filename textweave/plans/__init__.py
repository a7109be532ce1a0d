"""Named jobs.  Each is a function ``(spark, root) -> DataFrame`` reading the tables
stored under ``root`` (``<root>/<table>.parquet``)."""
