"""End-to-end jobs over named tables.  Each public job is ``(spark, data_dir) -> DataFrame``."""
