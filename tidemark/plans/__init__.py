"""Named jobs and reports: each a function ``(spark, data_dir) -> DataFrame``."""
