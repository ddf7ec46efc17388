"""End-to-end jobs and reports.  Each public job takes ``(spark, source_dir)``."""
