"""Datasets and reports.  Every public job takes ``(spark, tables_dir, ...)``."""
