"""Runnable jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per table (``stations``, ``landed_objects``, ``api_responses``,
``curated_runs``), and does its work with the library's operators.
"""
