"""squall: hourly weather curation and simulated airport-delay analytics on Spark.

The library turns landed weather-API payloads into a curated hourly table,
scores weather severity, derives a clearly labelled simulated delay, pads or
cuts the table to a target size with reproducible synthetic rows, publishes
versioned snapshot runs, serves the latest run, and reports on it.  Every
step is a Spark DataFrame transformation, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
