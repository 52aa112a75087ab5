"""Align, validate and query multi-dimensional energy time series on Spark.

Datasets arrive with their own geography, categories, units and clock. The
library maps them onto one common set of project dimensions through weighted
mapping tables, checks them for gaps and inconsistencies, and filters,
combines, projects and aggregates them with plain DataFrame operations.

Layout:

* ``sources``   reading and writing tables (Parquet, CSV, JSON lines)
* ``functions`` column expressions: time zones, units, composite ids
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs over a folder of project tables
* ``streaming`` the same jobs fed by Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
