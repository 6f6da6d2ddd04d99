"""Regional time-series and population analytics on Spark.

The library turns delivered dose records, daily case releases and census
workbooks into clean fact tables and reports: daily and cumulative doses with
a national rollup, per-capita coverage and rankings, day-over-day and
week-over-week case trends, sliding period views and age-by-sex population
profiles, for every region at once.

Layout:

* ``sources``    readers for the raw inputs (Parquet tables, NDJSON, CSV, workbooks)
* ``functions``  column expressions (names, coverage, rounding, labels, text)
* ``operators``  reusable DataFrame -> DataFrame steps (reshape, rollups, windows, lookups)
* ``plans``      the composed vaccination, case and census reports
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       entry points that take ``(spark, folder)`` and return a DataFrame
"""

__version__ = "0.1.0"
