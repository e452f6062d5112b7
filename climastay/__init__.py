"""Regional weather and hotel-nights analytics on Spark.

The library turns daily weather-station summaries and wide statistical series of
hotel nights into one table per department and month, and offers the checks,
rollups and reports built around that table.  Every job is a composition of
DataFrame transformations, so Catalyst plans it and Spark runs it on a cluster.

Layout:

* ``functions``  column expressions (great-circle distance, coordinate and label
  parsing, validity tests, unit conversion)
* ``operators``  table-level building blocks (nearest centre, measure rollups,
  wide-to-long reshaping, latest-version deduplication, enrichment joins)
* ``sources``    reading the input tables and writing results
* ``plans``      the named jobs, each ``(spark, tables_dir) -> DataFrame``
* ``streaming``  incremental versions of the jobs for a continuous feed
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
