"""sitecast: daily fill-rate forecasting for parcel pick-up sites on Spark.

The library turns delivery events into daily site occupancy, builds rolling,
calendar and geospatial features, joins them point-in-time into training and
scoring sets, trains and applies an MLlib regressor, allocates parcels to
nearby sites under capacity limits, and reports alerts, accuracy and data
quality. Every operator is a DataFrame transformation; nothing is collected
to the Spark driver except single-row summaries and model parameters.

Layout:

* ``schemas``     declared types of the six source tables
* ``session``     session construction and the shared scratch folder
* ``sources``     table readers, the managed table store and CSV export
* ``functions``   column expressions (geo distances, calendar, row reduction)
* ``operators``   reusable relational operators (radius join, as-of join,
                  occupancy, time-series windows, allocation)
* ``plans``       feature views, datasets, monitoring, quality, model, daily jobs
* ``streaming``   Structured Streaming versions of the daily jobs
* ``jobs``        runnable entry points taking ``(spark, data_dir)``
"""

__all__ = ["schemas", "session"]
