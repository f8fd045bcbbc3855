"""pvflow: solar-plant telemetry analytics on Apache Spark.

The package turns raw inverter generation readings and plant weather-sensor
readings into a cleaned modelling table, trains and evaluates regressors for
AC power on chronological splits, and derives the report tables behind the
standard figures.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the work is planned by Catalyst and runs
wherever the caller's ``SparkSession`` runs.

Sub-packages:

``sources``    typed readers for the feeds and CSV import/export
``functions``  column expressions: time parsing, binning, metrics, orderings
``operators``  the data-processing operators (join, clean, split, models, reports)
``plans``      the end-to-end stage jobs (ingest, prepare, train, export, report)
``streaming``  Structured Streaming versions of ingest, join, upsert and profiles
``jobs``       one ``(spark, data_dir)`` entry point per published query
"""

__version__ = "0.1.0"
