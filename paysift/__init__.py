"""Payment-risk triage on Spark.

The package turns raw card payments, identity records, model outputs and
customer replies into features, card profiles, calibrated percentile risk
scores, Approve / Flag / Block routes, reasons, customer messages and
quality reports. Every job is a DataFrame plan: joins, aggregations, windows
and Structured Streaming state, so the same code runs on a laptop and on a
large cluster.

Layout
------
``sources``    declared schemas, typed readers, request parsing, sinks
``functions``  column expressions (routing, calibration, wording, text cleanup)
``operators``  DataFrame -> DataFrame building blocks (features, profiles,
               scoring, metrics, encoding, explanations, reports)
``plans``      table-level jobs taking ``(spark, data_dir)``
``streaming``  Structured Streaming versions of intake, history, scoring and
               recovery resolution
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
