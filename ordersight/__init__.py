"""ordersight: production-order delay analytics on Apache Spark.

The package turns factory tables (order history, live orders, prediction log,
machine telemetry, work items and assistant transcripts) into delay features,
labels, model inputs, evaluation tables, operational reports and alerts, all as
lazy DataFrame plans that Catalyst optimises and Spark runs in parallel.

Layout:
    sources/    table readers, parsing and snapshot writers
    functions/  column-expression helpers and fixed domain constants
    operators/  DataFrame -> DataFrame operators, grouped by subject
    plans/      end-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
