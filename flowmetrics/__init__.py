"""flowmetrics: vehicle production-flow analytics on Spark.

Turns raw gate passages into published daily KPIs (distinct vehicles per site,
family and day), and carries the data work around that pipeline: perimeter
extraction and cleaning, partner landing-file selection and typing, keyed-hash
pseudonymisation, whole-table profiling, a random-forest scan classifier and
incremental (streaming) versions of the ingestion and KPI jobs.

Every operator is a function from DataFrames to a DataFrame; jobs take the
session, input paths and an output root as arguments.
"""

__version__ = "0.1.0"
