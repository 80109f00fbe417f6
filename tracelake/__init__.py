"""tracelake: telemetry analytics on Apache Spark.

Spans, logs and metric points are flattened from OpenTelemetry export
requests into date-partitioned Parquet stores, searched, rolled up into
five-minute and hourly tables, expired by age, and analysed with dashboard
style queries (rates, error shares, latency percentiles, dependency maps).

Every operator is a function from DataFrames to a DataFrame, so the same code
serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
