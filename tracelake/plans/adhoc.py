"""Ad-hoc SQL over the stores and rollups, registered as views by name.

Each view is scanned with its fixed schema; rollups are views over the raw
stores, so they are always current. Queries take named parameters
(``:name``), bound by Spark rather than pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake import schemas
from tracelake.operators import logs as log_ops
from tracelake.operators import metrics as metric_ops
from tracelake.operators import span_stats, traces
from tracelake.sources.tables import read_table, register_views

EXAMPLE_QUERY = """
SELECT s.service_name, count(*) AS calls, sum(CASE WHEN s.status_code = 'error' THEN 1 ELSE 0 END)
       AS errors, max(t.span_count) AS largest_trace
FROM spans s JOIN trace_index t ON s.trace_id = t.trace_id
WHERE s.timestamp >= :start
GROUP BY s.service_name
HAVING count(*) >= :min_calls
ORDER BY calls DESC, s.service_name
"""


def register_store_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register spans, log_records, metric_points and the rollup tables."""
    def fixed(name, ddl):
        return read_table(spark, root, name).select(*schemas.column_names(ddl))

    spans = fixed("spans", schemas.SPANS_DDL)
    logs = fixed("log_records", schemas.LOGS_DDL)
    metrics = fixed("metric_points", schemas.METRICS_DDL)
    views = {
        "spans": spans, "log_records": logs, "metric_points": metrics,
        "metrics_5m": metric_ops.rollup_metrics(metrics, "5 minutes"),
        "metrics_1h": metric_ops.rollup_metrics(metrics, "1 hour"),
        "log_errors_1h": log_ops.log_errors_hourly(logs),
        "trace_index": traces.trace_index(spans),
        "service_dependencies_1h": traces.service_dependencies_hourly(spans, exact=False),
        "span_stats_1h": span_stats.span_stats_hourly_sketch(spans),
    }
    register_views(spark, views)
    return views
