"""Log rollups and resource attribute upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.timeutil import bucket_start

ERROR_SEVERITY = 17
LOG_ERROR_KEYS = ["timestamp", "service_name", "severity_text"]


def log_error_partials(logs: DataFrame, samples: int = 10, salts: int = 64) -> DataFrame:
    """Per UTC hour, service and severity text of logs with severity number
    >= 17: the count and the earliest ``samples`` (timestamp_ns, body) pairs.

    The count is a partial aggregate. The earliest rows are a two-stage top-k:
    rows are spread round-robin over ``salts`` sub-groups and ranked there,
    so a hot service-hour is split over many tasks; at most
    ``samples * salts`` survivors per group are ranked again, and only the
    final ``samples`` pairs are gathered into a list. Partial rows of
    separate batches merge with :func:`merge_log_error_partials`.
    """
    rows = (logs.where(F.col("severity_number") >= ERROR_SEVERITY)
            .select(bucket_start("timestamp", "1 hour").alias("timestamp"), "service_name",
                    "severity_text", "timestamp_ns", "body"))
    counts = rows.groupBy(*LOG_ERROR_KEYS).agg(F.count(F.lit(1)).alias("error_count"))
    order = ["timestamp_ns", "body"]
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    first_stage = (salted.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*LOG_ERROR_KEYS, "_salt").orderBy(*order)))
        .where(F.col("_rank") <= samples).drop("_rank", "_salt"))
    earliest = (first_stage.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*LOG_ERROR_KEYS).orderBy(*order)))
        .where(F.col("_rank") <= samples)
        .groupBy(*LOG_ERROR_KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("timestamp_ns", "body"))).alias("earliest")))
    cond = [counts[k].eqNullSafe(earliest[k]) for k in LOG_ERROR_KEYS]
    return counts.join(earliest, cond, "left").select(
        *[counts[k] for k in LOG_ERROR_KEYS], "error_count", "earliest")


def _finish_log_errors(partials: DataFrame) -> DataFrame:
    return partials.select(
        *LOG_ERROR_KEYS, "error_count",
        F.array_sort(F.transform(F.coalesce("earliest", F.array()), lambda e: e["body"]))
        .cast("array<string>").alias("sample_messages"))


def log_errors_hourly(logs: DataFrame, samples: int = 10) -> DataFrame:
    """Hourly error-log rollup: error count and the earliest ``samples``
    bodies (by timestamp_ns, then body), sorted."""
    return _finish_log_errors(log_error_partials(logs, samples))


def merge_log_error_partials(partials: DataFrame, samples: int = 10) -> DataFrame:
    """Merge partial error-rollup rows: counts added, earliest lists merged
    (each list holds at most ``samples`` pairs, so the merge stays bounded)."""
    merged = partials.groupBy(*LOG_ERROR_KEYS).agg(
        F.sum("error_count").alias("error_count"),
        F.slice(F.array_sort(F.flatten(F.collect_list("earliest"))), 1, samples)
        .alias("earliest"))
    return _finish_log_errors(merged)


def upsert_resource_attributes(logs: DataFrame, values: dict[str, str]) -> DataFrame:
    """Set or overwrite fixed resource attributes on every row; other keys
    and all other columns are kept as they are."""
    if not values:
        return logs
    keys = list(values)
    fixed = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(values[k]))])
    kept = F.map_filter(F.coalesce(F.col("resource_attributes"),
                                   F.create_map().cast("map<string,string>")),
                        lambda k, v: ~k.isin(keys))
    return logs.withColumn("resource_attributes", F.map_concat(kept, fixed))


# OTLP severity number ranges -> level names, used when the text is empty.
SEVERITY_RANGES = [(1, 4, "TRACE"), (5, 8, "DEBUG"), (9, 12, "INFO"), (13, 16, "WARN"),
                   (17, 20, "ERROR"), (21, 24, "FATAL")]


def normalised_severity():
    """Severity text with case and surrounding spaces folded and WARNING as
    WARN; an empty text is named from the severity number's range."""
    text = F.upper(F.trim(F.col("severity_text")))
    text = F.when(text == "WARNING", F.lit("WARN")).otherwise(text)
    by_number = F.lit("UNSPECIFIED")
    for lo, hi, name in reversed(SEVERITY_RANGES):
        by_number = F.when(F.col("severity_number").between(lo, hi), F.lit(name)) \
            .otherwise(by_number)
    return F.when(F.coalesce(text, F.lit("")) == "", by_number).otherwise(text)


def log_volume_hourly(logs: DataFrame) -> DataFrame:
    """Log records and body bytes per UTC hour, service and normalised
    severity, to spot noisy services and levels."""
    return (logs.groupBy(bucket_start("timestamp", "1 hour").alias("timestamp"),
                         "service_name", normalised_severity().alias("severity"))
            .agg(F.count(F.lit(1)).alias("log_count"),
                 F.sum(F.octet_length("body")).cast("long").alias("body_bytes")))


# Masks applied, in this order, to the first line of a body to form its
# template: quoted values, hexadecimal ids of 8 or more digits, then numbers.
TEMPLATE_MASKS = [(r'"[^"]*"', '"<s>"'), (r"'[^']*'", "'<s>'"),
                  (r"\b[0-9a-fA-F]{8,}\b", "<id>"), (r"[0-9]+(\.[0-9]+)?", "<n>")]


def body_template(body="body"):
    """The first line of a log body with variable parts masked."""
    text = F.split(F.col(body) if isinstance(body, str) else body, "\n", 2)[0]
    for pattern, replacement in TEMPLATE_MASKS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def log_pattern_counts(logs: DataFrame) -> DataFrame:
    """Log records per service and body template, with the smallest body of
    each as an example, to find the noisiest messages."""
    return (logs.groupBy("service_name", body_template().alias("template"))
            .agg(F.count(F.lit(1)).alias("log_count"), F.min("body").alias("example")))
