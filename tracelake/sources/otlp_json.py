"""OTLP/JSON export files: one export request per line.

Lines are parsed with ``from_json`` against an explicit schema (no
inference). OTLP/JSON writes ids as hex text and 64-bit integers as quoted
strings, so those fields are declared as text here and converted by the
flatten step; ``bytesValue`` is declared binary so the JSON reader decodes
its base64, and ``arrayValue``/``kvlistValue`` are declared as text, which
keeps their JSON as compact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNAL_FIELDS = {"traces": "resourceSpans", "logs": "resourceLogs",
                 "metrics": "resourceMetrics"}

_ANY = ("struct<stringValue:string,boolValue:boolean,intValue:string,doubleValue:double,"
        "bytesValue:binary,arrayValue:string,kvlistValue:string>")
_KVS = f"array<struct<key:string,value:{_ANY}>>"
_RESOURCE = f"resource:struct<attributes:{_KVS},droppedAttributesCount:int>"
_SCOPE = "scope:struct<name:string,version:string>"

_SPAN = (f"struct<traceId:string,spanId:string,parentSpanId:string,traceState:string,"
         f"name:string,kind:int,startTimeUnixNano:string,endTimeUnixNano:string,"
         f"attributes:{_KVS},"
         f"events:array<struct<timeUnixNano:string,name:string,attributes:{_KVS}>>,"
         f"links:array<struct<traceId:string,spanId:string,traceState:string,"
         f"attributes:{_KVS}>>,status:struct<code:int,message:string>>")
_LOG = (f"struct<timeUnixNano:string,observedTimeUnixNano:string,severityNumber:int,"
        f"severityText:string,body:{_ANY},attributes:{_KVS},droppedAttributesCount:int,"
        f"flags:string,traceId:string,spanId:string>")
_NUMBER_POINT = (f"struct<attributes:{_KVS},startTimeUnixNano:string,timeUnixNano:string,"
                 f"asDouble:double,asInt:string,flags:int>")
_HIST_POINT = (f"struct<attributes:{_KVS},startTimeUnixNano:string,timeUnixNano:string,"
               f"count:string,sum:double,bucketCounts:array<string>,"
               f"explicitBounds:array<double>,min:double,max:double>")
_SUMMARY_POINT = (f"struct<attributes:{_KVS},startTimeUnixNano:string,timeUnixNano:string,"
                  f"count:string,sum:double>")
_EXP_POINT = (f"struct<attributes:{_KVS},startTimeUnixNano:string,timeUnixNano:string,"
              f"count:string,sum:double>")
_METRIC = (f"struct<name:string,description:string,unit:string,"
           f"gauge:struct<dataPoints:array<{_NUMBER_POINT}>>,"
           f"sum:struct<dataPoints:array<{_NUMBER_POINT}>,aggregationTemporality:int,"
           f"isMonotonic:boolean>,"
           f"histogram:struct<dataPoints:array<{_HIST_POINT}>,aggregationTemporality:int>,"
           f"summary:struct<dataPoints:array<{_SUMMARY_POINT}>>,"
           f"exponentialHistogram:struct<dataPoints:array<{_EXP_POINT}>,"
           f"aggregationTemporality:int>>")

REQUEST_DDL = (
    f"resourceSpans array<struct<{_RESOURCE},scopeSpans:array<struct<{_SCOPE},"
    f"spans:array<{_SPAN}>>>,schemaUrl:string>>, "
    f"resourceLogs array<struct<{_RESOURCE},scopeLogs:array<struct<{_SCOPE},"
    f"logRecords:array<{_LOG}>>>,schemaUrl:string>>, "
    f"resourceMetrics array<struct<{_RESOURCE},scopeMetrics:array<struct<{_SCOPE},"
    f"metrics:array<{_METRIC}>>>,schemaUrl:string>>"
)


def read_otlp_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed OTLP/JSON files as (path, value)."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def read_otlp_json_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed OTLP/JSON files as a stream of (path, value) lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), "value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (path, value) lines into export requests.

    One trailing carriage return is removed first. ``signal`` names the one
    request kind a line holds; a line that is not a JSON object with exactly
    one of them (corrupt, empty, an HTML page) gets ``signal`` NULL and is a
    bad line. ``request_id`` identifies the line's content.
    """
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    parsed = lines.select("path", text.alias("value"),
                          F.from_json(text, REQUEST_DDL,
                                      {"mode": "PERMISSIVE"}).alias("_req"))
    present = [F.col("_req")[f].isNotNull().cast("int") for f in SIGNAL_FIELDS.values()]
    kinds = present[0] + present[1] + present[2]
    # the JSON reader ignores text after the first value; such lines are bad
    whole = F.rtrim(F.col("value")).endswith("}")
    signal = F.when((kinds != 1) | ~whole, F.lit(None))
    for name, field in SIGNAL_FIELDS.items():
        signal = signal.when(F.col("_req")[field].isNotNull(), F.lit(name))
    return parsed.select(
        "path", "value",
        F.xxhash64("path", "value").alias("request_id"),
        signal.alias("signal"),
        *[F.col("_req")[f].alias(f) for f in SIGNAL_FIELDS.values()])


def envelopes(parsed: DataFrame, signal: str) -> DataFrame:
    """The export requests of one signal among parsed lines."""
    field = SIGNAL_FIELDS[signal]
    return parsed.where(F.col("signal") == signal).select("request_id", "path", field)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not a single-signal export request (the quarantine)."""
    return parsed.where(F.col("signal").isNull()).select("path", "value")
