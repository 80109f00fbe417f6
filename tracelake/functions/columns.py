"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire span kind -> stored label (0 "unspecified" is stored as internal).
SPAN_KIND_LABELS = {0: "internal", 1: "internal", 2: "server", 3: "client",
                    4: "producer", 5: "consumer"}
# Wire status code -> stored label.
STATUS_CODE_LABELS = {0: "unset", 1: "ok", 2: "error"}
# Severity text -> severity number used for text log lines.
SEVERITY_NUMBERS = {"TRACE": 1, "DEBUG": 5, "INFO": 9, "WARN": 13, "ERROR": 17, "FATAL": 21}
# Binary units for readable sizes and decimal units for readable counts.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]
QUANTITY_UNITS = ["", " thousand", " million", " billion", " trillion"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_id(c: str | Column) -> Column:
    """Id bytes as lower-case hex; empty or missing bytes give ''."""
    return F.coalesce(F.lower(F.hex(col_of(c))), F.lit(""))


def label_of(c: str | Column, labels: dict[int, str]) -> Column:
    """Map an integer wire code to its label (NULL outside the domain)."""
    expr = None
    for code, label in labels.items():
        expr = (F.when(col_of(c) == code, F.lit(label)) if expr is None
                else expr.when(col_of(c) == code, F.lit(label)))
    return expr


def double_text(c: str | Column) -> Column:
    """A double as the shortest decimal that reads back equal, written the way
    JSON encoders print floats (``12.5``, ``10000000.0``, ``1e-05``, ``1e+16``)."""
    d = col_of(c)
    s = d.cast("string")
    mant = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    exp = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2).cast("int")
    mant = F.regexp_replace(mant, r"\.0$", "")
    sci = F.concat(mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exp).cast("string"), 2, "0"))
    digits = F.regexp_replace(mant, r"[-.]", "")
    plain_big = F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")),
                         F.rpad(F.substring(digits, F.lit(1), exp + 1), exp + 1, F.lit("0")), F.lit("."),
                         F.when(F.length(digits) > exp + 1, F.substring(digits, exp + 2, F.length(digits)))
                         .otherwise(F.lit("0")))
    plain_small = F.regexp_replace(d.cast("decimal(38,20)").cast("string"), r"0+$", "")
    absd = F.abs(d)
    return (F.when(d.isNull(), F.lit(None))
            .when(~s.contains("E"), s)
            .when((absd >= 1e7) & (absd < 1e16), plain_big)
            .when((absd >= 1e-4) & (absd < 1e-3), plain_small)
            .otherwise(sci))


def any_value_text(v: str | Column) -> Column:
    """An OTLP AnyValue struct as text: strings as is, integers decimal,
    doubles shortest, booleans true/false, bytes base64, arrays and key/value
    lists their JSON text. NULL when no variant is set."""
    v = col_of(v)
    return F.coalesce(
        v["stringValue"],
        v["intValue"].try_cast("long").cast("string"),
        double_text(v["doubleValue"]),
        F.when(v["boolValue"].isNotNull(),
               F.when(v["boolValue"], F.lit("true")).otherwise(F.lit("false"))),
        # standard base64: no MIME line breaks in long values
        F.regexp_replace(F.base64(v["bytesValue"]), "[\r\n]", ""),
        v["arrayValue"],
        v["kvlistValue"],
    )


def attributes_to_map(kvs: str | Column) -> Column:
    """A list of {key, value} attributes as a string map; the last repeated key
    wins and a value with no variant set becomes ''.

    Repeats are removed on the raw keys first (an entry is kept when it is the
    last one with its key), so each kept value is converted to text once.
    """
    listed = F.filter(F.coalesce(col_of(kvs), F.array()), lambda kv: kv["key"].isNotNull())
    keys = F.transform(listed, lambda kv: kv["key"])
    last = F.filter(listed, lambda kv, i: i == F.size(keys)
                    - F.array_position(F.reverse(keys), kv["key"]))
    return F.map_from_entries(F.transform(last, lambda kv: F.struct(
        kv["key"].alias("key"),
        F.coalesce(any_value_text(kv["value"]), F.lit("")).alias("value"))))


def resource_attr(attrs: str | Column, key: str) -> Column:
    """A promoted resource attribute: its text, or '' when absent."""
    return F.coalesce(F.try_element_at(col_of(attrs), F.lit(key)), F.lit(""))


def map_get_or_empty(m: str | Column, key: str) -> Column:
    """``m[key]``, '' when the key is missing or the map is NULL."""
    return F.coalesce(F.try_element_at(col_of(m), F.lit(key)), F.lit(""))


def series_key(m: str | Column) -> Column:
    """Order-free identity of an attribute map, usable in grouping, joins and
    window partitions (maps themselves are not comparable)."""
    return F.array_sort(F.map_entries(F.coalesce(col_of(m), F.create_map())))


def severity_number_of(text: str | Column) -> Column:
    """Severity number for a severity text; unknown levels count as INFO (9)."""
    mapping = F.create_map(*[x for k, n in SEVERITY_NUMBERS.items()
                             for x in (F.lit(k), F.lit(n))])
    return F.coalesce(F.try_element_at(mapping, col_of(text)), F.lit(9)).cast("int")


def readable_size(bytes_col: str | Column) -> Column:
    """Bytes in binary units with two decimals: '0.00 B', '12.50 MiB'."""
    v = col_of(bytes_col).cast("double")
    out = F.format_string("%.2f B", F.round(v, 2))
    for i, unit in enumerate(SIZE_UNITS[1:], start=1):
        scale = float(1024 ** i)
        out = F.when(v >= scale, F.format_string(f"%.2f {unit}", F.round(v / scale, 2))
                     ).otherwise(out)
    return out


def readable_quantity(count_col: str | Column) -> Column:
    """Counts in decimal units with two decimals: '950.00', '1.25 million'."""
    v = col_of(count_col).cast("double")
    out = F.format_string("%.2f", F.round(v, 2))
    for i, unit in enumerate(QUANTITY_UNITS[1:], start=1):
        scale = float(1000 ** i)
        out = F.when(v >= scale, F.format_string(f"%.2f{unit}", F.round(v / scale, 2))
                     ).otherwise(out)
    return out
