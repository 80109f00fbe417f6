"""Find known licence texts by the digest of their normalised form.

Two copies of a licence rarely agree to the byte: the holder, the year, quotes,
spelling and line breaks differ. Normalising removes those differences, and then
equal texts have equal digests, so an ordinary hash join finds them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tracelake.llm.licence_texts import LICENCE_TEXTS, long_licences
from tracelake.llm.staging import stored

#: Spellings that mean the same in a licence: variant and kept form, single words.
EQUIVALENT_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "fulfil": "fulfill", "organisation": "organization",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "https": "http",
}
#: The same for several words.
EQUIVALENT_PHRASES = [
    ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
]
BETWEEN_WORDS = re.compile(r"[\W_]+")
#: A line that names a holder or year: it starts with the word or sign and has a year, a sign or a blank to fill in.
COPYRIGHT_LINE = re.compile(r"\W*(copyright\b.*(\d{4}|\(c\)|©|[<\[])|©|\(c\)\s|all rights reserved\W*$)")
BROADCAST_LICENCES = 100_000


def normalised(line: str) -> str:
    """One line in lower case with one blank between words and one spelling; '' for a copyright line."""
    line = line.lower()
    if ("copyright" in line or "©" in line or "(c)" in line or "rights" in line) and COPYRIGHT_LINE.match(line):
        return ""
    return " ".join([EQUIVALENT_WORDS.get(w, w) for w in BETWEEN_WORDS.sub(" ", line).split()])


def _digest(plain: str) -> bytes | None:
    """SHA-256 of a normalised text; None where nothing is left of it."""
    if not plain:
        return None
    for variant, kept in EQUIVALENT_PHRASES:
        plain = plain.replace(variant, kept)
    return hashlib.sha256(plain.encode()).digest()


def text_digests(text: str | None) -> tuple[bytes | None, list[bytes]]:
    """Digest of the whole text, and the distinct digests of its lines if it has several."""
    lines = [normalised(line) for line in (text or "").splitlines()]
    whole = _digest(" ".join(filter(None, lines)))
    return whole, sorted({_digest(line) for line in lines if line}) if len(lines) > 1 else []


def with_digests(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``texts`` with ``whole`` and ``lines``, the digests of column ``text``."""
    kept = texts.select(*keep).schema

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, lines = zip(*(text_digests(t.as_py()) for t in batch.column("text")), strict=True) if batch.num_rows else ((), ())
            columns = [batch.column(c) for c in keep] + [pa.array(whole, pa.binary()), pa.array(lines, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "whole", "lines"])

    schema = StructType([*kept, StructField("whole", BinaryType()), StructField("lines", ArrayType(BinaryType()))])
    return texts.select(*keep, *(["text"] if "text" not in keep else [])).mapInArrow(digests, schema)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences: ``licence`` (SPDX identifier) and ``text``."""
    return spark.createDataFrame([*LICENCE_TEXTS, *long_licences()], "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Per document the licence that its whole text is, and those that single lines are.

    Returns ``doc_id``, ``digest`` (hex, of the whole text), ``licence`` (NULL: the
    text is no known licence) and ``notices`` (sorted licences of lines that are a
    whole known text by themselves, such as a short notice; empty if there are
    none). NULL and empty texts match nothing. Rows that share a ``doc_id`` are
    each returned, with the notices of all of them. Several names for one text
    give the first in order.
    """
    known = (with_digests(licences, ["licence"]).where("whole is not null")
             .groupBy("whole").agg(F.min("licence").alias("licence")))
    if known.count() <= BROADCAST_LICENCES:  # some hundred bytes each
        known = F.broadcast(known)
    digests = stored(with_digests(docs, ["doc_id"]), "licence-digests")
    whole = digests.select("doc_id", "whole").join(known, "whole", "left")
    lines = (digests.select("doc_id", F.explode("lines").alias("whole")).join(known, "whole")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    return whole.join(lines, "doc_id", "left").select(
        "doc_id", F.lower(F.hex("whole")).alias("digest"), "licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
