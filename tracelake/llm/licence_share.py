"""Share of documents that name a licence or reserve their rights, per source."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LICENCES = ["MIT License", "Apache License", "BSD License", "General Public License", "Mozilla Public License",
            "Creative Commons", "CC BY", "CC0"]
NOTICES = ["All rights reserved"]


def has_phrase(text: Column, phrases: list[str]) -> Column:
    """Whether ``text`` holds one of ``phrases`` as whole words, in any case of A to Z and
    with any blanks and line breaks between its words. NULL has none."""
    if not phrases:
        return F.lit(False)
    words = [r"[ \t\r\n\x0B\f]+".join(r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in re.split(r"\s+", p.strip())) for p in phrases]
    return F.coalesce(text.rlike(r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(words) + r")(?![\p{L}\p{N}])"), F.lit(False))


def licence_share(docs: DataFrame, licences: list[str] | None = None, notices: list[str] | None = None) -> DataFrame:
    """Per ``source`` (NULL is one of its own): documents, those with a phrase of
    ``licences``, those with one of ``notices``, and the percentage with either."""
    marked = docs.select("source", has_phrase(F.col("text"), LICENCES if licences is None else licences).alias("licence"),
                         has_phrase(F.col("text"), NOTICES if notices is None else notices).alias("notice"))
    counted = marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("document_count"), F.count_if("licence").alias("licence_count"),
        F.count_if("notice").alias("notice_count"), F.count_if(F.col("licence") | F.col("notice")).alias("known"))
    return counted.withColumn("known_pct", F.col("known") / F.col("document_count") * 100.0).drop("known")
