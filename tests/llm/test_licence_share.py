"""Phrases of licences in made-up documents, per source."""

from tracelake.llm import licence_share


def test_phrases_count_as_whole_words_once_per_document(spark):
    texts = {"a": ["Under the mit \n\t license.", "XMIT License", "MIT Licenses", "CC0, CC BY; all rights  RESERVED", None, ""],
             None: ["éCC0", "(CC0)", "CC 0"], "b": ["All rights reserved"]}
    docs = spark.createDataFrame([(s, t) for s, own in texts.items() for t in own], "source string, text string")
    found = {r.source: tuple(r)[1:4] + (round(r.known_pct, 6),) for r in licence_share.licence_share(docs).collect()}
    assert found == {"a": (6, 2, 1, round(200 / 6, 6)), None: (3, 1, 0, round(100 / 3, 6)), "b": (1, 0, 1, 100.0)}
    own = licence_share.licence_share(docs, ["cc  0", r"a.b\E"], []).where("source is null").first()
    assert tuple(own)[1:4] == (3, 1, 0)
