"""Cleaned descriptions and locations against values written by hand."""

import json

from pyspark.sql import functions as F

from boardwalk.functions import payload, text

DESCRIPTIONS = {
    "": "",
    "plain": "plain",
    "<p>Build</p><p>ships</p>": "Build ships",
    "  a <br/>\n\t b ": "a b",
    "&lt;b&gt;kept&lt;/b&gt; &amp; so": "&lt;b&gt;kept&lt;/b&gt; &amp; so",
    "1 < 2": "1 < 2",
    "<div class='x'>in<i>ner</i></div>": "in ner",
}
LOCATIONS = [
    ({"location": {"name": " Oslo "}}, "Oslo"),
    ({"location": "Remote - US\n"}, "Remote - US"),
    ({"location": None}, ""),
    ({}, ""),
    ({"location": {"name": None}}, ""),
    ({"location": {"id": 7}}, ""),
    ({"location": ["Oslo"]}, ""),
]


def test_descriptions(spark):
    rows = spark.createDataFrame(list(DESCRIPTIONS.items()), "html string, expected string")
    assert [r for r in rows.select("html", "expected", text.clean_html(F.col("html")).alias("found")).collect() if r.found != r.expected] == []


def test_locations(spark):
    rows = spark.createDataFrame([(json.dumps(e), expected) for e, expected in LOCATIONS], "e string, expected string")
    assert [r for r in rows.select("e", "expected", payload.primary_location(F.parse_json("e")).alias("found")).collect() if r.found != r.expected] == []
