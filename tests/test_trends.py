"""Term trends and payload fields against plain-Python counts."""

import json
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from boardwalk.operators import drift, trends
from boardwalk.plans import history
from tests.conftest import data_dir


def _fields(value, path=None):
    """All (path, type) inside a value, one level after the other."""
    names = {"dict": "object", "list": "array", "str": "string", "int": "number", "float": "number", "bool": "boolean", "NoneType": "null"}
    inside = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for key, v in inside:
        at = path + "[]" if isinstance(value, list) else key if path is None else f"{path}.{key}"
        yield at, names[type(v).__name__]
        yield from _fields(v, at)


def test_field_types():
    payload = {"a": [{"b.c": 1}, {"b.c": 2.5}, []], "": {"d": None}, "e": True}
    assert drift.field_types(json.dumps(payload)) == sorted([
        ("a", "array"), ("a[]", "object"), ("a[].b.c", "number"), ("a[]", "array"), ("", "object"), (".d", "null"), ("e", "boolean")])


def _terms(text):
    found = re.findall(r"\w{2,}", text.lower())
    return {*found, *(f"{a} {b}" for a, b in zip(found, found[1:]))}


def test_term_trends(spark):
    postings = [(date(2024, 1, 1), "Spark spark SQL"), (date(2024, 1, 1), "spark"), (date(2024, 2, 1), "sql only"),
                (date(2024, 5, 1), "Spark SQL"), (date(2024, 5, 1), "!")]
    overall = Counter(t for _, text in postings for t in _terms(text))
    want = {}
    months = [date(2024, m, 1) for m in range(1, 6)]
    for term in (t for t, n in overall.items() if n > 1):
        before, last = 0, 0.0
        for month in months:
            texts = [text for m, text in postings if m == month]
            n = sum(term in _terms(t) for t in texts)
            share = n / len(texts) if texts else 0.0
            if n or before:
                want[month, term] = (n, len(texts), share, share - last)
            before, last = n, share
    frame = spark.createDataFrame(postings, "month date, job_text string")
    rows = trends.term_trends(frame).collect()
    assert {(r.month, r.term): (r.n_postings, r.n_total, r.share, r.change) for r in rows} == want and len(rows) == len(want)
    assert trends.term_trends(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_add_up_to_the_last_share(spark, folder):
    rows = history.term_trends(spark, data_dir(folder)).collect()
    by_term = defaultdict(list)
    for r in rows:
        by_term[r.term].append(r)
    for found in by_term.values():
        found.sort(key=lambda r: r.month)
        assert abs(sum(r.change for r in found) - found[-1].share) < 1e-9
        assert sum(r.n_postings for r in found) > 1
    totals = {r.month: r.n_total for r in rows}
    listed = history.new_postings_daily(spark, data_dir(folder)).collect()
    assert sum(totals.values()) <= sum(r.n_new for r in listed)
