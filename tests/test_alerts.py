"""Saved searches against new postings, pair by pair."""

from boardwalk.operators.alerts import alerts
from boardwalk.plans import feed, history
from boardwalk.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_search import TOKEN, _passes

SEARCH = "query_id long, text string, us_only boolean, role_family string, company string"


def _wanted(postings, searches):
    words = {p["job_key"]: set(TOKEN.findall(p["job_text"].lower())) for p in postings}
    return {(q["query_id"], p["job_key"]) for q in searches for p in postings
            if _passes(p, q) and set(TOKEN.findall((q["text"] or "").lower())) <= words[p["job_key"]]}


def test_every_pair(spark):
    postings = [
        ("a", "Acme", "Data Engineer", True, "data engineer spark kafka"),
        ("b", "Acme", "MLE", False, "machine learning SPARK"),
        ("c", "Bolt", "Analytics lead", None, ""),
        ("d", "Bolt", "Data scientist", True, "sparkling data"),
    ]
    texts = [None, "", "spark", "Spark data spark", "DATA", "zebra", "spark zebra", "a !"]
    facets = [(None, None, None), (True, "(All)", "(All)"), (False, "DE", "Acme"), (True, "ds", "Bolt"), (None, "DS", "")]
    searches = [(10 * i + j, t, *f) for i, t in enumerate(texts) for j, f in enumerate(facets)]
    view = spark.createDataFrame(postings, "job_key string, company_name string, title string, is_us boolean, job_text string")
    asked = spark.createDataFrame(searches, SEARCH)
    found = [(r.query_id, r.job_key) for r in alerts(view, asked).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _wanted([r.asDict() for r in view.collect()], [r.asDict() for r in asked.collect()])


def test_first_sightings_alert_once(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    stored = {r.job_key for r in t.job_store.collect()}
    first = {}
    for r in feed.normalize_postings(spark, folder).orderBy("observed_at", "response_id", "pos").collect():
        first.setdefault(r.job_key, r.asDict())
    new = [p for k, p in first.items() if k not in stored]
    rows = history.saved_search_alerts(spark, folder).collect()
    assert {(r.query_id, r.job_key) for r in rows} == _wanted(new, [r.asDict() for r in t.search_queries.collect()])
    assert all((r.title, r.url) == (first[r.job_key]["title"], first[r.job_key]["url"]) for r in rows)
