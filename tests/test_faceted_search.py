"""Search within facets against one index per facet choice, built in Python."""

import math
from collections import Counter

import pytest
from boardwalk.plans import browse, lexical
from boardwalk.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_search import _passes, _rank, _terms


def _vectors(texts):
    """Unit TF-IDF vectors of the texts, and the idf of every term in at least two of them."""
    counts = {k: Counter(_terms(t)) for k, t in texts.items()}
    df = Counter(t for c in counts.values() for t in c)
    idf = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in df.items() if n >= 2}
    return {k: _unit(c, idf) for k, c in counts.items()}, idf


def _unit(counts, idf):
    raw = {t: c * idf[t] for t, c in counts.items() if t in idf}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    return {t: v / norm for t, v in raw.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_choice_has_its_own_index(spark, folder):
    d = data_dir(folder)
    view = [r.asDict() for r in browse.view(spark, d).where("job_text != ''").collect()]
    queries = [r.asDict() for r in Tables(spark, d).search_queries.collect()]
    got = {}
    for r in lexical.faceted_tfidf_search(spark, d).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.job_key, r.score, r.company_name, r.title))
    names = {p["job_key"]: (p["company_name"], p["title"]) for p in view}
    indexes = {}
    for q in queries:
        choice = (bool(q["us_only"]), q["role_family"], q["company"])
        if choice not in indexes:
            indexes[choice] = _vectors({p["job_key"]: p["job_text"] for p in view if _passes(p, q)})
        vectors, idf = indexes[choice]
        asked = _unit(Counter(_terms(q["text"])), idf)
        want = _rank([(k, sum(w * asked.get(t, 0.0) for t, w in v.items())) for k, v in vectors.items()], q["k"] or 20)
        found = sorted(got.get(q["query_id"], []))
        assert [x[1] for x in found] == [w[0] for w in want], q
        assert all(abs(x[2] - w[1]) < 1e-9 for x, w in zip(found, want))
        assert all(x[3:] == names[x[1]] for x in found)


def test_us_only_queries_get_their_plain_list(spark):
    d = data_dir("sf0.01")
    plain = Tables(spark, d).search_queries.where("us_only and coalesce(company, '(All)') = '(All)' and coalesce(role_family, '') not in ('DS', 'DE', 'MLE')")
    ids = {r.query_id for r in plain.collect()}
    rows = lambda df: sorted((r.query_id, r.rank, r.job_key, round(r.score, 9)) for r in df.collect() if r.query_id in ids)
    assert ids and rows(lexical.faceted_tfidf_search(spark, d)) == rows(lexical.tfidf_search(spark, d))
