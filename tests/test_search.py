"""Search and facet jobs against brute-force versions computed in Python."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from boardwalk.operators import facets
from boardwalk.plans import browse, lexical, semantic
from boardwalk.sources.tables import Tables
from tests.conftest import data_dir

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")
FAMILY = {"DS": ("data scientist", "data science", "analytics"), "DE": ("data engineer",),
          "MLE": ("machine learning", "ml engineer", "mle")}


def _passes(p, q):
    if q["us_only"] and not p["is_us"]:
        return False
    fam = q["role_family"]
    if fam in FAMILY and not any(n in p["title"].lower() for n in FAMILY[fam]):
        return False
    if q["company"] not in (None, "(All)") and p["company_name"] != q["company"]:
        return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facet_counts_match_brute_force(spark, folder):
    d = data_dir(folder)
    view = [r.asDict() for r in browse.view(spark, d).collect()]
    queries = [r.asDict() for r in Tables(spark, d).search_queries.collect()]
    got = {r.query_id: r.n_match for r in browse.filter_facets(spark, d).collect()}
    want = {q["query_id"]: sum(_passes(p, q) for p in view) for q in queries}
    assert got == want


def _terms(text):
    toks = TOKEN.findall((text or "").lower())
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def _rank(items, k):
    """items: (key, score or None); score rounded to 9 desc (None last), then key."""
    def key(it):
        s = it[1]
        return (1, 0.0, it[0]) if s is None else (0, -round(s, 9), it[0])
    return sorted(items, key=key)[:k]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_semantic_search_matches_brute_force(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    runs = t.embedding_runs
    run = runs.orderBy(runs.created_at.desc(), "embedding_run_id").first()
    view = {r.job_key: r.asDict() for r in browse.view(spark, d).collect()}
    vecs = {r.job_key: np.array(r.embedding, dtype=np.float64) for r in t.job_embeddings.collect()
            if r.embedding_run_id == run.embedding_run_id and len(r.embedding) == run.dim and r.job_key in view}
    qvecs = {r.query_id: np.array(r.embedding, dtype=np.float64) for r in t.query_vectors.collect()
             if r.model_name == run.model_name and len(r.embedding) == run.dim}
    got = {}
    for r in semantic.semantic_search(spark, d).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.job_key, r.score))
    for q in (r.asDict() for r in t.search_queries.collect()):
        if q["query_id"] not in qvecs:
            assert q["query_id"] not in got
            continue
        b = qvecs[q["query_id"]]
        items = []
        for k, a in vecs.items():
            if not _passes(view[k], q):
                continue
            na, nb = np.linalg.norm(a), np.linalg.norm(b)
            items.append((k, None if na == 0 or nb == 0 else float(a @ b / (na * nb))))
        want = _rank(items, q["k"] or 20)
        g = sorted(got.get(q["query_id"], []))
        assert [x[1] for x in g] == [w[0] for w in want], q["query_id"]
        for x, w in zip(g, want):
            assert (x[2] is None and w[1] is None) or abs(x[2] - w[1]) < 1e-9


def test_facet_predicate_ignores_unknown_family():
    assert str(facets.facet_predicate(us_only=False, role_family="ds", company="(All)")) == str(
        facets.facet_predicate(us_only=False, role_family=None, company=None))


def test_frequent_terms_have_exact_document_counts(spark):
    d = data_dir("sf0.01")
    corpus = {r.job_key: r.job_text for r in lexical.tfidf_corpus(spark, d).collect()}
    df = Counter(t for text in corpus.values() for t in set(_terms(text)))
    n = len(corpus)
    got = {r.term: r.df_estimate for r in lexical.approx_term_frequencies(spark, d).collect()}
    assert got == {t: c for t, c in df.items() if c >= 0.01 * n}
