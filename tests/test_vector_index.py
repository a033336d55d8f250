"""The vector index against exact lists."""

import numpy as np
import pytest
from boardwalk.plans import semantic
from tests.conftest import data_dir

VECTORS = "job_key string, embedding array<float>"


def _exact(keys, matrix, k):
    """Per key: the other keys in order of their rounded cosine, and the cosines."""
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = unit @ unit.T
    out = {}
    for i, key in enumerate(keys):
        others = sorted((-round(float(s), 9), o) for j, (o, s) in enumerate(zip(keys, scores[i])) if j != i)[:k]
        out[key] = [o for _, o in others]
    return out, {(a, b): scores[i, j] for i, a in enumerate(keys) for j, b in enumerate(keys)}


def _recall(rows, keys, matrix, k):
    want, scores = _exact(keys, matrix, k)
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.job_key, []).append(r.neighbour_key)
        assert abs(r.score - scores[r.job_key, r.neighbour_key]) < 1e-6
    for key, found in got.items():
        assert key not in found and len(found) == len(set(found)) <= k
    return np.mean([len(set(want[key]) & set(got.get(key, []))) / max(len(want[key]), 1) for key in keys]), got, want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_similar_postings_find_most_exact_neighbours(spark, folder):
    d = data_dir(folder)
    rows = [r for r in semantic.join_run_embeddings(spark, d).collect() if len(r.embedding) == r.dim and any(r.embedding)]
    share, _, _ = _recall(semantic.similar_postings(spark, d).collect(), [r.job_key for r in rows], np.array([r.embedding for r in rows], float), 20)
    assert share >= 0.9


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approximate_search_finds_most_of_the_exact_lists(spark, folder):
    lists = [{}, {}]
    for found, search in zip(lists, (semantic.semantic_search, semantic.approx_semantic_search)):
        for r in search(spark, data_dir(folder)).collect():
            found.setdefault(r.query_id, {})[r.job_key] = (r["rank"], r.score)
    exact, got = lists
    assert set(got) <= set(exact) and all(len(got[q]) <= len(exact[q]) for q in got)
    assert np.mean([len(exact[q].keys() & got.get(q, {}).keys()) / len(exact[q]) for q in exact]) >= 0.9
    for q, rows in got.items():
        assert sorted(rank for rank, _ in rows.values()) == list(range(1, len(rows) + 1))
        for key in rows.keys() & exact[q].keys():
            a, b = rows[key][1], exact[q][key][1]
            assert a is b is None or abs(a - b) < 1e-6
