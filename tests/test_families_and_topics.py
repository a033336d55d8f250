"""Role families and topics learnt from posting vectors."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from boardwalk.operators import families, topics
from boardwalk.plans import semantic
from tests.conftest import data_dir

POSTINGS = "job_key string, title string, embedding array<float>"


def _units(rows):
    matrix = np.array([r.embedding for r in rows], float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable(spark, folder):
    rows = semantic.join_run_embeddings(spark, data_dir(folder)).collect()
    return sorted((r for r in rows if len(r.embedding) == r.dim and any(r.embedding)), key=lambda r: r.job_key)


def _wins(better, worse):
    """How often a value of ``better`` exceeds one of ``worse``; ties count half."""
    return np.mean(np.sign(better[:, None] - worse[None, :]) + 1) / 2


def test_families_rank_as_well_as_their_mean_vectors(spark):
    rows = _usable(spark, "sf0.1")
    units = dict(zip([r.job_key for r in rows], _units(rows)))
    words = {"DS": "data scien", "DE": "data engineer", "MLE": "machine learning engineer"}
    found = defaultdict(list)
    for r in semantic.suggest_role_families(spark, data_dir("sf0.1")).collect():
        found[r.role_family].append(r)
        assert r.suggested == (not r.by_title and r.score >= 0.5) and 0 <= r.score <= 1
    assert set(found) == set(words)
    titles = {r.job_key: r.title.lower() for r in rows}
    for family, scored in found.items():
        assert {r.job_key for r in scored} == set(units) and len(scored) == len(units)
        assert all(r.by_title for r in scored if words[family] in titles[r.job_key])
        known, score = np.array([r.by_title for r in scored]), np.array([r.score for r in scored])
        assert abs(score.mean() - known.mean()) < 0.05
        own = np.array([units[r.job_key] for r in scored])
        means = own[known].sum(axis=0) - np.where(known[:, None], own, 0)
        plain = (own * means).sum(axis=1) / np.linalg.norm(means, axis=1)
        assert _wins(score[known], score[~known]) >= _wins(plain[known], plain[~known]) - 0.05


def test_families_need_evidence(spark):
    # Made-up titles: 25 data engineers with vectors of their own, 19 data scientists, and others.
    rng = np.random.default_rng(2)
    titles = ["Data Engineer"] * 25 + ["Data Scientist"] * 19 + ["Cook"] * 30 + [None, "Ingénieur de données"]
    rows = [(f"k{i}", t, (rng.normal(size=4) * 0.1 + ([3, 0, 0, 0] if i < 25 or i == 75 else [0, 3, 0, 0])).tolist())
            for i, t in enumerate(titles)]
    found = families.suggest(spark.createDataFrame(rows, POSTINGS)).collect()
    assert {r.role_family for r in found} == {"DE"} and len(found) == len(rows)
    assert [r.job_key for r in found if r.suggested] == ["k75"]
    assert families.suggest(spark.createDataFrame(rows[:30], POSTINGS)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_topics_hold_the_closest_vectors(spark, folder):
    rows = _usable(spark, folder)
    units = _units(rows)
    found = {r.job_key: r for r in semantic.posting_topics(spark, data_dir(folder)).collect()}
    assert set(found) == {r.job_key for r in rows}
    own = np.array([found[r.job_key].topic for r in rows])
    assert len(set(own)) == min(20, len(np.unique(units.round(9), axis=0)))
    numbers, own = np.unique(own, return_inverse=True)
    means = np.array([units[own == k].mean(axis=0) for k in range(len(numbers))])
    near = units @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T
    scores = near[np.arange(len(rows)), own]
    assert np.mean(near.max(axis=1) <= scores + 1e-6) >= 0.99
    assert np.abs(scores - [found[r.job_key].score for r in rows]).max() < 1e-6
    assert scores.mean() >= (units @ units[:20].T).max(axis=1).mean() - 0.02
    for k in range(len(numbers)):
        names = Counter(r.title.lower() for r, topic in zip(rows, own) if topic == k and r.title)
        best = min(names, key=lambda t: (-names[t], t.encode())) if names else None
        assert {found[r.job_key].topic_title for r, topic in zip(rows, own) if topic == k} == {best}


def test_few_different_vectors(spark):
    rows = [("a", "X", [1.0, 0.0]), ("b", "x", [2.0, 0.0]), ("c", None, [0.0, 1.0]), ("d", "", [0.0, 1.0])]
    frame = spark.createDataFrame(rows, POSTINGS)
    found = {r.job_key: (r.topic, r.topic_title, round(r.score, 6)) for r in topics.topics(frame).collect()}
    assert found["a"] == found["b"] and found["c"] == found["d"] and found["a"][0] != found["c"][0]
    assert found["a"][1:] == ("x", 1.0) and found["c"][1:] == (None, 1.0)
    assert topics.topics(frame.limit(0)).count() == 0
