"""Searching by text, and bringing an embedding run up to date."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardwalk.functions.encoders import HashingEncoder
from boardwalk.operators import latent
from boardwalk.plans import browse, semantic, vectors
from boardwalk.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_search import TOKEN, _passes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closest_postings_hold_more_of_the_words(spark, folder):
    d = data_dir(folder)
    view = {r.job_key: r.asDict() for r in browse.view(spark, d).where("job_text != ''").collect()}
    words = {k: set(TOKEN.findall(p["job_text"].lower())) for k, p in view.items()}
    lists = {}
    for r in semantic.text_semantic_search(spark, d).orderBy("rank").collect():
        lists.setdefault(r.query_id, []).append((r.job_key, r.score))
        assert (r.company_name, r.title) == (view[r.job_key]["company_name"], view[r.job_key]["title"])
    equal, found, all_ = {}, [], []
    for q in Tables(spark, d).search_queries.collect():
        passing = [k for k, p in view.items() if _passes(p, q)]
        rows, k = lists.get(q.query_id, []), q.k or 20
        assert len(rows) == min(k, len(passing)) and {key for key, _ in rows} <= set(passing)
        same = (q.text or "", bool(q.us_only), q.role_family, q.company, k)
        assert equal.setdefault(same, rows) == rows
        asked = set(TOKEN.findall((q.text or "").lower()))
        if asked and len(passing) > k:
            share = lambda keys: np.mean([len(asked & words[key]) / len(asked) for key in keys])
            found.append(share([key for key, _ in rows]))
            all_.append(share(passing))
    assert np.mean(found) > np.mean(all_)


def test_encoded_texts_have_length_one():
    found = HashingEncoder(8).encode(["", None, "x", "data data engineer", "!"])
    assert np.allclose(np.linalg.norm(found, axis=1), 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_encodes_the_backlog_only(spark, folder, tmp_path):
    d = data_dir(folder)
    t = Tables(spark, d)
    run = t.embedding_runs.orderBy(F.desc("created_at"), "embedding_run_id").first()
    reasons = {r.job_key: r.reason for r in semantic.embedding_backlog(spark, d).collect()}
    before, after = (r.asDict() for r in semantic.stale_embedding_refresh(spark, d, str(tmp_path)).orderBy("stage", ascending=False).collect())
    assert {r: before[f"n_{r}"] for r in ("missing", "zero", "width", "stale")} == {
        r: list(reasons.values()).count(r) for r in ("missing", "zero", "width", "stale")}
    assert before["n_missing"] > 0 and after["n_vectors"] == before["n_vectors"] + before["n_missing"]
    assert after["n_missing"] == after["n_zero"] == after["n_width"] == 0
    old = {(r.job_key, r.embedding_run_id): r for r in t.job_embeddings.collect()}
    created = datetime(2024, 12, 20)
    for r in vectors.read_vector_table(spark, str(tmp_path / "job_embeddings")).collect():
        if r.embedding_run_id == run.embedding_run_id and r.job_key in reasons:
            assert len(r.embedding) == run.dim and abs(np.linalg.norm(r.embedding) - 1) < 1e-5
            assert r.created_at.replace(tzinfo=None) == created and r.created_at.tzinfo in (None, timezone.utc)
        else:
            assert r == old[r.job_key, r.embedding_run_id]


def test_learning_reads_the_texts_twice(spark):
    seen = spark.sparkContext.accumulator(0)

    def read(text):
        seen.add(1)
        return text

    rows = spark.createDataFrame([(f"data engineer spark number{n % 3}",) for n in range(12)], "text string")
    latent.fit(rows.select(F.udf(read, "string").asNondeterministic()("text").alias("text")), "text", 10, 2)
    assert seen.value == 24
