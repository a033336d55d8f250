"""Merging vectors into a stored run, and registering runs."""

from datetime import datetime, timezone

from boardwalk.plans import vectors

CREATED = datetime(2024, 12, 1, tzinfo=timezone.utc)


def test_two_merges_into_one_run(spark, tmp_path):
    table = spark.createDataFrame([("a", "r", "m", [1.0, 0.0], CREATED)], "job_key string, embedding_run_id string, model_name string, embedding array<float>, created_at timestamp")
    folder = str(tmp_path / "job_embeddings")
    vectors.copy_vector_table(table, folder)
    for key in "ab":
        batch = spark.createDataFrame([(key, [0.0, 1.0])], "job_key string, embedding array<float>")
        merged = vectors.upsert_run(spark, folder, batch, "r", "m", CREATED)
    assert sorted((r.job_key, list(r.embedding)) for r in merged.collect()) == [("a", [0.0, 1.0]), ("b", [0.0, 1.0])]


def test_a_run_is_registered_once(spark, tmp_path):
    runs = spark.createDataFrame([], "embedding_run_id string, model_name string, dim int, created_at timestamp")
    batch = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [1.0])], "job_key string, embedding array<float>")
    for k, rejected in enumerate((1, 0)):
        folders = [str(tmp_path / f"{name}{k}") for name in ("vectors", "runs")]
        runs, found = vectors.register_embedding_run(spark, runs, batch, "r", "m", 2, CREATED, *folders)
        assert (found, runs.count()) == (rejected, 1)
    assert spark.read.parquet(str(tmp_path / "runs0-rejected")).first().rejected == 1
    assert not (tmp_path / "vectors1").exists()


def test_pair_scores_come_in_bounded_batches(monkeypatch):
    from types import SimpleNamespace

    import numpy as np
    import pyarrow as pa

    from boardwalk.operators import dense

    monkeypatch.setattr(dense, "BLOCK_ENTRIES", 4)
    vectors = pa.RecordBatch.from_arrays([pa.array(["a", "b", "c"]), pa.array([[1.0, 0.0], [0.0, 0.0], [0.0, 2.0]], pa.list_(pa.float32()))],
                                         ["job_key", "embedding"])
    queries = SimpleNamespace(value=(np.array([1, 2]), np.array([[1.0, 0.0], [0.0, 1.0]])))
    out = list(dense._pairs(queries)([vectors]))
    assert [b.num_rows for b in out] == [4, 2]
    assert [r["score"] for b in out for r in b.to_pylist()] == [1.0, 0.0, None, None, 0.0, 1.0]
