"""Creating missing tables."""

from boardwalk import schemas
from boardwalk.plans.setup import init_tables


def test_missing_tables_are_created_once(spark, tmp_path):
    folder = str(tmp_path)
    runs = spark.createDataFrame([("r", "m", 2, None)], schemas.EMBEDDING_RUNS)
    runs.write.parquet(f"{folder}/embedding_runs.parquet")
    first, again = ([r.asDict() for r in init_tables(spark, folder).collect()] for _ in range(2))
    assert {r["table_name"] for r in first if not r["created"]} == {"embedding_runs"}
    assert again == [r | {"created": False} for r in first]
    assert {(r["table_name"], r["n_rows"]) for r in first if r["n_rows"]} == {("embedding_runs", 1)}
    assert [(r["position"], r["column_name"], r["required"], r["in_key"]) for r in first if r["table_name"] == "job_embeddings"] == [
        (1, "job_key", True, True), (2, "embedding_run_id", True, True), (3, "model_name", True, False),
        (4, "embedding", True, False), (5, "created_at", True, False)]
    assert [r["column_name"] for r in first if not r["required"]] == [
        "url", "location_raw", "primary_location", "description_text", "posted_at"]
    for name, (schema, _) in schemas.KEPT_TABLES.items():
        assert spark.read.parquet(f"{folder}/{name}.parquet").dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
