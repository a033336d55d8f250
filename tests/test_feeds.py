"""Outcomes of landed bodies, among them one that is larger than a single variant may be."""

from pyspark.sql import functions as F

from boardwalk.sources import feeds

# Made-up bodies and what they count as.
BODIES = [
    ('{"jobs": [{"id": 1}, {"id": 2}]}', "ok", 2),
    (' {"meta": {"total": 0}, "jobs": []}', "ok", 0),
    ('{"jobs": [{"id": 1}, "text"]}', "malformed", 2),
    ('{"jobs": [{"id": 1}, "{}"]}', "malformed", 2),
    ('{"jobs": null}', "null_jobs", None),
    ('{"jobs": "[]"}', "null_jobs", None),
    ('{"jobs": {"id": 1}}', "null_jobs", None),
    ("{}", "empty", None),
    ('{"meta": {"jobs": []}}', "empty", None),
    ('{"jobs": [{"id": 1}, {"id"', "bad_json", None),
    ('{"jobs": [{"id": 1}], "meta": {', "bad_json", None),
    ('{"jobs": [{"id": 1}]} trailing', "bad_json", None),
    ('{"jobs": [{"id": 1}]}{}', "bad_json", None),
    ('{"jobs": []}, {"jobs": []}', "bad_json", None),
    ('{"jobs": []}], [{}', "bad_json", None),
    ('{"a": 1} x', "bad_json", None),
    ('{"jobs": []} \n', "ok", 0),
    ("[]", "bad_json", None),
    ("", "bad_json", None),
    (None, "bad_json", None),
]


def _responses(bodies):
    return bodies.select(
        "response_id", F.lit("A").alias("run_id"), F.lit(1).cast("long").alias("board_pos"), F.lit("x").alias("slug"),
        F.lit(0).alias("page"), F.current_timestamp().alias("fetched_at"), F.current_timestamp().alias("landed_at"),
        F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"), "body")


def test_outcomes(spark):
    bodies = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "response_id long, body string")
    rows = feeds.response_outcomes(_responses(bodies)).orderBy("response_id").collect()
    assert [(r.outcome, r.n_jobs) for r in rows] == [(o, n) for _, o, n in BODIES]


def test_validation_counts_kept_postings_and_keeps_failed_bodies(spark):
    bodies = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)] * 2, "response_id long, body string")
    checked = feeds.checked_responses(_responses(bodies))
    kept = {r.response_id: r.n_kept for r in feeds.validated(checked).collect()}
    assert kept == {i: 1 if o == "malformed" else n or 0 for i, (_, o, n) in enumerate(BODIES)}
    failed = {r.response_id: (r.body, r.outcome, bool(r.error_text)) for r in feeds.quarantine(checked).collect()}
    assert failed == {i: (b, o, True) for i, (b, o, _) in enumerate(BODIES) if o not in ("ok", "empty")}


def test_body_above_the_variant_limit_keeps_all_postings(spark, tmp_path):
    # Built from a column, as Spark would put a constant of this size into the plan.
    posting = F.concat(F.lit('{"id": 7, "content": "'), F.repeat(F.col("response_id").cast("string"), 100_000), F.lit('"}'))
    bodies = spark.range(0, 1, 1, 1).select(F.col("id").alias("response_id")).select(
        "response_id", F.concat(F.lit('{"jobs": ['), F.repeat(F.concat(posting, F.lit(",")), 1399), posting, F.lit("]}")).alias("body"))
    bodies.write.parquet(str(tmp_path / "bodies"))
    big = spark.read.parquet(str(tmp_path / "bodies"))
    row = feeds.response_outcomes(_responses(big)).first()
    assert (row.outcome, row.n_jobs, row.n_kept) == ("ok", 1400, 1400)
