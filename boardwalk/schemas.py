"""Schemas of the stored and landed tables."""

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOARDS = _struct(("board_pos", L), ("slug", S), ("name", S))

BOARD_RESPONSES = _struct(
    ("response_id", L), ("run_id", S), ("board_pos", L), ("slug", S), ("page", I),
    ("fetched_at", TS), ("landed_at", TS), ("status", I), ("body", S), ("error", S),
)

# Stored posting table: current state per posting key.
JOB_STORE = _struct(
    ("job_key", S), ("company_slug", S), ("company_name", S), ("greenhouse_id", S),
    ("url", S), ("payload_json", S), ("first_seen_at", TS), ("last_seen_at", TS),
    ("content_hash", S), ("is_active", B),
)

# Normalised posting table, one row per stored posting.
JOBS_NORMALIZED = _struct(
    ("job_key", S), ("title", S), ("primary_location", S), ("is_us", B),
    ("description_text", S), ("job_text", S), ("posted_at", TS), ("updated_at", TS),
)

DETAIL_RESPONSES = _struct(
    ("detail_id", L), ("slug", S), ("job_id", S), ("fetched_at", TS), ("status", I), ("body", S),
)

EMBEDDING_RUNS = _struct(("embedding_run_id", S), ("model_name", S), ("dim", I), ("created_at", TS))

JOB_EMBEDDINGS = _struct(
    ("job_key", S), ("embedding_run_id", S), ("model_name", S),
    ("embedding", T.ArrayType(T.FloatType())), ("created_at", TS),
)

SEARCH_QUERIES = _struct(
    ("query_id", L), ("text", S), ("k", I), ("us_only", B), ("role_family", S),
    ("company", S), ("mode", S),
)

QUERY_VECTORS = _struct(("query_id", L), ("model_name", S), ("embedding", T.ArrayType(T.FloatType())))

INGEST_RUNS = _struct(
    ("run_id", S), ("started_at", TS), ("finished_at", TS), ("jobs_fetched", L),
    ("jobs_new", L), ("jobs_updated", L), ("errors", L), ("report_path", S),
)

HASH_RESETS = _struct(("reset_id", L), ("job_key", S), ("requested_at", TS), ("note", S))

TABLES = {
    "boards": BOARDS,
    "board_responses": BOARD_RESPONSES,
    "job_store": JOB_STORE,
    "detail_responses": DETAIL_RESPONSES,
    "embedding_runs": EMBEDDING_RUNS,
    "job_embeddings": JOB_EMBEDDINGS,
    "search_queries": SEARCH_QUERIES,
    "query_vectors": QUERY_VECTORS,
    "ingest_runs": INGEST_RUNS,
    "hash_resets": HASH_RESETS,
}


def _declared(fields, optional=()):
    return T.StructType([T.StructField(n, t, n in optional) for n, t in fields])


# The tables that the jobs keep, with their required columns, and how many leading columns are the key.
KEPT_TABLES = {
    "jobs_raw": (_declared([(f.name, f.dataType) for f in JOB_STORE], ["url"]), 1),
    "jobs_normalized": (_declared(
        [("job_key", S), ("title", S), ("location_raw", S), ("primary_location", S), ("is_us", B),
         ("description_text", S), ("job_text", S), ("posted_at", TS), ("updated_at", TS)],
        ["location_raw", "primary_location", "description_text", "posted_at"]), 1),
    "ingest_runs": (_declared([(f.name, f.dataType) for f in INGEST_RUNS]), 1),
    "embedding_runs": (_declared([(f.name, f.dataType) for f in EMBEDDING_RUNS]), 1),
    "job_embeddings": (_declared([(f.name, f.dataType) for f in JOB_EMBEDDINGS]), 2),
}
