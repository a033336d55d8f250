"""Maintenance and audit jobs over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.operators import maintenance, normalize
from boardwalk.plans.storage import write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import Tables

CASCADE_CUTOFF = "2024-01-01T00:00:00Z"


def invalidate_hashes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored postings with requested hashes reset to FORCE_CHANGE, written to a new folder."""
    t = Tables(spark, tables_dir)
    return write_new(maintenance.invalidate_hashes(t.job_store, t.hash_resets),
                     out_dir or new_work_dir(spark, "job_store"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of keys, required columns, references and vector widths."""
    t = Tables(spark, tables_dir)
    return maintenance.check_constraints(t.job_store, t.job_embeddings, t.embedding_runs, t.ingest_runs)


def cascade_delete(spark: SparkSession, tables_dir: str, cutoff: str = CASCADE_CUTOFF,
                   out_dir: str | None = None) -> DataFrame:
    """Purge postings unseen since ``cutoff`` and their dependants; row counts per table."""
    t = Tables(spark, tables_dir)
    folder = out_dir or new_work_dir(spark, "cascade")
    normalized = normalize.posting_view(t.job_store).select(
        "job_key", *normalize.NORMALIZED_COLUMNS, "updated_at")
    pruned = maintenance.cascade_delete(t.job_store, normalized, t.job_embeddings, cutoff)
    written = {name: write_new(df, os.path.join(folder, name)) for name, df in pruned.items()}
    rows = []
    for name, before in (("job_store", t.job_store), ("job_embeddings", t.job_embeddings)):
        n_before, n_after = before.count(), written[name].count()
        rows.append((name, n_before, n_before - n_after, n_after))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_deleted long, rows_after long")


def stale_hash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings whose hash differs from a fresh hash of their payload."""
    v = normalize.posting_view(Tables(spark, tables_dir).job_store)
    return v.where(~F.col("content_hash").eqNullSafe(F.col("computed_hash"))).select(
        "job_key", F.col("content_hash").alias("stored_hash"), "computed_hash",
        F.when(F.col("content_hash") == "FORCE_CHANGE", F.lit("forced")).otherwise(F.lit("mismatch"))
        .alias("reason"))


def cross_board_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hashes found under two or more boards, among postings with a description."""
    v = normalize.posting_view(Tables(spark, tables_dir).job_store).where(F.col("description_text") != "")
    return v.groupBy(F.col("computed_hash").alias("content_hash")).agg(
        F.count("*").alias("n_keys"),
        F.count_distinct("company_slug").alias("n_slugs"),
        F.min("job_key").alias("sample_key"),
    ).where(F.col("n_slugs") >= 2)


def posting_detail_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored posting with its latest landed detail response, status and error flag."""
    t = Tables(spark, tables_dir)
    return maintenance.posting_details(t.job_store, t.detail_responses)


# SQL stating the expected result, for tests (DuckDB, tables registered as views by name).
INVALIDATE_HASHES_SQL = """
SELECT job_key, company_slug, company_name, greenhouse_id, url, payload_json, first_seen_at, last_seen_at,
       CASE WHEN job_key IN (SELECT job_key FROM hash_resets) THEN 'FORCE_CHANGE' ELSE content_hash END
         AS content_hash,
       is_active
FROM job_store
"""

POSTING_DETAIL_FETCH_SQL = """
WITH ranked AS (
  SELECT slug, job_id, status, body,
         row_number() OVER (PARTITION BY slug, job_id ORDER BY fetched_at DESC, detail_id DESC) AS rn
  FROM detail_responses
), latest AS (
  SELECT slug, job_id, status, body,
         coalesce(regexp_matches(body, '^[ \\t\\n\\r]*\\{') AND json_valid(body), false) AS is_object
  FROM ranked WHERE rn = 1
)
SELECT s.job_key,
       l.status AS detail_status,
       CASE WHEN l.status = 200 AND l.is_object THEN l.body END AS detail_json,
       coalesce(l.status NOT IN (200, 404) OR (l.status = 200 AND NOT l.is_object), false) AS detail_error
FROM job_store s LEFT JOIN latest l ON s.company_slug = l.slug AND s.greenhouse_id = l.job_id
"""

CASCADE_DELETE_SQL = """
WITH kept AS (SELECT job_key FROM job_store WHERE last_seen_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT 'job_store' AS table_name, count(*) AS rows_before,
       count(*) - (SELECT count(*) FROM kept) AS rows_deleted, (SELECT count(*) FROM kept) AS rows_after
FROM job_store
UNION ALL
SELECT 'job_embeddings', count(*),
       count(*) FILTER (WHERE job_key NOT IN (SELECT job_key FROM kept)),
       count(*) FILTER (WHERE job_key IN (SELECT job_key FROM kept))
FROM job_embeddings
"""
