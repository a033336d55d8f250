"""Embedding runs, their vectors, and the full table of cosine scores.

``pair_scores`` never pairs rows in a join: each task multiplies its vectors by a
broadcast matrix of query vectors and gives the scores block by block.  Query
batches are bounded (``QUERY_BATCH``), so the matrix has a fixed maximum size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.operators import facets
from boardwalk.operators.tfidf import DEFAULT_K
from boardwalk.session import ship_with_tasks

QUERY_BATCH = 2048
# Scores (vectors x queries) computed at once inside a task.
BLOCK_ENTRIES = 200_000

SCORE_SCHEMA = "query_id long, job_key string, score double"

# Task code of this module travels with the task, so executors need not have
# the package installed.
ship_with_tasks(__name__)


def latest_run(runs: DataFrame):
    """The newest run row (ties: smallest id), or None."""
    return runs.orderBy(F.desc("created_at"), F.asc("embedding_run_id")).limit(1).first()


def require_latest_run(runs: DataFrame):
    run = latest_run(runs)
    if run is None:
        raise ValueError("no embedding run exists")
    return run


def _pairs(queries):
    """mapInArrow function: every vector's cosine with every query of the broadcast batch."""

    def run(batches):
        ids, matrix = queries.value
        lengths = np.linalg.norm(matrix, axis=1)
        for batch in batches:
            for at in range(0, batch.num_rows, step := max(1, BLOCK_ENTRIES // len(ids))):
                keys, vectors = batch.slice(at, step).columns
                x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(keys), -1)
                products = np.outer(np.linalg.norm(x, axis=1), lengths)
                scores = np.divide(x @ matrix.T, products, out=np.full(products.shape, np.nan), where=products > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(ids, len(keys))), keys.take(pa.array(np.arange(len(keys)).repeat(len(ids)))),
                     pa.array(scores.ravel(), from_pandas=True)], ["query_id", "job_key", "score"])

    return run


def pair_scores(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """The cosine of each vector (``job_key, embedding``) with each query vector (``query_id,
    embedding``); null if one of them is all zero."""
    spark, rows, out = candidates.sparkSession, queries.select("query_id", "embedding").toLocalIterator(), None
    while batch := [row for _, row in zip(range(QUERY_BATCH), rows)]:
        block = np.array([r.query_id for r in batch]), np.array([r.embedding for r in batch], np.float64)
        scores = candidates.select("job_key", "embedding").mapInArrow(_pairs(spark.sparkContext.broadcast(block)), SCORE_SCHEMA)
        out = scores if out is None else out.unionByName(scores)
    return spark.createDataFrame([], SCORE_SCHEMA) if out is None else out


def run_candidates(embeddings: DataFrame, view: DataFrame, run_id: str, dim: int | None = None) -> DataFrame:
    """Vectors of one run whose posting is stored, with facet columns.

    The run filter prunes the vector table's run partition; with ``dim`` the
    vectors of another width are skipped.
    """
    vecs = embeddings.where(F.col("embedding_run_id") == F.lit(run_id)).dropDuplicates(
        ["job_key", "embedding_run_id"])
    if dim is not None:
        vecs = vecs.where(F.size("embedding") == F.lit(dim))
    meta = view.select("job_key", "company_name", "title", "primary_location", "is_us",
                       *[c.alias(n) for n, c in facets.family_flags(F.col("title")).items()])
    return vecs.join(meta, "job_key")


def query_inputs(queries: DataFrame, query_vectors: DataFrame, model_name: str, dim: int) -> DataFrame:
    """Search queries with their vector for the run's model and width."""
    qv = query_vectors.where((F.col("model_name") == F.lit(model_name)) & (F.size("embedding") == F.lit(dim)))
    qv = qv.dropDuplicates(["model_name", "query_id"]).select("query_id", "embedding")
    return queries.join(qv, "query_id").select(
        "query_id", "embedding", "us_only", "role_family", "company",
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"))
