"""Vector table maintenance: keyed merges into one run and run registration.

The vector table is stored partitioned by ``embedding_run_id``, so a merge
into one run rewrites that run's partition only (dynamic partition
overwrite) and search prunes to the partition of the run it reads.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk import schemas
from boardwalk.plans.storage import fresh_path, write_new

VECTOR_COLUMNS = ["job_key", "embedding_run_id", "model_name", "embedding", "created_at"]


def merge_run_vectors(table: DataFrame, batch: DataFrame, run_id: str, model_name: str,
                      created_at: datetime) -> DataFrame:
    """The target run's rows after merging ``batch`` (job_key, embedding) by key.

    Existing keys take the batch vector and time and keep their model name;
    missing keys are added with ``model_name``.
    """
    target = table.where(F.col("embedding_run_id") == F.lit(run_id))
    incoming = batch.select("job_key", F.col("embedding").alias("new_embedding")).dropDuplicates(["job_key"])
    j = target.join(incoming, "job_key", "full_outer")
    hit = F.col("new_embedding").isNotNull()
    return j.select(
        "job_key",
        F.lit(run_id).alias("embedding_run_id"),
        F.coalesce(F.col("model_name"), F.lit(model_name)).alias("model_name"),
        F.when(hit, F.col("new_embedding")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(hit, F.lit(created_at).cast("timestamp")).otherwise(F.col("created_at")).alias("created_at"),
    )


def read_vector_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a run-partitioned vector table with its declared column types."""
    return spark.read.schema(schemas.JOB_EMBEDDINGS).parquet(folder).select(*VECTOR_COLUMNS)


def copy_vector_table(table: DataFrame, folder: str) -> DataFrame:
    """Write a vector table partitioned by run."""
    table.select(*VECTOR_COLUMNS).write.mode("errorifexists").partitionBy("embedding_run_id").parquet(folder)
    return read_vector_table(table.sparkSession, folder)


def upsert_run(spark: SparkSession, folder: str, batch: DataFrame, run_id: str, model_name: str,
               created_at: datetime) -> DataFrame:
    """Merge ``batch`` into run ``run_id`` of the vector table at ``folder``.

    The merged rows are staged in a new folder first (the partition cannot be
    overwritten while it is being read), then only that run's partition is
    replaced.
    """
    table = read_vector_table(spark, folder)
    merged = merge_run_vectors(table, batch, run_id, model_name, created_at)
    staged = write_new(merged, fresh_path(os.path.dirname(folder.rstrip("/")), f"staged-{run_id}"))
    (staged.select(*VECTOR_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("embedding_run_id").parquet(folder))
    return read_vector_table(spark, folder)


def register_embedding_run(spark: SparkSession, runs: DataFrame, vectors: DataFrame, run_id: str,
                           model_name: str, dim: int, created_at: datetime, vectors_dir: str,
                           runs_dir: str) -> tuple[DataFrame, int]:
    """Write a run's vectors, then its run row; returns (run table, rejected vectors).

    Vectors whose width is not ``dim`` are rejected; their number is also written
    next to the run table, in ``<runs_dir>-rejected``.  The row is added only
    when at least one vector was written.  An id that is registered already
    changes nothing, and no vector is written for it.
    """
    if runs.where(F.col("embedding_run_id") == F.lit(run_id)).limit(1).count():
        return write_new(runs, runs_dir), 0
    staged = vectors.select(
        "job_key", F.lit(run_id).alias("embedding_run_id"), F.lit(model_name).alias("model_name"), "embedding",
        F.lit(created_at).cast("timestamp").alias("created_at"),
        (F.size("embedding") == F.lit(dim)).alias("fits"))
    counts = staged.groupBy("fits").count().collect()
    rejected = sum(r["count"] for r in counts if not r["fits"])
    accepted = sum(r["count"] for r in counts if r["fits"])
    written = write_new(staged.where("fits").drop("fits"), vectors_dir, partition_by=["embedding_run_id"])
    write_new(spark.createDataFrame([(run_id, rejected)], "embedding_run_id string, rejected long"),
              f"{runs_dir}-rejected")
    row = spark.createDataFrame([(run_id, model_name, dim, created_at)],
                                "embedding_run_id string, model_name string, dim int, created_at timestamp")
    out = runs if (accepted == 0 or written.limit(1).count() == 0) else runs.unionByName(row)
    return write_new(out, runs_dir), rejected
