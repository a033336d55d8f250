"""The order of ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def run_order(responses: DataFrame) -> DataFrame:
    """Runs ordered by their earliest fetch: ``run_id, run_start, run_seq`` (1-based).

    The number of runs is tiny (one per ingest), so the global ordering window
    runs over one row per run after a partial aggregation.
    """
    from pyspark.sql import Window

    starts = responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    w = Window.orderBy("run_start", "run_id")
    return starts.select("run_id", "run_start", F.row_number().over(w).alias("run_seq"))
