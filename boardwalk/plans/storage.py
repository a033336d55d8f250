"""Writing tables: every job writes new folders and reads them back."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def fresh_path(parent: str, name: str) -> str:
    """A new, unused folder name under ``parent``."""
    return os.path.join(parent, f"{name}-{uuid.uuid4().hex[:12]}")


# For tables full of text or terms: clearly smaller files than the default, for a little more time.
COMPACT = "zstd"


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, then read it back.

    Reading back cuts the lineage, so later steps start from stable files.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def exists(df_spark, path: str) -> bool:
    """Whether a parquet folder with a completed write exists at ``path``.

    Only a missing or empty folder counts as absent; other errors are raised.
    """
    try:
        df_spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
