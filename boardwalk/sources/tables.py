"""Read the stored tables of a tables folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boardwalk import schemas
from boardwalk.session import configure


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so no schema is inferred."""
    configure(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).job_store``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
