"""Create the tables that the jobs keep, where they are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardwalk import schemas
from boardwalk.plans.storage import exists, write_new
from boardwalk.sources.tables import table_path


def init_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create each missing table empty in ``folder`` and leave the others alone.

    One row per table and column: its ``position``, whether it is ``required`` or
    ``in_key``, whether the table was ``created`` now, and the table's ``n_rows``.
    Parquet does not enforce required columns; ``check_constraints`` audits them.
    """
    rows = []
    for name, (schema, keys) in schemas.KEPT_TABLES.items():
        path = table_path(folder, name)
        created = not exists(spark, path)
        if created:
            write_new(spark.createDataFrame([], schema), path)
        n_rows = spark.read.schema(schema).parquet(path).count()
        rows += [(name, k, f.name, not f.nullable, k <= keys, created, n_rows) for k, f in enumerate(schema, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, required boolean, in_key boolean, created boolean, n_rows long")
