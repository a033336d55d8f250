"""Ordered operations that tolerate hot keys: the element before this one, and a global rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.session import shared_root


def previous_value(df: DataFrame, key: str, order: list[str], value: str, out: str,
                   first_marker: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` by ``order``.

    ``first_marker`` optionally names a boolean column that marks each key's
    first row.  Rows must be unique by (key, order).  All but the last column
    of ``order`` name a group, such as a landed response.  Rows first look
    back inside their group; only the first row of a group looks at the group
    before it.  So no task sorts all rows of a key, only one row per group.
    """
    *group, place = order
    inside = Window.partitionBy(key, *group).orderBy(place)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = df.select("*", F.lag(value).over(inside).alias(out), F.row_number().over(inside).alias("_place"),
                     F.last(value).over(whole).alias("_last"))
    groups = Window.partitionBy(key).orderBy(*group)
    marker = [first_marker] if first_marker else []
    leads = rows.where("_place = 1").select(
        *df.columns, F.lag("_last").over(groups).alias(out),
        *[(F.row_number().over(groups) == 1).alias(m) for m in marker])
    others = rows.where("_place > 1").select(*df.columns, out, *[F.lit(False).alias(m) for m in marker])
    return leads.unionByName(others)


def global_rank(df: DataFrame, order: list, out: str = "rank") -> DataFrame:
    """Number rows 1..n by ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted, written as a checkpoint so
    that every later read sees the same partitions, and numbered as
    "rows in earlier partitions + position in own partition".  Only one count
    per partition reaches the driver.
    """
    shared_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"),
                              F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = sorted(
        (r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(off), "_pid").select(
        "*", (F.col("_offset") + local + 1).cast("int").alias(out)).drop("_pid", "_mid", "_offset")
