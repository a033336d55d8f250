"""Assign rows to storage shards with a hierarchical weighted hash tree.

A row descends from region to rack to shard.  On each level every child draws an
exponential variate from the hash of the row's key and the child's name, divided
by the child's weight, and the smallest draw wins.  A change of weight therefore
moves rows only into or out of the subtree that it concerns.  New capacity
arrives as a region of its own, so that growth moves rows into it and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwalk.sources.tables import table_path

# Shape of the stored cluster: shards to a rack, racks to a region.
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
# Bytes stored with each row besides its text.
ROW_OVERHEAD = 16
# Rows that one task numbers at a time, about.
RUN_ROWS = 1_000_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def topology(shards: int, added: int = 0) -> list[Shard]:
    """``shards`` of equal weight in full regions, then ``added`` ones, each a region of its own."""
    size = SHARDS_PER_RACK * RACKS_PER_REGION
    stored = [Shard(s // size, s % size // SHARDS_PER_RACK, s) for s in range(shards)]
    return stored + [Shard(-(-shards // size) + k, 0, shards + k) for k in range(added)]


def _winner(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest weighted exponential draw; ties go to the smaller number."""

    def draw(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)).alias("draw"), F.lit(child).alias("child"))

    draws = [draw(child, weight) for child, weight in sorted(children.items())]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _descend(key: Column, leaves: list[Shard], levels: tuple[str, ...] = ("region", "rack", "shard"), path: str = "") -> Column:
    level, *below = levels
    children: dict[int, list[Shard]] = {}
    for leaf in leaves:
        if leaf.weight > 0:
            children.setdefault(getattr(leaf, level), []).append(leaf)
    chosen = _winner(key, f"{path}{level}", {k: sum(x.weight for x in v) for k, v in children.items()})
    if not below:
        return chosen
    out = None
    for child, own in children.items():
        here = _descend(key, own, tuple(below), f"{path}{level}{child}/")
        out = F.when(chosen == child, here) if out is None else out.when(chosen == child, here)
    return out


def shard_of(key: Column, leaves: list[Shard]) -> Column:
    """The shard of a key; depends on the key and the tree alone.  Null keys share one shard."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), leaves)


def number_rows(rows: DataFrame, by: str, key: str, total: int) -> DataFrame:
    """Number the rows of every ``by`` value in ``slot``, gapless from 0.

    Each value is dealt into runs by the hash of ``key``, more runs for more
    rows.  Runs are numbered apart and shifted by the size of the runs before
    them, so no value, however large, is ordered in one task.
    """
    runs = max(1, total // RUN_ROWS)
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(runs)).cast("int"))
    before = Window.partitionBy(by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy(by, "_run").count().select(by, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    place = F.row_number().over(Window.partitionBy(by, "_run").orderBy(key)) - 1
    return dealt.withColumn("_place", place).join(begins, [by, "_run"]).withColumn("slot", F.col("_begin") + F.col("_place")).drop("_run", "_begin", "_place")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard and slot of each document, and its shard once one more is added.

    Null texts have no bytes.  Repeated ids meet in one shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    placed = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), topology(shards)).alias("shard"),
        shard_of(F.col("doc_id"), topology(shards, added=1)).alias("grown_shard"),
    )
    numbered = number_rows(placed, "shard", "doc_id", docs.select("doc_id").count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every stored document lies among 40 shards, and where it would lie among 41."""
    return shard_documents(spark.read.parquet(table_path(folder, "documents")))
