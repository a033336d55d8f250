"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.plans.storage import fresh_path, write_new


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``); the smallest node names it.

    Every round links each node's neighbours to the smallest node around it,
    first the larger neighbours, then the smaller ones.  This keeps components
    whole and halves distances, until all nodes point at their component's name.
    Minima are pre-aggregated, and each round is written, so a lost executor
    costs one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, last = write_new(edges, fresh_path(folder, "edges")), None
    while True:
        around = edges.unionAll(edges.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = write_new(larger.distinct(), fresh_path(folder, "edges"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = write_new(smaller.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct(), fresh_path(folder, "edges"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("b", "b"))
        last = state
