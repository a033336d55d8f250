"""Ordered operations that tolerate hot keys, against one window per key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from boardwalk.operators.sequence import global_rank, previous_value


def _rows(n_hot=6000, n_keys=300, seed=7):
    rnd = random.Random(seed)
    rows = [("hot:None", i, f"h{rnd.randint(0, 3)}") for i in range(n_hot)]
    for k in range(n_keys):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"k{k:04d}", i, None if rnd.random() < 0.1 else f"v{rnd.randint(0, 2)}"))
    rnd.shuffle(rows)
    return rows


def test_previous_value_matches_one_window_per_key(spark):
    rows = spark.createDataFrame(_rows(), "job_key string, seq int, h string").repartition(13)
    df = rows.select("job_key", F.expr("seq div 100").alias("response"), F.expr("seq % 100").alias("pos"), "h")
    got = previous_value(df, "job_key", ["response", "pos"], "h", "prev", first_marker="first")
    w = Window.partitionBy("job_key").orderBy("response", "pos")
    want = df.select("*", F.lag("h").over(w).alias("prev"), (F.row_number().over(w) == 1).alias("first"))
    order = ["job_key", "response", "pos"]
    assert got.orderBy(order).collect() == want.orderBy(order).collect()


def test_global_rank_is_dense_and_ordered(spark):
    names = [f"name-{i:05d}" for i in range(2500)]
    random.Random(3).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "company_name string").repartition(7)
    ranked = sorted((r["rank"], r["company_name"]) for r in global_rank(df, ["company_name"]).collect())
    assert [r for r, _ in ranked] == list(range(1, 2501))
    assert [n for _, n in ranked] == sorted(names)
