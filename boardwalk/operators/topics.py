"""Topics of postings: groups of vectors that point in similar directions, named by their commonest title."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import vectors
from boardwalk.plans.storage import write_new
from boardwalk.session import new_work_dir, ship_with_tasks

TOPICS = 20
# Rounds stop when at most this share of postings would still change its topic.
MOVING, ROUNDS = 0.001, 50
# Vectors that differ less than this in every component are the same.
DECIMALS = 9

ship_with_tasks(__name__)


def _directions(means: np.ndarray) -> np.ndarray:
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-300)


def _placed(rows: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Each vector's closest ``old`` mean as ``topic``, its cosine with the ``new`` mean there, and its closest new mean."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["vector"].to_numpy())
                topic, near = (matrix @ old.T).argmax(axis=1), matrix @ new.T
                yield batch.assign(topic=topic, score=near[np.arange(len(batch)), topic], next=near.argmax(axis=1))

    return rows.mapInPandas(place, "job_key string, title string, vector array<double>, topic int, score double, next int")


def _means(placed: DataFrame, old: np.ndarray) -> np.ndarray:
    """The mean direction of each next topic; a topic that lost all its vectors starts anew at a poorly placed one."""
    new, found = old.copy(), set()
    for r in placed.groupBy("next").agg(Summarizer.mean(array_to_vector("vector")).alias("mean")).collect():
        new[r.next] = r.mean.toArray()
        found.add(r.next)
    empty = [k for k in range(len(old)) if k not in found]
    if empty:
        worst = placed.groupBy("vector").agg(F.min("score").alias("score")).orderBy("score", "vector").limit(len(empty)).collect()
        for k, r in zip(empty, worst):
            new[k] = r.vector
    return _directions(new)


def topics(postings: DataFrame, k: int = TOPICS) -> DataFrame:
    """``job_key, topic, topic_title, score``: the topic of each posting and the cosine with the topic's mean.

    ``postings`` has ``job_key, title, embedding``; vectors have one width and are
    not all zero.  There are ``k`` topics, or one for each different vector if
    those are fewer.  Only the topics' means reach the driver.
    """
    unit = F.transform("embedding", lambda x: F.round(x / F.col("length"), DECIMALS))
    rows = write_new(postings.withColumn("length", vectors.norm(F.col("embedding"))).select("job_key", "title", unit.alias("vector")),
                     new_work_dir(postings.sparkSession, "topic-vectors"))
    first = [r.vector for r in rows.select("vector").distinct().limit(k + 1).collect()]
    if not first:
        return rows.select("job_key", F.lit(0).alias("topic"), F.col("title").alias("topic_title"), F.lit(0.0).alias("score"))
    if len(first) > k:
        first = KMeans(k=k, distanceMeasure="cosine", seed=1).fit(rows.select(array_to_vector("vector").alias("features"))).clusterCenters()
        first = [*first, *[np.zeros_like(first[0])] * (k - len(first))]

    old = _directions(np.array(first, np.float64))
    new = _means(_placed(rows, old, old), old)
    for _ in range(ROUNDS):
        placed = _placed(rows, old, new)
        state = placed.agg(F.count_if(F.col("topic") != F.col("next")).alias("moving"), F.count("*").alias("n"),
                           F.count_distinct("topic").alias("topics")).first()
        if state.topics == len(old) and state.moving <= MOVING * state.n:
            break
        old, new = new, _means(placed, new)
    placed = write_new(_placed(rows, old, new).drop("vector", "next"), new_work_dir(postings.sparkSession, "topics"))
    titles = placed.where("title != ''").groupBy("topic", F.lower("title").alias("name")).agg((-F.count("*")).alias("n"))
    names = titles.groupBy("topic").agg(F.min(F.struct("n", "name"))["name"].alias("topic_title"))
    return placed.join(F.broadcast(names), "topic", "left").select("job_key", "topic", "topic_title", "score")
