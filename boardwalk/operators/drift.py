"""Which fields the payloads of a board have, and how that changes from run to run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.operators import trends
from boardwalk.session import ship_with_tasks

ship_with_tasks(__name__)

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def field_types(payload: str) -> list[tuple[str, str]]:
    """The distinct paths and JSON types of all values inside an object.

    Keys are joined by dots; ``[]`` stands for any element of an array.
    """
    found, waiting = set(), [(None, json.loads(payload))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inside = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inside)
        waiting.extend((p, v) for p, v in inside if isinstance(v, (dict, list)))
    return sorted(found)


def schema_drift(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per board and run, how many sightings have each field and type, now and in the board's run before.

    ``sightings`` has ``slug, run_id, payload`` (JSON text of an object).  A field
    that vanished keeps a row with 0 sightings in the first run without it.
    """
    types = F.udf(field_types, "array<struct<path:string,type:string>>", useArrow=True)
    counts = sightings.select("slug", "run_id", F.inline(types("payload"))).groupBy("slug", "run_id", "path", "type").agg(
        F.count("*").alias("n"))
    totals = sightings.groupBy("slug", "run_id").agg(F.count("*").alias("total")).join(
        F.broadcast(runs.select("run_id", "run_seq")), "run_id")
    periods = trends.with_neighbours(totals, "run_seq", "run_id", ["slug"]).drop("run_seq")
    return trends.shares(counts, periods, "run_id", ["path", "type"], ["slug"]).select(
        "slug", "run_id", "path", "type", F.col("n").alias("n_sightings"), "share", "share_before")
