"""The streaming jobs: de-duplication, continuous ingest, daily counts, error alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwalk.operators import changes, normalize
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.sources import feeds
from boardwalk.streaming.common import BATCH_BYTES, CommitLog, distinct_landings, landed_responses, run_to_end, state_partitions

DAY_ALLOWANCE_HOURS = 24


def dedupe_landed_responses(spark: SparkSession, landing_dir: str, work_dir: str,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pass each landed response on exactly once; returns the de-duplicated output table.

    The file sink and the checkpoint make the output exactly-once across restarts.
    """
    out = os.path.join(work_dir, "responses")
    writer = (distinct_landings(landed_responses(spark, landing_dir, batch_bytes)).writeStream
              .format("parquet")
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
              .trigger(availableNow=True))
    with state_partitions(spark):
        query = writer.start(out)
    query.awaitTermination()
    return spark.read.parquet(out)


STATE_EXTRA = ["last_fetched_at", "last_response_id", "last_pos", "from_store"]


def _initial_state(store: DataFrame) -> DataFrame:
    return store.select(*changes.RAW_COLUMNS, F.lit(None).cast("timestamp").alias("last_fetched_at"),
                        F.lit(None).cast("long").alias("last_response_id"), F.lit(None).cast("int").alias("last_pos"),
                        F.lit(True).alias("from_store"))


def _merge_stream_batch(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one batch's last sighting per key; an older sighting never replaces a newer one."""
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in changes.RAW_COLUMNS + STATE_EXTRA])
    n = latest.select(
        F.col("job_key").alias("n_job_key"), F.col("company_slug").alias("n_company_slug"),
        F.col("company_name").alias("n_company_name"), F.col("greenhouse_id").alias("n_greenhouse_id"),
        F.col("url").alias("n_url"), F.col("payload_json").alias("n_payload_json"),
        F.col("content_hash").alias("n_content_hash"), F.col("observed_at").alias("n_last"),
        F.col("response_id").alias("n_rid"), F.col("pos").alias("n_pos"),
        F.col("first_observed_at").alias("n_first"))
    j = s.join(n, s.s_job_key == n.n_job_key, "full_outer")
    has_state = F.col("s_job_key").isNotNull()
    sighted = F.col("n_job_key").isNotNull()
    newer = sighted & (~has_state | F.col("s_last_fetched_at").isNull()
                       | (F.struct("n_last", "n_rid", "n_pos")
                          > F.struct("s_last_fetched_at", "s_last_response_id", "s_last_pos")))

    def take(c, n_col):
        return F.when(newer, F.col(n_col)).otherwise(F.col(f"s_{c}")).alias(c)

    first = (F.when(~has_state, F.col("n_first"))
             .when(F.col("s_from_store") | ~sighted, F.col("s_first_seen_at"))
             .otherwise(F.least("s_first_seen_at", "n_first")))
    return j.select(
        F.coalesce("s_job_key", "n_job_key").alias("job_key"),
        F.when(has_state, F.col("s_company_slug")).otherwise(F.col("n_company_slug")).alias("company_slug"),
        take("company_name", "n_company_name"),
        F.when(has_state, F.col("s_greenhouse_id")).otherwise(F.col("n_greenhouse_id")).alias("greenhouse_id"),
        take("url", "n_url"), take("payload_json", "n_payload_json"),
        first.alias("first_seen_at"),
        take("last_seen_at", "n_last"), take("content_hash", "n_content_hash"),
        F.when(has_state, F.col("s_is_active")).otherwise(F.lit(True)).alias("is_active"),
        take("last_fetched_at", "n_last"), take("last_response_id", "n_rid"), take("last_pos", "n_pos"),
        F.coalesce(F.col("s_from_store"), F.lit(False)).alias("from_store"),
    )


def ingest_stream(spark: SparkSession, landing_dir: str, boards: DataFrame, store: DataFrame,
                  work_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the posting table current as responses land; returns the table after the last batch.

    Each micro-batch quarantines its failed responses, merges its sightings
    into the previous table version and writes a new version; the commit log
    names the current version.  ``quarantined_responses`` reads the failed ones.
    """
    registry = feeds.board_registry(boards)
    log = CommitLog(spark, os.path.join(work_dir, "commits"))
    tables = os.path.join(work_dir, "postings")
    quarantine = os.path.join(work_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        last = log.latest()
        state = spark.read.parquet(last.path) if last is not None else _initial_state(store)
        failed = fresh_path(quarantine, f"batch-{batch_id:06d}")
        path = fresh_path(tables, f"batch-{batch_id:06d}")
        # Both writes read the batch.  Unless it is kept, each of them de-duplicates it anew.
        batch.persist()
        try:
            write_new(feeds.quarantine(feeds.checked_responses(batch)), failed)
            sightings = normalize.normalize_sightings(feeds.scan_sightings(batch), registry)
            write_new(_merge_stream_batch(state, changes.latest_sightings(sightings)), path)
        finally:
            batch.unpersist()
        log.commit(batch_id, path, failed)

    run_to_end(distinct_landings(landed_responses(spark, landing_dir, batch_bytes)),
               os.path.join(work_dir, "checkpoint"), handle)
    last = log.latest()
    table = spark.read.parquet(last.path) if last is not None else _initial_state(store)
    return table.select(*changes.RAW_COLUMNS)


def quarantined_responses(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The failed responses of an ingest stream's finished batches, each once; null before the first batch."""
    folders = CommitLog(spark, os.path.join(work_dir, "commits")).values()
    return spark.read.parquet(*folders) if folders else None


def daily_sightings_stream(spark: SparkSession, landing_dir: str, work_dir: str,
                           allowance_hours: int = DAY_ALLOWANCE_HOURS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Responses, failures and sightings per fetch day and slug, late landings left out.

    A response is late when an earlier response in stream order was fetched
    more than ``allowance_hours`` after it.  A day is emitted once the stream
    has seen a fetch time past the day's end plus the allowance; the returned
    table holds every day counted so far.
    """
    log = CommitLog(spark, os.path.join(work_dir, "commits"))
    outcomes = os.path.join(work_dir, "outcomes")
    counted = os.path.join(work_dir, "counted")
    emitted = os.path.join(work_dir, "emitted")

    allowance_us = allowance_hours * 3_600_000_000
    day_us = 86_400_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        last = log.latest()
        seen_max = int(last.value) if last is not None and last.value is not None else None
        # Written once, as both the counts and the newest fetch time are read from it.
        o = write_new(feeds.response_outcomes(batch).select(
            "response_id", "landed_at", "fetched_at", F.unix_micros("fetched_at").alias("t"), "slug", "failed", "n_kept"),
            fresh_path(outcomes, f"batch-{batch_id:06d}"))
        w = Window.orderBy("landed_at", "response_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.greatest(F.max("t").over(w), F.lit(seen_max).cast("long"))
        kept = o.select("*", before.alias("max_before")).where(
            F.col("max_before").isNull() | (F.col("max_before") <= F.col("t") + allowance_us))
        path = fresh_path(counted, f"batch-{batch_id:06d}")
        write_new(kept.select(F.to_date("fetched_at").alias("day"), "slug", "failed", "n_kept"), path)
        batch_max = o.agg(F.max("t")).first()[0]
        new_max = max(v for v in (seen_max, batch_max) if v is not None) if (seen_max or batch_max) else None
        if new_max is not None:
            # A day closes once the stream has passed its end plus the allowance.
            day_end = F.unix_micros(F.col("day").cast("timestamp")) + day_us + allowance_us
            closing = spark.read.parquet(*log.paths(), path).groupBy("day", "slug").agg(
                F.count("*").alias("n_responses"), F.count_if("failed").alias("n_failed"),
                F.sum("n_kept").alias("n_sightings")).where(
                (day_end < F.lit(new_max)) & ((F.lit(seen_max).isNull()) | (day_end >= F.lit(seen_max))))
            write_new(closing, fresh_path(emitted, f"batch-{batch_id:06d}"))
        log.commit(batch_id, path, None if new_max is None else str(new_max))

    run_to_end(distinct_landings(landed_responses(spark, landing_dir, batch_bytes)),
               os.path.join(work_dir, "checkpoint"), handle)
    if not log.paths():
        return spark.createDataFrame([], "day date, slug string, n_responses long, n_failed long, n_sightings long")
    return spark.read.parquet(*log.paths()).groupBy("day", "slug").agg(
        F.count("*").alias("n_responses"), F.count_if("failed").alias("n_failed"),
        F.sum("n_kept").cast("long").alias("n_sightings"))


def board_error_stream(spark: SparkSession, landing_dir: str, work_dir: str,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Alerts for boards whose fetch failed in two consecutive runs with responses.

    The per-(slug, run) outcomes seen so far are the state.  Each batch
    recomputes the alerts of its own slugs and, if one of its responses moves
    the start of a run, of every slug in that run.  So late landings are applied
    in run order and the alert set equals the batch definition.
    """
    log = CommitLog(spark, os.path.join(work_dir, "commits"))
    seen = os.path.join(work_dir, "seen")
    alerts_root = os.path.join(work_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        seen_path = fresh_path(seen, f"batch-{batch_id:06d}")
        o = write_new(feeds.response_outcomes(batch).select("slug", "run_id", "fetched_at", "failed"), seen_path)
        touched = o.select("slug")
        all_seen = o
        if log.values():
            before = spark.read.parquet(*log.values())
            all_seen = before.unionByName(o)
            was = before.groupBy("run_id").agg(F.min("fetched_at").alias("was"))
            moved = o.groupBy("run_id").agg(F.min("fetched_at").alias("now")).join(was, "run_id").where("now < was")
            touched = touched.unionByName(before.join(moved, "run_id", "left_semi").select("slug"))
        touched = touched.distinct()
        run_start = all_seen.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
        per = all_seen.join(touched, "slug", "left_semi").groupBy("slug", "run_id").agg(
            F.bool_or("failed").alias("failed")).join(run_start, "run_id")
        w = Window.partitionBy("slug").orderBy("run_start", "run_id")
        fresh = per.select("slug", "run_id", "failed", F.lag("run_id").over(w).alias("prev_run_id"),
                           F.lag("failed").over(w).alias("prev_failed")).where(
            F.col("failed") & F.coalesce("prev_failed", F.lit(False))).select("slug", "run_id", "prev_run_id")
        last = log.latest()
        if last is not None:
            kept = spark.read.parquet(last.path).join(touched, "slug", "left_anti")
            fresh = kept.unionByName(fresh)
        path = fresh_path(alerts_root, f"batch-{batch_id:06d}")
        write_new(fresh, path)
        log.commit(batch_id, path, seen_path)

    run_to_end(distinct_landings(landed_responses(spark, landing_dir, batch_bytes)),
               os.path.join(work_dir, "checkpoint"), handle)
    last = log.latest()
    if last is None:
        return spark.createDataFrame([], "slug string, run_id string, prev_run_id string")
    return spark.read.parquet(last.path)
