"""Jobs over the ingest history: classification, merges, run statistics, lifespans.

All of them treat the landed runs as one batch applied to ``job_store`` in
order; none writes unless its name says so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.operators import alerts, changes, drift, maintenance, normalize, ranking, runstats, tfidf, trends
from boardwalk.operators.common import run_order
from boardwalk.plans import ingest, lexical
from boardwalk.plans.storage import COMPACT, fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources import feeds
from boardwalk.sources.tables import Tables


class History:
    """Shared building blocks of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.registry = feeds.board_registry(self.t.boards)
        self.responses = self.t.board_responses
        self.store = self.t.job_store

    @property
    def sightings(self) -> DataFrame:
        return normalize.normalize_sightings(feeds.scan_sightings(self.responses), self.registry)

    @property
    def outcomes(self) -> DataFrame:
        return feeds.response_outcomes(self.responses)

    @property
    def runs(self) -> DataFrame:
        return run_order(self.responses)

    def classified(self) -> DataFrame:
        return changes.detect_changes(self.store, self.sightings, extra=["run_id", "board_pos"])

    def merged_raw(self) -> DataFrame:
        return changes.merge_raw(self.store, changes.latest_sightings(self.sightings))

    def merged_normalized(self) -> DataFrame:
        old = normalize.posting_view(self.store).select(*changes.NORM_COLUMNS)
        return changes.merge_normalized(old, changes.latest_sightings(self.sightings))

    def merged(self) -> tuple[DataFrame, DataFrame]:
        """Both posting tables after all sightings.  Bodies are parsed once, for the latest sightings, which are written."""
        latest = write_new(changes.latest_sightings(self.sightings), new_work_dir(self.spark, "latest-sightings"),
                           compression=COMPACT)
        old = normalize.posting_view(self.store).select(*changes.NORM_COLUMNS)
        return changes.merge_raw(self.store, latest), changes.merge_normalized(old, latest)


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting classified as new, updated or unchanged."""
    return History(spark, tables_dir).classified().select(
        "response_id", "pos", "job_key", "content_hash", "prev_hash", "status")


def upsert_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all sightings into the posting table; written to a new folder."""
    h = History(spark, tables_dir)
    return write_new(h.merged_raw(), out_dir or new_work_dir(spark, "job_store"))


def upsert_normalized(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all sightings into the normalised table; written to a new folder."""
    h = History(spark, tables_dir)
    return write_new(h.merged_normalized(), out_dir or new_work_dir(spark, "jobs_normalized"))


def ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched, new, updated and failed counts per run, without writing."""
    h = History(spark, tables_dir)
    return runstats.ingest_totals(h.outcomes, h.classified())


def ingest_company_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts or the stopping error per run and registry entry."""
    h = History(spark, tables_dir)
    return runstats.company_stats(h.outcomes, h.classified(), h.registry)


def ingest_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON report per run; return the report rows with their paths."""
    h = History(spark, tables_dir)
    folder = out_dir or new_work_dir(spark, "ingest-reports")
    classified = h.classified()
    totals = runstats.ingest_totals(h.outcomes, classified)
    stats = runstats.company_stats(h.outcomes, classified, h.registry)
    rows = write_new(runstats.report_rows(totals, stats), fresh_path(folder, "rows"))
    now = ingest.utc_now()
    path = ingest.write_reports(rows, now, now, fresh_path(folder, "reports"))
    return rows.select(
        "run_id", "jobs_fetched", "jobs_new", "jobs_updated", "errors", "n_companies", "n_failed_companies",
        path.alias("report_path"))


def ingest_boards(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest of all landed runs into a work folder; one log row per run."""
    t = Tables(spark, tables_dir)
    return ingest.ingest_boards(spark, t.boards, t.board_responses, t.job_store,
                                work_dir or new_work_dir(spark, "ingest"))


def ingest_run_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The existing run log plus one row per newly ingested run (never twice per run)."""
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "ingest")
    ingest.ingest_boards(spark, t.boards, t.board_responses, t.job_store, work)
    new_rows = spark.read.parquet(ingest.IngestState(work).run_log).select(*ingest.RUN_LOG_COLUMNS)
    existing = t.ingest_runs.select(*ingest.RUN_LOG_COLUMNS)
    return existing.unionByName(new_rows.join(existing.select("run_id"), "run_id", "left_anti"))


def posting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content versions of every posting across stored state and sightings."""
    h = History(spark, tables_dir)
    return changes.posting_versions(normalize.posting_view(h.store), h.sightings)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, updated, unchanged and gone postings per slug between consecutive runs."""
    h = History(spark, tables_dir)
    return changes.snapshot_diff(h.sightings, h.runs)


def deactivate_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per key against its board's last complete listing."""
    h = History(spark, tables_dir)
    return changes.deactivate_missing(h.merged_raw(), h.sightings, h.outcomes, h.runs)


def new_postings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings first seen per UTC day and company, with how many are US."""
    raw, norm = History(spark, tables_dir).merged()
    return raw.select("job_key", "company_slug", "first_seen_at").join(norm.select("job_key", "is_us"), "job_key", "left").groupBy(
        F.to_date("first_seen_at").alias("day"), "company_slug").agg(
        F.count("*").alias("n_new"), F.count_if(F.coalesce("is_us", F.lit(False))).alias("n_us"))


def posting_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last seen, sightings, runs and days open per posting."""
    h = History(spark, tables_dir)
    s = h.sightings
    last_run = h.runs.orderBy(F.desc("run_seq")).select("run_id").limit(1)
    per_key = s.groupBy("job_key").agg(
        F.count("*").alias("n_sightings"),
        F.count_distinct("run_id").alias("n_runs"),
    )
    in_last = s.join(F.broadcast(last_run), "run_id", "left_semi").select("job_key").distinct().withColumn(
        "seen_last", F.lit(True))
    raw = h.merged_raw().select("job_key", "first_seen_at", "last_seen_at")
    out = raw.join(per_key, "job_key", "left").join(in_last, "job_key", "left")
    seconds = F.col("last_seen_at").cast("double") - F.col("first_seen_at").cast("double")
    return out.select(
        "job_key", "first_seen_at", "last_seen_at",
        F.coalesce("n_sightings", F.lit(0)).cast("long").alias("n_sightings"),
        F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        (seconds / 86400.0).alias("days_open"),
        F.coalesce("seen_last", F.lit(False)).alias("seen_in_last_run"),
    )


def board_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and slug: pages, failures, jobs listed, kept sightings and landing delay."""
    t = Tables(spark, tables_dir)
    o = feeds.response_outcomes(t.board_responses)
    delay = F.floor(F.col("landed_at").cast("double") - F.col("fetched_at").cast("double"))
    return o.groupBy("run_id", "slug").agg(
        F.count("*").alias("n_pages"),
        F.count_if("failed").alias("n_failed"),
        F.coalesce(F.sum("n_jobs"), F.lit(0)).cast("long").alias("n_jobs"),
        F.sum("n_kept").cast("long").alias("n_kept"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max(delay).cast("long").alias("max_delay_s"),
    )


def approx_distinct_postings(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting keys per slug (HyperLogLog++, relative error ``rsd``)."""
    # Landed copies repeat keys but cannot change a distinct count.
    s = feeds.scan_sightings(Tables(spark, tables_dir).board_responses, dedupe=False)
    return s.groupBy("slug").agg(F.approx_count_distinct("job_key", rsd).cast("long").alias("estimate"))


def saved_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every saved search, the postings seen for the first time that match its words and facets."""
    h = History(spark, tables_dir)
    sightings = write_new(
        h.sightings.drop("payload_json", "location_raw", "description_text"), new_work_dir(spark, "sightings"))
    classified = changes.detect_changes(h.store, sightings)
    new = sightings.join(classified.where(F.col("status") == changes.NEW).select("response_id", "pos"), ["response_id", "pos"])
    return alerts.alerts(new, h.t.search_queries).select("query_id", "run_id", "job_key", "company_name", "title", "url")


def open_postings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's open, opened and last seen postings per UTC day."""
    h = History(spark, tables_dir)
    return changes.open_daily(h.store, h.sightings)


def board_change_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and run, the share of listed postings whose content changed."""
    h = History(spark, tables_dir)
    return changes.change_rates(normalize.posting_view(h.store), h.sightings, h.runs)


def detail_enrichment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged normalised table with application questions and pay ranges, written to a new folder."""
    h = History(spark, tables_dir)
    return write_new(maintenance.with_details(h.merged_normalized(), h.t.detail_responses),
                     out_dir or new_work_dir(spark, "jobs_enriched"))


def saved_index_search(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Search an index saved before the landed runs were applied; show the postings as they are after them."""
    h = History(spark, tables_dir)
    folder = work_dir or new_work_dir(spark, "saved-index")
    index_dir = os.path.join(folder, "index")
    tfidf.save_index(tfidf.build_index(lexical.corpus_from_store(h.store)), index_dir)
    raw, normalized = h.merged()
    raw = write_new(raw, os.path.join(folder, "jobs_raw"), compression=COMPACT)
    normalized = write_new(normalized, os.path.join(folder, "jobs_normalized"), compression=COMPACT)
    ranked = lexical.ranked_with(tfidf.load_index(spark, index_dir), h.t.search_queries)
    return lexical.ranked_output(ranking.hydrate_from(ranked, raw, normalized))


def term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of newly listed postings that mention each term, and its change."""
    raw, normalized = History(spark, tables_dir).merged()
    month = F.trunc("first_seen_at", "month").alias("month")
    postings = normalized.where("job_text != ''").select("job_key", "job_text").join(raw.select("job_key", month), "job_key")
    return trends.term_trends(write_new(postings.select("month", "job_text"), new_work_dir(spark, "listed")))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields and their types per board and run, beside the board's run before."""
    h = History(spark, tables_dir)
    payloads = write_new(feeds.board_feed_scan(h.responses).select("slug", "run_id", "payload"), new_work_dir(spark, "payloads"))
    return drift.schema_drift(payloads, h.runs)
