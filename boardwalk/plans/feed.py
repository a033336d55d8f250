"""Jobs over landed board responses, one row per response or per sighting.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.functions import payload, text
from boardwalk.operators import normalize
from boardwalk.plans.storage import write_new
from boardwalk.session import new_work_dir
from boardwalk.sources import feeds
from boardwalk.sources.tables import Tables


def sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised sightings of all landed responses (internal building block)."""
    t = Tables(spark, tables_dir)
    return normalize.normalize_sightings(feeds.scan_sightings(t.board_responses), feeds.board_registry(t.boards))


def board_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered boards in registry order, the display name defaulted to the slug."""
    return feeds.board_registry(Tables(spark, tables_dir).boards).orderBy("board_pos")


def board_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sighting per posting element, stopping a response at its first malformed posting."""
    return feeds.board_feed_scan(Tables(spark, tables_dir).board_responses)


def _checked(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Landed responses with their outcome, written once; failed ones also go to a quarantine table."""
    checked = write_new(feeds.checked_responses(Tables(spark, tables_dir).board_responses), os.path.join(folder, "checked"))
    write_new(feeds.quarantine(checked), os.path.join(folder, "quarantine"))
    return checked


def validate_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every distinct landed response; failed ones are written, whole, to ``quarantine``."""
    return feeds.validated(_checked(spark, tables_dir, out_dir or new_work_dir(spark, "validated")))


def _per_sighting(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    s = feeds.scan_sightings(Tables(spark, tables_dir).board_responses)
    return s.select("response_id", "pos", *cols)


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting id, stripped title, raw HTML content and link per sighting."""
    e = F.col("payload_v")
    return _per_sighting(spark, tables_dir, payload.greenhouse_id(e).alias("greenhouse_id"),
                         payload.title(e).alias("title"), payload.content(e).alias("content"),
                         payload.url(e).alias("url"))


def job_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting key ``slug:id`` per sighting."""
    return _per_sighting(spark, tables_dir, "job_key")


def clean_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of each sighting's HTML content."""
    return _per_sighting(spark, tables_dir,
                         text.clean_html(payload.content(F.col("payload_v"))).alias("description_text"))


def primary_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary location text per sighting."""
    return _per_sighting(spark, tables_dir, payload.primary_location(F.col("payload_v")).alias("primary_location"))


def is_us_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US flag per sighting's location."""
    s = _per_sighting(spark, tables_dir, payload.primary_location(F.col("payload_v")).alias("primary_location"))
    return s.select("*", text.is_us_location(F.col("primary_location")).alias("is_us"))


def posted_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication time per sighting (null when missing or unparseable)."""
    return _per_sighting(spark, tables_dir, payload.posted_at(F.col("payload_v")).alias("posted_at"))


def job_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable posting text per sighting."""
    return sightings(spark, tables_dir).select("response_id", "pos", "job_text")


def content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content fingerprint per sighting."""
    return sightings(spark, tables_dir).select("response_id", "pos", "content_hash")


def payload_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole payload and raw location as JSON text per sighting."""
    e = F.col("payload_v")
    return _per_sighting(spark, tables_dir, F.to_json(e).alias("payload_json"),
                         payload.location_raw(e).alias("location_raw"))


def normalize_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw-and-normalised row per sighting."""
    return sightings(spark, tables_dir).select(
        "response_id", "pos", "job_key", "company_slug", "company_name", "greenhouse_id", "url", "title",
        "primary_location", "is_us", "description_text", "job_text", "posted_at", "content_hash",
        "observed_at", "payload_json", "location_raw")


def quarantine_failed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The new quarantine table: failed responses with their outcome and an error text."""
    folder = out_dir or new_work_dir(spark, "validated")
    _checked(spark, tables_dir, folder)
    return spark.read.parquet(os.path.join(folder, "quarantine"))


# SQL stating the expected result, for tests (DuckDB, tables registered as views by name).
BOARD_REGISTRY_SQL = """
SELECT board_pos, slug, coalesce(name, slug) AS name FROM boards ORDER BY board_pos
"""
