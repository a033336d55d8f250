"""Posting normalisation: payload -> raw row fields and normalised fields.

The same expressions serve landed sightings (payload as a variant from the
feed parse) and stored postings (payload as JSON text in ``job_store``).
Normalisation runs in two projections so the regex-heavy cleaned text is
computed once and then reused by the text and hash columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import payload, text

NORMALIZED_COLUMNS = ["title", "primary_location", "is_us", "description_text", "job_text", "posted_at"]


def _derive(df: DataFrame, payload_col: str, keep: list[str]) -> DataFrame:
    """Add title, url, location, description, dates, text and hash from a variant column.

    The payload fields come out of a generator (``inline`` of a one-element
    array).  Catalyst does not push filters on generated columns below a
    generator, so a later filter such as ``job_text != ''`` cannot inline the
    JSON parse and the regexes into the predicate: each row is parsed and
    cleaned once.
    """
    e = F.col(payload_col)
    fields = F.struct(
        payload.greenhouse_id(e).alias("greenhouse_id"),
        payload.title(e).alias("title"),
        payload.url(e).alias("url_from_payload"),
        payload.primary_location(e).alias("primary_location"),
        text.clean_html(payload.content(e)).alias("description_text"),
        payload.posted_at(e).alias("posted_at"),
        payload.location_raw(e).alias("location_raw"),
    )
    first = df.select(*keep, F.inline(F.array(fields)))
    t, loc, desc = F.col("title"), F.col("primary_location"), F.col("description_text")
    return first.select(
        "*",
        text.is_us_location(loc).alias("is_us"),
        text.job_text(t, loc, desc).alias("job_text"),
        text.content_hash(t, loc, desc).alias("content_hash"),
    )


def normalize_sightings(sightings: DataFrame, registry: DataFrame) -> DataFrame:
    """One raw-and-normalised row per sighting.

    ``sightings`` comes from ``feeds.scan_sightings``; ``registry`` from
    ``feeds.board_registry``.  The company name is the registry name of the
    response's entry, or the slug when the entry is missing.  ``observed_at``
    is the response's fetch time.
    """
    names = registry.select("board_pos", F.col("name").alias("registry_name"))
    keep = ["response_id", "run_id", "board_pos", "slug", "page", "pos", "fetched_at", "job_key", "payload_v"]
    derived = _derive(sightings, "payload_v", keep)
    return derived.join(names, "board_pos", "left").select(
        "response_id", "run_id", "board_pos", "page", "pos", "job_key",
        F.col("slug").alias("company_slug"),
        F.coalesce("registry_name", "slug").alias("company_name"),
        "greenhouse_id",
        F.col("url_from_payload").alias("url"),
        "title", "primary_location", "is_us", "description_text", "job_text", "posted_at", "content_hash",
        F.col("fetched_at").alias("observed_at"),
        F.to_json("payload_v").alias("payload_json"),
        "location_raw",
    )


def posting_view(store: DataFrame) -> DataFrame:
    """Stored postings with their normalised fields derived from ``payload_json``.

    ``updated_at`` is ``last_seen_at`` since every sighting rewrites both.
    Company, slug and URL are the stored values.  A payload that would be
    malformed on the feed still yields a row: non-string fields count as ''.
    """
    parsed = store.select("*", F.try_parse_json("payload_json").alias("payload_v"))
    keep = ["job_key", "company_name", "company_slug", "url", "first_seen_at", "last_seen_at", "stored_hash"]
    derived = _derive(parsed.withColumnRenamed("content_hash", "stored_hash"), "payload_v", keep)
    return derived.select(
        "job_key", "company_name", "company_slug", "url",
        "title", "primary_location", "is_us", "description_text", "job_text", "posted_at",
        F.col("last_seen_at").alias("updated_at"),
        "first_seen_at", "last_seen_at",
        F.col("content_hash").alias("computed_hash"),
        F.col("stored_hash").alias("content_hash"),
        "location_raw",
    )


def join_postings(store: DataFrame) -> DataFrame:
    """The posting view in its published column order."""
    return posting_view(store).select(
        "job_key", "company_name", "company_slug", "url", *NORMALIZED_COLUMNS, "updated_at")
