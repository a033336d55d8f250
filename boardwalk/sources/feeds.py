"""Landed board responses: registry, parsing, validation and the posting scan.

A landed response is one HTTP answer of a board's feed, ``{"jobs": [...]}``.
Parsing is narrow (per row); the only shuffles are the de-duplication of
landed copies, which runs on the narrow per-response rows or on single
postings, never on whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import payload

# Outcomes of a landed response; the first four are failures.
HTTP_ERROR, BAD_JSON, NULL_JOBS, MALFORMED, EMPTY, OK = (
    "http_error", "bad_json", "null_jobs", "malformed", "empty", "ok")
FAILED_OUTCOMES = (HTTP_ERROR, BAD_JSON, NULL_JOBS, MALFORMED)

RESPONSE_KEYS = ["response_id", "run_id", "board_pos", "slug", "page", "fetched_at", "landed_at", "status", "error"]


def board_registry(boards: DataFrame) -> DataFrame:
    """Registered boards with the display name defaulted to the slug.

    A row without a slug is not a board: evaluating it fails the job.
    """
    slug = F.when(F.col("slug").isNull(), F.raise_error(F.lit("board registry entry without a slug"))).otherwise(
        F.col("slug"))
    return boards.select(
        "board_pos",
        slug.cast("string").alias("slug"),
        F.coalesce(F.col("name"), F.col("slug")).alias("name"),
    )


JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def if_object(body: Column, schema: str) -> Column:
    """The body read by ``schema`` when it is one JSON object and nothing else, else null.

    JSON readers ignore what follows a value.  So the body is read as a list that
    ends in one more object: there are two, unless text follows the first.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{schema}>", JSON_OPTIONS)
    return F.when(body.rlike(r"^[ \t\n\r]*\{") & (F.size(listed) == 2), listed[0])


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per landed row with its outcome and its ``jobs`` array.

    Columns: the response keys, ``outcome``, ``n_jobs`` (array length, else
    null), ``bad_pos`` (0-based index of the first malformed posting, else
    null), ``n_kept``, ``failed``, ``error_text`` and ``jobs`` (array<variant>,
    cut before the first malformed posting).

    Every posting becomes a variant of its own, as one variant holds at most
    128 MiB and a large board's body may exceed that.
    """
    ok_status = F.col("status").between(200, 299)
    listed = F.when(ok_status, if_object(F.col("body"), "struct<jobs:array<variant>>")["jobs"])
    parsed = responses.select(*RESPONSE_KEYS, "body", listed.alias("all_jobs"))
    jobs = F.col("all_jobs")
    # Only a body without a list is read again, to tell why it has none.
    names = F.when(ok_status & jobs.isNull(), F.map_keys(if_object(F.col("body"), "map<string,string>")))
    first_bad = F.array_position(F.transform(jobs, payload.is_malformed), True)
    step = parsed.select(
        *RESPONSE_KEYS, "body", "all_jobs", names.alias("names"),
        F.when(first_bad > 0, (first_bad - 1).cast("int")).alias("bad_pos"),
    )
    outcome = (
        F.when(~ok_status, F.lit(HTTP_ERROR))
        .when(F.col("all_jobs").isNull() & F.col("names").isNull(), F.lit(BAD_JSON))
        .when(F.col("all_jobs").isNull() & ~F.array_contains("names", "jobs"), F.lit(EMPTY))
        .when(F.col("all_jobs").isNull(), F.lit(NULL_JOBS))
        .when(F.col("bad_pos").isNotNull(), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )
    n_jobs = F.size(F.col("all_jobs")).cast("long")
    kept_jobs = F.when(F.col("bad_pos").isNotNull(), F.slice("all_jobs", 1, F.col("bad_pos"))).otherwise(
        F.col("all_jobs"))
    with_outcome = step.select(
        *RESPONSE_KEYS, "body", "bad_pos", outcome.alias("outcome"),
        F.when(F.col("all_jobs").isNotNull(), n_jobs).alias("n_jobs"),
        kept_jobs.alias("jobs"),
    )
    failed = F.col("outcome").isin(*FAILED_OUTCOMES)
    error_text = (
        F.when(F.col("outcome") == HTTP_ERROR,
               F.coalesce(F.nullif(F.col("error"), F.lit("")), F.concat(F.lit("HTTP status "), F.col("status").cast("string"))))
        .when(F.col("outcome") == BAD_JSON, F.lit("response body is not a JSON object"))
        .when(F.col("outcome") == NULL_JOBS, F.lit("jobs is not a list"))
        .when(F.col("outcome") == MALFORMED,
              F.concat(F.lit("malformed posting at position "), F.col("bad_pos").cast("string")))
    )
    return with_outcome.select(
        *RESPONSE_KEYS, "outcome", "n_jobs", "bad_pos",
        F.coalesce(F.size("jobs"), F.lit(0)).cast("long").alias("n_kept"),
        failed.alias("failed"),
        error_text.alias("error_text"),
        F.when(failed, F.col("body")).alias("failed_body"),
        "jobs",
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome per distinct response id (landed copies are identical, so any
    copy stands for all).  Narrow rows only: the bodies are not shuffled.

    ``n_kept`` counts the sightings the scan keeps, including those before a
    malformed posting."""
    return parse_responses(responses).drop("jobs", "failed_body").dropDuplicates(["response_id"])


def checked_responses(responses: DataFrame) -> DataFrame:
    """Every distinct response with its outcome; only failed ones keep their body.

    So only failed bodies move in the de-duplication shuffle."""
    return parse_responses(responses).drop("jobs").dropDuplicates(["response_id"])


def validated(checked: DataFrame) -> DataFrame:
    """Usable or failed, per checked response: outcome, job count, sightings kept,
    first malformed position."""
    return checked.select("response_id", "run_id", "slug", "outcome", "n_jobs", "n_kept", "bad_pos", "failed")


def quarantine(checked: DataFrame) -> DataFrame:
    """Failed responses, whole, with their outcome and an error text."""
    return checked.where("failed").select(
        *RESPONSE_KEYS[:-1], F.col("failed_body").alias("body"), "error", "outcome", "error_text")


def scan_sightings(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per posting element kept from each distinct response.

    Columns: response keys, ``pos``, ``payload_v`` (variant) and ``job_key``.
    Landed copies give equal (response_id, pos) rows and are dropped after the
    explode, which also spreads a large board's postings over partitions.
    Callers that are insensitive to copies (distinct counts) pass
    ``dedupe=False`` and skip that shuffle.
    """
    parsed = parse_responses(responses).where(F.size("jobs") > 0)
    exploded = parsed.select(
        "response_id", "run_id", "board_pos", "slug", "page", "fetched_at",
        F.posexplode("jobs").alias("pos", "payload_v"),
    )
    out = (
        exploded.withColumn("pos", F.col("pos").cast("int"))
        .withColumn("job_key", F.concat(F.col("slug"), F.lit(":"), payload.greenhouse_id(F.col("payload_v"))))
    )
    return out.dropDuplicates(["response_id", "pos"]) if dedupe else out


def board_feed_scan(responses: DataFrame) -> DataFrame:
    """Sightings with the payload as JSON text."""
    return scan_sightings(responses).select(
        "response_id", "run_id", "board_pos", "slug", "page", "pos", "fetched_at",
        F.to_json("payload_v").alias("payload"),
    )
