"""Change detection and keyed merges of sightings into the stored tables.

A *sighting* is one normalised posting element of a landed response (see
``operators.normalize.normalize_sightings``).  Sightings apply in the order
``(observed_at, response_id, pos)``.  Per key, the stored row comes first,
then the sightings; each element is compared with the element before it.

Merges collapse the sightings to one row per key with a partial aggregation
(``max_by`` on the ordering), so a key seen many times costs one row in the
shuffle, then combine with the stored table in one full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.operators.sequence import previous_value

NEW, UPDATED, UNCHANGED = "new", "updated", "unchanged"
FORCE_CHANGE = "FORCE_CHANGE"

ORDER = ["observed_at", "response_id", "pos"]

RAW_COLUMNS = ["job_key", "company_slug", "company_name", "greenhouse_id", "url", "payload_json",
               "first_seen_at", "last_seen_at", "content_hash", "is_active"]
NORM_COLUMNS = ["job_key", "title", "primary_location", "is_us", "description_text", "job_text",
                "posted_at", "updated_at"]


def detect_changes(store: DataFrame, sightings: DataFrame, extra: list[str] | None = None,
                   order: list[str] | None = None) -> DataFrame:
    """Classify every sighting as new, updated or unchanged.

    ``prev_hash`` is the hash of the key's latest earlier sighting, else the
    stored hash (``FORCE_CHANGE`` included), else null.  ``extra`` sighting
    columns (such as ``run_id`` and ``board_pos``) are carried through.

    The ordering runs over the sightings only; the stored hash arrives by a
    join on the key, so the stored table is never sorted.
    """
    extra = list(extra or [])
    order = list(order or ORDER)
    lead = [c for c in order if c not in ORDER and c not in extra]
    narrow = sightings.select("job_key", *lead, *ORDER, "content_hash", *extra)
    with_prev = previous_value(narrow, "job_key", order, "content_hash", "prev_sighted")
    stored = store.select("job_key", F.col("content_hash").alias("stored_hash"))
    joined = with_prev.join(stored, "job_key", "left")
    prev = F.coalesce(F.col("prev_sighted"), F.col("stored_hash"))
    status = (
        F.when(prev.isNull(), F.lit(NEW))
        .when(prev != F.col("content_hash"), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(
        "response_id", "pos", "job_key", "content_hash", prev.alias("prev_hash"), status.alias("status"),
        "observed_at", *extra)


def latest_sightings(sightings: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per key: the fields of its last sighting and its first sighting time."""
    fields = [c for c in sightings.columns if c != "job_key"]
    order = F.struct(*[F.col(c) for c in (order or ORDER)])
    return sightings.groupBy("job_key").agg(
        F.max_by(F.struct(*fields), order).alias("last"),
        F.min("observed_at").alias("first_observed_at"),
    ).select("job_key", "last.*", "first_observed_at")


def merge_raw(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored posting table after applying the collapsed sightings.

    The last sighting sets company name, URL, payload, hash and
    ``last_seen_at`` (a null URL overwrites); a stored key keeps slug, id,
    ``first_seen_at`` and ``is_active``; a new key starts active.
    """
    s = store.select(*[F.col(c).alias(f"s_{c}") for c in RAW_COLUMNS], F.lit(True).alias("in_store"))
    n = latest.select(
        F.col("job_key").alias("n_job_key"), F.col("company_slug").alias("n_company_slug"),
        F.col("company_name").alias("n_company_name"), F.col("greenhouse_id").alias("n_greenhouse_id"),
        F.col("url").alias("n_url"), F.col("payload_json").alias("n_payload_json"),
        F.col("first_observed_at").alias("n_first_seen_at"), F.col("observed_at").alias("n_last_seen_at"),
        F.col("content_hash").alias("n_content_hash"), F.lit(True).alias("sighted"),
    )
    j = s.join(n, s.s_job_key == n.n_job_key, "full_outer")
    stored = F.coalesce(F.col("in_store"), F.lit(False))
    sighted = F.coalesce(F.col("sighted"), F.lit(False))

    def pick_new(c):
        return F.when(sighted, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}"))

    def pick_stored(c):
        return F.when(stored, F.col(f"s_{c}")).otherwise(F.col(f"n_{c}"))

    return j.select(
        F.coalesce("s_job_key", "n_job_key").alias("job_key"),
        pick_stored("company_slug").alias("company_slug"),
        pick_new("company_name").alias("company_name"),
        pick_stored("greenhouse_id").alias("greenhouse_id"),
        pick_new("url").alias("url"),
        pick_new("payload_json").alias("payload_json"),
        pick_stored("first_seen_at").alias("first_seen_at"),
        pick_new("last_seen_at").alias("last_seen_at"),
        pick_new("content_hash").alias("content_hash"),
        F.when(stored, F.col("s_is_active")).otherwise(F.lit(True)).alias("is_active"),
    )


def merge_normalized(normalized: DataFrame, latest: DataFrame) -> DataFrame:
    """Normalised table after replacing each sighted key's row with its last sighting's fields."""
    fields = ["title", "primary_location", "is_us", "description_text", "job_text", "posted_at"]
    new_rows = latest.select("job_key", *fields, F.col("observed_at").alias("updated_at"))
    old_rows = normalized.select(*NORM_COLUMNS).join(new_rows.select("job_key"), "job_key", "left_anti")
    return old_rows.unionByName(new_rows)


def posting_versions(store_view: DataFrame, sightings: DataFrame) -> DataFrame:
    """Content versions per key across the stored row and the sightings.

    A version starts at the key's first element and wherever the hash differs
    from the element before it.
    """
    stored = store_view.select(
        "job_key", F.lit(0).alias("src"), F.col("last_seen_at").alias("observed_at"),
        F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("pos"),
        "content_hash", "title")
    sighted = sightings.select("job_key", F.lit(1).alias("src"), "observed_at", "response_id", "pos",
                               "content_hash", "title")
    seq = stored.unionByName(sighted)
    with_prev = previous_value(seq, "job_key", ["src", *ORDER], "content_hash", "prev_hash",
                               first_marker="is_first")
    starts = with_prev.where(F.col("is_first") | (F.col("prev_hash") != F.col("content_hash"))
                             | (F.col("prev_hash").isNull() != F.col("content_hash").isNull()))
    w = Window.partitionBy("job_key").orderBy("src", *ORDER)
    return starts.select(
        "job_key",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(w).alias("valid_to"),
        "content_hash", "title",
    )


def run_listings(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per slug, run and key: the hash of the key's last sighting in that run."""
    last = sightings.groupBy("company_slug", "run_id", "job_key").agg(
        F.max_by("content_hash", F.struct(*[F.col(c) for c in ORDER])).alias("content_hash"))
    return last.join(F.broadcast(runs.select("run_id", "run_seq")), "run_id")


def snapshot_diff(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """New, updated, unchanged and gone keys per slug between consecutive runs."""
    now = run_listings(sightings, runs).select(
        F.col("company_slug").alias("slug"), "run_seq", "job_key", F.col("content_hash").alias("h_now"))
    before = now.select("slug", (F.col("run_seq") + 1).alias("run_seq"), "job_key",
                        F.col("h_now").alias("h_before"))
    n_runs = runs.agg(F.max("run_seq")).first()[0] or 0
    both = now.join(before, ["slug", "run_seq", "job_key"], "full_outer").where(
        (F.col("run_seq") >= 2) & (F.col("run_seq") <= F.lit(n_runs)))
    counts = both.groupBy("slug", "run_seq").agg(
        F.count_if(F.col("h_before").isNull() & F.col("h_now").isNotNull()).alias("n_new"),
        F.count_if(F.col("h_before").isNotNull() & F.col("h_now").isNotNull()
                   & (F.col("h_before") != F.col("h_now"))).alias("n_updated"),
        F.count_if(F.col("h_before").isNotNull() & F.col("h_now").isNotNull()
                   & (F.col("h_before") == F.col("h_now"))).alias("n_unchanged"),
        F.count_if(F.col("h_before").isNotNull() & F.col("h_now").isNull()).alias("n_gone"),
    )
    return counts.join(F.broadcast(runs.select("run_id", "run_seq")), "run_seq").select(
        "slug", "run_id", "n_new", "n_updated", "n_unchanged", "n_gone")


def deactivate_missing(merged: DataFrame, sightings: DataFrame, outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Inactive keys: those missing from their slug's last complete listing.

    A slug's last listing is the latest run in which it has responses and
    none failed.  ``since`` names that run for inactive keys.
    """
    per_slug_run = outcomes.groupBy("slug", "run_id").agg(F.bool_or("failed").alias("any_failed"))
    complete = per_slug_run.where(~F.col("any_failed")).join(F.broadcast(runs), "run_id")
    last = complete.groupBy("slug").agg(F.max_by("run_id", "run_seq").alias("last_run"))
    listed = sightings.select(F.col("company_slug").alias("slug"), F.col("run_id").alias("last_run"),
                              "job_key").distinct()
    keyed = merged.select("job_key", "company_slug").join(
        last.withColumnRenamed("slug", "company_slug"), "company_slug", "left")
    marked = keyed.join(listed.withColumnRenamed("slug", "company_slug").withColumn("listed", F.lit(True)),
                        ["company_slug", "last_run", "job_key"], "left")
    inactive = F.col("last_run").isNotNull() & F.col("listed").isNull()
    return marked.select(
        "job_key", "company_slug", (~inactive).alias("is_active"),
        F.when(inactive, F.col("last_run")).alias("since"))


def change_rates(store_view: DataFrame, sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per slug and run, how many listed keys have other content than when last listed.

    A key that no earlier run lists is compared with the fresh hash of its stored
    payload, so forced or outdated stored hashes are no change.
    """
    listed = run_listings(sightings, runs)
    before = F.lag("content_hash").over(Window.partitionBy("job_key").orderBy("run_seq"))
    stored = store_view.select("job_key", "computed_hash")
    joined = listed.withColumn("before", before).join(stored, "job_key", "left")
    changed = F.coalesce("before", "computed_hash") != F.col("content_hash")
    counts = joined.groupBy(F.col("company_slug").alias("slug"), "run_id").agg(
        F.count("*").alias("n_listed"), F.count_if(changed).alias("n_changed"))
    return counts.select("*", (F.col("n_changed") / F.col("n_listed")).alias("change_rate"))


def open_daily(store: DataFrame, sightings: DataFrame) -> DataFrame:
    """Open postings per UTC day and company: ``day, company_slug, n_open, n_opened, n_last``.

    A posting is open from the day it was first seen to the day it was last seen.
    Only the days on which a company's postings open or end are counted; running
    sums over them give the open ones, also for the days in between.
    """
    seen = sightings.groupBy("job_key").agg(
        F.max_by("company_slug", F.struct(*ORDER)).alias("slug"),
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    both = store.select("job_key", "company_slug", "first_seen_at", "last_seen_at").join(seen, "job_key", "full_outer")
    stored = F.col("company_slug").isNotNull()
    spans = both.select(
        F.coalesce("company_slug", "slug").alias("company_slug"),
        F.to_date(F.when(stored, F.col("first_seen_at")).otherwise(F.col("first"))).alias("first"),
        F.to_date(F.coalesce("last", "last_seen_at")).alias("last")).where("first <= last")
    days = spans.groupBy("company_slug", "first", "last").agg(F.count("*").alias("n")).select("company_slug", "n", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("ended")))).alias("e"))
    days = days.groupBy("company_slug", "e.day").agg(
        F.sum(F.col("n") * F.col("e.opened")).alias("n_opened"), F.sum(F.col("n") * F.col("e.ended")).alias("n_last"))
    order = Window.partitionBy("company_slug").orderBy("day")
    days = days.select(
        "*", F.sum(F.col("n_opened") - F.col("n_last")).over(order).alias("n_left"),
        F.date_sub(F.coalesce(F.lead("day").over(order), F.date_add("day", 1)), 1).alias("until"))
    between = days.where("n_left > 0 and until > day").select(
        F.explode(F.sequence(F.date_add("day", 1), F.col("until"))).alias("day"), "company_slug",
        F.col("n_left").alias("n_open"), F.lit(0).cast("long").alias("n_opened"), F.lit(0).cast("long").alias("n_last"))
    return days.select("day", "company_slug", (F.col("n_left") + F.col("n_last")).alias("n_open"), "n_opened", "n_last").unionByName(between)
