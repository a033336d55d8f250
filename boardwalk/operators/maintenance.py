"""Table maintenance: hash resets, constraint audits, cascading deletes, detail enrichment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import payload
from boardwalk.operators.changes import FORCE_CHANGE, RAW_COLUMNS
from boardwalk.sources.feeds import if_object


def invalidate_hashes(store: DataFrame, resets: DataFrame) -> DataFrame:
    """Set ``content_hash`` to FORCE_CHANGE for requested keys (exact match)."""
    hits = resets.select("job_key").distinct().withColumn("_reset", F.lit(True))
    j = store.join(hits, "job_key", "left")
    return j.select(*[
        F.when(F.col("_reset").isNotNull(), F.lit(FORCE_CHANGE)).otherwise(F.col(c)).alias(c)
        if c == "content_hash" else F.col(c) for c in RAW_COLUMNS])


def _not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null_{c}").alias("check_name"),
                 F.col(c).cast("long").alias("violations")) for c in columns])).alias("r")).select("r.*")


def _pk_count(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key value, every row with a null key part counting."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count("*").alias("n"))
    extra = F.when(has_null, F.col("n")).otherwise(F.col("n") - 1)
    return groups.agg(F.coalesce(F.sum(extra), F.lit(0)).alias("v")).select(
        F.lit(table).alias("table_name"), F.lit("pk").alias("check_name"), F.col("v").cast("long").alias("violations"))


def check_constraints(store: DataFrame, embeddings: DataFrame, runs: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Violations of keys, required columns and references, one row per table and check."""
    parts = [
        _pk_count(store, "job_store", ["job_key"]),
        _not_null_counts(store, "job_store", [c for c in store.columns if c != "url"]),
        _pk_count(embeddings, "job_embeddings", ["job_key", "embedding_run_id"]),
        _not_null_counts(embeddings, "job_embeddings", embeddings.columns),
        _pk_count(runs, "embedding_runs", ["embedding_run_id"]),
        _not_null_counts(runs, "embedding_runs", runs.columns),
        _pk_count(ingest_runs, "ingest_runs", ["run_id"]),
        _not_null_counts(ingest_runs, "ingest_runs", ingest_runs.columns),
    ]
    store_keys = store.select("job_key").distinct()
    fk_key = embeddings.join(store_keys, "job_key", "left_anti").agg(F.count("*").alias("v")).select(
        F.lit("job_embeddings").alias("table_name"), F.lit("fk_job_key").alias("check_name"),
        F.col("v").cast("long").alias("violations"))
    run_keys = runs.select("embedding_run_id", "dim").dropDuplicates(["embedding_run_id"])
    fk_run = embeddings.join(run_keys, "embedding_run_id", "left_anti").agg(F.count("*").alias("v")).select(
        F.lit("job_embeddings").alias("table_name"), F.lit("fk_run").alias("check_name"),
        F.col("v").cast("long").alias("violations"))
    width = embeddings.join(run_keys, "embedding_run_id").agg(
        F.count_if(F.size("embedding") != F.col("dim")).alias("v")).select(
        F.lit("job_embeddings").alias("table_name"), F.lit("width").alias("check_name"),
        F.col("v").cast("long").alias("violations"))
    return reduce(lambda a, b: a.unionByName(b), parts + [fk_key, fk_run, width])


def cascade_delete(store: DataFrame, normalized: DataFrame, embeddings: DataFrame, cutoff) -> dict:
    """Postings not seen since ``cutoff`` and everything depending on them.

    Returns the pruned ``job_store``, ``normalized`` and ``job_embeddings``.
    Vectors of postings absent from the store are removed too.
    """
    kept = store.where(F.col("last_seen_at") >= F.lit(cutoff).cast("timestamp"))
    keys = kept.select("job_key")
    return {
        "job_store": kept,
        "normalized": normalized.join(keys, "job_key", "left_semi"),
        "job_embeddings": embeddings.join(keys, "job_key", "left_semi"),
    }


def posting_details(store: DataFrame, details: DataFrame) -> DataFrame:
    """Each stored posting with its latest landed detail response.

    A response belongs to the posting with ``company_slug = slug`` and
    ``greenhouse_id = job_id``; the latest is by fetch time, then larger id.
    404 means absent (no error); other non-200 statuses and non-object 200
    bodies are errors.
    """
    latest = details.groupBy(F.col("slug").alias("company_slug"), F.col("job_id").alias("greenhouse_id")).agg(
        F.max_by(F.struct("status", "body"), F.struct("fetched_at", "detail_id")).alias("d"))
    j = store.select("job_key", "company_slug", "greenhouse_id").join(
        latest, ["company_slug", "greenhouse_id"], "left")
    status = F.col("d.status")
    body = F.col("d.body")
    is_object = if_object(body, "variant").isNotNull()
    return j.select(
        "job_key",
        status.cast("int").alias("detail_status"),
        F.when((status == 200) & is_object, body).alias("detail_json"),
        F.coalesce(~status.isin(200, 404) | ((status == 200) & ~is_object), F.lit(False)).alias("detail_error"),
    )


def _entries(body: Column, field: str, fields: dict[str, tuple[str, tuple[str, ...]]]) -> Column:
    """A payload's list as typed structs; a field of another JSON type is null, a missing list too."""
    listed = payload.sub(body, f"$.{field}")

    def entry(e: Column) -> Column:
        typed = []
        for name, (type_, kinds) in fields.items():
            value = payload.sub(e, f"$.{name}")
            typed.append(F.when(payload.is_object(e) & payload.vtype(value).isin(*kinds),
                                F.try_variant_get(value, "$", type_)).alias(name))
        return F.struct(*typed)

    is_list = F.coalesce(payload.vtype(listed).startswith("ARRAY"), F.lit(False))
    return F.when(is_list, F.transform(F.try_variant_get(listed, "$", "array<variant>"), entry))


def with_details(normalized: DataFrame, details: DataFrame) -> DataFrame:
    """Normalised postings with the questions and pay ranges of their latest detail response.

    Only responses of status 200 whose body is a JSON object count, so a later
    failure erases nothing.  Columns added: ``questions``, ``pay_ranges``, ``detail_at``.
    """
    read = details.select(
        F.concat("slug", F.lit(":"), "job_id").alias("job_key"), "fetched_at", "detail_id",
        F.when(F.col("status") == 200, if_object(F.col("body"), "variant")).alias("detail")).where("detail is not null")
    found = read.select(
        "job_key", "fetched_at", "detail_id",
        _entries(F.col("detail"), "questions", {
            "label": ("string", ("STRING",)), "required": ("boolean", ("BOOLEAN",))}).alias("questions"),
        _entries(F.col("detail"), "pay_input_ranges", {
            "min_cents": ("bigint", ("BIGINT",)), "currency_type": ("string", ("STRING",))}).alias("pay_ranges"))
    latest = found.groupBy("job_key").agg(F.max_by(
        F.struct("questions", "pay_ranges", F.col("fetched_at").alias("detail_at")), F.struct("fetched_at", "detail_id")).alias("d"))
    return normalized.join(latest, "job_key", "left").select(*normalized.columns, "d.questions", "d.pay_ranges", "d.detail_at")
