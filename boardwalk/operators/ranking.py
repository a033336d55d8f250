"""Result hydration: ranked keys -> rows with posting metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.operators import normalize


FIELDS = ["company_name", "title", "primary_location"]


def _with_fields(hits: DataFrame, found: DataFrame, fill: Column) -> DataFrame:
    joined = hits.join(found.select("job_key", *[F.col(c).alias(f"_{c}") for c in FIELDS]), "job_key", "left")
    return joined.select(*hits.columns, *[F.coalesce(f"_{c}", fill).alias(c) for c in FIELDS])


def hydrate(hits: DataFrame, store: DataFrame, blank_missing: bool = True) -> DataFrame:
    """Add company name, title and location to ranked hits, keeping every hit.

    Only the hit keys are normalised: the stored table is first cut to them
    with a semi-join (late materialisation).  A key that is not stored gets
    '' for all three fields when ``blank_missing``.
    """
    keys = hits.select("job_key").distinct()
    found = normalize.posting_view(store.join(keys, "job_key", "left_semi"))
    return _with_fields(hits, found, F.lit("") if blank_missing else F.lit(None))


def hydrate_from(hits: DataFrame, raw: DataFrame, normalized: DataFrame) -> DataFrame:
    """``hydrate`` from the two posting tables as ingest writes them; a missing key gets ''."""
    found = raw.select("job_key", "company_name").join(normalized.select("job_key", "title", "primary_location"), "job_key")
    return _with_fields(hits, found, F.lit(""))
