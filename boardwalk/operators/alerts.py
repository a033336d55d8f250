"""Match new postings with saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.functions.terms import tokens
from boardwalk.operators import facets


def alerts(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """``query_id`` and the columns of ``postings``, for every posting that a search asks for.

    A posting must contain every token of the search's text and pass its facets.
    Each search meets the postings of its rarest token only, then its other tokens
    are verified.  A search without tokens meets all postings: each holds ''.
    """
    asked = searches.select(
        "query_id", "us_only", "role_family", "company", F.array_distinct(tokens(F.col("text"))).alias("asked"))
    used = asked.select(F.explode("asked").alias("token")).distinct()
    words = postings.select("job_key", F.explode(F.array_distinct(tokens(F.col("job_text")))).alias("token"))
    words = words.join(used, "token", "left_semi")
    often = words.groupBy("token").agg(F.count("*").alias("n"))
    rarest = asked.select("query_id", F.explode("asked").alias("token")).join(often, "token", "left").groupBy("query_id").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    asked = asked.join(rarest, "query_id", "left").withColumn("token", F.coalesce("token", F.lit("")))

    # A posting carries only the tokens that some search uses.
    held = words.groupBy("job_key").agg(F.collect_list("token").alias("held"))
    flagged = facets.with_flags(postings, "job_key").join(held, "job_key", "left").withColumn(
        "held", F.coalesce("held", F.array().cast("array<string>")))
    flagged = flagged.select("*", F.explode(F.array_append("held", "")).alias("token"))
    family = F.col("role_family")
    passes = (
        (~F.coalesce("us_only", F.lit(False)) | F.col("is_us"))
        & F.when(family == "DS", F.col("is_ds")).when(family == "DE", F.col("is_de")).when(family == "MLE", F.col("is_mle")).otherwise(True)
        & (F.col("company").isNull() | F.col("company").isin(facets.ALL) | (F.col("company") == F.col("company_name")))
    )
    pairs = asked.join(flagged, "token").where(passes & (F.size(F.array_except("asked", "held")) == 0))
    return pairs.select("query_id", "job_key").join(postings, "job_key")
