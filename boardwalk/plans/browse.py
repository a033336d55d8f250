"""Jobs over the stored postings: the posting view, facets, browse, detail, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwalk.operators import facets, normalize
from boardwalk.operators.sequence import global_rank
from boardwalk.sources.tables import Tables

BROWSE_LIMIT = 500
PREVIEW_CHARS = 10_000


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.posting_view(Tables(spark, tables_dir).job_store)


def join_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored posting joined to its normalised fields."""
    return normalize.join_postings(Tables(spark, tables_dir).job_store)


def text_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 10,000 characters of each posting's text, and whether it was cut."""
    v = view(spark, tables_dir)
    return v.select("job_key", F.substring("job_text", 1, PREVIEW_CHARS).alias("preview"),
                    (F.length("job_text") > PREVIEW_CHARS).alias("is_cut"))


def filter_nonempty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with non-empty text: the corpus that indexing and embedding read."""
    return view(spark, tables_dir).where(F.col("job_text") != "").select("job_key", "job_text")


def filter_us_only(spark: SparkSession, tables_dir: str, us_only: bool = True) -> DataFrame:
    """Postings flagged as US locations (no filter when the switch is off)."""
    return view(spark, tables_dir).where(facets.facet_predicate(us_only=us_only)).select(
        "job_key", "primary_location")


def filter_company(spark: SparkSession, tables_dir: str, company: str = "Quorvane Staffing") -> DataFrame:
    """Postings of one company by exact display name; ``(All)`` keeps all."""
    store = Tables(spark, tables_dir).job_store
    if company != facets.ALL:
        store = store.where(F.col("company_name") == F.lit(company))
    return store.select("job_key", "company_slug")


def _family(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    return view(spark, tables_dir).where(
        facets.facet_predicate(us_only=False, role_family=family)).select("job_key", "title")


def filter_role_ds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose title marks the data-science family."""
    return _family(spark, tables_dir, "DS")


def filter_role_de(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose title marks the data-engineering family."""
    return _family(spark, tables_dir, "DE")


def filter_role_mle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose title marks the machine-learning engineering family."""
    return _family(spark, tables_dir, "MLE")


def filter_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search query, the number of postings passing all of its facets."""
    return facets.facet_counts(view(spark, tables_dir), Tables(spark, tables_dir).search_queries)


def browse_jobs(spark: SparkSession, tables_dir: str, company: str = facets.ALL, us_only: bool = True,
                role_family: str = "DE", limit: int = BROWSE_LIMIT) -> DataFrame:
    """The most recently seen postings passing the facets, newest first, ranked from 1."""
    v = view(spark, tables_dir).where(facets.facet_predicate(us_only, role_family, company))
    order = [F.desc("updated_at"), F.asc("job_key")]
    top = v.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_key", "company_name", "company_slug", "title", "primary_location", "is_us", "updated_at")


def job_detail_for(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Detail rows for requested keys (exact match; repeats give one row)."""
    wanted = keys.select("job_key").distinct()
    found = store.join(wanted, "job_key", "left_semi")
    return normalize.posting_view(found).select(
        "job_key", "company_name", "url", "title", "primary_location", "job_text", "description_text")


def job_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full detail of every stored posting, requested by key."""
    store = Tables(spark, tables_dir).job_store
    return job_detail_for(store, store.select("job_key"))


def distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct company display names, ranked by their bytes, with posting counts."""
    names = Tables(spark, tables_dir).job_store.groupBy("company_name").agg(F.count("*").alias("n_postings"))
    return global_rank(names, ["company_name"]).select("rank", "company_name", "n_postings")


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings on the default browse page, in the lexical corpus, and embeddable."""
    v = view(spark, tables_dir)
    nonempty = F.col("job_text") != ""
    row = v.agg(
        F.count_if(F.col("is_us")).alias("browse"),
        F.count_if(nonempty & F.col("is_us")).alias("tfidf_corpus"),
        F.count_if(nonempty).alias("embeddable"),
    )
    return row.select(F.explode(F.array(
        *[F.struct(F.lit(n).alias("corpus"), F.col(n).cast("long").alias("n_postings"))
          for n in ("browse", "tfidf_corpus", "embeddable")])).alias("r")).select("r.*")


def latest_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ingest run (ties: smallest run id)."""
    runs = Tables(spark, tables_dir).ingest_runs
    return runs.orderBy(F.desc("started_at"), F.asc("run_id")).limit(1)


def latest_embedding_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest embedding run with its model and width (ties: smallest id)."""
    runs = Tables(spark, tables_dir).embedding_runs
    return runs.orderBy(F.desc("created_at"), F.asc("embedding_run_id")).limit(1).select(
        "embedding_run_id", "model_name", "dim")


def role_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per role family (overlapping, plus 'none') and US flag."""
    v = view(spark, tables_dir)
    flags = facets.family_flags(F.col("title"))
    fams = [F.when(c, F.lit(f)) for f, c in zip(facets.FAMILIES, flags.values())]
    none = F.when(~(flags["is_ds"] | flags["is_de"] | flags["is_mle"]), F.lit("none"))
    exploded = v.select("is_us", F.explode(F.filter(F.array(*fams, none), lambda x: x.isNotNull())).alias(
        "role_family"))
    return exploded.groupBy("role_family", "is_us").agg(F.count("*").alias("n_postings"))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and companies per primary location text, with its US flag."""
    v = view(spark, tables_dir)
    return v.groupBy("primary_location").agg(
        F.first("is_us").alias("is_us"),
        F.count("*").alias("n_postings"),
        F.count_distinct("company_slug").alias("n_companies"))


def company_facet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company slug: name, totals, US and family counts, first and last sighting."""
    v = view(spark, tables_dir)
    flags = facets.family_flags(F.col("title"))
    return v.groupBy("company_slug").agg(
        F.max_by("company_name", F.struct("last_seen_at", "job_key")).alias("company_name"),
        F.count("*").alias("n_postings"),
        F.count_if("is_us").alias("n_us"),
        F.count_if(flags["is_ds"]).alias("n_ds"),
        F.count_if(flags["is_de"]).alias("n_de"),
        F.count_if(flags["is_mle"]).alias("n_mle"),
        F.min("first_seen_at").alias("first_seen"),
        F.max("last_seen_at").alias("last_seen"),
    )


# SQL stating the expected result, for tests (DuckDB, tables registered as views by name).
LATEST_INGEST_RUN_SQL = """
SELECT * FROM ingest_runs ORDER BY started_at DESC, run_id ASC LIMIT 1
"""

LATEST_EMBEDDING_RUN_SQL = """
SELECT embedding_run_id, model_name, dim FROM embedding_runs
ORDER BY created_at DESC, embedding_run_id ASC LIMIT 1
"""

DISTINCT_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY company_name) AS INTEGER) AS rank, company_name, n_postings
FROM (SELECT company_name, count(*) AS n_postings FROM job_store GROUP BY company_name)
"""

FILTER_COMPANY_SQL = """
SELECT job_key, company_slug FROM job_store WHERE company_name = 'Quorvane Staffing'
"""
