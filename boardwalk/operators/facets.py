"""Facet filters over the posting view: US only, company, role family.

Role families are overlapping substring tests on the lower-cased title (see
``functions.text.ROLE_FAMILIES``); a title can be in several or none.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import text

ALL = "(All)"
FAMILIES = ("DS", "DE", "MLE")


def family_flags(title: Column) -> dict[str, Column]:
    return {f"is_{f.lower()}": text.role_family(title, f) for f in FAMILIES}


def facet_predicate(us_only: bool | None = True, role_family: str | None = ALL,
                    company: str | None = ALL) -> Column:
    """One predicate that ANDs the chosen filters; unused facets add nothing.

    ``us_only`` false or null keeps everything; an unknown family or ``(All)``
    adds nothing; company matches the display name exactly.
    """
    terms = [F.lit(True)]
    if us_only:
        terms.append(F.col("is_us"))
    if role_family in FAMILIES:
        terms.append(text.role_family(F.col("title"), role_family))
    if company is not None and company != ALL:
        terms.append(F.col("company_name") == F.lit(company))
    return reduce(lambda a, b: a & b, terms)


FLAGS = ["is_us", "is_ds", "is_de", "is_mle"]


def with_flags(view: DataFrame, *keep: str) -> DataFrame:
    """``company_name`` and the four flags that facets test, next to the ``keep`` columns."""
    return view.select(*keep, "company_name", F.coalesce("is_us", F.lit(False)).alias("is_us"),
                       *[c.alias(n) for n, c in family_flags(F.col("title")).items()])


def facet_choice() -> Column:
    """One text per distinct facet choice of a query; facets that filter nothing are left out."""
    return F.to_json(F.struct(
        F.when(F.col("us_only"), True).alias("us_only"),
        F.when(F.col("role_family").isin(*FAMILIES), F.col("role_family")).alias("role_family"),
        F.when(F.col("company") != ALL, F.col("company")).alias("company")))


def passing(queries: DataFrame, by_company: DataFrame, overall: DataFrame, key: str = "query_id") -> DataFrame:
    """Rows of flagged postings (or of their counts) that pass each query's facets.

    Each query expands into the flag combinations it accepts and joins by
    equality: ``overall`` for ``(All)``, else its company's rows of ``by_company``.
    No posting is tested against a query.  Returns ``key`` and the columns of ``overall``.
    """
    combos = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(FLAGS, vals)])
                       for vals in product([False, True], repeat=4)])
    fam = F.col("role_family")

    def accepts(c: Column) -> Column:
        return (
            (~F.coalesce(F.col("us_only"), F.lit(False)) | c["is_us"])
            & F.when(fam == "DS", c["is_ds"]).when(fam == "DE", c["is_de"]).when(fam == "MLE", c["is_mle"])
            .otherwise(F.lit(True))
        )

    company = F.when(F.col("company").isNull() | (F.col("company") == ALL), F.lit(None)).otherwise(
        F.col("company"))
    expanded = queries.select(key, company.alias("company_name"),
                              F.explode(F.filter(combos, accepts)).alias("c")).select(
        key, "company_name", *[F.col(f"c.{k}").alias(k) for k in FLAGS])
    any_company = expanded.where(F.col("company_name").isNull()).drop("company_name").join(overall, FLAGS)
    one_company = expanded.where(F.col("company_name").isNotNull()).join(by_company, ["company_name", *FLAGS])
    return any_company.unionByName(one_company.select(any_company.columns))


def facet_counts(view: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query, the number of postings passing all of its facets.

    Postings collapse to counts per (company, US flag, three family flags)
    before queries join them.
    """
    by_company = with_flags(view).groupBy("company_name", *FLAGS).agg(F.count("*").alias("n"))
    overall = by_company.groupBy(*FLAGS).agg(F.sum("n").alias("n"))
    sums = passing(queries, by_company, overall).groupBy("query_id").agg(F.sum("n").alias("n_match"))
    return queries.select("query_id").join(sums, "query_id", "left").select(
        "query_id", F.coalesce("n_match", F.lit(0)).cast("long").alias("n_match"))
