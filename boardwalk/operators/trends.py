"""How common things are from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.functions.terms import terms


def with_neighbours(totals: DataFrame, order: str, period: str, scope: Sequence[str] = ()) -> DataFrame:
    """Add the total of the period before as ``before`` (null for the first) and the period after as ``next``.

    ``totals`` has one row for each period (of each ``scope``) with its ``total``.
    """
    w = Window.partitionBy(*scope).orderBy(order)
    return totals.withColumn("before", F.lag("total").over(w)).withColumn("next", F.lead(period).over(w))


def shares(counts: DataFrame, periods: DataFrame, period: str, item: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Each item's ``n``, its ``share`` of the period's total, and its ``share_before`` in the period before.

    ``counts`` has ``n`` for each period and item, ``periods`` comes from
    ``with_neighbours``.  An item has a row in each period that has it and in the
    next one.  Every count is passed on to the next period, so items are never
    joined with each other.  ``share_before`` is null without a period before.
    """
    key, none = [*scope, period], F.lit(0).cast("long")
    now = F.struct(F.col(period).alias("at"), F.col("n"), none.alias("n_before"))
    later = F.struct(F.col("next").alias("at"), none.alias("n"), F.col("n").alias("n_before"))
    both = counts.join(periods.select(*key, "next"), key).select(*scope, *item, F.inline(F.array(now, later)))
    found = both.where("at is not null").withColumnRenamed("at", period).groupBy(*key, *item).agg(
        F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))

    def share(n: str, total: str):
        return F.when(F.col(total) == 0, 0.0).otherwise(F.col(n) / F.col(total))

    return found.join(periods.drop("next"), key).select(
        *key, *item, "n", "total", share("n", "total").alias("share"), share("n_before", "before").alias("share_before"))


def term_trends(postings: DataFrame) -> DataFrame:
    """Per month and term, the share of postings that mention it and the change from the month before.

    ``postings`` has the first day of a ``month`` and a ``job_text`` in each row.
    Terms of a single posting are left out.  Months without postings count as 0.
    """
    listed = postings.groupBy("month").agg(F.count("*").alias("total"))
    span = listed.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    months = span.select(F.explode("months").alias("month")).join(listed, "month", "left").fillna(0, ["total"])
    months = with_neighbours(months, "month", "month").fillna(0, ["before"])
    found = postings.select("month", F.explode(F.array_distinct(terms(F.col("job_text")))).alias("term"))
    counts = found.groupBy("month", "term").agg(F.count("*").alias("n"))
    common = counts.withColumn("overall", F.sum("n").over(Window.partitionBy("term"))).where("overall > 1").drop("overall")
    return shares(common, months, "month", ["term"]).select(
        "month", "term", F.col("n").alias("n_postings"), F.col("total").alias("n_total"), "share",
        (F.col("share") - F.col("share_before")).alias("change"))
