"""Role families learnt from posting vectors, to find postings whose titles lack the key words."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.functions import vectors
from boardwalk.operators import facets
from boardwalk.plans.storage import write_new
from boardwalk.session import new_work_dir

# Postings with and without the title words that a family needs to be learnt.
EVIDENCE = 20
# Each posting is scored by a model that learnt from the other parts.
PARTS = 3
PENALTY, STEPS = 1e-3, 30
SUGGESTED = 0.5


def suggest(postings: DataFrame) -> DataFrame:
    """``job_key, role_family, by_title, score, suggested`` for each posting and learnt family.

    ``postings`` has ``job_key, title, embedding``; vectors have one width and are
    not all zero.  The score is the probability, by the vector alone, that the
    title has the family's words.
    """
    spark = postings.sparkSession
    length = vectors.norm(F.col("embedding"))
    scaled = F.transform("embedding", lambda x: x / F.col("length"))
    flags = {family: f"is_{family.lower()}" for family in facets.FAMILIES}
    rows = write_new(postings.withColumn("length", length).select(
        "job_key", scaled.alias("vector"), F.pmod(F.xxhash64("job_key"), F.lit(PARTS)).cast("int").alias("part"),
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in facets.family_flags(F.col("title")).items()],
    ), new_work_dir(spark, "family-vectors"))

    n = rows.agg(F.count("*").alias("all"), *[F.count_if(name).alias(name) for name in flags.values()]).first()
    models = []
    for family, name in flags.items():
        if EVIDENCE <= n[name] <= n["all"] - EVIDENCE:
            known = rows.select("part", array_to_vector("vector").alias("features"), F.col(name).cast("double").alias("label"))
            for part in range(PARTS):
                model = LogisticRegression(regParam=PENALTY, maxIter=STEPS, standardization=False).fit(known.where(F.col("part") != part))
                models.append((family, part, model.coefficients.toArray().tolist(), float(model.intercept)))
    # A few rows: one for each family and part.
    learnt = F.broadcast(spark.createDataFrame(models, "role_family string, part int, weights array<double>, intercept double"))
    by_title = F.element_at(F.create_map(*[x for family, name in flags.items() for x in (F.lit(family), F.col(name))]), F.col("role_family"))
    score = 1 / (1 + F.exp(-vectors.dot(F.col("vector"), F.col("weights")) - F.col("intercept")))
    return rows.join(learnt, "part").select("job_key", "role_family", by_title.alias("by_title"), score.alias("score")).select(
        "*", (~F.col("by_title") & (F.col("score") >= SUGGESTED)).alias("suggested"))
