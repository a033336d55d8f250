"""A text encoder learnt from the texts it is to encode.

The commonest tokens are counted, weighed by how rare they are, and projected onto the directions in which the texts vary most (latent semantic
analysis).  Texts that share words, or words that go together, get close vectors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, PCA, CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.functions.terms import tokens
from boardwalk.plans.storage import write_new
from boardwalk.session import new_work_dir

# Tokens that count, whose covariance must fit on the driver, and the width of a vector.
VOCABULARY, WIDTH = 1024, 128


def _with_tokens(texts: DataFrame, column: str) -> DataFrame:
    return texts.withColumn("tokens", tokens(F.col(column)))


def fit(texts: DataFrame, column: str, vocabulary: int = VOCABULARY, width: int = WIDTH) -> PipelineModel:
    """Learn an encoder from all rows of ``texts``; one must have a token.

    The counts are written to a work folder, so later steps do not read the texts again.
    """
    rows = _with_tokens(texts, column)
    counted = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocabulary).fit(rows)
    rows = write_new(counted.transform(rows).select("counts"), new_work_dir(texts.sparkSession, "token-counts"))
    width = min(width, len(counted.vocabulary))
    weighed = IDF(inputCol="counts", outputCol="weighed").fit(rows)
    scaled = Normalizer(inputCol="weighed", outputCol="scaled")
    projected = PCA(inputCol="scaled", outputCol="latent", k=width).fit(scaled.transform(weighed.transform(rows)))
    return PipelineModel([counted, weighed, scaled, projected, Normalizer(inputCol="latent", outputCol="unit")])


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def width(encoder: PipelineModel) -> int:
    return encoder.stages[3].getK()


def encode(encoder: PipelineModel, texts: DataFrame, column: str) -> DataFrame:
    """Add the ``embedding`` of each text, of length 1, or all zero without a known token."""
    encoded = encoder.transform(_with_tokens(texts, column))
    return encoded.select(*texts.columns, vector_to_array("unit", "float32").alias("embedding"))
