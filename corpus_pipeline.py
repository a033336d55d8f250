"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept, as Parquet.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import decontamination, packing, quality_rules, secrets, simhash
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counts and the n-gram likelihood test."""
    return quality_rules.keep_good(spark, docs, sf_dir)


def _keyed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row whole in ``row``, under a ``doc_id`` that no other row has.

    Ids of documents may repeat or be null.  The keys are stored, as another
    read could number rows otherwise.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row"))
    return write_new(rows, fresh_path(folder, "rows"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of every near-duplicate group: one with the smallest id, null only if all are."""
    folder = new_work_dir(spark, "near-duplicates")
    rows = _keyed(spark, docs, folder)
    groups = write_new(simhash.near_duplicates(rows.select("doc_id", "row.text")).select("doc_id", "component_id"), fresh_path(folder, "groups"))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "doc_id")
    first = groups.join(rows.select("doc_id", order.alias("order")), "doc_id").groupBy("component_id").agg(F.min("order")["doc_id"].alias("doc_id"))
    copies = groups.join(first, "doc_id", "left_anti").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without a notable share of benchmark passages, whatever other rows have their id."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _keyed(spark, docs, new_work_dir(spark, "decontamination"))
    found = decontamination.contamination(rows.select("doc_id", "row.text"), items).where("contaminated").select("doc_id")
    return rows.join(found, "doc_id", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), fresh_path(folder, name.replace(" ", "-")))
    return docs
