"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of ``documents``; the
last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.decontamination import find_contamination, is_contaminated
from lakeweave.llm.packing import packing_report
from lakeweave.llm.pseudonyms import pseudonymise
from lakeweave.llm.simhash import one_of_each_group
from lakeweave.llm.storage import shared_folder
from lakeweave.llm.toxicity import TOXIC_SCORE, in_held_out_fold, toxicity, train_on_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold. The held-out fold stays out of training, so
    that its labels can measure the result."""
    model = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_held_out_fold()))
    return docs.where(toxicity(model)["score"] < TOXIC_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not largely made of benchmark passages."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), result="_contamination")
    return found.where(~is_contaminated("_contamination")).drop("_contamination")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymise(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed sequences."""
    return packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
