"""From raw documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one adds how often each document is used. ``run``
writes every stage's result as Parquet in the cluster's shared folder, so a
stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import decontamination, mixing, near_duplicates, personal_data
from thermocline.llm.quality import fit_quality
from thermocline.llm.queries import table
from thermocline.session import scratch_folder


def recounted(docs: DataFrame) -> DataFrame:
    """Bring the stated length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, table(spark, tables_dir, "labels"))
    columns = docs.columns
    rows = docs.toDF(*[f"__{k}" for k in range(len(columns))])
    scored = model.score(rows, text=f"__{columns.index('text')}").where("predicted = 1")
    return scored.drop("score", "predicted").toDF(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly made of them."""
    return recounted(decontamination.remove_contamination(docs, table(spark, tables_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return recounted(personal_data.remove_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that every source meets its share of the mix."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", remove_benchmark),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
