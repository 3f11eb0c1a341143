"""The operators of this package applied to whole tables.

Every function takes a session and a folder of Parquet tables (``documents``,
``labels``, ``benchmark``, ``pages``) and returns one row per document or page, or
the strongest phrases of each language.
Where a model is learned, a fixed part of the documents, told by a checksum of
their id, is held out from learning and marked ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import decontamination, html, licenses, mixing, near_duplicates, personal_data, phrases, resampling, scoring
from thermocline.llm.language import fit_languages
from thermocline.llm.quality import fit_quality


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_part(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` parts of the corpus."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", in_part("doc_id", 4, 2))
    model = fit_languages(docs.where(~F.col("held_out")))
    return model.predict(docs, keep=["doc_id", "held_out"])


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", in_part("doc_id", 5, 0))
    model = fit_quality(docs, table(spark, tables_dir, "labels").where(~in_part("doc_id", 5, 0)))
    return model.score(docs, keep=["doc_id", "held_out"])


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page, laid out in lines."""
    return html.extract_text(table(spark, tables_dir, "pages"))


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, as counts and lists of positions."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "pii_spans")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("pii_spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("pii_spans")).alias("spans"),
    )


def contamination_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document repeats of the benchmark, and of which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def likelihood_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", in_part("doc_id", 7, 2).alias("held_out"))
    model = scoring.fit_language_model(docs.where(~F.col("held_out")).select("text"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links")


def sample_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that read like the benchmark."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = resampling.fit_importance(docs, table(spark, tables_dir, "benchmark"))
    drawn = resampling.draw(model.weigh(docs, keep=["doc_id"]))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document carries or names, and where it names them plainly."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, keep=["doc_id"])
    named = F.filter("licenses", lambda d: d["mention"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda d: d["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["strength"])), F.lit(0.0)).alias("score"),
    )


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))
