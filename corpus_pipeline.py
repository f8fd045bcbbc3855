"""Clean a text corpus and encode it for training: five stages, each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm import language_id, near_duplicates, pieces, quality, suffix_match
from pvflow.llm.jobs import piece_model
from pvflow.llm.storage import stored

#: Share of the likelihood that a language needs for a document to stay.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, those whose language can't be told, and those that are like no labelled language."""
    model = stored(spark, language_id.fit_languages(docs, piece_model()), "language-model")
    least = language_id.least_fits(docs, model, piece_model())
    return language_id.keep_known_languages(docs, model, piece_model(), MIN_LANGUAGE_SCORE, least)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = quality.trusted_ids(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.keep_good(docs, quality.count_grams(docs, trusted))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id of every group of copies and near copies; doc_ids may repeat."""
    rows = stored(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    ids = rows.select("row", "doc.doc_id")
    groups = near_duplicates.near_duplicate_groups(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"))
    members = groups.where("n_links > 0").select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    copies = members.join(first, "component_id").where("row != first.row").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return suffix_match.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every remaining document: doc_id and ``piece_ids``."""
    return pieces.encode_pieces(docs, piece_model()).select("doc_id", "piece_ids")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` of a data folder through all stages and return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
