"""Corpus jobs over a folder of text tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm import (
    chat,
    language_id,
    license_scan,
    lm_scores,
    mixing,
    near_duplicates,
    pieces,
    quality,
    suffix_match,
    token_records,
    vector_codes,
    vectors,
    warc,
    whitening,
)
from pvflow.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The public SentencePiece vocabulary that the corpus jobs use."""
    return _tokenizer("piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in vocabulary pieces, decode them again and say whether the text came back."""
    encoded = pieces.encode_pieces(_table(spark, data_dir, "documents"), piece_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode_pieces(encoded, piece_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and describe what is read back from the result."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts"))
    return chat.conversation_digests(chat.format_conversations(turns))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word n-grams are at least 80 percent alike."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, data_dir, "documents"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page's html in dictionary-compressed WARC files and describe the records read back."""
    return warc.read_archive(warc.write_archive(spark, _table(spark, data_dir, "pages")))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to binary record files and describe the sequences read back."""
    docs = _table(spark, data_dir, "documents")
    files = token_records.write_token_records(spark, docs, _tokenizer("byte_bpe_50k.json"))
    return token_records.read_token_records(spark, files)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; documents whose crc32(doc_id) leaves 2 when divided by 4 are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out), piece_model())
    return language_id.predict_language(docs, model, piece_model()).withColumn("held_out", held_out)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with documents labelled good as the trusted texts."""
    docs = _table(spark, data_dir, "documents")
    trusted = quality.trusted_ids(_table(spark, data_dir, "labels"))
    return quality.apply_rules(docs, quality.count_grams(docs, trusted))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license phrases and notices."""
    docs = _table(spark, data_dir, "documents")
    return license_scan.license_report(docs, license_scan.scan_licenses(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, with all documents labelled good as the target."""
    trusted = quality.good_ids(_table(spark, data_dir, "labels"))
    return lm_scores.score_documents(spark, _table(spark, data_dir, "documents"), trusted, piece_model())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark passage of ten words or more in the documents."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return suffix_match.contamination_report(suffix_match.find_matches(docs, benchmark))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 16 strongest components, each scaled to unit variance."""
    found, length = vectors.grid_vectors(_table(spark, data_dir, "embeddings"), "embedding", 64, 1_000_000)
    fitted = whitening.fit_whitening(spark, found, "embedding", length)
    return whitening.whiten(found, "vec_id", "embedding", length, fitted)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 8 codes of 4 bits, with what the codes lose."""
    found, length = vectors.grid_vectors(_table(spark, data_dir, "embeddings"), "embedding", 4096)
    rows = found.select(F.col("vec_id").alias("key"), "label", F.col("embedding").alias("vector"))
    return vector_codes.code_report(*vector_codes.compress_vectors(spark, rows, length)).withColumnRenamed("key", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources, half as large again as the corpus."""
    docs = _table(spark, data_dir, "documents")
    sizes = stored(spark, docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size")), "document-sizes")
    drawn = mixing.draw_copies(spark, sizes, mixing.source_targets(spark, sizes))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
