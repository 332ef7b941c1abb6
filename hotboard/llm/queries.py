"""The operators applied to the tables of a data folder: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (collocations, fertility, importance, language_model, near_duplicates, nearest, packing, pieces,
               quality, repeats, secrets, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and the number of its links."""
    return near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them restores its text."""
    docs = _table(spark, data_dir, "documents")
    ids = pieces.encode_pieces(docs.select(F.struct("doc_id", near_duplicates.text_key().alias("hash")).alias("doc_id"), "text"))
    return pieces.decode_pieces(ids).select(
        "doc_id.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
        (F.xxhash64("text") == F.col("doc_id.hash")).alias("restored"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training windows filled with similar documents."""
    return packing.packed(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of two folds in three."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels")
    fold = toxicity.fold("doc_id", 3)
    model = toxicity.train(docs, labels.where(fold != 1))
    return toxicity.scored(docs, model).select("doc_id", (fold == 1).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by quantised inner product."""
    vectors = nearest.quantised(_table(spark, data_dir, "embeddings"))
    return nearest.top_matches(vectors, vectors.where("id % 20 = 0"), 20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur again."""
    return repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and whether it is good text."""
    return fertility.judged(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "chars_per_piece", "byte_share", "entropy")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability; every tenth fold of them is held out of training."""
    return language_model.scored_texts(_table(spark, data_dir, "documents"), toxicity.fold("doc_id", 10) == 0)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels of three folds in four."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels")
    fold = toxicity.fold("doc_id", 4)
    trees = quality.train(docs, labels.where(fold != 2))
    return quality.scored(docs, trees).select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn by their likeness to the benchmark's texts."""
    return importance.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
