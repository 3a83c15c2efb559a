"""Predefined corpus processing jobs. Each takes a SparkSession and the directory of its input Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.llm import repeats
from foldmill.llm.embedding_dedup import group_similar_embeddings
from foldmill.llm.fingerprints import as_hex
from foldmill.llm.html_extraction import extract_main_text
from foldmill.llm.language_id import LanguageIdentifier
from foldmill.llm.packing import pack_sequences, word_count
from foldmill.llm.piece_codec import PieceCodec
from foldmill.llm.simhash_dedup import group_by_simhash
from foldmill.llm.toxicity import ToxicityClassifier
from foldmill.sources.lab import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster `embeddings` connected by a cosine similarity of at least 0.9, keeping the first of each cluster."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte passages from `documents`; report the removed spans and a hash of the remaining text."""
    spans_df = repeats.with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return spans_df.select(
        "doc_id",
        F.length(repeats.utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeated_spans, 0L, (n, span) -> n + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans_as_bytes("text", "repeated_spans"), 256).alias(
            "kept_sha256"
        ),
        "repeated_spans",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster `documents` whose SimHash of 4-word shingles differs by at most 4 bits."""
    clusters_df = group_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn("fingerprint", as_hex("fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all `documents`. A quarter is held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions_df = LanguageIdentifier.fit(docs.where("NOT held_out")).transform(docs)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all `pages`, removing boilerplate repeated across pages of the same host."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_chrome_blocks"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode all `documents` as SentencePiece token ids and check that they decode to the original text.

    The model defaults to `PIECE_MODEL` in the directory given by the TOKENIZER_DIR environment variable.
    """
    codec = PieceCodec(
        spark, model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode_verified("text").alias("encoded")
    )
    return encoded_df.select(
        "doc_id",
        "encoded.*",
        F.array_size("encoded.token_ids").cast("long").alias("n_tokens"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all `documents` into 2,048-word sequences, each with no duplicates and at most four chunks per source."""
    return pack_by_word_count(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all `documents` for toxicity. A third of the `labels` is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = ToxicityClassifier.fit(
        docs, training_labels(spark, data_dir)
    ).transform(docs)
    return scored_df.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def pack_by_word_count(docs: DataFrame) -> DataFrame:
    """Pack documents by word count, treating identical texts as a duplicate cluster."""
    return pack_sequences(
        docs,
        word_count("text"),
        "source",
        F.when(F.col("text") != "", F.xxhash64("text")),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split (two thirds) of `labels` for the toxicity classifier."""
    return read_table(spark, data_dir, "labels").where(~in_fold(1, 3))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to `fold`, using the CRC-32 of its `doc_id` string modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
