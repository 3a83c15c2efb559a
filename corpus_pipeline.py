"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. All but the last
preserve the input columns. Every stage accepts nulls, empty and very long texts, duplicate rows, extra columns
with any name, and an empty table; its docstring describes how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.llm.language_id import UNDETERMINED, LanguageIdentifier
from foldmill.llm.queries import pack_by_word_count, training_labels
from foldmill.llm.repeats import remove_spans_as_text, with_repeated_spans
from foldmill.llm.simhash_dedup import drop_near_duplicates
from foldmill.llm.tables import ScratchStore, scratch_scope
from foldmill.llm.toxicity import ToxicityClassifier
from foldmill.sources.lab import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null texts, empty texts and duplicate rows are kept."""
    classifier = ToxicityClassifier.fit(docs, training_labels(spark, sf_dir))
    return (
        classifier.transform(_with_row_struct(docs))
        .where("predicted = 0")
        .select("document.*")
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    `lang` is used only as a training label. If no document has one, every text containing a letter is kept.
    Duplicate rows are kept or dropped together.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions_df = identifier.transform(_with_row_struct(docs))
    return predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each group.

    Exact duplicates share a group, as do all blank texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte span and update `n_chars`. Rows are kept even if their text becomes empty.

    Null texts and texts without a duplicated span are unchanged.
    """
    spans_df = with_repeated_spans(_with_row_struct(docs))
    deduplicated_df = spans_df.withColumn(
        "text", remove_spans_as_text("document.text", "repeated_spans")
    )
    n_chars = F.when(F.size("repeated_spans") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduplicated_df.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences by word count, one row per chunk. A null or empty text yields a zero-word chunk."""
    return pack_by_word_count(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared directory for the next stage to read.

    A stage's input and intermediate tables are dropped once its output is written, so only the final output remains.
    """
    scratch = ScratchStore(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_idx, (_, stage) in enumerate(STAGES):
        with scratch_scope(spark):
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
        if stage_idx:
            scratch.drop(previous_docs)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct, so added columns cannot overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
