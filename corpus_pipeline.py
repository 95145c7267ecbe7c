"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus folder. All but the
last return the document schema: `doc_id`, `text`, `lang`, `source` and `n_chars`. Documents with
null or empty text pass through every stage, and appear in the output with no bin assigned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmill.llm import (
    line_dedup,
    near_dedup,
    packing,
    substring_dedup,
    tasks,
    toxicity,
)
from blockmill.llm.corpus import Corpus, configure_for_text
from blockmill.llm.words import WORD_PATTERN

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels, and drop the documents it flags."""
    docs = _select_document_columns(spark, docs)
    return toxicity.drop_toxic(
        docs, toxicity.train_from_labels(docs, Corpus(spark, sf_dir).labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    return _finalise_trimmed_documents(
        line_dedup.deduplicate_lines(_select_document_columns(spark, docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return near_dedup.drop_near_duplicates(_select_document_columns(spark, docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this leaves blank."""
    return _finalise_trimmed_documents(
        substring_dedup.deduplicate_passages(_select_document_columns(spark, docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all documents into training sequences."""
    return packing.pack_words(_select_document_columns(spark, docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, writing each result to the shared folder."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = tasks.store(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_for_text(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def _finalise_trimmed_documents(docs: DataFrame) -> DataFrame:
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining = docs.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
