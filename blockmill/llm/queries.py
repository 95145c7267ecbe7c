"""Predefined queries, each applying one operator to a full table in a `Corpus` folder."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmill.llm import (
    bpe,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    search,
    sharding,
    substring_dedup,
    toxicity,
)
from blockmill.llm.corpus import Corpus, assign_fold
from blockmill.llm.words import WORD_PATTERN

SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"


def statement(query_name: str) -> str:
    """Load the equivalent DuckDB SQL for the named query, which must have a file in `sql/`."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into bins of 2,048 words, separating duplicates and mixing sources."""
    return packing.pack_words(Corpus(spark, folder).documents)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's repetition and compression, with bands calibrated on the corpus."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return quality.evaluate_quality(docs, quality.calibrate(docs)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and label all of them at word level."""
    docs = Corpus(spark, folder).documents.withColumn("held_out", assign_fold(4) == 2)
    model = language.train(docs.filter("NOT held_out"))
    return language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS LONG) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, find the top five other vectors by quantised inner product."""
    vectors = Corpus(spark, folder).embeddings.select(
        "vec_id", search.quantise(F.col("embedding")).alias("vector")
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Split the documents, ordered by id, into 40 shards of roughly equal byte size."""
    records = Corpus(spark, folder).documents.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.expr("crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32"),
    )
    assignments = sharding.assign_shards(
        records, F.col("size"), ["doc_id", "text_crc32"], SHARDS
    )
    return assignments.selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "byte_offset",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the documents and score all of them."""
    corpus = Corpus(spark, folder)
    held_out = assign_fold(5) == 0
    docs = corpus.documents.select("doc_id", held_out.alias("held_out"), "text")
    model = toxicity.train_from_labels(
        docs.filter("NOT held_out"), corpus.labels.filter(~held_out)
    )
    return toxicity.classify(docs, model).drop("text")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates of earlier lines, and long lines within two edits of an earlier one."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs)


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and hash the remaining words."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    kept_words = F.array_join(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " ")
    return substring_dedup.deduplicate_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(kept_words, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with at least 75% five-word shingle similarity, keeping one per cluster."""
    return near_dedup.find_near_duplicates(Corpus(spark, folder).documents)
