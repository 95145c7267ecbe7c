"""Tests for the built-in corpus queries, using DuckDB and the tokenizers library as references."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from blockmill.llm import bpe, queries
from tests.llm.support import prose, write_corpus
from tests.support.comparing import (
    assert_same_table,
    run_duckdb_query,
    collect_sorted_rows,
)

QUERIES_WITH_SQL = {
    "base_quality_counts": queries.document_quality,
    "document_shards": queries.document_shards,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "nearest_embeddings": queries.nearest_embeddings,
    "passage_removals": queries.passage_removals,
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param != "odd":
        return str(data_dir / request.param)
    passage = prose(120, "passage")
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        passage,
        passage,
        f"#\n{passage}\n#",
        "a b c " * 40,
    ]
    documents = [(7 * i - 14, text, None, None) for i, text in enumerate(texts)]
    vectors = [
        [0.5, -0.3],
        [0.5, -0.3],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [0.0, 0.0],
    ] * 2
    embeddings = [(25 * i - 50, vector) for i, vector in enumerate(vectors)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents, embeddings=embeddings
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_duckdb_query(queries.statement(name), folder)
    assert_same_table(
        QUERIES_WITH_SQL[name](spark, folder).select(expected.column_names).toArrow(),
        expected,
    )


def test_token_digests_match_tokenizers_library(spark, folder):
    tokenizer = Tokenizer.from_file(str(bpe.tokenizer_path(queries.TOKENIZER_FILE)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, folder)) == sorted(expected)


def test_document_shards_include_text_checksum(spark, folder):
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    expected = sorted(
        (row["doc_id"], zlib.crc32((row["text"] or "").encode())) for row in rows
    )
    assert (
        collect_sorted_rows(
            queries.document_shards(spark, folder), "doc_id", "text_crc32"
        )
        == expected
    )
