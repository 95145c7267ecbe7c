import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blockmill.llm import arrays, bpe
from blockmill.llm.bpe_merges import MergeTable
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *(
        "the",
        "Aa",
        "aaaaa",
        "'s",
        "'LL",
        "'",
        "12",
        "½",
        "...",
        "é",
        "é",
        "́",
        "İ",
        "ΑΣ",
    ),
    *("ß", "日本", "😀", "\0", "\x1c", "\x85", " ", " ", "　", "​", "</w>", "<|"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
    ),
]


@cache
def vocabulary(name: str) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(bpe.tokenizer_path(name))


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(bpe.tokenizer_path(name)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


def test_merge_table_matches_sequential_pair_merging():
    rules = [
        (0, 0, 3),
        (0, 1, 4),
        (3, 3, 5),
        (1, 2, 6),
        (4, 2, 7),
        (3, 0, 8),
        (6, 6, 9),
    ]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    rng = random.Random(0)
    words = [rng.choices(range(3), [3, 1, 1], k=rng.randint(1, 12)) for _ in range(500)]
    offsets = arrays.lengths_to_offsets(np.array([len(word) for word in words]))
    ids, offsets = MergeTable.of(rules).apply(np.concatenate(words), offsets)
    for word in words:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, position = min(candidates)
            word[position : position + 2] = [rules[rank][2]]
    assert arrays.to_list_array(ids, offsets).to_pylist() == words


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_library(spark, name):
    texts = generate_edge_case_texts(3000)
    tokenizer = load_reference_tokenizer(name)
    encoded = bpe.encode(documents(spark, list(enumerate(texts))), vocabulary(name))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert collect_sorted_rows(
        bpe.decode(encoded, vocabulary(name)), "doc_id", "token_ids", "decoded"
    ) == [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected)
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    texts = pa.array(generate_edge_case_texts(400))
    expected = bpe.Encoder(vocabulary(TOKENIZER_FILES[0])).encode(texts)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 20_000)
    encoder = bpe.Encoder(vocabulary(TOKENIZER_FILES[0]))
    assert (
        pa.concat_arrays(encoder.encode(texts[i : i + 40]) for i in range(0, 400, 40))
        == expected
    )


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, " twice ")] * 2,
        (3, prose(600_000, 1)),
        (4, "ab" * 10**5),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    result = bpe.round_trip(docs, vocabulary(TOKENIZER_FILES[1]))
    assert_conflicting_columns_preserved(result.drop("token_ids").collect())
    assert collect_sorted_rows(
        result, "doc_id", "decoded = coalesce(text, '')", "size(token_ids) > 0"
    ) == [
        *[(None, True, True)] * 2,
        *[(doc_id, True, doc_id > 2) for doc_id in (1, 2, 3, 4)],
    ]


def test_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, []), (3, [None, -1, 64, 10**6])]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = bpe.decode(df, vocabulary(TOKENIZER_FILES[1]))
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]


def test_empty_table(spark):
    assert (
        bpe.round_trip(documents(spark, []), vocabulary(TOKENIZER_FILES[0])).collect()
        == []
    )
