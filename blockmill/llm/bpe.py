"""Byte-pair encoding (BPE) and decoding of whole texts, using a tokenizer file's vocabulary.

`bpe_words` pre-tokenizes text into words, and `bpe_merges` applies merges to each partition's
distinct words using an index of pair occurrences. No shuffle is required.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockmill.llm import arrays, tasks, words
from blockmill.llm.bpe_merges import MergeTable
from blockmill.llm.bpe_words import PreTokenizer

_MAX_BATCH_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 24 * 2**20
_PRETOKENIZE_BATCH_SIZE = 2**14


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable bytes are unchanged; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """The byte-level BPE data that tasks need. It is serialised with each job (a few megabytes)."""

    cutter: PreTokenizer
    special_ids: dict[str, int]
    # The token id of each byte within a word (row 0) and at the end of a word (row 1).
    byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raises ValueError if the tokenizer is unsupported."""
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        decoder = config["decoder"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type", "BPE") != "BPE" or any(
            map(model.get, unsupported_options)
        ):
            raise ValueError("Only plain BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("This decoder is not supported")
        pre_tokenizer = PreTokenizer.of(
            config, Tokenizer.from_str(config_json).normalizer
        )

        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        byte_ids = np.zeros((2, 256), np.int64)
        for symbol, byte in alphabet.items():
            byte_ids[:, byte] = token_to_id[symbol], token_to_id[symbol + suffix]
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        merges = MergeTable.of(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs]
        )

        id_to_bytes = [None] * (max([*token_to_id.values(), *special_ids.values()]) + 1)
        for token, token_id in (token_to_id | special_ids).items():
            is_byte_level = decoder and token not in special_ids
            id_to_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        token_bytes = pa.array(id_to_bytes, pa.large_binary())
        return cls(
            pre_tokenizer,
            special_ids,
            byte_ids,
            merges,
            token_bytes,
            b"" if decoder else b" ",
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids into text."""
        values, offsets = arrays.runs(token_ids)
        ids = values.fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        if token_bytes.null_count:
            is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
            offsets = arrays.lengths_to_offsets(arrays.sum_segments(is_known, offsets))
        joined = words.join(token_bytes.drop_null(), offsets, self.separator)
        return [
            text_bytes.decode("utf-8", "replace") for text_bytes in joined.to_pylist()
        ]


class Encoder:
    """Encodes the texts of a partition, caching the token ids of previously seen chunks.

    A chunk is a span of text plus its leading whitespace. Tokens never cross chunk boundaries.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Whitespace splitting depends on what follows, so never start a chunk before a special token
        # or more whitespace. These bytes cover the UTF-8 lead bytes of all Unicode whitespace.
        ambiguous_bytes = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
        ambiguous_bytes += [token.encode()[0] for token in vocabulary.special_ids]
        self._starts_word = ~words.build_byte_mask(bytes(ambiguous_bytes))
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        data, text_offsets = words.to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            words.WHITESPACE_MASK[data[:-1]] & self._starts_word[data[1:]]
        )
        # Don't split at a text's last byte, since the next byte belongs to a different text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices, chunks = words.number(words.from_utf8_buffers(data, boundaries))
        return _gather_lists(
            self._ids_of(chunks),
            chunk_indices,
            np.searchsorted(boundaries, text_offsets),
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._chunk_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(chunks) + 1, -1)
        batch_indices = (
            pc.index_in(self._chunks, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices[batch_indices] = np.arange(len(self._chunks))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(new_chunks)]
        )
        return self._chunk_ids.take(cache_indices[:-1])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pre_tokenizer = self.vocabulary.cutter
        word_list_type = pa.list_(pa.large_string())
        word_batches = [pa.array([], word_list_type)]
        special_ids = []
        for start in range(0, len(chunks), _PRETOKENIZE_BATCH_SIZE):
            texts = (
                chunks[start : start + _PRETOKENIZE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            word_batches.append(pa.array(pre_tokenizer.cut(texts), word_list_type))
            special_ids += [
                [self.vocabulary.special_ids[token]]
                for token in pre_tokenizer.special_tokens(texts)
            ]
        flat_words, offsets = arrays.runs(pa.concat_arrays(word_batches))
        dict_encoded = flat_words.dictionary_encode()
        merged_ids = self._merge(dict_encoded.dictionary)
        indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(merged_ids) + np.arange(len(special_ids))
        lookup_table = pa.concat_arrays(
            [merged_ids, pa.array(special_ids, merged_ids.type)]
        )
        return _gather_lists(lookup_table, indices, offsets)

    def _merge(self, distinct_words: pa.Array) -> pa.ListArray:
        data, offsets = words.to_utf8_buffers(distinct_words)
        is_word_end = np.zeros(len(data), np.int8)
        is_word_end[offsets[1:] - 1] = 1
        symbols = self.vocabulary.byte_ids[is_word_end, data]
        ids, offsets = self.vocabulary.merges.apply(symbols, offsets)
        return arrays.to_list_array(ids.astype(np.int32), offsets)


def _gather_lists(
    lookup_table: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` from `lookup_table` and concatenate them per segment."""
    ids, id_offsets = arrays.runs(lookup_table.take(indices))
    return arrays.to_list_array(ids, id_offsets[offsets])


class _EncodingTask:
    """Encodes batches. Each task unpickles its own copy, so the encoder is scoped to a partition."""

    def __init__(self, vocabulary: Vocabulary, decodes: bool):
        self.encoder = Encoder(vocabulary)
        self.decodes = decodes

    def __call__(self, texts: pa.Array) -> tasks.Columns:
        token_ids = self.encoder.encode(texts)
        decoded = _decode(self.encoder.vocabulary, token_ids) if self.decodes else {}
        return {"token_ids": token_ids, **decoded}


def _encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str, decodes: bool
) -> DataFrame:
    task = _EncodingTask(vocabulary, decodes)
    texts = F.make_valid_utf8(tasks.quoted_col(text))
    schema = "token_ids array<int>" + (", decoded string" if decodes else "")
    return tasks.with_computed_columns(docs_df, task, [texts], schema, _MAX_BATCH_BYTES)


def _decode(vocabulary: Vocabulary, token_ids: pa.Array) -> tasks.Columns:
    return {"decoded": vocabulary.decode(token_ids)}


def encode(docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add `token_ids`, without truncation, padding or added special tokens.

    Special tokens already in the text map to their ids. Null and empty texts produce empty lists,
    and invalid UTF-8 is replaced with U+FFFD. Each row is encoded independently, regardless of its
    other columns.
    """
    return _encode_documents(docs_df, vocabulary, text, decodes=False)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, preserving special tokens. A null list decodes to an empty string.

    A tokenizer with a byte-level decoder reconstructs the text; one without returns space-separated
    tokens. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    kernel = partial(_decode, vocabulary)
    return tasks.with_computed_columns(
        df, kernel, [tasks.quoted_col(token_ids)], "decoded string"
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run `encode` then `decode` in one Python worker to inspect the text a model receives."""
    return _encode_documents(docs_df, vocabulary, text, decodes=True)
