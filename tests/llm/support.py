"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "an",
    "or",
    "é",
    "ül",
]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "col",
        "old",
        "key",
        "size",
        "part",
        "serial",
        "position",
        "version",
        "line",
        "lines",
    ),
    *(
        "place",
        "bucket",
        "removed",
        "node",
        "digest",
        "anchor",
        "excerpts",
        "id",
        "block",
        "pool",
    ),
    *("length", "label", "a.b", "odd`name"),
]

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def generate_words(
    count: int, seed: object, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: object, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(generate_words(count, seed, syllables))


def insulting(count: int, seed: object) -> str:
    """Generate text containing three placeholder toxic words."""
    rng = random.Random(str(seed))
    words = generate_words(count - 3, seed) + rng.sample(
        ["grumph", "snarkle", "blorg", "fwip", "drek"], 3
    )
    return " ".join(rng.sample(words, count))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    escaped_names = (
        name.replace("`", "``") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def write_corpus(folder: Path, documents=(), labels=(), embeddings=()) -> str:
    """Write the rows as a Parquet corpus and return its path. `n_chars` is derived from the text."""
    tables = {
        "documents": [(*row, len(row[1] or "")) for row in documents],
        "labels": labels,
        "embeddings": embeddings,
    }
    for name, rows in tables.items():
        records = [dict(zip(_SCHEMAS[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
