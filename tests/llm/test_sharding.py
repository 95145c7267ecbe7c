import random
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockmill.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows


@pytest.mark.parametrize("distinct_keys", [1, 10**6])
def test_shards_are_contiguous_gapless_and_balanced(spark, distinct_keys):
    rng = random.Random(distinct_keys)
    rows = [
        (rng.randrange(distinct_keys), rng.choice([1, 40, 40, 300]))
        for _ in range(2000)
    ]
    input_df = spark.createDataFrame(rows, "position long, size long")
    result = (
        assign_shards(input_df, F.col("size"), ["position"], 7)
        .sort("shard", "slot")
        .collect()
    )
    assert [(row.position, row.size) for row in result] == sorted(rows)
    *offsets, total_size = accumulate((row.size for row in result), initial=0)
    assert [row.byte_offset for row in result] == offsets
    shards = {
        shard: list(shard_rows)
        for shard, shard_rows in groupby(result, lambda row: row.shard)
    }
    assert list(shards) == [*range(7)]
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == [*range(len(shard_rows))]
        assert abs(sum(row.size for row in shard_rows) - total_size / 7) <= 300


def test_write_shards_preserves_row_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90), F.lit(1), ["id"], 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
        ]
        assert ids == [*range(30 * shard, 30 * shard + 30)]


def test_handles_edge_case_rows(spark):
    rows = [(None, "é"), (1, None), *[(2, "")] * 2, (3, "x" * 10**6), (4, "end")]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard")
    result = assign_shards(docs_df, record_size(), ["doc_id"], 5)
    assert_conflicting_columns_preserved(result.collect())
    assert collect_sorted_rows(result, "doc_id", "shard", "slot", "byte_offset") == [
        (None, 0, 0, 0),
        (1, 0, 1, 18),
        (2, 0, 2, 34),
        (2, 0, 3, 50),
        (3, 2, 0, 66),
        (4, 4, 0, 10**6 + 82),
    ]


def test_empty_table(spark):
    assert (
        assign_shards(documents(spark, []), record_size(), ["doc_id"], 4).collect()
        == []
    )
