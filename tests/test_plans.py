"""Test physical plan properties that query results on small datasets would not reveal."""

import re

import pytest

from blockmill.entities import BLOCKS
from blockmill.ingest import responses
from blockmill.plans import auditing
from tests.support.chain import block, make_dataframe
from tests.support.sessions import count_scanned_rows


def test_latest_blocks_prunes_unneeded_height_buckets(spark, warehouse):
    block_numbers = [*range(20), 31, 41, 42, 43, 44, 55, 71]
    warehouse.copy_from(
        {BLOCKS: make_dataframe(spark, "raw_blocks", [block(n) for n in block_numbers])}
    )
    latest_df = auditing.latest_blocks(spark, warehouse.folder)
    assert [row.number for row in latest_df.collect()] == [71, 55, 44, 43, 42]
    assert count_scanned_rows(latest_df) == 7
