"""Test response validation, type conversion and landing, in one batch and as a resumable backfill."""

import json
from dataclasses import replace

import pytest

from blockmill import scratch
from blockmill.ingest.records import (
    extract_block_headers,
    get_timestamp_overrides_from_headers,
)
from blockmill.ingest.responses import DecodeRules, parse_responses
from blockmill.warehouse import load
from tests.support.chain import (
    epoch_at,
    make_dataframe,
    make_response,
    make_wire_block,
    make_wire_receipt,
    make_wire_transaction,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import bytes_moved


def test_key_fields_cannot_be_optional():
    with pytest.raises(ValueError, match="hash"):
        DecodeRules(frozenset({"hash"}))


def test_first_block_lookups_by_number_and_run_share_one_scan(spark):
    mismatched_block = make_wire_block(
        3, transactions=[make_wire_transaction("0xnowhere", 999)]
    )
    null_run_response = {**make_response(1, 4, "0xt4"), "run_id": None}
    responses = [
        make_response(1, 2, "0xt2"),
        *[make_response(1, 3, block=mismatched_block)] * 2,
        null_run_response,
    ]
    headers_df = scratch.store(
        extract_block_headers(
            parse_responses(make_dataframe(spark, "rpc_responses", responses))
        )
    )
    with bytes_moved(spark) as metrics:
        overrides_df = scratch.store(get_timestamp_overrides_from_headers(headers_df))
    columns = (
        "run_id",
        "block_number",
        "unix_seconds(borrowed_time)",
        "fallback_number",
    )
    assert collect_sorted_rows(overrides_df, *columns) == [
        (None, 4, None, None),
        (1, 999, epoch_at(4), 2),
    ]
    assert len(responses) < metrics["rows_read"] <= 2 * len(responses)
