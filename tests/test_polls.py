"""Tests for following a node by polling its head. All heads and blocks are synthetic."""

import random

import pytest

from blockmill.operators.successor import find_first_at_least
from blockmill.plans import fetching, streams
from tests.support import chain
from tests.support.chain import (
    at,
    block,
    envelope,
    make_fork_response,
    make_dataframe,
    make_response,
)
from tests.support.comparing import collect_sorted_rows

SERIES = "position bigint, value bigint"
QUESTIONS = "start bigint, level bigint"


def test_find_first_at_least_matches_linear_scan(spark):
    rng = random.Random(1)
    series = [(pos, rng.randrange(100)) for pos in rng.sample(range(-300, 300), 150)]
    queries = [(rng.randrange(-320, 320), rng.randrange(60, 102)) for _ in range(400)]
    queries += [(-(2**63), 0), (2**63 - 1, 0)]
    expected = {
        (start, threshold, min(matches))
        for start, threshold in queries
        if (
            matches := [
                pos for pos, value in series if pos >= start and value >= threshold
            ]
        )
    }
    result_df = find_first_at_least(
        make_dataframe(spark, SERIES, [*series, (301, None), (None, 99)]),
        make_dataframe(spark, QUESTIONS, [*queries, (None, 1)]),
        page_size=8,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_find_first_at_least_returns_no_rows_for_empty_series(spark):
    assert find_first_at_least(
        make_dataframe(spark, SERIES, []), make_dataframe(spark, QUESTIONS, [(0, 0)])
    ).isEmpty()


@pytest.fixture(scope="module")
def recording(spark, tmp_path_factory) -> str:
    """Write a dataset whose head reaches height 3, reorgs to a shorter fork and never reaches 4."""
    heads = {10: "0x2", 20: "0x3", 30: None, 40: "0x2", 50: "0x2"}
    polls = [
        (poll_id, at(poll_id), envelope(head), None) for poll_id, head in heads.items()
    ]
    responses = [
        (5, make_fork_response(0, 2, "0xreplaced_unseen", "0xb1")),
        (10, make_response(0, 2, "0xt2")),
        (10, make_response(0, 3, "0xt3")),
        (30, make_fork_response(0, 2, "0xshorter", "0xb1", "0xt3")),
        (10, make_response(0, 4)),
    ]
    return chain.write_dataset(
        tmp_path_factory.mktemp("polled"),
        raw_blocks=[block(1)],
        head_polls=polls,
        head_responses=[
            {**response, "poll_id": poll_id} for poll_id, response in responses
        ]
        * 2,
    )


def test_poll_report_compares_each_head_with_last_valid_head(spark, recording):
    report_df = fetching.head_poll_report(spark, recording)
    assert collect_sorted_rows(report_df) == [(at(0).date(), 5, 1, 1, 1, 1, 3, 10)]


def test_block_is_observed_at_first_poll_reaching_its_height(spark, recording):
    assert collect_sorted_rows(fetching.head_sightings(spark, recording)) == [
        (10, 2, "0xb2", "0xb1", 1),
        (20, 3, "0xb3", "0xb2", 1),
        (40, 2, "0xshorter", "0xb1", 1),
    ]


def test_reorg_to_shorter_fork_rolls_back_longer_fork(spark, recording):
    assert collect_sorted_rows(streams.follow_polled_head(spark, recording)) == [
        (1, "0xb1", "stored", 0, 0),
        (2, "0xb2", "rolled_back", 1, 1),
        (2, "0xshorter", "stored", 1, 1),
        (3, "0xb3", "rolled_back", 1, 1),
    ]
