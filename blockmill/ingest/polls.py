"""Replay of recorded node polls: the reported chain heads and the responses a follower observes.

A response for a block height is valid from its poll until the next response for that height. A
follower observes it at the first poll in that interval whose head has reached the height. The head
can stall, skip ahead or regress, so some responses are observed late or not at all.
"""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.functions import documents, quantities, times
from blockmill.ingest.responses import (
    IS_ACCEPTED,
    deduplicate_responses,
    parse_responses,
)
from blockmill.operators.frames import compute_once, lookup_join, summarise
from blockmill.operators.ordered import OrderedGroups, earlier
from blockmill.operators.successor import find_first_at_least


def parse_chain_heads(polls_df: DataFrame) -> DataFrame:
    """Parse each poll's `head`; null unless the call returned a valid hex quantity below 2^63."""
    result = documents.get_field(documents.parse_document("poll_body"), ".result")
    parsed_df = compute_once(polls_df, result=f"IF(poll_error IS NULL, {result}, NULL)")
    number = quantities.to_signed(documents.as_string("result"), zero_if_invalid=False)
    return compute_once(parsed_df, number=number).selectExpr(
        "poll_id", "polled_at", "IF(number >= 0, number, NULL) AS head"
    )


def poll_report(polls_df: DataFrame) -> DataFrame:
    """Report failed polls, head stalls and regressions, and the longest poll gap per UTC day."""
    with_previous = OrderedGroups.of(
        scratch.store(parse_chain_heads(polls_df)), [], ["poll_id"]
    ).with_aggregates(
        last_poll=earlier("max", "struct(poll_id, polled_at)"),
        last_head=earlier("max", "IF(head IS NULL, NULL, struct(poll_id, head))"),
    )
    deltas_df = with_previous.rows.selectExpr(
        f"{times.utc_day('polled_at')} AS utc_day",
        "head",
        "head - last_head.head AS step",
        f"{times.seconds_between('last_poll.polled_at', 'polled_at')} AS pause",
    )
    return summarise(
        deltas_df,
        ["utc_day"],
        polls="count(*)",
        failures="count_if(head IS NULL)",
        stalls="count_if(step = 0)",
        setbacks="count_if(step < 0)",
        deepest_setback="greatest(-min(step), 0)",
        highest_head="max(head)",
        longest_pause_seconds="max(pause)",
    )


def get_observed_responses(polls_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the responses a follower observes, with the observing poll's id as `run_id`.

    Failed and duplicate responses are included. The search reads only keys and chain heads.
    """
    heads_df = parse_chain_heads(polls_df).selectExpr(
        "poll_id AS position", "head AS value"
    )
    queries_df = responses_df.selectExpr(
        "poll_id AS start", "requested_number AS level"
    )
    matches_df = find_first_at_least(heads_df, queries_df).toDF(
        "poll_id", "requested_number", "run_id"
    )
    # If several responses for a height match the same poll, the latest supersedes the others.
    observed_df = summarise(
        matches_df, ["requested_number", "run_id"], poll_id="max(poll_id)"
    )
    join_keys = ["requested_number", "poll_id"]
    return lookup_join(
        responses_df, scratch.store(observed_df), join_keys, "inner"
    ).drop("poll_id")


def get_observed_blocks(polls_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the block of each valid observed response that matches its requested height."""
    accepted_df = parse_responses(
        get_observed_responses(polls_df, responses_df)
    ).filter(IS_ACCEPTED)
    block_number = quantities.to_signed("block.number", zero_if_invalid=False)
    blocks_df = deduplicate_responses(
        accepted_df.filter(f"{block_number} = requested_number"),
        "block.hash",
        "block.parentHash AS parent_hash",
        "bigint(size(transactions)) AS transactions",
    )
    return blocks_df.withColumnsRenamed(
        {"run_id": "poll_id", "requested_number": "number"}
    )
