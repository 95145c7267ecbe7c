"""Test the chain follower across reorgs of any depth, regardless of batch boundaries."""

import random
from dataclasses import replace

from blockmill.entities import (
    BLOCKS,
    ENTITIES,
    INVOCATION_ID_COLUMN,
    RECEIPTS,
    TRANSACTIONS,
)
from blockmill.plans import streams
from blockmill.sources.chain_head import HeadReader
from blockmill.sources.node import Node
from blockmill.streaming.follower import ChainFollower, get_chain_state
from blockmill.streaming.sightings import BlockObservations
from tests.support import chain
from tests.support.chain import (
    block,
    make_fork_response,
    make_dataframe,
    make_response,
    transaction,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.fake_node import FakeNode
from tests.support.inbox import Inbox
from tests.support.sessions import bytes_moved, spread_out


def deliver(inbox: Inbox, warehouse, *batches: list[dict]) -> None:
    def run_stream():
        return ChainFollower(warehouse).follow_responses(
            inbox.stream("rpc_responses"), inbox.settings
        )

    for batch in batches:
        inbox.deliver("rpc_responses", batch, run_stream)


def run_follower(
    fake_node: FakeNode, inbox: Inbox, warehouse, **reader_options
) -> None:
    reader = HeadReader(fake_node.connect, start=1, **reader_options)
    ChainFollower(warehouse).follow_node(
        reader, Node(fake_node.connect, 2), inbox.settings
    )


def make_deep_reorg_headers(spark, length: int):
    """Build synthetic headers for a chain whose block 1 is replaced in a later run."""
    headers_df = spark.range(length).selectExpr(
        "id AS number",
        "sha2(string(id), 256) AS hash",
        "sha2(string(id - 1), 256) AS parent_hash",
        "1L AS run_id",
    )
    fork_df = headers_df.filter("number = 1").selectExpr(
        "number", "'0xnew'", "parent_hash", "2L"
    )
    return headers_df.union(fork_df)


def test_reorg_rolls_back_replaced_block_and_descendants(inbox, warehouse):
    def run_stream():
        return ChainFollower(warehouse).follow_responses(
            inbox.stream("rpc_responses"), inbox.settings
        )

    inbox.deliver(
        "rpc_responses",
        [make_response(0, n, f"0xt{n}") for n in (8, 9, 10)],
        run_stream,
    )
    initial_files = set(warehouse.table(RECEIPTS).read().inputFiles())
    inbox.deliver(
        "rpc_responses",
        [make_response(1, n, f"0xt{n}") for n in (10, 11, 20)],
        run_stream,
    )
    assert initial_files < set(warehouse.table(RECEIPTS).read().inputFiles())
    mismatched = make_response(2, 10, receipts=[chain.make_wire_receipt("0xt9", 9)])
    inbox.deliver(
        "rpc_responses",
        [make_fork_response(2, 9, "0xnew", "0xb8", "0xt10"), mismatched],
        run_stream,
    )
    assert collect_sorted_rows(get_chain_state(warehouse)) == [
        (8, "0xb8", "stored", 1, 1),
        (9, "0xb9", "rolled_back", 1, 1),
        (9, "0xnew", "stored", 1, 1),
        (10, "0xb10", "rolled_back", 1, 1),
        (11, "0xb11", "rolled_back", 1, 1),
        (20, "0xb20", "stored", 1, 1),
    ]
    rejected = collect_sorted_rows(
        warehouse.rejects.read(), "requested_number", "reason", "receipts_body"
    )
    assert rejected == [(10, "other_block", mismatched["receipts_body"])]
    inbox.assert_replay_changes_nothing(run_stream, lambda: get_chain_state(warehouse))


def test_warehouse_matches_canonical_chain_after_many_reorgs(spark, tmp_path):
    rng = random.Random(3)
    canonical = [(f"0xb{number}", 0) for number in range(6)]
    initial_blocks = [block(number) for number in range(6)] * 2
    seen_blocks = dict(zip(canonical, range(6), strict=True))
    responses = []
    for run_id in range(1, 25):
        # The node rolls back up to three blocks, then extends the new head; its chain may get shorter.
        del canonical[max(len(canonical) - rng.choice([0, 0, 1, 3]), 1) :]
        for _ in range(rng.randint(1, 3)):
            number = len(canonical)
            tx_hashes = [f"0xt{number}-{index}" for index in range(rng.randrange(3))]
            response = make_fork_response(
                run_id, number, f"0x{run_id}-{number}", canonical[-1][0], *tx_hashes
            )
            responses += [
                response,
                response,
                make_response(run_id, number + 100, block_error="timed out"),
            ]
            canonical.append((f"0x{run_id}-{number}", len(tx_hashes)))
            seen_blocks[canonical[-1]] = number
    dataset_dir = chain.write_dataset(
        tmp_path, raw_blocks=initial_blocks, rpc_responses=responses
    )
    state_df = streams.follow_chain_head(spark, dataset_dir)
    assert collect_sorted_rows(state_df.filter("state = 'stored'")) == [
        (number, block_hash, "stored", tx_count, tx_count)
        for number, (block_hash, tx_count) in enumerate(canonical)
    ]
    orphaned = sorted(
        (number, entry[0])
        for entry, number in seen_blocks.items()
        if entry not in canonical
    )
    assert (
        collect_sorted_rows(state_df.filter("state = 'rolled_back'"), "number", "hash")
        == orphaned
    )


def test_deep_reorg_does_not_reshuffle_chain_on_every_iteration(spark, warehouse):
    length = 20_000
    observations = BlockObservations(replace(warehouse, heights_per_bucket=10_000))
    with spread_out(spark), bytes_moved(spark) as metrics:
        observations.add(make_deep_reorg_headers(spark, length), "first")
    stale_df = observations.verdicts("first").filter("stale")
    assert collect_sorted_rows(stale_df, "number") == [
        (number,) for number in range(1, length)
    ]
    assert 0 < metrics["shuffled"] < 1_500 * length


def test_stale_block_detection_does_not_collect_hashes_to_driver(spark, warehouse):
    length = 30_000
    observations = BlockObservations(replace(warehouse, heights_per_bucket=10_000))
    with bytes_moved(spark) as metrics:
        observations.add(make_deep_reorg_headers(spark, length), "first")
    assert observations.verdicts("first").filter("stale").count() == length - 1
    assert 0 < metrics["returned"] < 64 * length


def test_reorg_removes_affected_records_at_any_height(spark, inbox, warehouse):
    transactions = [
        transaction("0xmisfiled", 75, block_number=0),
        transaction("0xmoves", 5),
    ]
    blocks_df = make_dataframe(spark, "raw_blocks", [block(5), block(75)])
    warehouse.copy_from(
        {
            BLOCKS: blocks_df,
            TRANSACTIONS: make_dataframe(spark, "raw_transactions", transactions),
        }
    )
    deliver(inbox, warehouse, [make_fork_response(1, 75, "0xnew", "0xb74", "0xmoves")])
    assert collect_sorted_rows(
        warehouse.table(TRANSACTIONS).read(), "hash", "block_number"
    ) == [("0xmoves", 75)]
    removed_df = warehouse.removed(TRANSACTIONS).read()
    assert collect_sorted_rows(removed_df, "hash", "block_number") == [
        ("0xmisfiled", 0),
        ("0xmoves", 5),
    ]


def test_reverted_reorg_produces_same_tables_in_one_batch_or_three(
    spark, inbox, warehouse, tmp_path_factory
):
    first = [make_response(1, 9, "0xt9"), make_response(1, 10, "0xt10")]
    second = [make_fork_response(2, 9, "0xother", "0xb8", "0xt10")]
    third = [make_response(3, 9, "0xt9")]
    deliver(inbox, warehouse, first, second, third)
    single_batch_dir = tmp_path_factory.mktemp("at_once")
    single_batch_warehouse = replace(
        warehouse, folder=str(single_batch_dir / "warehouse")
    )
    deliver(
        Inbox(spark, single_batch_dir), single_batch_warehouse, first + second + third
    )
    assert collect_sorted_rows(get_chain_state(warehouse)) == [
        (9, "0xb9", "stored", 1, 1),
        (9, "0xother", "rolled_back", 1, 1),
        (10, "0xb10", "stored", 1, 1),
    ]

    def collect_tables(source) -> list:
        tables = (
            get_table(entity)
            for entity in ENTITIES
            for get_table in (source.table, source.removed)
        )
        return [
            collect_sorted_rows(table.read().drop(INVOCATION_ID_COLUMN))
            for table in tables
        ]

    assert collect_tables(warehouse) == collect_tables(single_batch_warehouse)


def test_follow_node_handles_reorg(inbox, warehouse, tmp_path):
    fake_node = FakeNode(tmp_path / "node")
    fake_node.serve(
        make_response(0, 1), make_response(0, 2, "0xt2"), make_response(0, 3, "0xt3")
    )
    run_follower(fake_node, inbox, warehouse, recheck=2)
    fake_node.serve(
        make_fork_response(0, 3, "0xc3", "0xb2"),
        make_fork_response(0, 4, "0xc4", "0xc3", "0xt3"),
    )
    run_follower(fake_node, inbox, warehouse, recheck=2)
    tables = warehouse.read()
    assert collect_sorted_rows(tables[BLOCKS], "hash") == [
        ("0xb1",),
        ("0xb2",),
        ("0xc3",),
        ("0xc4",),
    ]
    assert collect_sorted_rows(tables[TRANSACTIONS], "hash", "block_number") == [
        ("0xt2", 2),
        ("0xt3", 4),
    ]
    assert [fake_node.calls(number) for number in (1, 2, 3, 4)] == [1, 2, 2, 1]


def test_batch_size_and_recheck_depth_do_not_cause_missing_blocks(
    inbox, warehouse, tmp_path
):
    fake_node = FakeNode(tmp_path / "node")
    limits = {"recheck": 1, "max_heights": 8}
    fake_node.serve(
        *(make_response(0, number) for number in range(1, 13)),
        make_response(0, 2, block_body="{}"),
    )
    run_follower(fake_node, inbox, warehouse, **limits)
    assert collect_sorted_rows(warehouse.table(BLOCKS).read(), "number") == [
        (n,) for n in (1, *range(3, 13))
    ]

    hashes = [f"0x{'b' if number < 5 else 'c'}{number}" for number in range(14)]
    fake_node.serve(
        *(make_fork_response(0, n, hashes[n], hashes[n - 1]) for n in range(1, 14))
    )
    run_follower(fake_node, inbox, warehouse, **limits)
    assert (
        collect_sorted_rows(warehouse.table(BLOCKS).read(), "number", "hash")
        == [*enumerate(hashes)][1:]
    )
    assert ChainFollower(warehouse).retries.read().isEmpty()
