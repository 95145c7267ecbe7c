"""Streaming tests covering restarts after each delivery, late data and replay of the last batch."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from blockmill.entities import BLOCKS, ENTITIES, RECEIPTS, TRANSACTIONS
from blockmill.streaming import loading, outcomes
from blockmill.streaming.bursts import BurstTracker
from blockmill.streaming.hours import HourlyTotals
from blockmill.streaming.reorgs import ReorgMonitor
from blockmill.streaming.replay import replay_in_order
from blockmill.streaming.runner import start
from tests.support import chain
from tests.support.chain import (
    make_address,
    at,
    block,
    epoch_at,
    make_file_write,
    make_fork_response,
    make_landed_file_text,
    make_receipt,
    make_response,
    transaction,
)
from tests.support.comparing import collect_sorted_rows


def test_replay_in_order_emits_ordered_batches(spark, inbox):
    batches = []
    stream = replay_in_order(spark.range(5, -1, -1, 1), "id")
    start(
        stream, lambda df, _: batches.append(collect_sorted_rows(df)), inbox.settings
    ).awaitTermination()
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]


def test_ingest_keeps_latest_run_regardless_of_arrival_order(inbox, warehouse):
    def start_query():
        return loading.ingest_responses(
            inbox.stream("rpc_responses"), warehouse, inbox.settings
        )

    inbox.deliver(
        "rpc_responses",
        [make_response(5, 21, "0xt1"), make_response(5, 22, block_body="")],
        start_query,
    )
    late_responses = [
        make_response(4, 1, "0xt1", "0xt2"),
        make_fork_response(4, 21, "0xfork", "0xb20"),
    ]
    inbox.deliver(
        "rpc_responses",
        [*late_responses, make_response(4, 2, receipts_error="reset")],
        start_query,
    )
    stored = warehouse.read()
    assert collect_sorted_rows(stored[BLOCKS], "hash") == [
        ("0xb1",),
        ("0xb21",),
        ("0xfork",),
    ]
    assert collect_sorted_rows(stored[TRANSACTIONS], "hash", "block_number") == [
        ("0xt1", 21),
        ("0xt2", 1),
    ]
    assert stored[RECEIPTS].select("_invocation_id").distinct().count() == 2
    assert collect_sorted_rows(warehouse.rejects.read(), "requested_number") == [
        (2,),
        (22,),
    ]
    table_readers = [warehouse.table(entity).read for entity in ENTITIES]
    inbox.assert_replay_changes_nothing(
        start_query, *table_readers, warehouse.rejects.read
    )


def test_invalid_write_is_quarantined_and_preserves_existing_rows(inbox, warehouse):
    def start_query():
        return loading.load_file_writes(
            inbox.stream("landing_files"), warehouse, inbox.settings
        )

    path = "blocks/block_1.json"
    inbox.deliver(
        "landing_files",
        [make_file_write(5, path, make_landed_file_text(block(1)))],
        start_query,
    )
    second_batch = [
        make_file_write(4, path, make_landed_file_text(block(1), size=1)),
        make_file_write(6, path, "{}"),
    ]
    inbox.deliver("landing_files", second_batch, start_query)
    assert collect_sorted_rows(warehouse.table(BLOCKS).read(), "size") == [(600,)]
    assert collect_sorted_rows(warehouse.quarantine.read(), "write_id", "problem") == [
        (6, "no_key")
    ]
    inbox.assert_replay_changes_nothing(
        start_query, warehouse.table(BLOCKS).read, warehouse.quarantine.read
    )


def test_load_folder_processes_overwritten_old_and_empty_files(
    inbox, warehouse, tmp_path
):
    folder = tmp_path / "with space" / "blocks"
    folder.mkdir(parents=True)

    def start_query():
        return loading.load_folder(str(folder.parent), warehouse, inbox.settings)

    (folder / "block_7.json").write_text(make_landed_file_text(block(7)))
    start_query().awaitTermination()
    (folder / "block_7.json").write_text(make_landed_file_text(block(7), hash="0xc7"))
    (folder / "block_2.json").write_text(make_landed_file_text(block(2)))
    os.utime(folder / "block_2.json", (10**9, 10**9))
    (folder / "block+9 .json").touch()
    start_query().awaitTermination()
    blocks = warehouse.table(BLOCKS)
    quarantine = warehouse.quarantine
    assert collect_sorted_rows(blocks.read(), "hash") == [
        ("0xb2",),
        ("0xb7",),
        ("0xc7",),
    ]
    assert collect_sorted_rows(quarantine.read(), "file_path", "problem") == [
        ("blocks/block+9 .json", "empty")
    ]
    inbox.assert_replay_changes_nothing(start_query, blocks.read, quarantine.read)
    start_query().awaitTermination()
    assert quarantine.read().count() == 1


def test_response_file_is_processed_regardless_of_age(inbox):
    heights = []

    def start_query():
        stream = inbox.stream("rpc_responses").select("requested_number")
        return start(
            stream,
            lambda df, _: heights.extend(collect_sorted_rows(df)),
            inbox.settings,
        )

    inbox.deliver("rpc_responses", [make_response(1, 1)], start_query)
    backfill_path = inbox.folder / "rpc_responses" / "backfill.parquet"
    pq.write_table(
        chain.make_arrow_table("rpc_responses", [make_response(1, 2)]), backfill_path
    )
    os.utime(backfill_path, (10**9, 10**9))
    start_query().awaitTermination()
    assert heights == [(1,), (2,)]


def test_hourly_totals_include_late_rows_and_ignore_duplicates(spark, inbox, tmp_path):
    totals = HourlyTotals(spark, str(tmp_path / "totals"))
    table = totals.hours

    def start_query():
        return totals.start(inbox.stream("raw_transactions"), inbox.settings)

    first_tx = transaction("0xt1", from_address="0xA", datetime=at(0))
    inbox.deliver(
        "raw_transactions",
        [first_tx, transaction("0xt2", datetime=at(3600 * 10**4))],
        start_query,
    )
    late_tx = transaction(
        "0xt3", from_address="0xa", to_address=None, gas_price=99, datetime=at(3599)
    )
    inbox.deliver("raw_transactions", [first_tx, late_tx], start_query)
    assert collect_sorted_rows(
        table.read(), "unix_seconds(hour_start)", "* EXCEPT (hour_start)"
    ) == [
        (epoch_at(0), 2, 1, 1, 10, 99),
        (epoch_at(3600 * 10**4), 1, 0, 1, 5, 10),
    ]
    inbox.assert_replay_changes_nothing(start_query, table.read)


def test_match_receipts_handles_either_arrival_order(spark, inbox, tmp_path):
    table = outcomes.open_outcome_table(spark, str(tmp_path / "outcomes"))

    def start_query():
        streams = inbox.stream("raw_transactions"), inbox.stream("raw_receipts")
        return outcomes.match_receipts(*streams, table, inbox.settings)

    inbox.deliver(
        "raw_receipts", [make_receipt("0xt1"), make_receipt("0xalone")], start_query
    )
    inbox.deliver(
        "raw_transactions", [transaction("0xt1"), transaction("0xt2")], start_query
    )
    assert collect_sorted_rows(table.read(), "outcome") == [
        ("succeeded",),
        ("unmatched",),
    ]
    inbox.deliver("raw_receipts", [make_receipt("0xt2", status=False)], start_query)
    assert collect_sorted_rows(table.read(), "hash", "outcome") == [
        ("0xt1", "succeeded"),
        ("0xt2", "failed"),
    ]
    inbox.assert_replay_changes_nothing(start_query, table.read)
    assert not Path(inbox.settings.checkpoint, "state").exists()


def test_match_receipts_joins_across_week_boundary(spark, inbox, tmp_path):
    table = outcomes.open_outcome_table(spark, str(tmp_path / "outcomes"))
    week_boundary = -epoch_at(0) % (7 * 86_400)

    def start_query():
        streams = inbox.stream("raw_transactions"), inbox.stream("raw_receipts")
        return outcomes.match_receipts(*streams, table, inbox.settings)

    transactions = [
        transaction(f"0xt{n}", datetime=at(week_boundary - n)) for n in (1, 2)
    ]
    inbox.deliver("raw_transactions", transactions, start_query)
    receipts = [
        make_receipt(f"0xt{n}", datetime=at(week_boundary + 3599)) for n in (1, 2)
    ]
    inbox.deliver("raw_receipts", receipts, start_query)
    assert collect_sorted_rows(table.read(), "hash", "outcome") == [
        ("0xt1", "succeeded"),
        ("0xt2", "unmatched"),
    ]


def test_late_run_updates_reorg_alert(spark, inbox, tmp_path):
    monitor = ReorgMonitor(spark, str(tmp_path / "monitor"))

    def start_query():
        return monitor.start(inbox.stream("rpc_responses"), inbox.settings)

    original = make_response(1, 7, "0xt1", "0xt2")
    fork = make_fork_response(3, 7, "0xnew", "0xb6", "0xt2")
    inbox.deliver("rpc_responses", [original, fork], start_query)
    assert collect_sorted_rows(monitor.alerts.read()) == [
        (7, 3, 1, "0xb7", "0xnew", 1, 0)
    ]
    inbox.deliver("rpc_responses", [{**fork, "run_id": 2}, original], start_query)
    assert collect_sorted_rows(monitor.alerts.read()) == [
        (7, 2, 1, "0xb7", "0xnew", 1, 0)
    ]
    inbox.assert_replay_changes_nothing(start_query, monitor.alerts.read)


def test_late_transaction_merges_adjacent_bursts(spark, inbox, tmp_path):
    tracker = BurstTracker(spark, str(tmp_path / "tracker"))

    def start_query():
        return tracker.start(inbox.stream("raw_transactions"), inbox.settings)

    def make_transactions(*seconds: int) -> list[dict]:
        return [
            transaction(
                f"0xt{second}", datetime=at(second), to_address=make_address(second % 2)
            )
            for second in seconds
        ]

    def read_bursts() -> list[tuple]:
        offset_exprs = (
            f"unix_seconds(burst_{bound}) - {epoch_at(0)}" for bound in ("start", "end")
        )
        return collect_sorted_rows(
            tracker.bursts.read(), *offset_exprs, "transactions", "recipients"
        )

    inbox.deliver(
        "raw_transactions",
        make_transactions(0, 50, 100, 220, 270, 331, 10**8),
        start_query,
    )
    assert read_bursts() == [
        (0, 100, 3, 1),
        (220, 270, 2, 1),
        (331, 331, 1, 1),
        (10**8, 10**8, 1, 1),
    ]
    inbox.deliver("raw_transactions", make_transactions(160, 161, 100), start_query)
    assert read_bursts() == [(0, 270, 7, 2), (331, 331, 1, 1), (10**8, 10**8, 1, 1)]
    inbox.assert_replay_changes_nothing(start_query, tracker.bursts.read)
