"""Tests for the on-disk output of warehouse load, data quality, export and repair jobs."""

import gzip
from pathlib import Path

import pytest

from blockmill.entities import (
    BLOCKS,
    ENTITIES,
    INVOCATION_ID_COLUMN,
    RECEIPTS,
    TRANSACTIONS,
)
from blockmill.plans import auditing
from blockmill.sinks.landing import Landing
from blockmill.sinks.table import BucketedTable
from blockmill.sinks.warehouse import Warehouse
from blockmill.sources import files
from blockmill.sources.dataset import Dataset
from blockmill.warehouse import build, export, load, repair
from tests.support.chain import (
    ABSENT,
    at,
    block,
    make_file_write,
    file_writes,
    make_dataframe,
    make_landed_file_text,
    make_receipt,
    transaction,
)
from tests.support.comparing import assert_same_table, collect_sorted_rows
from tests.support.sessions import bytes_moved


def populate_warehouse(
    warehouse: Warehouse, blocks=(), transactions=(), receipts=()
) -> Warehouse:
    rows = dict(zip(ENTITIES, (blocks, transactions, receipts), strict=True))
    spark = warehouse.spark
    return warehouse.copy_from(
        {
            entity: make_dataframe(spark, entity.table, list(rows[entity]))
            for entity in rows
        }
    )


def write_files(folder: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_rebuild_loads_both_layouts_and_quarantines_malformed_files(
    spark, warehouse, tmp_path
):
    lines = [make_landed_file_text(block(number), indent=None) for number in (21, 22)]
    # The truncated JSON records are synthetic.
    file_contents = {
        "blocks/block_1.json": make_landed_file_text(block(1)),
        "blocks/block_1 copy+%.json": "{",
        "blocks/block_2.json.tmp": make_landed_file_text(block(2)),
        "blocks/old/block_3.json": make_landed_file_text(block(3)),
        "blocks/blocks/block_4.json": make_landed_file_text(block(4)),
        "blocks/block_bucket=2/part-0.json": "\n".join(
            [lines[0], '{"hash":', "", lines[1]]
        ),
    }
    populate_warehouse(warehouse, [block(77)], [transaction("0xold")])
    load.rebuild(
        files.read_folder(spark, write_files(tmp_path / "in", file_contents)),
        warehouse,
        "first",
    )
    loaded_rows = collect_sorted_rows(
        warehouse.table(BLOCKS).read(), "number", INVOCATION_ID_COLUMN
    )
    assert loaded_rows == [(1, "first"), (21, "first"), (22, "first")]
    assert warehouse.table(TRANSACTIONS).read().isEmpty()
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "file_path", "problem", "file_text"
    ) == [
        ("blocks/block_1 copy+%.json", "not_json", "{"),
        ("blocks/part-0.json", "not_json", '{"hash":'),
    ]


def test_unpartitioned_files_support_json_lines(spark, tmp_path):
    text = "\n".join(
        make_landed_file_text(transaction(key), indent=None) for key in ("0xt1", "0xt2")
    )
    folder = write_files(tmp_path, {"transactions/many.json": text})
    records_df = files.scan_records(
        files.read_folder(spark, folder, True), TRANSACTIONS
    )
    assert collect_sorted_rows(records_df, "hash") == [("0xt1",), ("0xt2",)]


def test_build_persists_all_test_results_and_creates_queryable_tables(spark, warehouse):
    rows = [
        block(1, base_fee_per_gas=None),
        *[transaction("0xt1")] * 3,
        *[transaction(None)] * 2,
    ]
    landing_df = make_dataframe(spark, "landing_files", file_writes(*rows))
    report = build.build_from_files(landing_df, warehouse, "one")
    assert report.failed == 3
    results_df = warehouse.test_results.read()
    assert results_df.count() == 14
    assert collect_sorted_rows(
        results_df.filter("NOT passed"), "column_name", "test_name", "failures"
    ) == [
        ("base_fee_per_gas", "not_null", 1),
        ("hash", "not_null", 2),
        ("hash", "unique", 1),
    ]
    assert collect_sorted_rows(auditing.table_counts(spark, warehouse.folder)) == [
        (1, 5, 0)
    ]


def test_incremental_load_skips_old_rows_unless_full_refresh(spark, warehouse):
    populate_warehouse(warehouse, [block(5)])
    rows = [
        block(4),
        block(5, hash="0xtied"),
        block(6),
        block(7, hash=ABSENT),
        transaction("0xt1"),
    ]
    landing_df = make_dataframe(spark, "landing_files", file_writes(*rows))
    load.load_incrementally(landing_df, warehouse, "second")
    assert collect_sorted_rows(warehouse.table(BLOCKS).read(), "hash") == [
        ("0xb5",),
        ("0xb6",),
    ]
    assert collect_sorted_rows(warehouse.table(TRANSACTIONS).read(), "hash") == [
        ("0xt1",)
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "problem") == [("no_key",)]
    load.load_incrementally(landing_df, warehouse, "third", full_refresh=True)
    assert collect_sorted_rows(warehouse.table(BLOCKS).read(), "number") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_interrupted_incremental_load_loses_no_rows_below_new_high_water_mark(
    spark, warehouse, monkeypatch
):
    populate_warehouse(warehouse, [block(5)])
    landing_df = make_dataframe(
        spark, "landing_files", file_writes(block(6), block(26))
    )
    original_save = BucketedTable._save

    def save_latest_block_and_fail(self, df, *args, **kwargs):
        original_save(self, df.filter("number = 26"), *args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BucketedTable, "_save", save_latest_block_and_fail)
        load.load_incrementally(landing_df, warehouse, "second")
    load.load_incrementally(landing_df, warehouse, "third")
    assert collect_sorted_rows(warehouse.table(BLOCKS).read(), "number") == [
        (5,),
        (6,),
        (26,),
    ]


def test_tables_round_trip_through_export_and_compaction(
    spark, data_dir, landing, warehouse, tmp_path
):
    tables = Dataset(spark, str(data_dir / "sf0.001")).tables
    export.export_tables(tables, landing)
    compacted_landing = Landing(spark, str(tmp_path / "packed"))
    export.compact(landing.files(), compacted_landing)
    load.rebuild(compacted_landing.files(), warehouse, "again")
    for entity, original_df in tables.items():
        restored_df = warehouse.table(entity).read().select(*entity.columns)
        assert_same_table(
            restored_df.toArrow(),
            original_df.select(*entity.columns).distinct().toArrow(),
        )


def test_compressed_export_preserves_all_documents_and_reduces_size(
    spark, landing, tmp_path
):
    transactions = [transaction(f"0xt{number}", number % 20) for number in range(400)]
    tables = {TRANSACTIONS: make_dataframe(spark, TRANSACTIONS.table, transactions * 2)}
    documents = [
        text
        for (text,) in collect_sorted_rows(
            export.export_tables(tables, landing), "json_text"
        )
    ]
    gzip_parts = [
        file.read_bytes() for file in Path(landing.folder).glob("transactions/*/part-*")
    ]
    assert len(documents) == len(transactions)
    assert sum(map(len, gzip_parts)) < sum(map(len, documents)) / 2
    assert sorted(
        b"".join(map(gzip.decompress, gzip_parts)).decode().splitlines()
    ) == sorted(documents)
    assert collect_sorted_rows(landing.read(TRANSACTIONS), "hash") == sorted(
        (row["hash"],) for row in transactions
    )

    export.export_tables(
        tables, Landing(spark, str(tmp_path / "plain")), compression="none"
    )
    uncompressed_text = "".join(
        file.read_text() for file in tmp_path.glob("plain/transactions/*/part-*")
    )
    assert sorted(uncompressed_text.splitlines()) == sorted(documents)


def test_compaction_preserves_write_order(spark, landing, warehouse):
    writes = file_writes(
        transaction("0xt1", 31), transaction("0xt1", 2), transaction("0xt1", 15)
    )
    writes.append(make_file_write(9, "blocks/a.json", ""))
    export.compact(make_dataframe(spark, "landing_files", writes), landing)
    assert collect_sorted_rows(
        spark.read.parquet(f"{landing.folder}/quarantine"), "problem"
    ) == [("empty",)]
    load.upsert(landing.files(), warehouse, "merge")
    assert collect_sorted_rows(
        warehouse.table(TRANSACTIONS).read(), "block_number"
    ) == [(15,)]


def test_remove_duplicates_keeps_one_unchanged_row_per_key(warehouse):
    populate_warehouse(
        warehouse, [block(1), block(1), block(1), block(1, hash="0xfork"), block(15)]
    )
    expected = warehouse.table(BLOCKS).read().distinct().toArrow()
    assert collect_sorted_rows(repair.remove_duplicates(warehouse)) == [
        ("blocks", "0xb1", 1, 2)
    ]
    assert_same_table(warehouse.table(BLOCKS).read().toArrow(), expected)
    assert repair.remove_duplicates(warehouse).isEmpty()


def test_remove_duplicates_searches_once_without_building_index(spark, warehouse):
    blocks = [block(number // 20, hash=f"0xb{number}") for number in range(400)]
    populate_warehouse(warehouse, [*blocks, blocks[0], blocks[-1]])
    with bytes_moved(spark) as metrics:
        removed_df = repair.remove_duplicates(warehouse)
    assert collect_sorted_rows(removed_df) == [
        ("blocks", "0xb0", 0, 1),
        ("blocks", "0xb399", 19, 1),
    ]
    assert len(blocks) < metrics["rows_read"] < 9 * len(blocks)
    assert not Path(warehouse.table(BLOCKS).path, "_indexes").exists()


def test_remove_duplicates_handles_different_or_null_heights_and_keeps_null_keys(
    warehouse,
):
    null_key_tx = transaction(None)
    null_height_receipt = make_receipt("0xt2", block_number=None)
    populate_warehouse(
        warehouse,
        [block(1), block(25, hash="0xb1"), block(2)],
        [
            transaction("0xt1"),
            transaction("0xt1", block_number=None),
            null_key_tx,
            null_key_tx,
        ],
        [null_height_receipt, null_height_receipt],
    )
    assert collect_sorted_rows(repair.remove_duplicates(warehouse)) == [
        ("blocks", "0xb1", 25, 1),
        ("receipts", "0xt2", None, 1),
        ("transactions", "0xt1", 1, 1),
    ]
    remaining_keys = [
        collect_sorted_rows(df, entity.key) for entity, df in warehouse.read().items()
    ]
    assert remaining_keys == [
        [("0xb1",), ("0xb2",)],
        [(None,), (None,), ("0xt1",)],
        [("0xt2",)],
    ]


def test_restore_block_times_preserves_other_data(spark, warehouse):
    valid_tx = transaction("0xt1", 15)
    orphan_tx = transaction("0xt2", 16, datetime=at(0))
    corrupt_tx = {**valid_tx, "block_number": 0, "datetime": at(0)}
    populate_warehouse(warehouse, [block(15)] * 2, [corrupt_tx, corrupt_tx, orphan_tx])
    blocks_df = warehouse.table(BLOCKS).read()
    assert repair.restore_block_times(warehouse, blocks_df).count() == 1
    expected_df = make_dataframe(
        spark, TRANSACTIONS.table, [valid_tx, valid_tx, orphan_tx]
    )
    stored_df = warehouse.table(TRANSACTIONS).read().select(*expected_df.columns)
    assert_same_table(stored_df.toArrow(), expected_df.toArrow())
    assert repair.restore_block_times(warehouse, blocks_df).isEmpty()


def test_interrupted_fork_repair_completes_on_retry(warehouse, monkeypatch):
    stale_fork = {"block_hash": "0xlost"}
    blocks = [block(1), block(1, hash="0xlost"), block(2)]
    receipts = [make_receipt("0xt1", **stale_fork)] * 2 + [
        make_receipt("0xt2"),
        make_receipt("0xt3", 9, **stale_fork),
    ]
    populate_warehouse(warehouse, blocks, [transaction("0xt1", **stale_fork)], receipts)
    original_replace = BucketedTable.replace

    def fail_on_receipts_table(self, *args):
        if self.path == warehouse.table(RECEIPTS).path:
            raise OSError("stopped")
        original_replace(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BucketedTable, "replace", fail_on_receipts_table)
        repair.remove_stale_forks(warehouse)
    retry_report_df = repair.remove_stale_forks(warehouse)
    assert collect_sorted_rows(retry_report_df) == [
        ("receipts", "0xt1", 1, "0xlost", "0xb1")
    ]
    remaining_keys = {
        entity: collect_sorted_rows(warehouse.table(entity).read(), entity.key)
        for entity in ENTITIES
    }
    removed_keys = {
        entity: collect_sorted_rows(warehouse.removed(entity).read(), entity.key)
        for entity in ENTITIES
    }
    assert list(remaining_keys.values()) == [
        [("0xb1",), ("0xb2",)],
        [],
        [("0xt2",), ("0xt3",)],
    ]
    assert list(removed_keys.values()) == [[("0xlost",)], [("0xt1",)], [("0xt1",)] * 2]
