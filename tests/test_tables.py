"""Tests for bucketed tables, journals, scratch storage and session settings."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from blockmill import scratch
from blockmill.filesystem import ManagedDirectory, SharedPath
from blockmill.session import (
    SQL_DEFAULTS,
    configure,
    run_concurrently,
    temporary_settings,
)
from blockmill.sinks import key_index
from blockmill.sinks.journal import Journal
from blockmill.sinks.table import BucketedTable, BucketSpec
from tests.support.chain import make_dataframe
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import (
    bytes_moved,
    get_physical_plan,
    count_scanned_rows,
    spread_out,
)

SCHEMA = "height bigint, key string, _arrival array<bigint>"


@pytest.fixture
def table(spark, tmp_path) -> BucketedTable:
    bucket_spec = BucketSpec.by_height("height", 10)
    return BucketedTable(
        spark, str(tmp_path / "table"), SCHEMA, bucket_spec, ("height", "key")
    )


def make_versions_df(spark, *rows: tuple):
    return make_dataframe(
        spark, SCHEMA, [(height, key, [arrival]) for height, key, arrival in rows]
    )


def read_table_rows(table: BucketedTable) -> list[tuple]:
    return collect_sorted_rows(table.read(), "height", "key", "_arrival[0]")


def list_bucket_files(table: BucketedTable, bucket: int) -> list[Path]:
    return sorted(Path(table.path, f"block_bucket={bucket}").glob("*.parquet"))


def test_missing_and_truncated_tables_read_as_empty(spark, table):
    assert read_table_rows(table) == []
    table.overwrite(make_versions_df(spark, (1, "a", 1), (None, "b", 1)))
    assert read_table_rows(table) == [(None, "b", 1), (1, "a", 1)]
    table.overwrite(make_versions_df(spark))
    assert read_table_rows(table) == []


def test_skewed_bucket_is_split_and_sorted_across_files(spark, table):
    rows = [(9 - index % 10, f"k{index % 7}", 1) for index in range(200)] + [
        (5, "hot", 1)
    ] * 800
    with spread_out(spark):
        table.overwrite(make_versions_df(spark, *rows).repartition(8))
    parts = [
        pq.ParquetFile(path).read().to_pylist() for path in list_bucket_files(table, 0)
    ]
    stored_rows = [(row["height"], row["key"], 1) for part in parts for row in part]
    assert stored_rows == sorted(rows)
    assert max(map(len, parts)) < 500


def test_upsert_moves_keys_without_rewriting_other_buckets(spark, table):
    table.overwrite(
        make_versions_df(spark, (1, "a", 9), (1, "a", 9), (11, "b", 9), (11, "b", 9))
    )
    original_files = list_bucket_files(table, 1)
    for _ in range(2):
        table.upsert(
            make_versions_df(spark, (25, "a", 2), (26, "a", 1), (27, "c", 1)), "key"
        )
        assert read_table_rows(table) == [
            (11, "b", 9),
            (11, "b", 9),
            (25, "a", 2),
            (27, "c", 1),
        ]
    assert list_bucket_files(table, 1) == original_files
    assert spark.read.parquet(table.path).count() == 4


def test_keep_latest_ignores_stale_rows_and_appends_new_keys(spark, table):
    table.keep_latest(make_versions_df(spark, (1, "a", 5)), "key")
    original_files = list_bucket_files(table, 0)
    table.keep_latest(make_versions_df(spark, (2, "b", 1)), "key")
    assert set(original_files) < set(list_bucket_files(table, 0))
    files_after_append = list_bucket_files(table, 0)
    table.keep_latest(make_versions_df(spark, (3, "a", 4), (2, "b", 1)), "key")
    assert list_bucket_files(table, 0) == files_after_append
    table.keep_latest(make_versions_df(spark, (31, "a", 4), (32, "b", 2)), "key")
    assert read_table_rows(table) == [(1, "a", 5), (32, "b", 2)]


def test_merge_reads_and_rewrites_only_buckets_with_matching_keys(spark, table):
    table.keep_latest(make_versions_df(spark, (1, "far", 1), (11, "moves", 1)), "key")
    table.keep_latest(make_versions_df(spark, (91, "near", 1)), "key")
    original_files = list_bucket_files(table, 9)
    # Deliberately corrupt the bucket so that any subsequent read of it fails.
    list_bucket_files(table, 0)[0].write_text("not Parquet")
    table.keep_latest(make_versions_df(spark, (92, "moves", 2)), "key")
    table.upsert(make_versions_df(spark, (93, "new", 2)), "key")
    assert collect_sorted_rows(table.read([1, 9]), "height") == [(91,), (92,), (93,)]
    assert set(original_files) < set(list_bucket_files(table, 9))


def test_keys_above_broadcast_threshold_do_not_shuffle_rows_at_other_heights(
    spark, table
):
    row_count, payload_bytes = 20_000, 640
    payload_sql = ", ".join(
        f"sha2(concat(id, '-{part}'), 512)" for part in range(payload_bytes // 128)
    )
    df = spark.range(row_count).selectExpr(
        "nullif(id div 500, 0) AS height",
        "sha2(string(id), 256) AS key",
        f"concat({payload_sql}) AS text",
    )
    wide_table = replace(table, schema="height bigint, key string, text string")
    wide_table.create(df)
    delete_predicate = "(height IS NULL OR height % 10 = 5) AND key < '8'"
    keys_df = scratch.store(df.filter(delete_predicate).select("key"))
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    with spread_out(spark, broadcast_conf), bytes_moved(spark) as metrics:
        matched_rows = collect_sorted_rows(wide_table.read_matching(keys_df))
        wide_table.replace(keys_df)
    assert matched_rows == collect_sorted_rows(df.filter(delete_predicate))
    assert collect_sorted_rows(wide_table.read()) == collect_sorted_rows(
        df.filter(f"NOT ({delete_predicate})")
    )
    assert 0 < metrics["shuffled"] < row_count * payload_bytes / 2


def test_replace_does_not_reindex_unchanged_rows(spark, table):
    unchanged_rows = [(1, f"stays-{number}", 1) for number in range(50)]
    table.create(make_versions_df(spark, *unchanged_rows, (2, "moves", 1)))
    keys_df = make_dataframe(spark, "key string", [("moves",)])
    table.replace(keys_df, make_versions_df(spark, (25, "moves", 2)))
    index_df = spark.read.parquet(f"{table.path}/_indexes/key/*")
    assert index_df.count() == len(unchanged_rows) + 2
    lookup_df = make_dataframe(spark, "key string", [("moves",), ("stays-7",)])
    assert collect_sorted_rows(table.read_matching(lookup_df), "height", "key") == [
        (1, "stays-7"),
        (25, "moves"),
    ]


def test_keep_latest_indexes_only_incoming_rows(spark, table):
    base_rows = [(1, f"stays-{number}", 1) for number in range(50)]
    table.create(make_versions_df(spark, *base_rows, (2, "moves", 1), (3, None, 1)))
    first_batch = [
        (25, "moves", 2),
        (25, "moves", 2),
        (None, "nowhere", 2),
        (4, None, 2),
    ]
    table.keep_latest(make_versions_df(spark, *first_batch), "key")
    second_batch = [(31, "moves", 3), (32, "nowhere", 3), (33, "stays-0", 3)]
    table.keep_latest(make_versions_df(spark, *second_batch), "key")
    table.keep_latest(make_versions_df(spark), "key")
    assert read_table_rows(table) == [
        *sorted(base_rows[1:]),
        (4, None, 2),
        *second_batch,
    ]
    initial_entries = len(base_rows) + 2
    entries_per_batch = 3
    assert (
        spark.read.parquet(f"{table.path}/_indexes/key/*").count()
        == initial_entries + 2 * entries_per_batch
    )


def test_upsert_indexes_only_incoming_rows(spark, table):
    table.create(make_versions_df(spark, (1, "stays", 1), (2, "moves", 1)))
    table.upsert(make_versions_df(spark, (25, "moves", 2)), "key")
    assert spark.read.parquet(f"{table.path}/_indexes/key/*").count() == 3
    table.upsert(make_versions_df(spark, (31, "moves", 3), (32, "stays", 3)), "key")
    assert read_table_rows(table) == [(31, "moves", 3), (32, "stays", 3)]


def test_index_scans_input_once_when_count_is_provided(spark, tmp_path):
    with bytes_moved(spark) as metrics:
        key_index.KeyIndex(spark, str(tmp_path), "id").add(
            spark.range(100), "0L", count=100
        )
    assert metrics["rows_read"] == 100


def test_append_lookup_and_delete_do_not_collect_keys_to_driver(spark, table):
    row_count = 100_000
    df = spark.range(row_count).selectExpr(
        "id % 20 AS height", "sha2(string(id), 256) AS key", "array(id) AS _arrival"
    )
    table.create(make_versions_df(spark, (1, "stays", 1)))
    keys_df = scratch.store(df.select("key"))
    with bytes_moved(spark) as metrics:
        table.append(df)
        assert table.read_matching(keys_df).count() == row_count
        table.replace(keys_df)
    assert read_table_rows(table) == [(1, "stays", 1)]
    assert 0 < metrics["returned"] < 32 * row_count


def test_index_finds_all_keys_and_scans_few_rows_for_small_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "_RUNS_PER_MERGE", 2)
    index = key_index.KeyIndex(spark, str(tmp_path / "index"), "id")
    for bucket in range(7):
        index.add(spark.range(bucket * 10**5, (bucket + 1) * 10**5), f"{bucket}L")
    assert len(list((tmp_path / "index").iterdir())) == 3
    matches_df = index.matches(spark.range(5, 10**6, 10**5))
    assert {row.bucket for row in matches_df.collect()} == set(range(7))
    key_count, run_count = 10, 3
    assert (
        count_scanned_rows(matches_df) <= key_count * run_count * key_index._PAGE_ROWS
    )
    assert collect_sorted_rows(
        index.matches(spark.range(195_000, 205_000)).distinct()
    ) == [(1,), (2,)]


def test_index_is_sorted_across_files_without_collecting_sample(spark, tmp_path):
    key_count = 600_000
    index = key_index.KeyIndex(spark, str(tmp_path), "id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        with bytes_moved(spark) as metrics:
            index.add(spark.range(key_count).union(spark.range(10)), "0L")
    files = sorted(tmp_path.glob("*/part-*"))
    digests = [
        digest for file in files for digest in pq.read_table(file)["digest"].to_pylist()
    ]
    assert len(files) > 1 and len(digests) == key_count
    assert digests == sorted(digests)
    assert 0 < metrics["returned"] < key_count


def test_bucket_listing_returns_few_bytes_per_bucket_to_driver(spark, table):
    bucket_count = 400
    for bucket in range(bucket_count):
        Path(table.path, f"block_bucket={bucket}").mkdir(parents=True)
    with bytes_moved(spark) as metrics:
        table.read()
    assert 0 < metrics["returned"] < 500 * bucket_count


def test_failed_overwrite_preserves_existing_table(spark, table):
    table.overwrite(make_versions_df(spark, (1, "a", 1)))
    failing_df = spark.range(4).selectExpr(
        "id AS height",
        "IF(id = 3, raise_error('stopped'), 'b') AS key",
        "array(id) AS _arrival",
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df)
    assert (
        collect_sorted_rows(table.peek(), "key")
        == collect_sorted_rows(table.read(), "key")
        == [("a",)]
    )


def test_interrupted_bucket_swap_is_completed_on_next_read(spark, table, monkeypatch):
    table.overwrite(
        make_versions_df(spark, (1, "a", 1), (2, "bystander", 1), (11, "b", 1))
    )

    def truncate_bucket_and_interrupt(self, change):
        make_versions_df(spark).write.mode("overwrite").parquet(
            f"{table.path}/block_bucket=0"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketedTable, "_publish", truncate_bucket_and_interrupt)
        table.upsert(make_versions_df(spark, (3, "a", 2), (4, "b", 2)), "key")
    assert collect_sorted_rows(table.peek(), "height") == [(11,)]
    assert read_table_rows(table) == [(2, "bystander", 1), (3, "a", 2), (4, "b", 2)]
    table.upsert(make_versions_df(spark, (5, "a", 3)), "key")
    assert read_table_rows(table) == [(2, "bystander", 1), (4, "b", 2), (5, "a", 3)]


def test_retrying_uncommitted_append_creates_no_duplicates(spark, table):
    table.keep_latest(make_versions_df(spark, (1, "a", 1)), "key")
    task_output_dir = Path(
        table.path, "_temporary/0/task_202403010000_0001_m_000000/block_bucket=0"
    )
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        make_versions_df(spark, (2, "b", 1)).toArrow(),
        task_output_dir / "part-00000.parquet",
    )
    table.keep_latest(make_versions_df(spark, (2, "b", 1)), "key")
    assert read_table_rows(table) == [(1, "a", 1), (2, "b", 1)]


def test_merge_small_files_compacts_only_buckets_over_file_limit(spark, table):
    for height in (3, 2, 1, 11):
        table.keep_latest(make_versions_df(spark, (height, str(height), 1)), "key")
    original_rows = read_table_rows(table)
    assert table.merge_small_files(max_files=2) == {0}
    assert (read_table_rows(table), len(list_bucket_files(table, 0))) == (
        original_rows,
        1,
    )


def test_replace_rejects_mismatched_bucket_size(spark, table):
    table.overwrite(make_versions_df(spark, (1, "a", 1), (31, "b", 1), (32, "c", 1)))
    mismatched_table = replace(table, buckets=BucketSpec.by_height("height", 1000))
    with pytest.raises(ValueError, match="another size"):
        mismatched_table.replace(make_dataframe(spark, "key string", [("b",)]))
    assert len(read_table_rows(table)) == 3


def test_reading_by_height_prunes_partitions(spark, table):
    table.overwrite(make_versions_df(spark, (1, "a", 1), (24, "b", 1), (25, "c", 1)))
    assert collect_sorted_rows(table.read_from("25"), "key") == [("c",)]
    assert (
        ">= 2)]"
        in get_physical_plan(table.read_from("25")).split("PartitionFilters")[1]
    )
    assert collect_sorted_rows(table.peek((20, 24)), "key") == [("b",)]
    assert (
        "<= 2)]" in get_physical_plan(table.peek((20, 24))).split("PartitionFilters")[1]
    )


def test_journal_write_overwrites_only_matching_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), "id bigint")
    journal.write("first/run", spark.range(2))
    journal.write("007", spark.range(3))
    journal.write("007", spark.range(1))
    assert collect_sorted_rows(journal.read()) == [
        (0, "007"),
        (0, "first/run"),
        (1, "first/run"),
    ]


def test_scratch_scope_cleans_up_job_files_in_shared_folder(spark):
    with scratch.scope(spark):
        (stored_df,) = run_concurrently(spark, [lambda: scratch.store(spark.range(1))])
        path = stored_df.inputFiles()[0]
        assert scratch.get_shared_folder(spark).removeprefix("file:") in path
    assert not SharedPath(spark, path).exists()


def test_defaults_do_not_override_explicit_session_settings(spark):
    session = spark.newSession()
    key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(key, "7")
    configure(session)
    assert {name: session.conf.get(name) for name in SQL_DEFAULTS} == {
        **SQL_DEFAULTS,
        key: "7",
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_managed_directory_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
