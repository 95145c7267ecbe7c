"""End-to-end tests for the CLI, including configuration and exit codes."""

import pytest

from blockmill.cli import main
from tests.support.chain import (
    make_fork_response,
    make_dataframe,
    make_response,
    make_wire_block,
    write_dataset,
)
from tests.support.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def _use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("blockmill.cli.build_session", lambda: spark)


@pytest.fixture
def recorded(spark, tmp_path) -> list[str]:
    null_base_fee_response = make_response(
        1, 9, block=make_wire_block(9, baseFeePerGas=None)
    )
    responses = [
        make_response(1, 7, "0xt1"),
        make_response(1, 8),
        null_base_fee_response,
    ]
    return [
        "--recorded",
        write_dataset(tmp_path / "in", rpc_responses=responses),
        "--run-id",
        "1",
    ]


def test_builds_and_queries_warehouse_using_environment_variables(
    spark, recorded, tmp_path, monkeypatch, capsys
):
    for name, value in {
        "START": "7",
        "COUNT": "2",
        "RAW_DATA_PATH": f"{tmp_path}/raw",
    }.items():
        monkeypatch.setenv(name, value)
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    assert main(["run", *recorded, *warehouse_args]) == 0
    assert (
        "Processed 2 blocks, 1 transactions and 1 receipts" in capsys.readouterr().out
    )

    assert main(["backfill", *recorded, "--start", "9", "--count", "1"]) == 0
    assert main(["build", *warehouse_args, "--mode", "incremental"]) == 1
    assert (
        main(["query", "latest_blocks", *warehouse_args, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "number") == [
        (7,),
        (8,),
        (9,),
    ]
    assert (
        main(["sql", "SELECT upper(hash) FROM raw_transactions", *warehouse_args]) == 0
    )
    assert "0XT1" in capsys.readouterr().out


def test_streamed_warehouse_can_be_repaired_exported_and_compacted(
    spark, tmp_path, capsys
):
    fork_responses = [
        make_response(1, 7),
        make_fork_response(2, 7, "0xlost", "0xb6", "0xt1"),
        make_response(1, 8, "0xt2"),
    ]
    make_dataframe(spark, "rpc_responses", fork_responses).write.parquet(
        f"{tmp_path}/inbox"
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    assert (
        main(["stream", *warehouse_args, "--responses", f"{tmp_path}/inbox", "--once"])
        == 0
    )
    assert main(["repair", "forks", *warehouse_args]) == 0
    assert "0xlost" in capsys.readouterr().out
    assert main(["tidy", *warehouse_args]) == 0
    assert main(["export", *warehouse_args, "--target", f"{tmp_path}/export"]) == 0
    assert (
        main(
            [
                "compact",
                "--landing",
                f"{tmp_path}/export",
                "--target",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/out/transactions"), "hash"
    ) == [("0xt2",)]


def test_load_exits_when_landing_folder_is_missing(tmp_path):
    with pytest.raises(SystemExit, match="doesn't exist"):
        main(
            [
                "load",
                "--landing",
                f"{tmp_path}/typo",
                "--warehouse",
                f"{tmp_path}/warehouse",
            ]
        )


def test_non_numeric_start_exits_without_writing_files(recorded, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["index", *recorded, "--start", "latest", "--landing", f"{tmp_path}/raw"])
    assert exc_info.value.code == 2
    assert "START='latest'" in capsys.readouterr().err
    assert not (tmp_path / "raw").exists()
