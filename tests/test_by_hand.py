"""Small test cases with hand-computed results, and invariants that hold for any dataset."""

from datetime import date

import pytest

from blockmill.plans import analysis, auditing, loading
from blockmill.sources.dataset import Dataset
from tests.support.chain import (
    make_address,
    at,
    block,
    make_file_write,
    file_writes,
    make_landed_file_text,
    make_receipt,
    transaction,
    make_transfer_log,
    word,
    write_dataset,
)
from tests.support.comparing import collect_sorted_rows

ONE = make_address(1)
TWO = make_address(2)
THREE = make_address(3)
SECONDS_PER_DAY = 86_400
U256_MAX = 2**256 - 1


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            query(spark, write_dataset(tmp_path, **tables)), *columns
        )

    return run_query


def test_token_balances_are_exact_beyond_256_bits(run):
    mint_receipt = make_receipt("0xt1", 1, logs=[make_transfer_log(0, 1, U256_MAX)] * 2)
    transfers = [
        make_transfer_log(1, 2, 5),
        make_transfer_log(2, 2, 9),
        make_transfer_log(3, 0, 4),
    ]
    transfer_receipt = make_receipt(
        "0xt2", 2, logs=[*transfers, make_transfer_log(1, 2, 1, removed=True)]
    )
    failed_receipt = make_receipt(
        "0xt3", 3, logs=[make_transfer_log(1, 2, 100)], status=False
    )
    receipts = [mint_receipt, mint_receipt, transfer_receipt, failed_receipt]
    assert run(analysis.token_balances, "* EXCEPT (token)", raw_receipts=receipts) == [
        (ONE, str(2 * U256_MAX - 5), 3, 2),
        (TWO, "5", 2, 2),
        (THREE, "-4", 1, 2),
    ]


def test_latest_transfer_determines_nft_owner(run):
    def make_nft_transfer(source: int, target: int, token_id: int) -> str:
        return make_transfer_log(source, target, token_id, unique=True)

    receipts = [
        make_receipt(
            "0xt9", 1, logs=[make_nft_transfer(0, 1, 7), make_nft_transfer(0, 1, 8)]
        ),
        make_receipt(
            "0xt1",
            2,
            logs=[
                make_nft_transfer(1, 3, 7),
                make_nft_transfer(3, 2, 7),
                make_nft_transfer(1, 0, 8),
                make_nft_transfer(2, 3, 9),
            ],
        ),
    ]
    columns = ("token_id", "holder", "acquired_block", "moves", "minted")
    assert run(analysis.nft_owners, *columns, raw_receipts=receipts) == [
        (word(7), TWO, 2, 3, True),
        (word(9), THREE, 2, 1, False),
    ]


def test_swap_requires_one_net_inflow_and_one_net_outflow(run):
    def make_transfer(source: int, target: int, amount: int, token: int) -> str:
        return make_transfer_log(
            source, target, amount, address=make_address(token).upper()
        )

    # Address 1 is the trader, 2 is a pass-through router, 3 is a pool, and 4 receives two tokens.
    logs = [
        make_transfer(1, 2, 10, 0xA),
        make_transfer(2, 3, 10, 0xA),
        make_transfer(3, 1, 2, 0xA),
    ]
    logs += [make_transfer(3, 1, U256_MAX, 0xB)] * 2 + [
        make_transfer(0, 4, 1, 0xA),
        make_transfer(0, 4, 1, 0xB),
    ]
    logs += [make_transfer(4, 0, 1, 0xC)]
    receipts = [make_receipt("0xt1", logs=logs)] * 2 + [
        make_receipt("0xt2", logs=logs, status=False)
    ]
    assert run(analysis.token_swaps, "* EXCEPT (datetime)", raw_receipts=receipts) == [
        (
            "0xt1",
            THREE,
            1,
            ONE,
            make_address(0xA),
            "8",
            make_address(0xB),
            str(2 * U256_MAX),
            2.0**254,
        )
    ]


def test_failed_transaction_pays_fee_but_transfers_no_value(run):
    tables = {
        "genesis_alloc": [{"address": ONE[2:], "balance": hex(10**25)}],
        "raw_transactions": [
            transaction("0xt1", value=1000),
            transaction("0xt2", value=50, datetime=at(SECONDS_PER_DAY)),
            transaction("0xunconfirmed", value=9),
        ],
        "raw_receipts": [
            make_receipt("0xt1", gas_used=3),
            make_receipt("0xt2", gas_used=2, status=False),
        ],
    }
    assert run(analysis.daily_account_balances, **tables) == [
        (ONE, date(2024, 3, 1), -1030, 10**25 - 1030),
        (ONE, date(2024, 3, 2), -20, 10**25 - 1050),
        (TWO, date(2024, 3, 1), 1000, 1000),
    ]


def test_self_transfer_counts_as_sent_and_received(run):
    transactions = [
        transaction("0xt1", from_address="0xA", to_address="0xa", value=3),
        transaction(
            "0xt2",
            from_address="0xa",
            to_address="0xB",
            value=4,
            datetime=at(SECONDS_PER_DAY),
        ),
        transaction("0xt3", from_address="0xa", to_address=None, value=0),
    ]
    columns = "* EXCEPT (first_seen, last_seen)"
    assert run(
        analysis.address_activity, columns, raw_transactions=transactions * 2
    ) == [
        ("0xa", 3, 1, 7, 3, 1, 2),
        ("0xb", 0, 1, 0, 4, 1, 1),
    ]


def test_fee_splits_into_burnt_base_fee_and_tip(run):
    tables = {
        "raw_blocks": [block(1, base_fee_per_gas=7)],
        "raw_transactions": [
            *map(transaction, ("0xt1", "0xt2", "0xt3")),
            transaction("0xt4", 2),
        ],
        "raw_receipts": [
            make_receipt("0xt1", gas_used=100, effective_gas_price=10),
            make_receipt("0xt2", gas_used=100, effective_gas_price=5),
            make_receipt("0xt3", 2),
            make_receipt("0xt4", 2, gas_used=1),
        ],
    }
    columns = ("hash", "fee_wei", "burnt_wei", "tip_wei")
    assert run(analysis.enriched_transactions, *columns, **tables) == [
        ("0xt1", 1000, 700, 300),
        ("0xt2", 500, 700, -200),
        ("0xt3", None, None, None),
        ("0xt4", 10, None, None),
    ]


def test_tip_percentiles_are_weighted_by_gas(run):
    gas_by_price = {6: 10, 8: 39, 9: 1, 20: 50, 99: 0}
    receipts = [
        make_receipt(f"0x{price}", effective_gas_price=price, gas_used=gas)
        for price, gas in gas_by_price.items()
    ]
    actual = run(
        analysis.block_tip_percentiles, raw_blocks=[block(1)], raw_receipts=receipts
    )
    assert actual == [("0xb1", 1, 7, 4, -1, 2, 13)]


def test_contract_calls_are_counted_only_after_deployment(run):
    transactions = [
        transaction("0xnew", 2, to_address=None, input="0x6080f"),
        *(
            transaction(f"0xt{n}", n, to_address="0xc", transaction_index=1)
            for n in (1, 2, 3)
        ),
    ]
    tables = {
        "raw_transactions": transactions,
        "raw_receipts": [make_receipt("0xnew", 2, contract_address="0xC")],
    }
    columns = ("contract_address", "code_bytes", "calls", "callers")
    assert run(analysis.contract_deployments, *columns, **tables) == [("0xc", 2, 2, 1)]


def test_method_gas_stats_include_only_successful_calls(run):
    transactions = [transaction(f"0xt{n}", input="0xA9059CBB00") for n in range(6)] + [
        transaction("0xplain")
    ]
    receipts = [
        make_receipt(f"0xt{n}", gas_used=10 * n, status=n < 5) for n in range(1, 6)
    ]
    actual = run(
        analysis.method_call_stats, raw_transactions=transactions, raw_receipts=receipts
    )
    assert actual == [(TWO, "0xa9059cbb", 6, 1, 4, 1, 20, 40)]


def test_height_gaps_parent_links_and_run_coverage_on_forked_chain(run):
    blocks = [
        *map(block, (3, 4, 4, 8, 10)),
        block(4, hash="0xfork", parent_hash="0xother"),
    ]
    gaps = run(
        auditing.missing_height_ranges,
        "first_missing",
        "last_missing",
        raw_blocks=blocks,
    )
    assert gaps == [(5, 7), (9, 9)]
    assert run(auditing.parent_link_check, raw_blocks=blocks) == [
        ("0xb10", 10, "no_previous", None, 0),
        ("0xb3", 3, "no_previous", None, 0),
        ("0xb4", 4, "linked", 2, 1),
        ("0xb8", 8, "no_previous", None, 0),
        ("0xfork", 4, "wrong_parent", None, 1),
    ]
    runs = [(1, at(0), "+3", "6"), (2, at(0), "0x3", None), (3, at(0), "10", None)]
    assert run(auditing.run_coverage, raw_blocks=blocks, ingest_runs=runs) == [
        (1, True, 3, 6, 3, 3, 5),
        (2, False, None, None, None, None, None),
        (3, True, 10, 1, 1, 0, None),
    ]


def test_nonces_are_checked_per_sender_and_chain(run):
    nonces = [(1, 2), (1, 5), (1, 5), (2, 3), (2, 4)]
    transactions = [
        transaction(f"0xt{n}", chain_id=chain_id, nonce=nonce)
        for n, (chain_id, nonce) in enumerate(nonces)
    ]
    assert run(auditing.nonce_gaps, raw_transactions=transactions * 2) == [
        (1, ONE, 3, 4, "gap", 0),
        (1, ONE, 5, 5, "reused", 2),
    ]


def test_reports_mismatches_between_transactions_receipts_and_blocks(run):
    tables = {
        "raw_blocks": [
            block(1, transaction_hashes=["0xfine", "0xalone", "0xmoved", "0xlost"])
        ],
        "raw_transactions": [
            *map(transaction, ("0xfine", "0xalone", "0xmoved", "0xdear"))
        ],
        "raw_receipts": [
            make_receipt("0xfine"),
            make_receipt("0xmoved", 2),
            make_receipt("0xdear", effective_gas_price=11),
        ],
    }
    assert run(auditing.transaction_receipt_reconcile, **tables) == [
        ("0xalone", "no_receipt", 1, None),
        ("0xdear", "other_price", 1, 1),
        ("0xmoved", "other_place", 1, 2),
    ]
    assert run(auditing.block_completeness, **tables) == [
        ("0xb1", 1, 4, 1, 3, 2, False)
    ]


def test_landing_warehouse_diff_lists_changed_columns(run):
    long_input = "0x" + "ab" * 100
    log = make_transfer_log(1, 2, 3)
    unchanged_receipt = make_receipt("0xsame", logs=[log])
    landed_rows = [
        transaction("0xt1", input=long_input),
        transaction("0xt1", input=long_input.upper(), to_address=None),
        transaction("0xnew", 5),
        make_receipt("0xt1", logs=[log, "null"]),
        block(1, uncles=["0xb", "0xa"], base_fee_per_gas=None),
    ]
    single_line_write = make_file_write(
        9,
        "receipts/a.json",
        make_landed_file_text(unchanged_receipt, indent=None, extra=1),
    )
    tables = {
        "landing_files": [
            *file_writes(*landed_rows),
            single_line_write,
            make_file_write(10, "blocks/a.json", "{}"),
        ],
        "raw_blocks": [
            block(1, uncles=["0xa", "0xb"], base_fee_per_gas=None),
            *[block(2)] * 2,
        ],
        "raw_transactions": [transaction("0xt1", input=long_input)],
        "raw_receipts": [unchanged_receipt, make_receipt("0xt1", logs=[log])],
    }
    assert run(loading.landing_warehouse_diff, **tables) == [
        ("blocks", "0xb1", "changed", ["uncles"], 1, 1),
        ("blocks", "0xb2", "stored_only", [], None, 2),
        ("receipts", "0xt1", "changed", ["logs"], 1, 1),
        ("transactions", "0xnew", "landed_only", [], 5, None),
        ("transactions", "0xt1", "changed", ["input", "to_address"], 1, 1),
    ]


def test_aggregate_invariants_hold_on_sample_dataset(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    dataset = Dataset(spark, folder)
    total_sent = collect_sorted_rows(
        analysis.address_activity(spark, folder), "sum(sent)"
    )
    assert total_sent == collect_sorted_rows(
        dataset.transactions, "count(DISTINCT hash)"
    )
    total_missing = collect_sorted_rows(
        auditing.missing_height_ranges(spark, folder), "sum(height_count)"
    )
    assert total_missing == collect_sorted_rows(
        dataset.blocks, "max(number) - min(number) + 1 - count(DISTINCT number)"
    )
    tips_df = analysis.block_tip_percentiles(spark, folder)
    assert collect_sorted_rows(
        tips_df, "every(tip_p50 BETWEEN tip_p10 AND tip_p90)"
    ) == [(True,)]

    balances = analysis.token_balances(spark, folder).collect()
    supply = sum(
        int(row.amount)
        * ((row.from_address == make_address(0)) - (row.to_address == make_address(0)))
        for row in analysis.token_transfers(spark, folder).collect()
    )
    assert sum(int(row.balance) for row in balances) == supply
