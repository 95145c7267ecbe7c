"""Builders for blockchain test data. All hashes, addresses and amounts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockmill.analytics.tokens import TRANSFER_TOPIC
from blockmill.entities import ENTITIES, INVOCATION_ID_COLUMN
from blockmill.sources import dataset

START = datetime(2024, 3, 1, tzinfo=UTC)
U64_MAX = 2**64 - 1
EMPTY_BLOOM = "0x" + "0" * 512
ABSENT = object()

SCHEMAS = {
    "ingest_runs": dataset.RUN_SCHEMA,
    "rpc_responses": dataset.RESPONSE_SCHEMA,
    "rpc_calls": dataset.CALL_SCHEMA,
    "landing_files": dataset.FILE_WRITE_SCHEMA,
    "genesis_alloc": dataset.GENESIS_SCHEMA,
    "head_polls": dataset.POLL_SCHEMA,
    "head_responses": dataset.POLLED_ANSWER_SCHEMA,
    "sender_labels": dataset.REVIEW_SCHEMA,
    **{
        entity.table: f"{entity.schema}, {INVOCATION_ID_COLUMN} string"
        for entity in ENTITIES
    },
}


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def epoch_at(seconds: int) -> int:
    return int(at(seconds).timestamp())


def make_address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"0x{number:064x}"


def make_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a table name from `SCHEMAS` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    columns = arrow_schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _apply_overrides(record: dict, changes: dict) -> dict:
    return {
        name: value
        for name, value in {**record, **changes}.items()
        if value is not ABSENT
    }


def block(number: int, /, **changes) -> dict:
    """Build a block row whose parent hash matches the default block at the previous height."""
    row = {
        "base_fee_per_gas": 7,
        "difficulty": 2,
        "extra_data": "0x",
        "gas_limit": 30_000_000,
        "gas_used": 0,
        "hash": f"0xb{number}",
        "logs_bloom": EMPTY_BLOOM,
        "miner": "0xAB",
        "mix_hash": "0x0",
        "nonce": "0x00",
        "number": number,
        "parent_hash": f"0xb{number - 1}",
        "receipts_root": "0x1",
        "sha3_uncles": "0x2",
        "size": 600,
        "state_root": "0x3",
        "datetime": at(2 * (number % 10**7)),
        "total_difficulty": 4,
        "transaction_hashes": [],
        "transactions_root": "0x4",
        "uncles": [],
        INVOCATION_ID_COLUMN: "load-0",
    }
    return _apply_overrides(row, changes)


def _make_common_tx_fields(number: int) -> dict:
    return {
        "block_hash": f"0xb{number}",
        "block_number": number,
        "transaction_index": 0,
        "from_address": make_address(1),
        "to_address": make_address(2),
        "tx_type": 2,
        "datetime": block(number)["datetime"],
        INVOCATION_ID_COLUMN: "load-0",
    }


def transaction(key: str, number: int = 1, /, **changes) -> dict:
    row = {
        **_make_common_tx_fields(number),
        "hash": key,
        "chain_id": 1,
        "gas": 50_000,
        "gas_price": 10,
        "input": "0x",
        "nonce": 0,
        "r": "0xa",
        "s": "0xb",
        "v": "0x1",
        "value": 5,
    }
    return _apply_overrides(row, changes)


def make_receipt(key: str, number: int = 1, /, **changes) -> dict:
    row = {
        **_make_common_tx_fields(number),
        "transaction_hash": key,
        "contract_address": None,
        "cumulative_gas_used": 21_000,
        "effective_gas_price": 10,
        "gas_used": 21_000,
        "logs": [],
        "logs_bloom": EMPTY_BLOOM,
        "status": True,
    }
    return _apply_overrides(row, changes)


def make_transfer_log(
    source: int, target: int, amount: int, /, unique: bool = False, **changes
) -> str:
    """Build a Transfer log as stored JSON. For an NFT (`unique`), `amount` is the token ID."""
    topics = [
        TRANSFER_TOPIC,
        word(source),
        word(target),
        *([word(amount)] if unique else []),
    ]
    log = {
        "address": make_address(0xA721 if unique else 0xA20),
        "data": "0x" if unique else word(amount),
        "logIndex": "0x0",
        "removed": False,
        "topics": topics,
    }
    return json.dumps(
        _apply_overrides(log, changes), sort_keys=True, separators=(",", ":")
    )


def _to_wire(row: dict, changes: dict) -> dict:
    name_overrides = {"from_address": "from", "to_address": "to", "tx_type": "type"}
    record = {}
    for column, value in row.items():
        if column not in (INVOCATION_ID_COLUMN, "datetime", "transaction_hashes"):
            first, *rest = column.split("_")
            wire_name = name_overrides.get(
                column, first + "".join(map(str.capitalize, rest))
            )
            record[wire_name] = hex(value) if isinstance(value, int) else value
    return _apply_overrides(record, changes)


def make_wire_block(number: int, /, **changes) -> dict:
    row = block(number)
    defaults = {"timestamp": hex(int(row["datetime"].timestamp())), "transactions": []}
    return _to_wire(row, {**defaults, **changes})


def make_wire_transaction(key: str, number: int = 1, /, **changes) -> dict:
    return _to_wire(transaction(key, number), changes)


def make_wire_receipt(key: str, number: int = 1, /, **changes) -> dict:
    return _to_wire(make_receipt(key, number), changes)


def envelope(result) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


def make_response(
    run_id: int, number: int, /, *tx_hashes: str, block=None, receipts=None, **changes
) -> dict:
    """Build an RPC response row. Unless given, the block and receipts are built from `tx_hashes`."""
    if block is None:
        block = make_wire_block(
            number,
            transactions=[make_wire_transaction(key, number) for key in tx_hashes],
        )
    if receipts is None:
        receipts = [make_wire_receipt(key, number) for key in tx_hashes]
    row = {
        "run_id": run_id,
        "requested_number": number,
        "fetched_at": at(run_id),
        "block_body": envelope(block),
        "receipts_body": envelope(receipts),
    }
    return {**row, **changes}


def make_fork_response(
    run_id: int, number: int, block_hash: str, parent_hash: str, *tx_hashes: str
) -> dict:
    """Build a self-consistent response for a block with the given hash and parent hash."""
    transactions = [
        make_wire_transaction(key, number, blockHash=block_hash) for key in tx_hashes
    ]
    return make_response(
        run_id,
        number,
        block=make_wire_block(
            number, hash=block_hash, parentHash=parent_hash, transactions=transactions
        ),
        receipts=[
            make_wire_receipt(key, number, blockHash=block_hash) for key in tx_hashes
        ],
    )


def make_landed_file_text(row: dict, /, indent: int | None = 2, **changes) -> str:
    """Serialize a table row to the JSON format of a landed file."""
    record = {}
    for column, value in row.items():
        if isinstance(value, datetime):
            value = value.strftime("%Y-%m-%dT%H:%M:%SZ")
        elif column == "logs":
            value = [json.loads(log) for log in value]
        if column != INVOCATION_ID_COLUMN:
            record[{"from_address": "from", "to_address": "to"}.get(column, column)] = (
                value
            )
    return json.dumps(_apply_overrides(record, changes), indent=indent)


def make_file_write(write_id: int, path: str, text: str | None) -> dict:
    return {
        "write_id": write_id,
        "run_id": write_id // 10,
        "written_at": at(write_id),
        "file_path": path,
        "file_text": text,
    }


def file_writes(*rows: dict, first_id: int = 1) -> list[dict]:
    """Build one file write record per table row, each with a unique path."""
    writes = []
    for write_id, row in enumerate(rows, start=first_id):
        entity = (
            "blocks"
            if "miner" in row
            else "receipts" if "status" in row else "transactions"
        )
        writes.append(
            make_file_write(
                write_id, f"{entity}/{write_id}.json", make_landed_file_text(row)
            )
        )
    return writes
