"""Entity definitions for blocks, transactions and receipts.

Validation, type casting, the landing format, table schemas and data quality tests are all derived
from these definitions.
"""

from dataclasses import dataclass
from enum import Enum, auto

INVOCATION_ID_COLUMN = "_invocation_id"
"""Column identifying the load that wrote a warehouse row."""

ARRIVAL_ORDER_COLUMN = "_arrival"
"""Column of type array<bigint> that orders a record's versions; the greatest is the latest."""


class FieldKind(Enum):
    """Logical type of a field, which determines how it is validated, decoded and stored."""

    TEXT = auto()
    QUANTITY = auto()
    POSITION = auto()
    FLAG = auto()
    TIME = auto()
    TEXT_LIST = auto()
    TRANSACTION_LIST = auto()
    LOG_LIST = auto()


SQL_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.QUANTITY: "decimal(20,0)",
    FieldKind.POSITION: "bigint",
    FieldKind.FLAG: "boolean",
    FieldKind.TIME: "timestamp",
    FieldKind.TEXT_LIST: "array<string>",
    FieldKind.TRANSACTION_LIST: "array<string>",
    FieldKind.LOG_LIST: "array<string>",
}


@dataclass(frozen=True)
class Field:
    """A record field, mapping a table column to its JSON-RPC field name, if any."""

    column: str
    kind: FieldKind
    wire: str | None
    optional: bool = False

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]

    @property
    def landed(self) -> str:
        """The field's name in landed JSON, where `from` and `to` aren't reserved words."""
        return self.wire if self.wire in ("from", "to") else self.column

    @property
    def is_hex(self) -> bool:
        """Whether the node sends the field as a hex quantity."""
        hex_kinds = (
            FieldKind.QUANTITY,
            FieldKind.POSITION,
            FieldKind.FLAG,
            FieldKind.TIME,
        )
        return self.wire is not None and self.kind in hex_kinds


@dataclass(frozen=True)
class Entity:
    """A record type with its keys, block reference columns and data quality constraints."""

    name: str
    file_prefix: str
    key: str
    landing_key: str
    height: str
    block_hash: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def wire_fields(self) -> list[Field]:
        return [field for field in self.fields if field.wire]

    @property
    def schema(self) -> str:
        """The schema of a decoded record, as a DDL string."""
        return ", ".join(f"{field.column} {field.sql_type}" for field in self.fields)

    @property
    def identity(self) -> list[str]:
        """Select expressions that identify a record, with the same aliases for every entity."""
        return [
            f"'{self.name}' AS entity",
            f"{self.key} AS record_key",
            f"{self.height} AS block_number",
            f"{self.block_hash} AS block_hash",
        ]


# Wire names follow the Ethereum JSON-RPC API. Field order matches the landing format.
BLOCKS = Entity(
    name="blocks",
    file_prefix="block_",
    key="hash",
    landing_key="number",
    height="number",
    block_hash="hash",
    not_null=("base_fee_per_gas", "number", "hash", "datetime"),
    unique=("number", "hash"),
    fields=(
        Field("base_fee_per_gas", FieldKind.QUANTITY, "baseFeePerGas", optional=True),
        Field("difficulty", FieldKind.QUANTITY, "difficulty"),
        Field("extra_data", FieldKind.TEXT, "extraData"),
        Field("gas_limit", FieldKind.QUANTITY, "gasLimit"),
        Field("gas_used", FieldKind.QUANTITY, "gasUsed"),
        Field("hash", FieldKind.TEXT, "hash"),
        Field("logs_bloom", FieldKind.TEXT, "logsBloom"),
        Field("miner", FieldKind.TEXT, "miner"),
        Field("mix_hash", FieldKind.TEXT, "mixHash"),
        Field("nonce", FieldKind.TEXT, "nonce"),
        Field("number", FieldKind.POSITION, "number"),
        Field("parent_hash", FieldKind.TEXT, "parentHash"),
        Field("receipts_root", FieldKind.TEXT, "receiptsRoot"),
        Field("sha3_uncles", FieldKind.TEXT, "sha3Uncles"),
        Field("size", FieldKind.POSITION, "size"),
        Field("state_root", FieldKind.TEXT, "stateRoot"),
        Field("datetime", FieldKind.TIME, "timestamp"),
        Field("total_difficulty", FieldKind.QUANTITY, "totalDifficulty"),
        Field("transaction_hashes", FieldKind.TRANSACTION_LIST, "transactions"),
        Field("transactions_root", FieldKind.TEXT, "transactionsRoot"),
        Field("uncles", FieldKind.TEXT_LIST, "uncles"),
    ),
)

TRANSACTIONS = Entity(
    name="transactions",
    file_prefix="tx_",
    key="hash",
    landing_key="hash",
    height="block_number",
    block_hash="block_hash",
    not_null=("hash", "block_number", "datetime"),
    unique=("hash",),
    fields=(
        Field("block_hash", FieldKind.TEXT, "blockHash"),
        Field("block_number", FieldKind.POSITION, "blockNumber"),
        Field("chain_id", FieldKind.QUANTITY, "chainId"),
        Field("from_address", FieldKind.TEXT, "from"),
        Field("gas", FieldKind.QUANTITY, "gas"),
        Field("gas_price", FieldKind.QUANTITY, "gasPrice"),
        Field("hash", FieldKind.TEXT, "hash"),
        Field("input", FieldKind.TEXT, "input"),
        Field("nonce", FieldKind.QUANTITY, "nonce"),
        Field("r", FieldKind.TEXT, "r"),
        Field("s", FieldKind.TEXT, "s"),
        Field("to_address", FieldKind.TEXT, "to", optional=True),
        Field("transaction_index", FieldKind.POSITION, "transactionIndex"),
        Field("tx_type", FieldKind.POSITION, "type"),
        Field("v", FieldKind.TEXT, "v"),
        Field("value", FieldKind.QUANTITY, "value"),
        Field("datetime", FieldKind.TIME, None),
    ),
)

RECEIPTS = Entity(
    name="receipts",
    file_prefix="receipt_",
    key="transaction_hash",
    landing_key="transaction_hash",
    height="block_number",
    block_hash="block_hash",
    not_null=("transaction_hash", "block_number", "datetime"),
    unique=("transaction_hash",),
    fields=(
        Field("block_hash", FieldKind.TEXT, "blockHash"),
        Field("block_number", FieldKind.POSITION, "blockNumber"),
        Field("contract_address", FieldKind.TEXT, "contractAddress", optional=True),
        Field("cumulative_gas_used", FieldKind.QUANTITY, "cumulativeGasUsed"),
        Field("effective_gas_price", FieldKind.QUANTITY, "effectiveGasPrice"),
        Field("from_address", FieldKind.TEXT, "from"),
        Field("gas_used", FieldKind.QUANTITY, "gasUsed"),
        Field("logs", FieldKind.LOG_LIST, "logs"),
        Field("logs_bloom", FieldKind.TEXT, "logsBloom"),
        Field("status", FieldKind.FLAG, "status"),
        Field("to_address", FieldKind.TEXT, "to", optional=True),
        Field("transaction_hash", FieldKind.TEXT, "transactionHash"),
        Field("transaction_index", FieldKind.POSITION, "transactionIndex"),
        Field("tx_type", FieldKind.POSITION, "type"),
        Field("datetime", FieldKind.TIME, None),
    ),
)

ENTITIES = (BLOCKS, TRANSACTIONS, RECEIPTS)
