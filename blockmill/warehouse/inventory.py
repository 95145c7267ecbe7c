"""Row counts, schemas, latest rows, high-water marks and load history. Duplicates are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.entities import (
    BLOCKS,
    INVOCATION_ID_COLUMN,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
)
from blockmill.functions import amounts, times
from blockmill.operators.frames import summarise, union_all
from blockmill.sources.dataset import Tables
from blockmill.warehouse.load import get_high_water_mark

LATEST_ROWS = 5


def count_rows(tables: Tables) -> DataFrame:
    """Return a single row with the row count of each table."""
    aliases = {
        BLOCKS: "block_count",
        TRANSACTIONS: "tx_count",
        RECEIPTS: "receipt_count",
    }
    counts = (
        tables[entity].selectExpr(f"count(*) AS {alias}")
        for entity, alias in aliases.items()
    )
    return summarise(
        union_all(counts), [], **{alias: f"max({alias})" for alias in aliases.values()}
    )


def audit_columns(tables: Tables) -> DataFrame:
    """Return one row per column, with its ordinal position, data type and table row count."""

    def audit_table(entity: Entity, table: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{ordinal}, {name!r}, {data_type!r}"
            for ordinal, (name, data_type) in enumerate(table.dtypes, start=1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"'{entity.table}' AS table_name",
            f"stack({len(table.columns)}, {stack_args}) AS (ordinal, column_name, data_type)",
            "row_count",
        )

    return union_all(audit_table(entity, table) for entity, table in tables.items())


def get_highest_blocks(blocks: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    highest = blocks.orderBy(F.desc("number"), "hash").limit(limit)
    return highest.select("number", "hash", "datetime", "gas_used")


def get_latest_transactions(
    transactions: DataFrame, limit: int = LATEST_ROWS
) -> DataFrame:
    latest = _get_latest_records(transactions, TRANSACTIONS, limit)
    return latest.select(
        "hash", "block_number", "datetime", "from_address", "to_address", "value"
    )


def get_latest_receipts(receipts: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    latest = _get_latest_records(receipts, RECEIPTS, limit)
    return latest.select(
        "transaction_hash", "block_number", "datetime", "status", "gas_used"
    )


def _get_latest_records(df: DataFrame, entity: Entity, limit: int) -> DataFrame:
    """Return the latest rows. Rows in a block share a timestamp, so chain position breaks ties."""
    sort_order = [
        F.desc(column) for column in ("datetime", "block_number", "transaction_index")
    ]
    return df.orderBy(*sort_order, entity.key).limit(limit)


def get_high_water_marks(tables: Tables) -> DataFrame:
    """Return each table's high-water mark, rows at it, max height and lag behind the latest mark."""
    marks = union_all(
        summarise(
            table.withColumn("newest", get_high_water_mark(table)),
            [],
            table_name=f"'{entity.table}'",
            mark=f"coalesce(max(datetime), {times.EPOCH})",
            rows_at_mark="count_if(datetime = newest)",
            highest_number=f"max({entity.height})",
        )
        for entity, table in tables.items()
    )
    marks_with_max = summarise(
        marks, [], marks="collect_list(struct(*))", newest="max(mark)"
    )
    return marks_with_max.selectExpr("inline(marks)", "newest").selectExpr(
        *marks.columns, f"{times.seconds_between('mark', 'newest')} AS lag_seconds"
    )


def summarise_load_history(tables: Tables) -> DataFrame:
    """Return row counts, height ranges and time ranges per table and invocation."""
    combined = union_all(
        table.selectExpr(
            f"'{entity.table}' AS table_name",
            INVOCATION_ID_COLUMN,
            f"{entity.height} AS number",
            "datetime",
        )
        for entity, table in tables.items()
    )
    return summarise(
        combined,
        ["table_name", INVOCATION_ID_COLUMN],
        row_count="count(*)",
        heights="count(DISTINCT number)",
        first_number="min(number)",
        last_number="max(number)",
        first_time="min(datetime)",
        last_time="max(datetime)",
    ).selectExpr(
        "*",
        f"count(*) OVER (PARTITION BY {INVOCATION_ID_COLUMN}) = {len(tables)} AS in_all_tables",
    )


def summarise_by_height(tables: Tables) -> DataFrame:
    """Return the block and the transaction and receipt totals for each height in any table."""
    combined = union_all(
        [
            tables[BLOCKS].selectExpr(
                "number AS block_number", "struct(hash, gas_used) AS block"
            ),
            tables[TRANSACTIONS].selectExpr(
                "block_number", "true AS is_transaction", "value"
            ),
            tables[RECEIPTS].selectExpr(
                "block_number",
                "true AS is_receipt",
                "status",
                "array_size(logs) AS logs",
            ),
        ]
    )
    return summarise(
        combined,
        ["block_number"],
        block_hash="max(block).hash",
        block_gas_used="max(block).gas_used",
        tx_count="count(is_transaction)",
        value_wei=amounts.total("value"),
        receipt_count="count(is_receipt)",
        failed_count="count_if(NOT status)",
        log_count="coalesce(sum(logs), 0)",
    )
