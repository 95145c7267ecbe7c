"""Decode parsed responses into typed blocks, transactions and receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.entities import ARRIVAL_ORDER_COLUMN, BLOCKS, Entity, Field, FieldKind
from blockmill.functions import documents, quantities
from blockmill.ingest.responses import (
    IS_ACCEPTED,
    DEFAULT_RULES,
    RESPONSE_KEY,
    DecodeRules,
)
from blockmill.operators.frames import lookup_join, summarise

REFERENCED_BLOCK_KEY = [*RESPONSE_KEY, "block_number"]
ARRIVAL_ORDER_EXPR = (
    f"array(run_id, requested_number, list_position) AS {ARRIVAL_ORDER_COLUMN}"
)


def extract_raw_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Explode accepted responses into one row per `record`, with `list_position` and `block`."""
    accepted_df = parsed_df.filter(IS_ACCEPTED)
    if entity is BLOCKS:
        return accepted_df.selectExpr("*", "0 AS list_position", "block AS record")
    return accepted_df.selectExpr(
        *RESPONSE_KEY, "block", f"posexplode({entity.name}) AS (list_position, record)"
    )


def extract_text_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's records with table column names, leaving the values undecoded."""
    columns = []
    for field in entity.wire_fields:
        value_expr = f"record.`{field.wire}`"
        if field.kind is FieldKind.LOG_LIST:
            value_expr = documents.to_compact_json(value_expr)
        if field.kind is not FieldKind.TRANSACTION_LIST:
            columns.append(f"{value_expr} AS {field.column}")
    return extract_raw_records(parsed_df, entity).selectExpr(
        *RESPONSE_KEY, "list_position", *columns
    )


def decode_records(
    parsed_df: DataFrame, entity: Entity, rules: DecodeRules = DEFAULT_RULES
) -> DataFrame:
    """Decode an entity's records into their table columns, without a shuffle.

    `datetime` is the timestamp of the block in the same response, and `in_own_block` indicates
    whether the record references that block. The response key and `list_position` identify the
    record's source, and the arrival order column sorts its versions by those three values.
    """
    in_own_block_expr = "true"
    if entity is not BLOCKS:
        referenced_number, own_number = map(
            quantities.to_signed, ("record.blockNumber", "block.number")
        )
        in_own_block_expr = (
            f"(record.blockNumber = block.number OR {referenced_number} = {own_number})"
        )
    return extract_raw_records(parsed_df, entity).selectExpr(
        *(
            f"{_decode_field(field, rules)} AS {field.column}"
            for field in entity.fields
        ),
        *RESPONSE_KEY,
        "list_position",
        ARRIVAL_ORDER_EXPR,
        f"{in_own_block_expr} AS in_own_block",
    )


def _decode_field(field: Field, rules: DecodeRules) -> str:
    raw_expr = f"record.`{field.wire}`"
    match field.kind:
        case FieldKind.QUANTITY:
            return quantities.to_unsigned(raw_expr, rules.zero_if_invalid)
        case FieldKind.POSITION:
            return quantities.to_signed(raw_expr)
        case FieldKind.FLAG:
            return quantities.to_boolean(raw_expr)
        case FieldKind.TIME:
            return quantities.to_timestamp("block.timestamp")
        case FieldKind.TRANSACTION_LIST:
            return "transactions.hash"
        case FieldKind.LOG_LIST:
            return documents.to_compact_json(raw_expr)
        case _:
            return raw_expr


def get_timestamp_overrides(
    parsed_df: DataFrame, rules: DecodeRules = DEFAULT_RULES
) -> DataFrame:
    """Return overrides for records whose timestamp doesn't come from their own response's block.

    A record uses the timestamp of the first accepted block in its run with the referenced number.
    If there is none, it falls back to the run's first accepted block, numbered `fallback_number`.
    The result has one `borrowed_time` per response and referenced `block_number`, except where the
    reference resolves to the response's own block. A healthy node produces no overrides, so the
    wide records normally get their timestamps without a shuffle.
    """
    return get_timestamp_overrides_from_headers(extract_block_headers(parsed_df), rules)


def extract_block_headers(parsed_df: DataFrame) -> DataFrame:
    """Return each accepted response's block number, timestamp and referenced block numbers."""
    referenced_numbers = "array_union(transactions.blockNumber, receipts.blockNumber)"
    return parsed_df.filter(IS_ACCEPTED).selectExpr(
        *RESPONSE_KEY,
        f"{quantities.to_signed('block.number')} AS block_number",
        f"{quantities.to_timestamp('block.timestamp')} AS datetime",
        f"array_distinct(transform({referenced_numbers}, text -> {quantities.to_signed('text')})) AS named",
    )


def get_timestamp_overrides_from_headers(
    headers_df: DataFrame, rules: DecodeRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `get_timestamp_overrides` from the output of `extract_block_headers`."""
    first_block_expr = "min(struct(requested_number, block_number, datetime))"
    # Every header has a number. Matching the first lookup's filter lets both share one shuffle.
    non_null_df = headers_df.filter("run_id IS NOT NULL AND block_number IS NOT NULL")
    first_by_number_df = summarise(
        non_null_df, ["run_id", "block_number"], first_named=first_block_expr
    )
    first_by_run_df = summarise(
        first_by_number_df, ["run_id"], first_of_run="min(first_named)"
    )
    references_df = headers_df.selectExpr(
        *RESPONSE_KEY, "explode(named) AS block_number"
    )
    external_references_df = (
        lookup_join(references_df, first_by_number_df, ["run_id", "block_number"])
        .filter("NOT first_named.requested_number <=> requested_number")
        .distinct()
    )
    fallback_time = "first_of_run.datetime" if rules.borrow_first_time else "NULL"
    return lookup_join(external_references_df, first_by_run_df, ["run_id"]).selectExpr(
        *REFERENCED_BLOCK_KEY,
        f"IF(first_named IS NULL, {fallback_time}, first_named.datetime) AS borrowed_time",
        "IF(first_named IS NULL, first_of_run.block_number, NULL) AS fallback_number",
    )


def decode_records_with_timestamps(
    parsed_df: DataFrame,
    entity: Entity,
    overrides_df: DataFrame,
    rules: DecodeRules = DEFAULT_RULES,
) -> DataFrame:
    """Run `decode_records` and apply the run's overrides from `get_timestamp_overrides`."""
    records_df = decode_records(parsed_df, entity, rules)
    return (
        records_df
        if entity is BLOCKS
        else apply_timestamp_overrides(records_df, overrides_df)
    )


def apply_timestamp_overrides(
    records_df: DataFrame, overrides_df: DataFrame
) -> DataFrame:
    flagged_overrides_df = overrides_df.selectExpr("*", "true AS borrows")
    return (
        lookup_join(records_df, flagged_overrides_df, REFERENCED_BLOCK_KEY)
        .withColumn("datetime", F.expr("IF(borrows, borrowed_time, datetime)"))
        .drop("borrows", "borrowed_time")
    )
