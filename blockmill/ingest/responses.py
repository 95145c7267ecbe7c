"""Parse and validate the node's RPC responses.

Each block height is accepted or rejected atomically: any error in either response, even in a single
transaction field, rejects the block, its transactions and its receipts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blockmill.entities import (
    BLOCKS,
    ENTITIES,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
    Field,
    FieldKind,
)
from blockmill.functions import documents, quantities
from blockmill.functions.binding import let
from blockmill.ingest.faults import validate_response
from blockmill.operators.frames import compute_once

RESPONSE_KEY = ["run_id", "requested_number"]
IS_ACCEPTED = "(stage IS NULL)"

_RAW_COLUMNS = ("block_body", "block_error", "receipts_body", "receipts_error")
_RECORD_COLUMNS = ("block", "transactions", "receipts")


@dataclass(frozen=True)
class DecodeRules:
    """Validation and decoding options for ingestion.

    Attributes:
        optional_fields: Additional wire fields that may be missing, such as `totalDifficulty` or
            `chainId`, which some nodes omit. Keys, heights and lists are always required.
        zero_if_invalid: Whether an amount that is invalid or at least 2^64 is stored as 0.
            Otherwise it is null, which distinguishes it from a real zero.
        borrow_first_time: Whether a record that references a block outside its run falls back to
            the timestamp of the run's first block. Otherwise its timestamp is null.
    """

    optional_fields: frozenset[str] = frozenset()
    zero_if_invalid: bool = True
    borrow_first_time: bool = True

    def __post_init__(self) -> None:
        invalid_fields = self.optional_fields - _get_omittable_fields()
        if invalid_fields:
            raise ValueError(
                f"These fields can't be made optional: {', '.join(sorted(invalid_fields))}"
            )

    def may_omit(self, field: Field) -> bool:
        return field.optional or field.wire in self.optional_fields


def _get_omittable_fields() -> set[str]:
    return {
        field.wire
        for entity in ENTITIES
        for field in entity.wire_fields
        if field.column not in (entity.key, entity.height)
        and "array" not in field.sql_type
    }


DEFAULT_RULES = DecodeRules()


def parse_responses(
    responses_df: DataFrame,
    rules: DecodeRules = DEFAULT_RULES,
    must_agree: bool = False,
) -> DataFrame:
    """Parse both bodies of each response once, without a shuffle.

    Accepted rows contain `block`, `transactions` and `receipts`, still hex-encoded. Rejected rows
    contain the failing `stage`, its `reason`, and the raw bodies and errors. If both calls fail,
    the block call is reported. `must_agree` adds a 'pairing' stage that rejects responses with the
    wrong height or mismatched block hashes, such as after a chain reorg between the calls.
    """
    df = with_block(responses_df, "block_body", "block_error", rules)
    df = with_receipts(df, "receipts_body", "receipts_error", rules)
    stages = ["block", "receipts"]
    if must_agree:
        referenced_hashes = "concat(transactions.blockHash, receipts.blockHash)"
        mismatch_expr = f"""CASE
            WHEN {quantities.to_signed("block.number")} != requested_number THEN 'other_height'
            WHEN exists({referenced_hashes}, named -> named != block.hash) THEN 'other_block' END"""
        df, stages = compute_once(df, pairing_failure=mismatch_expr), [
            *stages,
            "pairing",
        ]
    stage_cases = " ".join(
        f"WHEN {stage}_failure IS NOT NULL THEN '{stage}'" for stage in stages
    )
    reason_expr = f"coalesce({', '.join(f'{stage}_failure' for stage in stages)})"
    return df.selectExpr(
        *RESPONSE_KEY,
        f"CASE {stage_cases} END AS stage",
        f"{reason_expr} AS reason",
        *(
            f"IF({reason_expr} IS NULL, NULL, {column}) AS {column}"
            for column in _RAW_COLUMNS
        ),
        *(
            f"IF({reason_expr} IS NULL, {column}, NULL) AS {column}"
            for column in _RECORD_COLUMNS
        ),
    )


def rejects(parsed_df: DataFrame, rules: DecodeRules = DEFAULT_RULES) -> DataFrame:
    """Return deduplicated rejected responses with their failure reason, raw bodies and `faults`."""
    rejected_df = deduplicate_responses(
        parsed_df.filter(f"NOT {IS_ACCEPTED}"), "stage", "reason", *_RAW_COLUMNS
    )
    return rejected_df.selectExpr("*", f"{validate_response(rules.may_omit)} AS faults")


def deduplicate_responses(parsed_df: DataFrame, *expressions: str) -> DataFrame:
    """Deduplicate by response key, shuffling only `expressions` rather than whole bodies."""
    return parsed_df.selectExpr(*RESPONSE_KEY, *expressions).dropDuplicates(
        RESPONSE_KEY
    )


def with_block(
    df: DataFrame, body_col: str, error_col: str, rules: DecodeRules = DEFAULT_RULES
) -> DataFrame:
    """Add `block`, `transactions` and `block_failure` from the response to a block call."""
    header_fields = ", ".join(
        f"_result.`{field.wire}`"
        for field in BLOCKS.wire_fields
        if field.kind is not FieldKind.TRANSACTION_LIST
    )
    return _with_result(df, body_col, error_col, BLOCKS, rules).selectExpr(
        *df.columns,
        "_failure AS block_failure",
        f"struct({header_fields}) AS block",
        "_result.transactions",
    )


def with_receipts(
    df: DataFrame, body_col: str, error_col: str, rules: DecodeRules = DEFAULT_RULES
) -> DataFrame:
    """Add `receipts` and `receipts_failure` from the response to a receipts call."""
    exact_logs = documents.get_field(
        documents.parse_escaped_document(body_col),
        ".result",
        "array<struct<logs: variant>>",
    )
    struct_fields = ", ".join(
        (
            f"{documents.as_list('exact.logs')} AS logs"
            if field.kind is FieldKind.LOG_LIST
            else f"sent.`{field.wire}` AS `{field.wire}`"
        )
        for field in RECEIPTS.wire_fields
    )
    with_exact_logs = (
        f"zip_with(_result, {exact_logs}, (sent, exact) -> struct({struct_fields}))"
    )
    needs_reparse = f"_failure IS NULL AND {documents.needs_escaping(body_col)}"
    return _with_result(df, body_col, error_col, RECEIPTS, rules).selectExpr(
        *df.columns,
        "_failure AS receipts_failure",
        f"IF({needs_reparse}, {with_exact_logs}, _result) AS receipts",
    )


def classify_calls(calls_df: DataFrame) -> DataFrame:
    """Classify each call's envelope without validating the result's content.

    Returns the `outcome`, plus the result's type and size if there is a result, or the error code
    and message if the node returned an error instead.
    """

    def build_size_expr(container_type: str) -> str:
        # Cast the elements to empty structs to count them without copying their content.
        return f"nullif(size({documents.get_field('_document', '.result', container_type)}), -1)"

    def extract_error_field(path: str, convert: Callable[[str], str]) -> str:
        return f"IF(outcome = 'no_result', {convert(documents.get_field('_document', path))}, NULL)"

    df = compute_once(
        compute_once(calls_df, _document=documents.parse_document("call_body")),
        _members=build_size_expr("map<string, struct<>>"),
        _elements=build_size_expr("array<struct<>>"),
    )
    size_expr = "coalesce(_members, _elements)"
    outcome_expr = (
        f"coalesce({_classify_envelope_failure('call_body', 'call_error')}, 'ok')"
    )
    return df.selectExpr(
        "call_id",
        f"IF(call_error IS NULL AND {size_expr} IS NOT NULL, 'ok', {outcome_expr}) AS outcome",
        """CASE WHEN outcome != 'ok' THEN NULL WHEN _members IS NOT NULL THEN 'object'
                WHEN _elements IS NOT NULL THEN 'array' ELSE 'scalar' END AS result_type""",
        f"IF(outcome = 'ok', bigint({size_expr}), NULL) AS result_size",
        f"{extract_error_field('.error.code', documents.as_bigint)} AS error_code",
        f"{extract_error_field('.error.message', documents.as_string)} AS error_message",
    )


@dataclass(frozen=True)
class _Validator:
    """Builds the result schema and validation predicate for one of the two parsers."""

    scalar_type: str
    is_string: Callable[[str], str]
    is_missing: Callable[[str], str]
    rules: DecodeRules

    def shape(self, entity: Entity) -> str:
        """Return the DDL schema of one block, or of an array of transactions or receipts."""
        array_types = {
            FieldKind.TEXT_LIST: f"array<{self.scalar_type}>",
            FieldKind.LOG_LIST: "array<variant>",
        }
        if entity is BLOCKS:
            array_types[FieldKind.TRANSACTION_LIST] = self.shape(TRANSACTIONS)
        struct_fields = ", ".join(
            f"`{field.wire}`: {array_types.get(field.kind, self.scalar_type)}"
            for field in entity.wire_fields
        )
        return (
            f"struct<{struct_fields}>"
            if entity is BLOCKS
            else f"array<struct<{struct_fields}>>"
        )

    def well_formed(self, entity: Entity, value_expr: str) -> str:
        """Build a SQL predicate that is true for a well-formed value, otherwise false or null."""
        record_expr = value_expr if entity is BLOCKS else "record"
        checks = " AND ".join(
            self._check(field, f"{record_expr}.`{field.wire}`")
            for field in entity.wire_fields
        )
        return (
            checks if entity is BLOCKS else f"forall({value_expr}, record -> {checks})"
        )

    def _check(self, field: Field, value_expr: str) -> str:
        is_valid = self.is_string(value_expr)
        match field.kind:
            case FieldKind.TRANSACTION_LIST:
                return self.well_formed(TRANSACTIONS, value_expr)
            case FieldKind.TEXT_LIST:
                return f"forall({value_expr}, item -> {self.is_string('item')})"
            case FieldKind.LOG_LIST:
                return f"{value_expr} IS NOT NULL"
            case FieldKind.POSITION:
                is_valid += (
                    f" AND NOT {quantities.overflows_bigint(f'string({value_expr})')}"
                )
        return (
            f"({self.is_missing(value_expr)} OR {is_valid})"
            if self.rules.may_omit(field)
            else is_valid
        )


def _with_result(
    df: DataFrame, body_col: str, error_col: str, entity: Entity, rules: DecodeRules
) -> DataFrame:
    """Add the call's `_result` and `_failure`, reparsing only bodies that fail the fast path."""
    fast_validator = _Validator(
        "string", documents.is_surely_string, "{} IS NULL".format, rules
    )
    exact_validator = _Validator(
        "variant", documents.is_string, documents.is_missing, rules
    )
    schema = fast_validator.shape(entity)
    document_expr = documents.parse_document(body_col)
    result_expr = f"""coalesce(
        {documents.parse_object(body_col, f"result: {schema}")}.result,
        {documents.get_field(document_expr, ".result", schema)})"""
    typed_expr = documents.get_field(
        "_document", ".result", exact_validator.shape(entity)
    )
    is_valid = let("typed", typed_expr, exact_validator.well_formed(entity, "typed"))
    reason_expr = f"coalesce({_classify_envelope_failure(body_col, error_col)}, IF({is_valid}, NULL, 'bad_record'))"
    failure_expr = f"""IF(
        {error_col} IS NULL AND {fast_validator.well_formed(entity, "_result")},
        NULL,
        {let("_document", document_expr, reason_expr)})"""
    return compute_once(compute_once(df, _result=result_expr), _failure=failure_expr)


def _classify_envelope_failure(body_col: str, error_col: str) -> str:
    result_expr = documents.get_field("_document", ".result")
    return f"""CASE
        WHEN {error_col} IS NOT NULL OR {body_col} IS NULL THEN 'transport_error'
        WHEN _document IS NULL THEN 'not_json'
        WHEN {result_expr} IS NULL THEN 'no_result'
        WHEN is_variant_null({result_expr}) THEN 'null_result'
    END"""
