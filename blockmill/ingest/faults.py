"""SQL expressions that report field-level validation errors in node responses."""

from collections.abc import Callable

from blockmill.entities import BLOCKS, RECEIPTS, TRANSACTIONS, Entity, Field, FieldKind
from blockmill.functions import documents, quantities
from blockmill.functions.binding import let

VALIDATION_ERRORS_SCHEMA = "array<struct<entity: string, list_position: int, field_name: string, problem: string>>"


def validate_response(is_optional: Callable[[Field], bool]) -> str:
    """Return the validation errors in a response's bodies, typed as `VALIDATION_ERRORS_SCHEMA`.

    Bodies with a call error or no result are skipped. `problem` is 'missing', 'null', 'wrong_type'
    or 'out_of_range'. A record that isn't an object is reported with an empty field name. A
    receipts result that isn't an array is reported the same way, at position -1.
    """

    def validate_array(entity: Entity, records: str) -> str:
        errors = _validate_record(entity, "element", "place", is_optional)
        return f"flatten(transform({documents.as_list(records)}, (element, place) -> {errors}))"

    def validate_body(prefix: str, errors: str) -> str:
        body = f"IF({prefix}_error IS NULL, {prefix}_body, NULL)"
        result = documents.get_field(documents.parse_document(body), ".result")
        return let(
            "result", result, f"IF({documents.is_missing('result')}, array(), {errors})"
        )

    header_errors = _validate_record(BLOCKS, "result", "0", is_optional)
    transaction_errors = validate_array(
        TRANSACTIONS, "try_variant_get(result, '$.transactions', 'variant')"
    )
    block_errors = f"concat({header_errors}, coalesce({transaction_errors}, array()))"
    receipt_errors = f"coalesce({validate_array(RECEIPTS, 'result')}, {_invalid_record_error(RECEIPTS, '-1')})"
    return f"concat({validate_body('block', block_errors)}, {validate_body('receipts', receipt_errors)})"


def _validate_record(
    entity: Entity, record: str, position: str, is_optional: Callable[[Field], bool]
) -> str:
    field_specs = ", ".join(
        f"struct('{field.wire}' AS name, '{field.kind.name}' AS kind, {is_optional(field)} AS optional)"
        for field in entity.wire_fields
    )
    value = "try_element_at(members, field.name)"
    elements = documents.as_list(value)
    has_expected_type = f"""CASE
        WHEN field.kind = '{FieldKind.TEXT_LIST.name}'
            THEN forall({elements}, item -> {documents.is_string("item")})
        WHEN field.kind IN ('{FieldKind.TRANSACTION_LIST.name}', '{FieldKind.LOG_LIST.name}')
            THEN {elements} IS NOT NULL
        ELSE {documents.is_string(value)} END"""
    error_type = f"""CASE
        WHEN {documents.is_missing(value)} THEN
            IF(field.optional, NULL, IF(map_contains_key(members, field.name), 'null', 'missing'))
        WHEN {has_expected_type} IS NOT TRUE THEN 'wrong_type'
        WHEN field.kind = '{FieldKind.POSITION.name}' AND {quantities.overflows_bigint(f"string({value})")}
            THEN 'out_of_range' END"""
    field_results = f"transform(array({field_specs}), field -> {_build_validation_error(entity, position, 'field.name', error_type)})"
    return let(
        "members",
        f"try_cast({record} AS map<string, variant>)",
        f"""IF(members IS NULL, {_invalid_record_error(entity, position)},
            filter({field_results}, fault -> fault.problem IS NOT NULL))""",
    )


def _invalid_record_error(entity: Entity, position: str) -> str:
    return f"array({_build_validation_error(entity, position, repr(''), repr('wrong_type'))})"


def _build_validation_error(
    entity: Entity, position: str, field_name: str, error_type: str
) -> str:
    return (
        f"struct('{entity.name}' AS entity, {position} AS list_position, "
        f"{field_name} AS field_name, {error_type} AS problem)"
    )
