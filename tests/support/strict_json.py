"""Pure-Python reference validators for RPC responses and landed files."""

import json
import re
from datetime import datetime

from blockmill.entities import BLOCKS, TRANSACTIONS, Entity, Field, FieldKind


def parse_strict_json(text: str):
    return json.loads(text, parse_constant=lambda name: json.loads(""))


def is_list_of(value, predicate) -> bool:
    return isinstance(value, list) and all(map(predicate, value))


def is_well_formed(entity: Entity, record) -> bool:
    def is_valid_value(field: Field, value) -> bool:
        if field.kind is FieldKind.TRANSACTION_LIST:
            return is_list_of(value, lambda item: is_well_formed(TRANSACTIONS, item))
        if field.kind in (FieldKind.TEXT_LIST, FieldKind.LOG_LIST):
            return is_of_kind(field.kind, value)
        if not isinstance(value, str):
            return value is None and field.optional
        hex_match = re.fullmatch(r"(?:0x)?\+?([0-9a-fA-F]+)", value)
        return not (
            field.kind is FieldKind.POSITION
            and hex_match
            and 2**63 <= int(hex_match[1], 16) < 2**64
        )

    fields = entity.wire_fields
    return isinstance(record, dict) and all(
        is_valid_value(field, record.get(field.wire)) for field in fields
    )


def is_of_kind(kind: FieldKind, value) -> bool:
    match kind:
        case FieldKind.QUANTITY | FieldKind.POSITION:
            return type(value) is int and 0 <= value < (
                2**64 if kind is FieldKind.QUANTITY else 2**63
            )
        case FieldKind.TEXT_LIST | FieldKind.TRANSACTION_LIST:
            return is_list_of(value, lambda item: isinstance(item, str))
        case FieldKind.TIME:
            try:
                return (
                    datetime.fromisoformat(value).isoformat() == value[:-1] + "+00:00"
                )
            except (TypeError, ValueError):
                return False
    return isinstance(
        value,
        {FieldKind.TEXT: str, FieldKind.FLAG: bool, FieldKind.LOG_LIST: list}[kind],
    )


def classify_call_failure(entity: Entity, body: str) -> str | None:
    try:
        envelope = parse_strict_json(body)
    except ValueError:
        return "not_json"
    if not isinstance(envelope, dict) or "result" not in envelope:
        return "no_result"
    if envelope["result"] is None:
        return "null_result"
    records = [envelope["result"]] if entity is BLOCKS else envelope["result"]
    return (
        None
        if is_list_of(records, lambda item: is_well_formed(entity, item))
        else "bad_record"
    )


def classify_file_error(entity: Entity, text: str) -> str | None:
    try:
        record = parse_strict_json(text)
    except ValueError:
        return "not_json"
    if not isinstance(record, dict):
        return "not_json"
    values = {field: record.get(field.landed) for field in entity.fields}
    if not all(
        value is None or is_of_kind(field.kind, value)
        for field, value in values.items()
    ):
        return "wrong_type"
    required_field_errors = {
        entity.key: "no_key",
        entity.height: "no_height",
        "datetime": "no_time",
    }
    return next(
        (
            error
            for name, error in required_field_errors.items()
            if record.get(name) is None
        ),
        None,
    )
