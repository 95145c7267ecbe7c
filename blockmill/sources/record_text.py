"""SQL expressions that parse a JSON landing record into its table columns.

A field may be missing or null. Otherwise it must match its column's type: an unquoted integer in
range, a string, a boolean, a timestamp like "2024-03-01T09:30:00Z", or an array. Unknown fields are
ignored.
"""

from blockmill.entities import Entity, Field, FieldKind
from blockmill.functions import documents
from blockmill.functions.binding import let

_TIME_PATTERN = (
    r"^([0-9]{4}|[+-][0-9]{4,6})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def fast_parse_sql(entity: Entity, json_sql: str) -> str:
    """Build SQL for the fast-path parse. Store the result in a column for `parse_record_sql`."""
    # Unlike decimal, bigint only accepts unquoted integers. Larger values use the strict parser.
    type_overrides = {
        FieldKind.QUANTITY: "bigint",
        FieldKind.TIME: "string",
        FieldKind.LOG_LIST: "array<variant>",
    }
    schema = ", ".join(
        f"`{field.landed}`: {type_overrides.get(field.kind, field.sql_type)}"
        for field in entity.fields
    )
    return documents.parse_object(json_sql, schema)


def parse_record_sql(entity: Entity, json_sql: str, parsed_col: str) -> str:
    """Build SQL for a struct of the typed `record` and `mistyped` flag; null if not a JSON object."""
    fast_values = {field: f"{parsed_col}.`{field.landed}`" for field in entity.fields}
    types_valid = " AND ".join(
        f"({value} IS NULL OR {check})"
        for field, value in fast_values.items()
        if (check := _type_check_sql(field.kind, value))
    )
    values = (
        f"{_fast_value_sql(field, value, json_sql)} AS {field.column}"
        for field, value in fast_values.items()
    )
    return f"""IF(
        {parsed_col} IS NOT NULL AND {types_valid},
        struct(struct({", ".join(values)}) AS record, false AS mistyped),
        {_strict_parse_sql(entity, json_sql)})"""


def _type_check_sql(kind: FieldKind, value: str) -> str | None:
    """Build a SQL type check for a fast-path value, or return None if the parser enforces it."""
    match kind:
        case FieldKind.TEXT:
            return documents.is_surely_string(value)
        case FieldKind.TEXT_LIST | FieldKind.TRANSACTION_LIST:
            return f"forall({value}, item -> {documents.is_surely_string('item')})"
        case FieldKind.QUANTITY | FieldKind.POSITION:
            return f"{value} >= 0"
        case FieldKind.TIME:
            return f"{_parse_timestamp_sql(value)} IS NOT NULL"
    return None


def _fast_value_sql(field: Field, value: str, json_sql: str) -> str:
    if field.kind is FieldKind.LOG_LIST:
        return log_texts_sql(value, json_sql)
    return f"try_cast({value} AS {field.sql_type})"


def log_texts_sql(logs: str, json_sql: str) -> str:
    """Build SQL that serialises variant `logs`, parsed from `json_sql`, as compact JSON."""
    escaped_logs = documents.get_field(
        documents.parse_escaped_document(json_sql), ".logs", "array<variant>"
    )
    return documents.to_compact_json(
        f"IF({documents.needs_escaping(json_sql)}, {escaped_logs}, {logs})"
    )


def _strict_parse_sql(entity: Entity, json_sql: str) -> str:
    schema = ", ".join(f"`{field.landed}`: variant" for field in entity.fields)
    variants = documents.get_field(
        documents.parse_document(json_sql), sql_type=f"struct<{schema}>"
    )
    quantity_fields = (
        f"`{field.landed}`: string"
        for field in entity.fields
        if field.kind is FieldKind.QUANTITY
    )
    tokens = documents.parse_object(json_sql, ", ".join(quantity_fields))
    values = ", ".join(
        f"{_strict_value_sql(field, json_sql)} AS {field.column}"
        for field in entity.fields
    )
    type_mismatch = " OR ".join(
        f"record.{field.column} IS NULL AND NOT {documents.is_missing(f'sent.`{field.landed}`')}"
        for field in entity.fields
    )
    result_sql = f"struct(record AS record, {type_mismatch} AS mistyped)"
    validated_sql = let(
        "tokens", tokens, let("record", f"struct({values})", result_sql)
    )
    return let("sent", variants, f"IF(sent IS NULL, NULL, {validated_sql})")


def _strict_value_sql(field: Field, json_sql: str) -> str:
    """Build SQL that casts a variant in `sent` to its column type; null if missing or mistyped."""
    value = f"sent.`{field.landed}`"
    match field.kind:
        case FieldKind.TEXT:
            return documents.as_string(value)
        case FieldKind.QUANTITY:
            return documents.as_unsigned(value, f"tokens.`{field.landed}`")
        case FieldKind.POSITION:
            return f"IF({documents.as_bigint(value)} >= 0, try_cast({value} AS bigint), NULL)"
        case FieldKind.FLAG:
            return documents.as_boolean(value)
        case FieldKind.TIME:
            return _parse_timestamp_sql(f"string({value})")
        case FieldKind.TEXT_LIST | FieldKind.TRANSACTION_LIST:
            all_strings = f"forall({documents.as_list(value)}, item -> {documents.is_string('item')})"
            return f"IF({all_strings}, try_cast({value} AS array<string>), NULL)"
        case FieldKind.LOG_LIST:
            return log_texts_sql(documents.as_list(value), json_sql)


def _parse_timestamp_sql(value: str) -> str:
    return f"IF({value} RLIKE r'{_TIME_PATTERN}', try_cast({value} AS timestamp), NULL)"
