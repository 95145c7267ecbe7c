"""Field-level comparison of the landing folder with the warehouse."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.entities import ARRIVAL_ORDER_COLUMN, Entity, Field
from blockmill.operators.frames import get_latest_per_key, union_all
from blockmill.sources import files as landed
from blockmill.sources.dataset import Tables

_MAX_UNHASHED_LENGTH = 80


def diff_landed_and_stored(files: DataFrame, tables: Tables) -> DataFrame:
    """Return each 'landed_only', 'stored_only' or 'changed' key, with the columns that differ.

    Uses the latest readable file per key. Comparisons are null-safe and sensitive to array order.
    """
    parsed = scratch.store(
        landed.parse_files(files).filter(landed.IS_READABLE).drop("file_text")
    )
    return union_all(
        _diff_entity(entity, landed.extract_readable_records(parsed, entity), table)
        for entity, table in tables.items()
    )


def _diff_entity(entity: Entity, records: DataFrame, table: DataFrame) -> DataFrame:
    key_sql = f"{entity.key} AS record_key"
    values_sql = ", ".join(
        f"{_comparison_value_sql(field)} AS {field.column}" for field in entity.fields
    )
    versions = records.selectExpr(
        key_sql, f"struct({values_sql}) AS landed", ARRIVAL_ORDER_COLUMN
    )
    latest = get_latest_per_key(
        versions.filter("record_key IS NOT NULL"), ["record_key"], ARRIVAL_ORDER_COLUMN
    )
    stored = table.selectExpr(
        key_sql, f"struct({values_sql}) AS stored"
    ).dropDuplicates(["record_key"])
    changed_sql = ", ".join(
        f"IF(landed.{name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(entity.columns)
    )
    return (
        latest.join(stored, "record_key", "full")
        .filter("NOT landed <=> stored")
        .selectExpr(
            f"'{entity.name}' AS entity",
            "record_key",
            """CASE WHEN stored IS NULL THEN 'landed_only' WHEN landed IS NULL THEN 'stored_only'
                    ELSE 'changed' END AS difference""",
            f"IF(difference = 'changed', array_compact(array({changed_sql})), array()) changed_columns",
            f"landed.{entity.height} AS landed_number",
            f"stored.{entity.height} AS stored_number",
        )
    )


def _comparison_value_sql(field: Field) -> str:
    """Return SQL that hashes arrays and long strings, to avoid shuffling logs and call data."""
    if field.sql_type.startswith("array"):
        return f"sha2(to_json({field.column}), 256)"
    if field.sql_type == "string":
        digest = f"lpad(sha2({field.column}, 256), {_MAX_UNHASHED_LENGTH + 1})"
        return f"IF(octet_length({field.column}) > {_MAX_UNHASHED_LENGTH}, {digest}, {field.column})"
    return field.column
