"""Profiling of node responses: hex quantities, observed schemas, and RPC latency and failures."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.entities import BLOCKS, ENTITIES, RECEIPTS, TRANSACTIONS, Entity
from blockmill.functions import amounts, documents, quantities, times
from blockmill.ingest.responses import IS_ACCEPTED, deduplicate_responses
from blockmill.operators.frames import compute_once, lookup_join, summarise, union_all
from blockmill.operators.ordered import exact_percentiles
from blockmill.sources.rpc import CALL_FAILED, REQUEST_KEY


def _get_hex_fields(entity: Entity) -> list[str]:
    return [field.wire for field in entity.fields if field.is_hex]


def profile_quantities(parsed_df: DataFrame) -> DataFrame:
    """Profile each hex field in the accepted responses.

    Reports totals and counts the invalid and overflowing values that 64-bit decoding coerces to 0.
    """
    fields = [
        (entity.name, name) for entity in ENTITIES for name in _get_hex_fields(entity)
    ]

    def build_indexed_values(entity: Entity, record: str) -> str:
        values = (
            f"named_struct('field', {fields.index((entity.name, name))}, 'text', {record}.`{name}`)"
            for name in _get_hex_fields(entity)
        )
        return f"array({', '.join(values)})"

    raw_values_df = deduplicate_responses(
        parsed_df.filter(IS_ACCEPTED),
        f"""concat(
            {build_indexed_values(BLOCKS, "block")},
            flatten(transform(transactions, record -> {build_indexed_values(TRANSACTIONS, "record")})),
            flatten(transform(receipts, record -> {build_indexed_values(RECEIPTS, "record")}))) AS texts""",
    ).selectExpr("inline(texts)")
    # Add a null placeholder row per field so that fields that never occur are still reported.
    all_fields_df = parsed_df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS field"
    )
    decoded_df = compute_once(
        union_all([raw_values_df, all_fields_df]),
        value=quantities.to_unsigned("text", zero_if_invalid=False),
    )
    is_valid = quantities.is_quantity("text")
    profile_df = summarise(
        decoded_df,
        ["field"],
        present="count(text)",
        invalid=f"count_if(value IS NULL AND NOT {is_valid})",
        overflowed=f"count_if(value IS NULL AND {is_valid})",
        zeros="count_if(value = 0)",
        total=amounts.total("value"),
        largest="coalesce(max(value), 0)",
    )
    entity_names = ", ".join(f"'{entity}'" for entity, _ in fields)
    field_names = ", ".join(f"'{name}'" for _, name in fields)
    return profile_df.selectExpr(
        f"array({entity_names})[field] AS entity",
        f"array({field_names})[field] AS field_name",
        "* EXCEPT (field)",
    )


def profile_schema(responses_df: DataFrame) -> DataFrame:
    """Profile the field names and JSON types of records in raw responses, including invalid ones.

    Helps diagnose rejected heights. `known` is false for fields absent from the declared schemas.
    """
    field_types = f"""transform(map_entries(record), member ->
        struct(member.key AS field_name, {documents.json_type("member.value")} AS json_type))"""

    def infer_schemas(entity: Entity, records: str) -> str:
        schema = f"named_struct('entity', '{entity.name}', 'members', {field_types})"
        return f"transform(coalesce(array_compact({records}), array()), record -> {schema})"

    record_type = "map<string,variant>"
    array_type = "array<map<string,variant>>"
    parsed_df = compute_once(
        responses_df,
        block=f"IF(block_error IS NULL, {documents.parse_document('block_body')}, NULL)",
        receipts=f"IF(receipts_error IS NULL, {documents.parse_document('receipts_body')}, NULL)",
    )
    schemas_df = deduplicate_responses(
        parsed_df,
        f"""concat(
            {infer_schemas(BLOCKS, f"array({documents.get_field('block', '.result', record_type)})")},
            {infer_schemas(TRANSACTIONS, documents.get_field("block", ".result.transactions", array_type))},
            {infer_schemas(RECEIPTS, documents.get_field("receipts", ".result", array_type))}) AS shapes""",
    )
    # There are few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts_df = summarise(
        schemas_df.selectExpr("requested_number", "inline(shapes)"),
        ["entity", "members"],
        records="count(*)",
        first_number="min(requested_number)",
        last_number="max(requested_number)",
    )
    schema_counts_df = scratch.store(schema_counts_df)
    field_counts_df = summarise(
        schema_counts_df.selectExpr("* EXCEPT (members)", "inline(members)"),
        ["entity", "field_name", "json_type"],
        occurrences="sum(records)",
        first_number="min(first_number)",
        last_number="max(last_number)",
    )
    known_fields = ", ".join(
        f"'{entity.name}.{field.wire}'"
        for entity in ENTITIES
        for field in entity.wire_fields
    )
    totals_df = summarise(schema_counts_df, ["entity"], records="sum(records)")
    return lookup_join(field_counts_df, totals_df, ["entity"]).selectExpr(
        "entity",
        "field_name",
        "json_type",
        "occurrences",
        "records",
        "first_number",
        "last_number",
        f"concat(entity, '.', field_name) IN ({known_fields}) AS known",
    )


def call_report(calls_df: DataFrame) -> DataFrame:
    """Report calls, failures, retries, bytes and successful-call latency per UTC day and method."""
    first_calls_df = summarise(calls_df, REQUEST_KEY, first_call_id="min(call_id)")
    metrics_df = calls_df.selectExpr(
        *REQUEST_KEY,
        "call_id",
        f"{times.utc_day('sent_at')} AS utc_day",
        f"{CALL_FAILED} AS failed",
        "coalesce(octet_length(call_body), 0) AS body_bytes",
        f"IF({CALL_FAILED}, NULL, elapsed_ms) AS latency",
    )
    histogram_df = summarise(
        lookup_join(metrics_df, first_calls_df, REQUEST_KEY),
        ["utc_day", "rpc_method", "latency"],
        calls="count(*)",
        timed="count(latency)",
        failures="count_if(failed)",
        retries="count_if(call_id > first_call_id)",
        body_bytes="sum(body_bytes)",
    )
    return exact_percentiles(
        histogram_df,
        ["utc_day", "rpc_method"],
        value="latency",
        weight="timed",
        percents={"p50_ms": 50, "p95_ms": 95, "max_ms": 100},
        **{
            name: f"sum({name})"
            for name in ("calls", "failures", "retries", "body_bytes")
        },
    )
