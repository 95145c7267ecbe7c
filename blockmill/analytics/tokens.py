"""Events, token transfers and balances, decoded from the JSON logs in receipts."""

from pyspark.sql import DataFrame

from blockmill.analytics.columns import SENDER
from blockmill.functions import amounts, documents, quantities
from blockmill.functions.binding import let
from blockmill.operators.frames import compute_once, summarise

# The topic of Transfer(address,address,uint256), shared by the ERC-20 and ERC-721 standards.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ZERO_ADDRESS = "0x" + "0" * 40

_LOG_KEY = ["transaction_hash", "log_position"]
_LOG_SCHEMA_TEMPLATE = (
    "address {text}, data {text}, logIndex {text}, removed {flag}, topics array<{text}>"
)
_WORD_DIGITS = 64


def events(receipts: DataFrame) -> DataFrame:
    """Return one row per log, with its address, topics and data as lowercase columns."""
    log_index = quantities.to_unsigned("log_index", zero_if_invalid=False)
    flattened_logs = _extract_logs(receipts).selectExpr(
        *_LOG_KEY,
        "block_number",
        "datetime",
        f"try_cast({log_index} AS bigint) AS log_index",
        "lower(address) AS address",
        *(f"lower(get(topics, {index})) AS topic{index}" for index in range(4)),
        "lower(data) AS log_data",
        "removed IS TRUE AS removed",
    )
    return flattened_logs.dropDuplicates(_LOG_KEY)


def fungible_transfers(receipts: DataFrame) -> DataFrame:
    """Return each ERC-20 transfer, with its exact amount as a decimal string."""
    return compute_once(
        _extract_fungible_transfers(receipts), amount=amounts.limbs_to_decimal_string()
    ).select(
        *_LOG_KEY,
        "block_number",
        "datetime",
        "token",
        "from_address",
        "to_address",
        "amount",
    )


def fungible_balances(receipts: DataFrame) -> DataFrame:
    """Return exact non-zero ERC-20 balances per holder. Gaps in history can make them negative."""
    ledger_entries = _extract_fungible_transfers(receipts).selectExpr(
        "token",
        "block_number",
        *amounts.LIMBS,
        """stack(2,
            to_address, IF(to_address = from_address, 0, 1),
            nullif(from_address, to_address), -1
        ) AS (holder, sign)""",
    )
    holdings = summarise(
        ledger_entries.filter(f"holder != '{ZERO_ADDRESS}'"),
        ["token", "holder"],
        transfers="count(*)",
        last_block="max(block_number)",
        **{limb: amounts.total(f"sign * {limb}") for limb in amounts.LIMBS},
    )
    return (
        compute_once(holdings, balance=amounts.limbs_to_decimal_string())
        .filter("balance != '0'")
        .select("token", "holder", "balance", "transfers", "last_block")
    )


def swaps(receipts: DataFrame) -> DataFrame:
    """Detect swaps: pools with exactly one net token inflow and one net outflow in a transaction.

    Amounts are exact, and `price` is the pool's output amount per unit of input.
    """
    transfers = _extract_fungible_transfers(
        receipts.filter("array_size(logs) > 1"), "sender"
    )
    # One shuffle serves both aggregations. Each key is small, as its deduplicated transfers
    # came from a single receipt row.
    transfers = transfers.repartition("transaction_hash")
    receipt_columns = ["transaction_hash", "block_number", "datetime", "sender"]
    ledger_entries = transfers.selectExpr(
        "*", "stack(2, to_address, 1, from_address, -1) AS (pool, sign)"
    )
    limb_totals = summarise(
        ledger_entries.filter(f"pool != '{ZERO_ADDRESS}' AND NOT pool <=> sender"),
        [*receipt_columns, "pool", "token"],
        **{limb: amounts.total(f"sign * {limb}") for limb in amounts.LIMBS},
    )
    net_flows = compute_once(
        limb_totals, flow=amounts.limbs_to_decimal_string()
    ).filter("flow != '0'")
    candidate_swaps = summarise(
        net_flows.selectExpr(
            "*", "startswith(flow, '-') AS gave", "ltrim('-', flow) AS amount"
        ),
        [*receipt_columns, "pool"],
        is_swap="count(*) = 2 AND count_if(gave) = 1",
        taken="min(struct(gave, token, amount))",
        given="max(struct(gave, token, amount))",
    )
    return candidate_swaps.filter("is_swap").selectExpr(
        "transaction_hash",
        "pool",
        "block_number",
        "datetime",
        "sender AS trader",
        "taken.token AS token_in",
        "taken.amount AS amount_in",
        "given.token AS token_out",
        "given.amount AS amount_out",
        "double(given.amount) / double(taken.amount) AS price",
    )


def unique_token_owners(receipts: DataFrame) -> DataFrame:
    """Return the owner of each ERC-721 token, excluding tokens burnt by their latest transfer."""
    sort_key = "struct(block_number, transaction_index, transaction_hash, log_position)"
    transfers = _filter_transfer_logs(
        receipts, "array_size(topics) = 4", "lower(topics[3]) AS token_id"
    )
    tokens = summarise(
        transfers.dropDuplicates(_LOG_KEY),
        ["token", "token_id"],
        last_move=f"max_by(struct(to_address, block_number, datetime), {sort_key})",
        moves="count(*)",
        minted=f"bool_or(from_address = '{ZERO_ADDRESS}')",
    )
    return tokens.filter(f"last_move.to_address != '{ZERO_ADDRESS}'").selectExpr(
        "token",
        "token_id",
        "last_move.to_address AS holder",
        "last_move.block_number AS acquired_block",
        "last_move.datetime AS acquired_at",
        "moves",
        "minted",
    )


def _extract_logs(receipts: DataFrame) -> DataFrame:
    """Explode and parse logs, keeping string fields verbatim. Missing or mistyped fields are null.

    Logs are parsed map-side, so deduplication doesn't shuffle the raw JSON.
    """
    receipt_columns = [
        "transaction_hash",
        "block_number",
        "transaction_index",
        "datetime",
        "sender",
    ]
    receipts_with_sender = receipts.selectExpr("*", SENDER)
    raw_logs = receipts_with_sender.selectExpr(
        *receipt_columns, "posexplode(logs) AS (log_position, text)"
    )
    fast_parse_expr = documents.parse_object(
        "text", _LOG_SCHEMA_TEMPLATE.format(text="string", flag="boolean")
    )
    string_fields = "concat(array(log.address, log.data, log.logIndex), log.topics)"
    log_struct = f"""IF(
        forall({string_fields}, item -> {documents.is_surely_string("item")}),
        struct(log.address, log.data, log.logIndex, log.removed, log.topics),
        {_parse_log_strictly("text")})"""
    return compute_once(raw_logs, log=fast_parse_expr).selectExpr(
        *receipt_columns,
        "log_position",
        f"inline(array({log_struct})) AS (address, data, log_index, removed, topics)",
    )


def _parse_log_strictly(json_expr: str) -> str:
    schema = f"struct<{_LOG_SCHEMA_TEMPLATE.format(text='variant', flag='variant')}>"
    variant_fields = documents.get_field(
        documents.parse_document(json_expr), sql_type=schema
    )
    typed_struct = f"""struct(
        {documents.as_string("sent.address")} AS address,
        {documents.as_string("sent.data")} AS data,
        {documents.as_string("sent.logIndex")} AS logIndex,
        {documents.as_boolean("sent.removed")} AS removed,
        transform(sent.topics, topic -> {documents.as_string("topic")}) AS topics)"""
    return let("sent", variant_fields, typed_struct)


def _filter_transfer_logs(
    receipts: DataFrame, condition: str, *extra_columns: str
) -> DataFrame:
    """Return valid Transfer logs that match `condition`, from successful receipts only."""
    is_valid_transfer = f"""address IS NOT NULL AND removed IS NOT TRUE
        AND lower(get(topics, 0)) = '{TRANSFER_TOPIC}'
        AND forall(topics, topic -> {quantities.is_hex_data("topic", _WORD_DIGITS)})"""
    transfers = _extract_logs(receipts.filter("status")).filter(
        f"{condition} AND {is_valid_transfer}"
    )
    return transfers.selectExpr(
        *_LOG_KEY,
        "block_number",
        "transaction_index",
        "datetime",
        "lower(address) AS token",
        "concat('0x', lower(right(topics[1], 40))) AS from_address",
        "concat('0x', lower(right(topics[2], 40))) AS to_address",
        *extra_columns,
    )


def _extract_fungible_transfers(receipts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated ERC-20 transfers, with each amount split into limbs."""
    has_amount = (
        f"array_size(topics) = 3 AND {quantities.is_hex_data('data', _WORD_DIGITS)}"
    )
    transfers = _filter_transfer_logs(
        receipts, has_amount, "substr(data, 3) AS digits", *extra_columns
    )
    return compute_once(
        transfers.dropDuplicates(_LOG_KEY), **amounts.split_limbs("digits")
    )
