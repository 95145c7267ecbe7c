"""Account analytics: activity, balances and retention."""

from pyspark.sql import DataFrame

from blockmill.analytics.chain import join_receipts
from blockmill.analytics.columns import FEE, GENESIS_ADDRESS, RECIPIENT, SENDER, UTC_DAY
from blockmill.functions import amounts, quantities, times
from blockmill.operators.frames import compute_once, deduplicate_by_key, summarise


def address_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate sent and received totals, counterparty counts and activity dates per address."""
    address_activity = deduplicate_by_key(
        transactions, "hash", SENDER, RECIPIENT, "value", "datetime"
    ).selectExpr(
        "stack(2, sender, recipient, true, recipient, sender, false) AS (address, other, sends)",
        "value",
        "datetime",
    )
    return summarise(
        address_activity.filter("address IS NOT NULL"),
        ["address"],
        sent="count_if(sends)",
        received="count_if(NOT sends)",
        wei_sent=amounts.total("IF(sends, value, NULL)"),
        wei_received=amounts.total("IF(sends, NULL, value)"),
        counterparties="count(DISTINCT nullif(other, address))",
        first_seen="min(datetime)",
        last_seen="max(datetime)",
        active_days=f"count(DISTINCT {times.utc_day('datetime')})",
    )


def daily_balances(
    genesis: DataFrame, transactions: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return each account's net change and closing balance for each day it paid or received funds.

    The sender always pays the fee. The value is transferred only if the transaction succeeded, and
    is credited to the recipient or, if there is none, to the created contract.
    """
    deduped_transactions = deduplicate_by_key(
        transactions, "hash", "block_hash", UTC_DAY, SENDER, RECIPIENT, "value"
    )
    receipt_columns = (
        "block_hash AS receipt_block",
        "status",
        "lower(contract_address) AS created",
        FEE,
    )
    executed = join_receipts(
        deduped_transactions,
        deduplicate_by_key(receipts, "transaction_hash", *receipt_columns),
        "inner",
    )
    transferred_wei = f"CAST(IF(status, value, 0) AS {amounts.AMOUNT})"
    ledger_entries = executed.selectExpr(
        "utc_day",
        f"""stack(2,
            sender, try_subtract(-{transferred_wei}, fee_wei), true,
            coalesce(recipient, created), {transferred_wei}, {transferred_wei} > 0
        ) AS (address, amount, counts)""",
    )
    daily_changes = summarise(
        ledger_entries.filter("counts AND address IS NOT NULL"),
        ["address", "utc_day"],
        change_wei=amounts.sum_or_null("amount"),
    )
    # Rows are pre-aggregated to one per account and day, so hot accounts don't skew the window.
    running_total = amounts.sum_or_null(
        "change_wei", "OVER (PARTITION BY address ORDER BY utc_day)"
    )
    return daily_changes.join(
        _get_opening_balances(genesis), "address", "left"
    ).selectExpr(
        *daily_changes.columns,
        f"try_add(IF(funded, opening, 0), {running_total}) AS balance_wei",
    )


def _get_opening_balances(genesis: DataFrame) -> DataFrame:
    hex_digits = f"nullif({quantities.hex_digits('balance', 256)}, '')"
    allocations = compute_once(genesis, **amounts.split_limbs(hex_digits)).selectExpr(
        f"{GENESIS_ADDRESS} AS address",
        f"IF({quantities.is_quantity('balance')}, {amounts.limbs_to_amount()}, 0) AS amount",
    )
    return summarise(
        allocations, ["address"], opening=amounts.sum_or_null("amount"), funded="true"
    )


def weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by each sender's first active week."""
    sender_weeks = transactions.selectExpr(
        SENDER, f"{times.utc_week('datetime')} AS week"
    ).distinct()
    # In both windows, each partition has at most one row per week.
    cohort_activity = sender_weeks.selectExpr(
        "week", "min(week) OVER (PARTITION BY sender) AS cohort_week"
    ).selectExpr(
        "cohort_week", "int(datediff(`week`, cohort_week) div 7) AS weeks_later"
    )
    return (
        summarise(
            cohort_activity, ["cohort_week", "weeks_later"], active_senders="count(*)"
        )
        .selectExpr(
            "*", "max(active_senders) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr("*", "active_senders / cohort_size AS retention")
    )
