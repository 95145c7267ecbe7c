"""Analytics queries: fees, accounts, contracts, tokens, the payment graph and estimates."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.analytics import accounts, chain, contracts, estimates, payments, tokens
from blockmill.sinks.table import write_sorted
from blockmill.sources.dataset import Dataset


def enriched_transactions(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Build the denormalised transaction table with status, block producer and exact fees."""
    enriched = chain.enrich_transactions(Dataset(spark, data_dir).tables)
    sort_keys = ["block_number", "hash"]
    return write_sorted(
        enriched, target or scratch.new_path(spark, "enriched"), sort_keys
    )


def daily_chain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals of blocks, transactions, senders, value, failures and fees."""
    return chain.daily_totals(Dataset(spark, data_dir).tables)


def block_tip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's gas-weighted tip percentiles, which wallets use to suggest fees."""
    dataset = Dataset(spark, data_dir)
    return chain.tip_percentiles(dataset.blocks, dataset.receipts)


def rolling_block_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion at each block over a rolling window of 20 block heights."""
    return chain.rolling_congestion(Dataset(spark, data_dir).blocks)


def top_gas_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten recipients by gas used."""
    return chain.daily_top_gas_consumers(Dataset(spark, data_dir).receipts)


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each address by active period, value transferred and number of counterparties."""
    return accounts.address_profiles(Dataset(spark, data_dir).transactions)


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily native coin balances per account from genesis funds, transfers and fees."""
    dataset = Dataset(spark, data_dir)
    return accounts.daily_balances(
        dataset.genesis, dataset.transactions, dataset.receipts
    )


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new senders."""
    return accounts.weekly_retention(Dataset(spark, data_dir).transactions)


def method_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise call counts, distinct callers, outcomes and gas usage per contract method."""
    dataset = Dataset(spark, data_dir)
    return contracts.method_statistics(dataset.transactions, dataset.receipts)


def contract_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deployed contracts with their creators and subsequent usage."""
    dataset = Dataset(spark, data_dir)
    return contracts.deployments(dataset.transactions, dataset.receipts)


def event_logs(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Build a table of events that can be searched by contract and topic."""
    events = tokens.events(Dataset(spark, data_dir).receipts)
    sort_keys = ["block_number", "transaction_hash", "log_position"]
    return write_sorted(events, target or scratch.new_path(spark, "events"), sort_keys)


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fungible token transfers with exact 256-bit amounts."""
    return tokens.fungible_transfers(Dataset(spark, data_dir).receipts)


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact balance per holder and fungible token."""
    return tokens.fungible_balances(Dataset(spark, data_dir).receipts)


def token_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect token swaps by pool and transaction, with their amounts and price."""
    return tokens.swaps(Dataset(spark, data_dir).receipts)


def nft_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each NFT."""
    return tokens.unique_token_owners(Dataset(spark, data_dir).receipts)


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into connected components of the payment graph."""
    return payments.clusters(_read_payments(spark, data_dir))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank addresses by their PageRank in the payment graph."""
    return payments.compute_pagerank(_read_payments(spark, data_dir))


def genesis_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's distance in payment hops from the nearest genesis account."""
    genesis = Dataset(spark, data_dir).genesis
    return payments.distance_from_genesis(genesis, _read_payments(spark, data_dir))


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account's first funder back to its root to detect account farms."""
    return payments.funding_trees(_read_payments(spark, data_dir))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active address counts."""
    return estimates.active_addresses(Dataset(spark, data_dir).transactions)


def approx_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the gas price paid per transaction type."""
    return estimates.gas_price_quantiles(Dataset(spark, data_dir).receipts)


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that receive at least 0.5% of all transactions."""
    return estimates.heavy_hitter_recipients(Dataset(spark, data_dir).transactions)


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contracts with similar sets of callers."""
    return estimates.contract_caller_similarity(Dataset(spark, data_dir).transactions)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return payments.successful_payments(dataset.transactions, dataset.receipts)
