"""Test approximate aggregations against exact results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from blockmill.analytics import estimates
from tests.support.chain import U64_MAX, at, make_dataframe
from tests.support.comparing import collect_sorted_rows


def read_table_rows(dataset_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{dataset_dir}/{table}.parquet").to_pylist()


def assert_quantiles_are_close(row, prices: list) -> None:
    assert (row.receipts, row.min_price, row.max_price) == (
        len(prices),
        min(prices),
        max(prices),
    )
    for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        assert row[column] in prices
        assert sum(price < row[column] for price in prices) <= (quantile + 0.002) * len(
            prices
        )
        assert sum(price <= row[column] for price in prices) >= (
            quantile - 0.002
        ) * len(prices)


def assert_heavy_hitters_are_close(
    estimated_counts: dict[str, int], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for address, estimate in estimated_counts.items():
        assert exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= 0.0005 * total


def test_active_address_counts_are_accurate_in_sketch_estimation_mode(spark):
    transactions_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "timestamp_seconds(id div 100000 * 4 * 86400) AS datetime",
        "string(id) AS from_address",
        "'hub' AS to_address",
    )
    result = [
        row[1:]
        for row in collect_sorted_rows(estimates.active_addresses(transactions_df))
    ]
    expected = [(1e5, 1e5, 1e5), (1e5, 2e5, 2e5), (1e5, 2e5, 3e5)]
    assert result == [pytest.approx(row, rel=0.03) for row in expected]


def test_quantiles_of_64_bit_prices_are_observed_values(spark):
    rng = random.Random(1)
    prices = [rng.randrange(U64_MAX) for _ in range(100_000)]
    schema = "datetime timestamp, tx_type bigint, effective_gas_price decimal(20,0)"
    receipts_df = make_dataframe(spark, schema, [(at(0), 2, price) for price in prices])
    assert_quantiles_are_close(
        estimates.gas_price_quantiles(receipts_df).first(), prices
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = Counter({"hub": 130_000, "heavy": 2_000, "light": 1_599})
    exact_counts.update(map(str, range(400_000 - exact_counts.total())))
    recipients = [(address,) for address in exact_counts.elements()]
    random.Random(2).shuffle(recipients)
    heavy_hitters_df = estimates.heavy_hitter_recipients(
        make_dataframe(spark, "to_address string", recipients)
    )
    assert_heavy_hitters_are_close(dict(heavy_hitters_df.collect()), exact_counts)
