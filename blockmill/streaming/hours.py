"""Hourly transaction totals, recomputed when late data arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill.analytics.columns import SENDER
from blockmill.functions import amounts, times
from blockmill.operators.frames import lookup_join, summarise
from blockmill.sinks.table import BucketedTable, BucketSpec
from blockmill.streaming.runner import StreamSettings, start

_BUCKETS = BucketSpec.by_time("hour_start", days=7)


@dataclass(frozen=True)
class HourlyTotals:
    """Maintains the `hours` table and a narrow, deduplicated transaction history.

    Deduplicating arbitrarily late rows requires keeping every hash. A table does that more cheaply
    than a state store, and each micro-batch reads only the buckets its rows fall into.
    """

    spark: SparkSession
    folder: str

    @property
    def hours(self) -> BucketedTable:
        schema = (
            "hour_start timestamp, transactions bigint, creations bigint, senders bigint, "
            "value_wei decimal(38,0), max_gas_price decimal(20,0)"
        )
        return BucketedTable(self.spark, f"{self.folder}/hours", schema, _BUCKETS)

    @property
    def _history(self) -> BucketedTable:
        schema = (
            "hash string, hour_start timestamp, sender string, creates boolean, "
            "value decimal(20,0), gas_price decimal(20,0)"
        )
        return BucketedTable(self.spark, f"{self.folder}/history", schema, _BUCKETS)

    def start(
        self, transactions: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        events = transactions.filter("datetime IS NOT NULL").selectExpr(
            "hash",
            f"{times.utc_hour('datetime')} AS hour_start",
            SENDER,
            "to_address IS NULL AS creates",
            "value",
            "gas_price",
        )
        return start(events, lambda batch_df, _: self._update(batch_df), settings)

    def _update(self, batch_df: DataFrame) -> None:
        buckets = self._history.append_new(batch_df, ["hash"])
        affected_hours = batch_df.select("hour_start").distinct()
        totals = summarise(
            lookup_join(
                self._history.read(buckets),
                affected_hours,
                affected_hours.columns,
                "left_semi",
            ),
            ["hour_start"],
            transactions="count(*)",
            creations="count_if(creates)",
            senders="count(DISTINCT sender)",
            value_wei=amounts.total("value"),
            max_gas_price="max(gas_price)",
        )
        self.hours.replace_within(buckets, affected_hours, totals)
