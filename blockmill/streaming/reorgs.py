"""Reorg alerts for heights whose block changed between consecutive runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill.ingest.responses import IS_ACCEPTED, RESPONSE_KEY, parse_responses
from blockmill.operators.frames import lookup_join
from blockmill.operators.ordered import with_previous
from blockmill.sinks.table import BucketedTable, BucketSpec
from blockmill.streaming.runner import StreamSettings, start


def find_reorgs(observations: DataFrame) -> DataFrame:
    """Return observations whose block hash differs from the previous run's at the same height."""
    lagged = with_previous(
        observations, ["requested_number"], ["run_id"], "hash", "listed"
    )
    return lagged.filter("hash != previous.hash").selectExpr(
        "requested_number",
        "run_id",
        "previous.run_id AS previous_run_id",
        "previous.hash AS old_hash",
        "hash AS new_hash",
        "bigint(array_size(array_except(previous.listed, listed))) AS dropped_transactions",
        "bigint(array_size(array_except(listed, previous.listed))) AS added_transactions",
    )


@dataclass(frozen=True)
class ReorgMonitor:
    """Maintains the `alerts` table and a history of the block observed per run and height.

    A late-arriving run can add, change or retract an alert, so each micro-batch replaces all
    alerts for the heights it contains.
    """

    spark: SparkSession
    folder: str

    @property
    def alerts(self) -> BucketedTable:
        return self._table(
            "alerts",
            "previous_run_id bigint, old_hash string, new_hash string, "
            "dropped_transactions bigint, added_transactions bigint",
        )

    @property
    def _sightings(self) -> BucketedTable:
        return self._table("sightings", "hash string, listed array<string>")

    def _table(self, name: str, columns_ddl: str) -> BucketedTable:
        schema = f"requested_number bigint, run_id bigint, {columns_ddl}"
        bucket_spec = BucketSpec.by_height("requested_number")
        return BucketedTable(self.spark, f"{self.folder}/{name}", schema, bucket_spec)

    def start(self, responses: DataFrame, settings: StreamSettings) -> StreamingQuery:
        accepted = parse_responses(responses).filter(IS_ACCEPTED)
        observations = accepted.selectExpr(
            *RESPONSE_KEY, "block.hash", "transactions.hash AS listed"
        )
        return start(observations, lambda batch_df, _: self._update(batch_df), settings)

    def _update(self, observations: DataFrame) -> None:
        buckets = self._sightings.append_new(observations, RESPONSE_KEY)
        heights = observations.select("requested_number").distinct()
        history = lookup_join(
            self._sightings.read(buckets), heights, heights.columns, "left_semi"
        )
        self.alerts.replace_within(buckets, heights, find_reorgs(history))
