"""Sessionize transactions into bursts per sender, extending or merging them on late data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill import scratch
from blockmill.analytics.columns import RECIPIENT, SENDER
from blockmill.functions import amounts, times
from blockmill.operators.frames import summarise
from blockmill.operators.ordered import with_island_start
from blockmill.sinks.table import BucketedTable, BucketSpec
from blockmill.streaming.runner import StreamSettings, start

_DAYS_PER_BUCKET = 7


def find_bursts(transactions: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Group deduplicated transactions into bursts, splitting at gaps over `max_pause_seconds`."""
    events = transactions.selectExpr("*", "unix_micros(datetime) AS moment")
    islands = with_island_start(
        events, ["sender"], ["moment", "hash"], max_pause_seconds * 10**6
    )
    return summarise(
        islands,
        ["sender", "island_start"],
        burst_start="min(datetime)",
        burst_end="max(datetime)",
        transactions="count(*)",
        recipients="count(DISTINCT recipient)",
        value_wei=amounts.total("value"),
    ).drop("island_start")


@dataclass(frozen=True)
class BurstTracker:
    """Maintains the `bursts` table and a narrow transaction history used to recompute it.

    Session windows can't be reopened once a watermark has passed, so state is stored in tables.
    Each micro-batch recomputes only the bursts close in time to its rows.
    """

    spark: SparkSession
    folder: str
    max_pause_seconds: int = 60

    @property
    def bursts(self) -> BucketedTable:
        schema = (
            "sender string, burst_start timestamp, burst_end timestamp, transactions bigint, "
            "recipients bigint, value_wei decimal(38,0)"
        )
        bucket_spec = BucketSpec.by_time("burst_end", _DAYS_PER_BUCKET)
        return BucketedTable(self.spark, f"{self.folder}/bursts", schema, bucket_spec)

    @property
    def _history(self) -> BucketedTable:
        schema = "hash string, sender string, recipient string, datetime timestamp, value decimal(20,0)"
        bucket_spec = BucketSpec.by_time("datetime", _DAYS_PER_BUCKET)
        return BucketedTable(self.spark, f"{self.folder}/history", schema, bucket_spec)

    def start(
        self, transactions: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        timestamped = transactions.filter("datetime IS NOT NULL")
        events = timestamped.selectExpr("hash", SENDER, RECIPIENT, "datetime", "value")
        return start(events, lambda batch_df, _: self._update(batch_df), settings)

    def _update(self, batch_df: DataFrame) -> None:
        min_timestamp = batch_df.selectExpr("min(unix_seconds(datetime))").first()[0]
        if min_timestamp is None:
            return
        self._history.append_new(batch_df, ["hash"])
        affected_bursts, buckets = self._bursts_near(batch_df, min_timestamp)
        burst_events = (
            _explode_by_hour(self._history.read(buckets), "datetime", "datetime")
            .join(
                _explode_by_hour(affected_bursts, "burst_start", "burst_end"),
                ["sender", "hour"],
            )
            .filter("datetime BETWEEN burst_start AND burst_end")
        )
        events = batch_df.unionByName(burst_events.select(*batch_df.columns)).distinct()
        self.bursts.replace(
            affected_bursts, scratch.store(find_bursts(events, self.max_pause_seconds))
        )

    def _bursts_near(
        self, batch_df: DataFrame, min_timestamp: int
    ) -> tuple[DataFrame, set[int]]:
        """Return the stored bursts that new rows may extend, and their history buckets."""
        max_gap = f"INTERVAL {self.max_pause_seconds} SECONDS"
        exploded = _explode_by_hour(
            batch_df, f"datetime - {max_gap}", f"datetime + {max_gap}"
        )
        hours = exploded.select("sender", "hour").distinct()
        recent = self.bursts.read_from(
            f"timestamp_seconds({min_timestamp}) - {max_gap}"
        )
        candidates = _explode_by_hour(recent, "burst_start", "burst_end").join(
            hours, hours.columns, "left_semi"
        )
        first_bucket, last_bucket = map(
            self._history.buckets.template.format, ("burst_start", "burst_end")
        )
        affected_bursts, buckets = scratch.store_and_observe(
            candidates.select("sender", "burst_start", "burst_end").distinct(),
            f"flatten(collect_set(sequence({first_bucket}, {last_bucket})))",
        )
        return affected_bursts, set(buckets)


def _explode_by_hour(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    """Explode each time range into one row per `hour`, a join key that bins the range join."""
    first, last = (
        times.period_number(expr, times.SECONDS_PER_HOUR)
        for expr in (start_expr, end_expr)
    )
    return df.selectExpr("*", f"explode(sequence({first}, {last})) AS hour")
