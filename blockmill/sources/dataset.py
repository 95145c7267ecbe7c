"""A directory of Parquet tables, each named `<table>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blockmill.entities import (
    BLOCKS,
    ENTITIES,
    INVOCATION_ID_COLUMN,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
)
from blockmill.filesystem import SharedPath
from blockmill.session import configure
from blockmill.sinks.table import HEIGHT_BUCKET, list_buckets

Tables = Mapping[Entity, DataFrame]

RUN_SCHEMA = (
    "run_id bigint, started_at timestamp, start_setting string, count_setting string"
)
RESPONSE_SCHEMA = (
    "run_id bigint, requested_number bigint, fetched_at timestamp, block_body string, "
    "block_error string, receipts_body string, receipts_error string"
)
CALL_SCHEMA = (
    "call_id bigint, run_id bigint, requested_number bigint, rpc_method string, "
    "sent_at timestamp, elapsed_ms bigint, call_body string, call_error string"
)
FILE_WRITE_SCHEMA = "write_id bigint, run_id bigint, written_at timestamp, file_path string, file_text string"
GENESIS_SCHEMA = "address string, balance string"
POLL_SCHEMA = "poll_id bigint, polled_at timestamp, poll_body string, poll_error string"
POLLED_ANSWER_SCHEMA = (
    "requested_number bigint, poll_id bigint, block_body string, block_error string, "
    "receipts_body string, receipts_error string"
)
REVIEW_SCHEMA = "label_id bigint, address string, labelled_at timestamp, verdict string"


class Dataset:
    """Reads the tables in a directory, such as a warehouse, with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def table(self, entity: Entity) -> DataFrame:
        df = self._read(entity.table, f"{entity.schema}, {INVOCATION_ID_COLUMN} string")
        return df.selectExpr(*entity.columns, INVOCATION_ID_COLUMN)

    def top_of(self, entity: Entity, row_count: int) -> DataFrame:
        """Return a superset of the top `row_count` rows by height, pruning buckets if possible."""
        buckets = list_buckets(SharedPath(self.spark, self.path(entity.table)))
        df = self._read(entity.table, f"{entity.schema}, {INVOCATION_ID_COLUMN} string")
        num_buckets = 1
        while num_buckets < len(buckets):
            top_df = df.filter(f"{HEIGHT_BUCKET} >= {buckets[-num_buckets]}")
            if top_df.limit(row_count).count() == row_count:
                return top_df
            num_buckets *= 2
        return df

    @property
    def tables(self) -> Tables:
        return {entity: self.table(entity) for entity in ENTITIES}

    @property
    def blocks(self) -> DataFrame:
        return self.table(BLOCKS)

    @property
    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS)

    @property
    def receipts(self) -> DataFrame:
        return self.table(RECEIPTS)

    @property
    def runs(self) -> DataFrame:
        """One row per indexer run, with the raw START and COUNT settings."""
        return self._read("ingest_runs", RUN_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """The block and receipts RPC responses for each run and height."""
        return self._read("rpc_responses", RESPONSE_SCHEMA)

    @property
    def calls(self) -> DataFrame:
        """One row per RPC request, including retries."""
        return self._read("rpc_calls", CALL_SCHEMA)

    @property
    def file_writes(self) -> DataFrame:
        """One row per file write in the landing directory."""
        return self._read("landing_files", FILE_WRITE_SCHEMA)

    @property
    def genesis(self) -> DataFrame:
        """The account balances allocated at genesis."""
        return self._read("genesis_alloc", GENESIS_SCHEMA)

    @property
    def polls(self) -> DataFrame:
        """One row per poll for the node's latest block height."""
        return self._read("head_polls", POLL_SCHEMA)

    @property
    def polled_answers(self) -> DataFrame:
        """The polled node's responses for each height, effective from a given poll."""
        return self._read("head_responses", POLLED_ANSWER_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """One row per manual review verdict on an address."""
        return self._read("sender_labels", REVIEW_SCHEMA)
