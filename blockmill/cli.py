"""CLI entry point: `python -m blockmill <command>`, or `spark-submit blockmill/__main__.py`."""

import argparse
import inspect
import logging
import os
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blockmill.entities import ARRIVAL_ORDER_COLUMN, BLOCKS
from blockmill.filesystem import SharedPath
from blockmill.ingest import indexer
from blockmill.ingest.backfill import create_backfill
from blockmill.ingest.responses import DecodeRules
from blockmill.ingest.run_log import RunLog
from blockmill.plans import catalog
from blockmill.session import build_session
from blockmill.sinks.landing import Landing
from blockmill.sinks.warehouse import Warehouse
from blockmill.sources import files, rpc, runs
from blockmill.sources.chain_head import HeadReader
from blockmill.sources.dataset import RESPONSE_SCHEMA, Dataset
from blockmill.sources.node import Node
from blockmill.sources.recorded import RecordedCalls, RecordedResponses
from blockmill.streaming import loading
from blockmill.streaming.follower import ChainFollower
from blockmill.streaming.runner import StreamSettings, watch_parquet
from blockmill.warehouse import export, load, repair
from blockmill.warehouse.data_tests import run_data_tests

DATA_TESTS_FAILED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blockmill").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or 0
    except runs.InvalidRunError as error:
        parser.error(str(error))


def _index(spark: SparkSession, args: Namespace) -> None:
    """Fetch a range of heights and land it as typed JSON records."""
    source = _create_source(spark, args)
    landing = _create_landing(spark, args)
    counts = indexer.index_range(
        source,
        landing,
        args.start,
        args.count,
        args.run_id,
        _build_decode_rules(args),
        _create_run_log(spark, args),
    )
    print(
        f"Processed {counts.blocks} blocks, {counts.transactions} transactions and "
        f"{counts.receipts} receipts; rejected {counts.rejected} heights"
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Index a large range in chunks. Rerun the command to resume after an interruption."""
    source = _create_source(spark, args)
    landing = _create_landing(spark, args)
    run_log = _create_run_log(spark, args)
    backfill = create_backfill(
        source,
        landing,
        args.start,
        args.count,
        args.portion_size,
        args.run_id,
        _build_decode_rules(args),
        run_log,
    )
    backfill.run()
    backfill.progress().groupBy("state").count().show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the landing folder into the three tables."""
    landing_files = _read_landing_files(spark, args)
    loaders = {
        "rebuild": load.rebuild,
        "upsert": load.upsert,
        "incremental": load.load_incrementally,
    }
    loaders[args.mode](
        landing_files, Warehouse(spark, args.warehouse), args.invocation_id
    )


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests, and exit with status 1 if any fails."""
    report = run_data_tests(Warehouse(spark, args.warehouse), args.invocation_id)
    report.results.orderBy("passed", "table_name", "column_name", "test_name").show(
        truncate=False
    )
    return DATA_TESTS_FAILED if report.failed else 0


def _build(spark: SparkSession, args: Namespace) -> int:
    """Load, then test."""
    _load(spark, args)
    return _test(spark, args)


def _run(spark: SparkSession, args: Namespace) -> int:
    """Index, load, then test."""
    _index(spark, args)
    return _build(spark, args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream landing files or Parquet response files into the tables as they arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _build_stream_settings(args)
    if args.responses:
        stream = watch_parquet(spark, args.responses, RESPONSE_SCHEMA)
        query = loading.ingest_responses(
            stream, warehouse, settings, _build_decode_rules(args)
        )
    else:
        query = loading.load_folder(
            args.landing, warehouse, settings, args.line_per_record
        )
    query.awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream a node's latest blocks into the tables, rolling back on chain reorgs."""
    node = _create_node(args)
    _, start, _ = runs.single_run(spark, 0, args.start, None).first()
    reader = HeadReader(node.connect, start, args.recheck, args.batch_size)
    follower = ChainFollower(
        Warehouse(spark, args.warehouse), _build_decode_rules(args)
    )
    follower.follow_node(reader, node, _build_stream_settings(args))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate rows, restore block timestamps, or remove stale forks, in place."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.fault == "repeats":
        changes = repair.remove_duplicates(warehouse)
    elif args.fault == "times":
        changes = repair.restore_block_times(warehouse, warehouse.table(BLOCKS).read())
    else:
        changes = repair.remove_stale_forks(warehouse)
    _write_or_show(changes, args)


def _tidy(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that streaming writes leave in the tables."""
    warehouse = Warehouse(spark, args.warehouse)
    compacted_buckets = warehouse.for_each(
        lambda entity: warehouse.table(entity).merge_small_files()
    )
    print(f"Rewrote {sum(map(len, compacted_buckets))} buckets")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a landing folder's files into larger files in another folder."""
    target = Landing(spark, args.target)
    export.compact(_read_landing_files(spark, args), target)
    export.summarise_packed_files(target).orderBy("entity", "block_bucket").show(
        truncate=False
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the tables to another folder in the landing format."""
    tables = Warehouse(spark, args.warehouse).read()
    export.export_tables(tables, Landing(spark, args.target), args.compression)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a warehouse or another folder of tables."""
    query = catalog.get_queries()[args.name]
    if args.output and "target" in inspect.signature(query).parameters:
        query(spark, args.warehouse, target=args.output)
    else:
        _write_or_show(query(spark, args.warehouse), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on raw_blocks, raw_transactions and raw_receipts."""
    if args.heights:
        tables = Warehouse(spark, args.warehouse).read(tuple(args.heights))
    else:
        tables = Dataset(spark, args.warehouse).tables
    for entity, table in tables.items():
        table.drop(ARRIVAL_ORDER_COLUMN).createOrReplaceTempView(entity.table)
    _write_or_show(spark.sql(args.statement), args)


def _create_node(args: Namespace) -> Node:
    if not args.node_url:
        raise SystemExit("Give the node's address with --node-url or RPC_URL")
    return Node.at(
        args.node_url,
        args.timeout,
        tasks=args.tasks,
        max_tries=args.max_tries,
        answers_folder=args.answers,
    )


def _create_source(
    spark: SparkSession, args: Namespace
) -> rpc.ResponseSource | rpc.Endpoint:
    if not args.recorded:
        return _create_node(args)
    if args.run_id is None:
        raise SystemExit("--recorded needs the --run-id whose answers to use")
    recorded = Dataset(spark, args.recorded)
    if args.run_log:
        return RecordedCalls(recorded.calls, args.max_tries)
    return RecordedResponses(recorded.responses)


def _create_run_log(spark: SparkSession, args: Namespace) -> RunLog | None:
    return RunLog(spark, args.run_log) if args.run_log else None


def _create_landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing(spark, args.landing, args.file_per_record)


def _read_landing_files(spark: SparkSession, args: Namespace) -> DataFrame:
    # Fail on a missing folder: treating a mistyped path as empty input would truncate the tables.
    if not SharedPath(spark, args.landing).exists():
        raise SystemExit(f"The landing folder {args.landing} doesn't exist")
    return files.read_folder(spark, args.landing, args.line_per_record)


def _build_decode_rules(args: Namespace) -> DecodeRules:
    return DecodeRules(
        optional_fields=frozenset(args.optional),
        zero_if_invalid=not args.null_if_invalid,
        borrow_first_time=not args.null_if_no_block,
    )


def _build_stream_settings(args: Namespace) -> StreamSettings:
    checkpoint = f"{args.warehouse}/checkpoints/{args.command}"
    return StreamSettings(checkpoint, None if args.once else args.interval)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    fetch_options = [
        _start_option,
        _range_options,
        _node_options,
        _rule_options,
        _landing_option,
    ]
    build_options = [
        _warehouse_option,
        _mode_option,
        _layout_option,
        _invocation_option,
    ]
    streaming_options = [_warehouse_option, _rule_options, _trigger_options]
    commands: dict[Callable, list[Callable[[ArgumentParser], None]]] = {
        _index: fetch_options,
        _backfill: [*fetch_options, _backfill_options],
        _load: [_landing_option, *build_options],
        _test: [_warehouse_option, _invocation_option],
        _build: [_landing_option, *build_options],
        _run: [*fetch_options, *build_options],
        _stream: [*streaming_options, _stream_options, _layout_option],
        _follow: [*streaming_options, _start_option, _node_options, _follow_options],
        _repair: [_warehouse_option, _repair_options, _output_option],
        _tidy: [_warehouse_option],
        _compact: [_landing_option, _layout_option, _target_option],
        _export: [_warehouse_option, _target_option, _compression_option],
        _query: [_warehouse_option, _query_options, _output_option],
        _sql: [_warehouse_option, _sql_options, _output_option],
    }
    parser = ArgumentParser(
        prog="blockmill", description="Index and analyse an EVM chain."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, option_groups in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _start_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", default=os.getenv("START"), help="first height ($START, or 1)"
    )


def _range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--count", default=os.getenv("COUNT"), help="heights ($COUNT, or 1)"
    )
    parser.add_argument(
        "--run-id", type=int, help="later runs win; by default the current time"
    )
    parser.add_argument(
        "--recorded", help="folder whose recorded answers stand in for the node"
    )
    parser.add_argument(
        "--run-log", help="folder in which to record the run, calls and responses"
    )
    parser.add_argument(
        "--file-per-record", action="store_true", help="don't pack records"
    )


def _node_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--node-url", default=os.getenv("RPC_URL"), help="JSON-RPC URL ($RPC_URL)"
    )
    parser.add_argument(
        "--timeout", type=float, default=30.0, help="seconds allowed for a call"
    )
    parser.add_argument(
        "--max-tries", type=int, default=Node.max_tries, help="tries per call"
    )
    parser.add_argument(
        "--tasks", type=int, default=Node.tasks, help="tasks that call the node"
    )
    parser.add_argument(
        "--answers", help="folder that keeps the raw answers beyond this job"
    )


def _rule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--optional",
        action="append",
        default=[],
        metavar="FIELD",
        help="field the node may omit",
    )
    add(
        "--null-if-invalid",
        action="store_true",
        help="store undecodable amounts as null, not 0",
    )
    add(
        "--null-if-no-block",
        action="store_true",
        help="leave the time of stray records null",
    )


def _landing_option(parser: ArgumentParser) -> None:
    default = os.getenv("RAW_DATA_PATH", "raw_data")
    parser.add_argument(
        "--landing", default=default, help="folder ($RAW_DATA_PATH, or raw_data)"
    )


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the tables")


def _mode_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=["rebuild", "upsert", "incremental"], default="rebuild"
    )


def _layout_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--line-per-record", action="store_true", help="loose files are JSON Lines"
    )


def _invocation_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--invocation-id", default=str(uuid.uuid4()), help="names this load"
    )


def _backfill_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--portion-size", type=int, default=100_000, help="heights per portion"
    )


def _trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument("--interval", default="10 seconds", help="time between batches")
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )


def _stream_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="landing folder to watch")
    source_group.add_argument("--responses", help="folder of responses to watch")


def _follow_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--recheck",
        type=int,
        default=HeadReader.recheck,
        help="past heights to fetch again",
    )
    add(
        "--batch-size",
        type=int,
        default=HeadReader.max_heights,
        help="new heights per batch",
    )


def _repair_options(parser: ArgumentParser) -> None:
    parser.add_argument("fault", choices=["repeats", "times", "forks"])


def _target_option(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="new folder to write")


def _compression_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--compression", default="gzip", help="codec of the files, or none"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder for the result; else its top is shown"
    )


def _sql_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("statement")
    add(
        "--heights",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="read only these heights",
    )


def _query_options(parser: ArgumentParser) -> None:
    queries = catalog.get_queries()
    parser.add_argument("name", choices=queries, metavar="NAME")
    summaries = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser.epilog = "\n".join(["queries:", *summaries])
