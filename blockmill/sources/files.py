"""Read JSON landing files with the declared schemas.

Files are represented as rows of `file_path`, `write_id` and `file_text`, whether they come from a
directory or from a table or stream of file writes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.entities import ARRIVAL_ORDER_COLUMN, ENTITIES, Entity
from blockmill.filesystem import SharedPath, get_scan_file_paths
from blockmill.operators.frames import (
    compute_once,
    empty_frame,
    lookup_join,
    summarise,
    union_all,
)
from blockmill.sources import record_text

VERSION_SCHEMA = "path string, written bigint, size bigint"

IS_UNREADABLE = "problem IN ('empty', 'not_json', 'wrong_type')"
IS_MISSING_KEY = "problem = 'no_key'"
IS_READABLE = "(problem IS NULL OR problem IN ('no_key', 'no_height', 'no_time'))"

_PACKED_PATH_PATTERN = r"^([^/]+)/block_bucket=[^/]+/([^/.]+)[^/]*\z"
_PACKED_ARRIVAL_PATTERN = rf'"{ARRIVAL_ORDER_COLUMN}":\[(-?\d+)[-,\d]*]}}\z'
_MODIFICATION_TIME_SQL = "unix_micros(_metadata.file_modification_time)"
_PATH_HASH_BUCKETS = 2**14


def get_latest_files(writes: DataFrame) -> DataFrame:
    """Return the latest write for each file path.

    Overwritten paths are identified from two narrow columns to avoid sorting the file contents.
    """
    path_stats = summarise(
        writes, ["file_path"], last_write="max(write_id)", writes="count(*)"
    )
    overwritten = scratch.store(path_stats.filter("writes > 1").drop("writes"))
    latest_df = lookup_join(writes, overwritten, ["file_path"]).filter(
        "(write_id < last_write) IS NOT TRUE"
    )
    return latest_df.drop("written_at", "last_write")


def read_folder(
    spark: SparkSession, landing_dir: str, json_lines: bool = False
) -> DataFrame:
    """Read the raw records in a landing directory, using the write time as `write_id`.

    Unpacked files contain one record each, or one per line if `json_lines` is set. Packed files in
    an entity's bucket directories are always JSON Lines, and are reported as `<entity>/<name>.json`
    regardless of compression. A zero-byte file has empty text and a `write_id` of 0.
    """
    dfs = [_build_empty_file_rows(list_file_versions(spark, landing_dir))]
    for root in _list_entity_folders(spark, landing_dir):
        dfs.append(_read_entity_texts(spark, root, json_lines).select(dfs[0].columns))
    return union_all(dfs)


def list_file_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the `path`, modification time (`written`) and `size` of every landing file."""
    version_dfs = [empty_frame(spark, VERSION_SCHEMA)]
    for root in _list_entity_folders(spark, landing_dir):
        reader = spark.read.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        files = reader.load(str(root), "binaryFile")
        # Spark lists zero-byte files but excludes them from every scan.
        paths_df = get_scan_file_paths(files).selectExpr(
            f"{_relative_path(root, 'value')} AS path"
        )
        version_dfs += [files.selectExpr(*_version_columns(root)), paths_df]
    aggregations = {name: f"coalesce(max({name}), 0)" for name in ("written", "size")}
    return summarise(union_all(version_dfs), ["path"], **aggregations)


def read_file_versions(
    landing_dir: str, versions: DataFrame, json_lines: bool = False
) -> DataFrame:
    """Like `read_folder`, but limited to a materialised subset of `list_file_versions`.

    Few other files are opened. Files modified or deleted since the listing are skipped; the next
    listing reflects their new state.
    """
    spark = versions.sparkSession
    path_hash = f"pmod(xxhash64(path), {_PATH_HASH_BUCKETS})"
    # Unlike a join, a filter on path and modification time is pushed down to the file listing.
    min_mtime, max_mtime, hashes = versions.selectExpr(
        "min(written)", "max(written)", f"collect_set({path_hash})"
    ).first()
    dfs = [_build_empty_file_rows(versions)]
    for root in _list_entity_folders(spark, landing_dir) if hashes else []:
        candidates_df = _read_entity_texts(
            spark, root, json_lines, may_vanish=True
        ).filter(
            f"written BETWEEN {min_mtime} AND {max_mtime} AND {path_hash} IN ({','.join(map(str, hashes))})"
        )
        dfs.append(
            lookup_join(candidates_df, versions, versions.columns, "left_semi").select(
                dfs[0].columns
            )
        )
    return union_all(dfs)


def _list_entity_folders(spark: SparkSession, landing_dir: str) -> list[SharedPath]:
    roots = (SharedPath(spark, f"{landing_dir}/{entity.name}") for entity in ENTITIES)
    return [root for root in roots if root.exists()]


def _relative_path(root: SharedPath, uri: str) -> str:
    """Build SQL for a file's path relative to the landing directory."""
    prefix_depth = len(re.split("/+", root.uri())) - 1
    encoded_path = f"regexp_replace({uri}, '^([^/]*/+){{{prefix_depth}}}', '')"
    return f"url_decode(replace({encoded_path}, '+', '%2B'))"


def _version_columns(root: SharedPath) -> list[str]:
    path = _relative_path(root, "_metadata.file_path")
    return [
        f"{path} AS path",
        f"{_MODIFICATION_TIME_SQL} AS written",
        "_metadata.file_size AS size",
    ]


def _build_empty_file_rows(versions: DataFrame) -> DataFrame:
    empty_files = versions.filter("size = 0")
    return empty_files.selectExpr(
        "path AS file_path", "written AS write_id", "'' AS file_text"
    )


def _read_entity_texts(
    spark: SparkSession, root: SharedPath, json_lines: bool, may_vanish: bool = False
) -> DataFrame:
    """Read the raw records in an entity's directory, each with its file's version columns."""
    # Path filters are pushed down to the file listing, so each file is only opened once.
    is_packed = f"path RLIKE r'{_PACKED_PATH_PATTERN}'"
    # Packing rewrites files, so each packed record embeds its original arrival order.
    original_write_id = f"try_cast(regexp_extract(right(file_text, 100), r'{_PACKED_ARRIVAL_PATTERN}', 1) AS bigint)"

    def read_text(whole_text: bool) -> DataFrame:
        reader = spark.read.option("ignoreMissingFiles", may_vanish)
        text_df = reader.text(str(root), wholetext=whole_text, recursiveFileLookup=True)
        return text_df.selectExpr(*_version_columns(root), "value AS file_text")

    unpacked_df = read_text(not json_lines).filter(f"NOT {is_packed}")
    packed_df = read_text(False).filter(f"{is_packed} AND file_text != ''")
    return unpacked_df.selectExpr(
        "*", "path AS file_path", "written AS write_id"
    ).union(
        packed_df.selectExpr(
            "*",
            f"regexp_replace(path, r'{_PACKED_PATH_PATTERN}', '$1/$2.json')",
            f"coalesce({original_write_id}, written)",
        )
    )


def parse_files(files: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse and validate every file in a single pass.

    Adds `entity`, one struct column per entity with the typed record, and `problem`: the first of
    'ignored_path', 'empty', 'not_json', 'wrong_type', 'no_key', 'no_height' and 'no_time' that
    applies, or null. `file_text` is only retained where `problem` is set.
    """
    passthrough_cols = [column for column in files.columns if column != "file_text"]
    fast_parse_exprs, record_exprs = {}, {}
    for entity in entities:
        json_sql = f"IF(entity = '{entity.name}', file_text, NULL)"
        fast_parse_exprs[f"_{entity.name}_members"] = record_text.fast_parse_sql(
            entity, json_sql
        )
        record_exprs[f"_{entity.name}"] = record_text.parse_record_sql(
            entity, json_sql, f"_{entity.name}_members"
        )
    classified_df = files.selectExpr(
        "*", f"{_entity_from_path_sql(entities)} AS entity"
    )
    parsed_df = compute_once(
        compute_once(classified_df, **fast_parse_exprs), **record_exprs
    )
    entity_cases = " ".join(
        f"WHEN entity = '{entity.name}' THEN {_validation_error_sql(entity)}"
        for entity in entities
    )
    error_sql = f"""CASE
        WHEN entity IS NULL THEN 'ignored_path'
        WHEN coalesce(file_text, '') = '' THEN 'empty'
        {entity_cases}
    END"""
    return parsed_df.selectExpr(
        *passthrough_cols,
        "entity",
        f"{error_sql} AS problem",
        "IF(problem IS NULL, NULL, file_text) AS file_text",
        *(f"_{entity.name}.record AS {entity.name}" for entity in entities),
    )


def extract_readable_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the typed records from an entity's readable files, with their arrival order."""
    return parsed_df.filter(f"entity = '{entity.name}' AND {IS_READABLE}").selectExpr(
        f"{entity.name}.*", f"array(write_id) AS {ARRIVAL_ORDER_COLUMN}"
    )


def filter_files_by_entity(files: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Filter files by entity directory. The predicate is pushed down to a file writes table."""
    return files.filter(
        " OR ".join(f"startswith(file_path, '{entity.name}/')" for entity in entities)
    )


def scan_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse one entity's files and return the readable records."""
    return extract_readable_records(
        parse_files(filter_files_by_entity(files, [entity]), [entity]), entity
    )


def _entity_from_path_sql(entities: Sequence[Entity]) -> str:
    """Build SQL that extracts the entity if `file_path` is `<entity>/<name>.json`, else null."""
    entity_pattern = "|".join(entity.name for entity in entities)
    return rf"nullif(regexp_extract(file_path, r'^({entity_pattern})/[^/]*\.json\z', 1), '')"


def _validation_error_sql(entity: Entity) -> str:
    parsed_col = f"_{entity.name}"
    return f"""CASE
        WHEN {parsed_col} IS NULL THEN 'not_json'
        WHEN {parsed_col}.mistyped THEN 'wrong_type'
        WHEN {parsed_col}.record.{entity.key} IS NULL THEN 'no_key'
        WHEN {parsed_col}.record.{entity.height} IS NULL THEN 'no_height'
        WHEN {parsed_col}.record.datetime IS NULL THEN 'no_time'
    END"""
