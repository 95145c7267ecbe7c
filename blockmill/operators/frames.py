"""DataFrame helpers shared by most jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Pass it explicitly to prevent coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarise(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return df.groupBy(*keys).agg(*columns)


def compute_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse a JSON body for every reference. It doesn't push filters into a generator.
    """
    struct_fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def deduplicate_by_key(df: DataFrame, key: str, *expressions: str) -> DataFrame:
    """Deduplicate by `key`, assuming duplicates are identical. Only `expressions` are shuffled."""
    return df.selectExpr(key, *expressions).dropDuplicates([key])


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the greatest `order_by`. A task emits at most one row per key."""
    value_columns = ", ".join(
        f"`{column}`" for column in df.columns if column not in keys
    )
    latest = summarise(
        df, keys, _winner=f"max_by(struct({value_columns}), struct({order_by}))"
    )
    return latest.selectExpr(
        *(
            f"`{column}`" if column in keys else f"_winner.`{column}`"
            for column in df.columns
        )
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame whose size grows with the input.

    Spark collects broadcast tables on the driver. The broadcast threshold applies per join and to
    compressed file sizes, so a job that joins in every batch or iteration would far exceed it.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. Skew handling requires both inputs to come directly from a shuffle, which is not the
    case for an input just grouped by the join keys. Null-safe equality partitions differently from
    a grouping, so it forces a separate shuffle of both inputs.
    """
    if not match_nulls:
        lookup = lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
