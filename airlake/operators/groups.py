"""Skew-resistant group aggregates, ranks and ID assignment that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import get_shuffle_partitions
from airlake.sources.folders import materialize

# An aggregate function that can also merge its own partial results, such as `F.sum`, `F.min` or `F.max`.
Reducer = Callable[[Column | str], Column]

_MAX_TASKS = 200_000
_ID_CEILING = 7_123_456_789 * 10**9


def _salt(df: DataFrame, columns: Sequence[str]) -> tuple[Column, int]:
    """Return a deterministic salt that spreads rows over all shuffle partitions, and the number of salt values."""
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    return F.pmod(F.xxhash64(*columns), n_salts), n_salts


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, with a fixed count so Spark does not coalesce partitions by their current size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that are safe to partition by `keys` and skewed rows, keeping each group intact.

    Groups are hashed into buckets, and a bucket is skewed if it has more rows than the average shuffle partition.
    There are therefore fewer skewed buckets than shuffle partitions, so their IDs can always be broadcast.
    """
    bucket, _ = _salt(df, keys)
    bucketed_df = df.withColumn("_lane", bucket)
    avg_partition_size = F.sum("count").over(
        Window.partitionBy()
    ) / get_shuffle_partitions(df.sparkSession)
    bucket_sizes_df = (
        bucketed_df.groupBy("_lane").count().withColumn("share", avg_partition_size)
    )
    skewed_buckets_df = F.broadcast(
        materialize(bucket_sizes_df.filter("count > share").select("_lane"))
    )
    return tuple(
        bucketed_df.join(skewed_buckets_df, "_lane", how).drop("_lane")
        for how in ("left_anti", "left_semi")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Reducer, Column | str]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but salted to handle skew.

    `aggregations` maps each output column to its reducer and input. `spread_by` names the columns hashed for
    the salt, which should vary within a group. Keys must not be null.
    """
    salt, _ = _salt(df, spread_by)
    salted_df = df.withColumn("_salt", salt)
    partial_aggs_df = salted_df.groupBy(*keys, "_salt").agg(
        *(reducer(value).alias(name) for name, (reducer, value) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    group_aggs_df = partial_aggs_df.withColumns(
        {
            name: reducer(name).over(window)
            for name, (reducer, _) in aggregations.items()
        }
    )
    return salted_df.join(group_aggs_df, [*keys, "_salt"]).drop("_salt")


def with_rank(df: DataFrame, keys: Sequence[str], score_column: str) -> DataFrame:
    """Add `rank` by descending score within each group, and `n_ranked`. Both are null if the score is null.

    Ties share a rank and leave gaps. Only the histogram of scores is sorted, which stays small for rounded
    scores regardless of row count. `df` is read twice, so it should be cheap to compute or materialized.
    """
    histogram_df = (
        df.filter(F.col(score_column).isNotNull()).groupBy(*keys, score_column).count()
    )
    window = Window.partitionBy(*keys)
    ranks_df = histogram_df.select(
        *keys,
        score_column,
        (
            F.sum("count").over(window.orderBy(F.desc(score_column)))
            - F.col("count")
            + 1
        ).alias("rank"),
        F.sum("count").over(window).alias("n_ranked"),
    )
    return df.join(ranks_df, [*keys, score_column], "left")


def id_high_watermark(id_column: str) -> Column:
    """Return the max-ID aggregate for `assign_missing_ids`, ignoring IDs near the bigint limit and defaulting to 0."""
    return F.coalesce(
        F.max(F.when(F.col(id_column) < _ID_CEILING, F.col(id_column))),
        F.lit(0).cast("bigint"),
    )


def is_assigned_after(id_column: str, high_watermark: int) -> Column:
    """Check whether an ID was assigned after `id_high_watermark` returned `high_watermark`."""
    return (F.col(id_column) > high_watermark) & (F.col(id_column) < _ID_CEILING)


def assign_missing_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], high_watermark: Column | int
) -> DataFrame:
    """Assign a new ID above `high_watermark` to each row with a null ID. `keys` must be unique.

    Rows are hashed into n buckets, each of which assigns every n-th ID. This avoids numbering all rows in a
    single task, keeps IDs nearly contiguous, and produces the same IDs when a task is retried.
    """
    bucket, n_buckets = _salt(df, keys)
    window = Window.partitionBy("_lane").orderBy(F.asc_nulls_first(id_column), *keys)
    new_id = (
        high_watermark
        + 1
        + (F.row_number().over(window).cast("bigint") - 1) * n_buckets
        + F.col("_lane")
    )
    return (
        df.withColumn("_lane", bucket)
        .withColumn(id_column, F.coalesce(id_column, new_id))
        .drop("_lane")
    )


def repartition_deterministically(
    df: DataFrame, key: str, n_rows: int, rows_per_task: int = 200_000
) -> DataFrame:
    """Repartition by a unique key and sort by it within each partition.

    MLlib's random sampling depends on partition and row order. This makes it reproducible for any input layout.
    """
    return df.repartition(
        min(n_rows // rows_per_task + 2, _MAX_TASKS), key
    ).sortWithinPartitions(key)
