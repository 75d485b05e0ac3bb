"""Deduplication that keeps one entire row per key, selected by an explicit ordering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Nulls sort first and strings compare by code point.

    Uses an aggregate rather than a window, so each task deduplicates locally before the shuffle.
    The remaining columns break ties, so the result does not depend on input order.
    """
    return _deduplicate_by(F.max, df, keys, order_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. See `keep_last` for the ordering rules."""
    return _deduplicate_by(F.min, df, keys, order_by)


def _deduplicate_by(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_kept")
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )
