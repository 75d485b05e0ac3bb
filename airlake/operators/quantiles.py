"""Exact percentiles for large groups, computed from histograms instead of a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.sources.folders import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return `n_values` and the value at rank `ceil(n_values * percent / 100)` for each group and percentile.

    `value_col` must be a non-null decimal column. The first pass bins values by their floor and finds the few
    bins that contain a target rank; the second counts each distinct value in those bins. Window functions run
    only on these two histograms, whose sizes are bounded by the decimal type's precision and scale.
    """
    binned = df.withColumn("_bin", F.floor(F.col(value_col).cast("double")))
    group_window = Window.partitionBy(*keys)
    bin_counts = binned.groupBy(*keys, "_bin").count()
    bin_counts = bin_counts.withColumns(
        {
            "n_values": F.sum("count").over(group_window),
            "_through": F.sum("count").over(group_window.orderBy("_bin")),
        }
    ).withColumn("_before", F.col("_through") - F.col("count"))

    rank_exprs = {
        name: f"(n_values * {percent} + 99) DIV 100"
        for name, percent in percentiles.items()
    }
    contains_target_rank = " OR ".join(
        f"{rank} BETWEEN _before + 1 AND _through" for rank in rank_exprs.values()
    )
    target_bins = materialize(
        bin_counts.filter(contains_target_rank).select(
            *keys, "_bin", "_before", "n_values"
        )
    )

    value_counts = (
        binned.join(target_bins, [*keys, "_bin"])
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    value_counts = value_counts.withColumn(
        "_through", F.col("_before") + F.sum("count").over(bin_window)
    )
    return value_counts.groupBy(*keys, "n_values").agg(
        *(
            F.expr(f"min(IF(_through >= {rank}, {value_col}, NULL)) AS {name}")
            for name, rank in rank_exprs.items()
        )
    )
