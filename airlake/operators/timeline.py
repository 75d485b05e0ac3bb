"""Operators on ordered series that avoid processing an entire series in a single task.

A series is the rows of one key, ordered by an integer `position` such as an epoch hour. Each operator
partitions it into fixed-length blocks, processes them in parallel, and reconciles block boundaries using a few
rows per block. The results equal those of a window over the entire series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.operators.groups import Reducer

DEFAULT_BLOCK_SIZE = 2048


def _block_index(position: Column, block: int) -> Column:
    # Keep this non-nullable: a nullable join key adds a null filter to one side, which prevents shuffle reuse.
    return F.zeroifnull(
        F.call_function("div", position - F.pmod(position, block), F.lit(block))
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add window columns that look at most `before` positions back and `after` positions ahead.

    `build_columns` receives the ordered window and sets its own frames. Rows near a block boundary are
    replicated to the neighbouring block so that every frame is complete.
    """
    position_col = F.col(position)
    target_blocks = F.sequence(
        _block_index(position_col - after, block),
        _block_index(position_col + before, block),
    )
    return (
        rows.withColumn("_block", F.explode(target_blocks))
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_block").orderBy(position))
        )
        .filter(F.col("_block") == _block_index(position_col, block))
        .drop("_block")
    )


def rolling_total(agg_expr: Column, window: WindowSpec, length: int) -> Column:
    """Return a sum or count over the last `length` positions, for use with `with_window_columns`.

    Subtracting two running totals makes the cost independent of `length`, whereas Spark recomputes a sliding
    frame for every row.
    """
    current_frame, lagged_frame = (
        window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -length)
    )
    return agg_expr.over(current_frame) - F.coalesce(
        agg_expr.over(lagged_frame), F.lit(0)
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value_cols: Sequence[str] = (),
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add `next`: the position and `value_cols` of the following row, regardless of gaps; null for the last row."""
    next_row = F.lead(F.struct(position, *value_cols))
    block_window = Window.partitionBy(
        *keys, _block_index(F.col(position), block)
    ).orderBy(position)
    with_next = rows.withColumns(
        {
            "next": next_row.over(block_window),
            "_opens": F.lag(position).over(block_window).isNull(),
        }
    ).withColumn("_closes", F.col("next").isNull())
    block_end_rows = (
        with_next.filter("_opens OR _closes")
        .withColumn("next", next_row.over(Window.partitionBy(*keys).orderBy(position)))
        .filter("_closes")
    )
    return (
        with_next.filter("NOT _closes")
        .unionByName(block_end_rows)
        .drop("_opens", "_closes")
    )


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Replace `value` with its running maximum up to and including each row's position, ignoring nulls."""
    return _running_aggregate(rows, keys, position, value, block, F.max, F.greatest)


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Replace `value`, which must be non-null, with its running sum up to and including each row's position."""
    return _running_aggregate(
        rows,
        keys,
        position,
        value,
        block,
        F.sum,
        lambda block_sum, prefix_sum: block_sum + F.zeroifnull(prefix_sum),
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block: int,
    reducer: Reducer,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    with_block = rows.withColumn("_block", _block_index(F.col(position), block))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = with_block.groupBy(*keys, "_block").agg(
        reducer(reducer(value)).over(preceding_blocks).alias("_carried")
    )
    block_aggregate = reducer(value).over(
        Window.partitionBy(*keys, "_block").orderBy(position)
    )
    return (
        with_block.join(prefix_aggregates, [*keys, "_block"])
        .withColumn(value, combine(block_aggregate, F.col("_carried")))
        .drop("_block", "_carried")
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregations: Mapping[str, Reducer] | None = None,
    max_step: int = 1,
    min_rows: int = 1,
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Find maximal runs of at least `min_rows` rows in which consecutive rows are at most `max_step` apart.

    Returns the keys, the `first` and `last` position, `n_rows`, and the aggregate of each column in `aggregations`.
    """
    aggregations = aggregations or {}
    intervals = rows.select(
        *keys,
        *aggregations,
        _block_index(F.col(position), block).alias("_block"),
        F.col(position).alias("first"),
        F.col(position).alias("last"),
        F.lit(1).alias("n_rows"),
    )
    partial_runs = merge_intervals(intervals, [*keys, "_block"], max_step, aggregations)

    # Only runs within `max_step` of a block boundary can continue in another block. Merge those under a null block.
    may_continue = _block_index(F.col("first") - max_step, block) != _block_index(
        F.col("last") + max_step, block
    )
    has_min_rows = F.col("n_rows") >= min_rows
    partial_runs = partial_runs.filter(may_continue | has_min_rows)
    partial_runs = partial_runs.withColumn(
        "_block", F.when(~may_continue, F.col("_block"))
    )
    return (
        merge_intervals(partial_runs, [*keys, "_block"], max_step, aggregations)
        .filter(has_min_rows)
        .drop("_block")
    )


def run_hour_columns() -> list[Column]:
    """Return the `first_hour`, `last_hour` and `n_hours` columns for a run of consecutive epoch hours."""
    return [
        hour_start(F.col("first")).alias("first_hour"),
        hour_start(F.col("last")).alias("last_hour"),
        F.col("n_rows").alias("n_hours"),
    ]


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_step: int,
    aggregations: Mapping[str, Reducer] | None = None,
) -> DataFrame:
    """Merge each key's disjoint intervals that are at most `max_step` apart. Expects few intervals per key."""
    window = Window.partitionBy(*keys).orderBy("first")
    starts_new_run = F.col("first") - F.lag("last").over(window) > max_step
    reducers = {"first": F.min, "last": F.max, "n_rows": F.sum, **(aggregations or {})}
    return (
        intervals.withColumn("_breaks", starts_new_run)
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(*(reducer(name).alias(name) for name, reducer in reducers.items()))
        .drop("_run")
    )


# Weights within a block of this many half-lives fit safely in a double. Beyond `_LOOKBACK_BLOCKS` full
# blocks they underflow, so looking further back would add exactly 0.
_BLOCK_HALF_LIVES = 256
_LOOKBACK_BLOCKS = 6


def with_ewma(
    rows: DataFrame, keys: Sequence[str], position: str, value: str, half_life: int
) -> DataFrame:
    """Add the EWMA as `level`: `w * previous level + (1 - w) * value`, where `w` halves every `half_life` positions.

    The first level of a series is its first value. Unrolled, the recurrence is a decayed sum of each row's
    gain `(1 - w) * value`. Rescaling every gain to the start of its block turns that into a plain running sum.
    """
    block = _BLOCK_HALF_LIVES * half_life

    def decay(elapsed: Column) -> Column:
        return F.pow(0.5, elapsed / half_life)

    def compute_gain(
        position_col: Column, prev_position: Column, value_col: Column
    ) -> Column:
        return (
            (1 - F.coalesce(decay(position_col - prev_position), F.lit(0.0)))
            * value_col
            / decay(position_col - F.col("_start"))
        )

    position_col = F.col(position)
    with_block = rows.withColumn("_start", _block_index(position_col, block) * block)
    block_window = Window.partitionBy(*keys, "_start").orderBy(position)
    prev_position = F.lag(position).over(block_window)
    gains = with_block.withColumn(
        "_gain",
        F.when(
            prev_position.isNotNull(),
            compute_gain(position_col, prev_position, F.col(value)),
        ).otherwise(0.0),
    )

    # The gain of a block's first row depends on the last position of the previous block.
    block_stats = gains.groupBy(*keys, "_start").agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.min_by(value, position).alias("first_value"),
        F.sum("_gain").alias("later_gains"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    series_window = Window.partitionBy(*keys).orderBy("_start")
    block_stats = block_stats.withColumn(
        "first_gain",
        compute_gain(
            F.col("first"), F.lag("last").over(series_window), F.col("first_value")
        ),
    )
    block_totals = F.collect_list(
        F.struct("_start", (F.col("first_gain") + F.col("later_gains")).alias("gains"))
    )
    initial_sum = F.aggregate(
        block_totals.over(series_window.rowsBetween(-_LOOKBACK_BLOCKS, -1)),
        F.col("first_gain"),
        lambda acc, prev_block: acc
        + prev_block["gains"] * decay(F.col("_start") - prev_block["_start"]),
    )
    level = (F.col("_opening") + F.sum("_gain").over(block_window)) * decay(
        position_col - F.col("_start")
    )

    # The level is a weighted mean, so clamp it to the running min and max to guard against rounding error.
    preceding_blocks = series_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_bounds = (
        F.min("least").over(preceding_blocks).alias("_least"),
        F.max("greatest").over(preceding_blocks).alias("_greatest"),
    )
    lower_bound = F.least("_least", F.min(value).over(block_window))
    upper_bound = F.greatest("_greatest", F.max(value).over(block_window))
    initial_states = block_stats.select(
        *keys, "_start", initial_sum.alias("_opening"), *prior_bounds
    )
    return gains.join(initial_states, [*keys, "_start"]).select(
        *rows.columns,
        F.greatest(lower_bound, F.least(upper_bound, level)).alias("level"),
    )
