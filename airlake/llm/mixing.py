"""Mix sources to target weights with systematic sampling, using only built-in DataFrame functions.

Within each source, a cumulative sum of expected copies plus one random offset assigns each document an interval.
A document is emitted once per integer in its interval, so its copy count is its expected count rounded up or down.
The same holds for any run of consecutive documents. Sorting by size keeps the sampled word count, as well as the
document count, within one document of the target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.frames import configure_for_text, workspace
from airlake.session import get_shuffle_partitions
from airlake.sources.folders import materialize

# Decimal sums are exact, so they do not depend on the order in which tasks add the values.
_COPIES_TYPE = "decimal(18, 12)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", F.array(*map(F.lit, weight_cycle))[source_idx % len(weight_cycle)]
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add a `target` size to each (`source`, `source_size`) row.

    A budget of `volume` times the total size is allocated in proportion to weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed until no target exceeds its cap. Sources
    without a positive weight get 0, and multiple weights for one source are summed. Null, NaN and infinite weights
    are ignored. The sort runs in a single task, with one row per source.
    """
    raw_weight = F.col("weight").cast("double")
    by_source = weights.filter(F.abs(raw_weight) < math.inf).groupBy(
        F.col("source").cast("string").alias("weighted")
    )
    positive_weights = by_source.agg(F.sum(raw_weight).alias("weight")).filter(
        "weight > 0"
    )
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    # Water-filling: sources reach their caps in order of cap / weight. If all preceding sources are capped, the rest
    # get `share` per unit of weight. Capping too many or too few underestimates it, so the maximum is the true share.
    # Zero-weight sources never reach their caps, so they sort last.
    cap_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = cap_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_volume = (
        F.sum("source_size").over(full_window) * float(volume)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    shares = source_sizes.join(
        positive_weights, F.expr("source <=> weighted"), "left"
    ).withColumn(
        "share", F.when(weight > 0, remaining_volume / remaining_weight).otherwise(0.0)
    )
    target = F.least(cap, weight * F.max("share").over(full_window))
    return shares.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute the number of copies to sample of each document (`doc_id`, `text`, `source`).

    Returns one row per input row: the `carry` columns as the struct `row`, its `size` in words, its source's
    `source_size` and `target` (see `compute_source_targets`), and its `copies`. A null source forms its own group.
    Null text has size 0, and a source with no words yields no copies. Rows with null or duplicate ids are treated as
    regular documents, and empty input gives empty output. The result is deterministic for the same rows and `seed`.

    The cumulative sum has three levels (sizes within a source, hash buckets or `lane`s within a size, rows within a
    bucket), so neither a large source nor a heavily duplicated text is concentrated in a single task.
    """
    spark = configure_for_text(docs.sparkSession)
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed_docs = docs.select(
        F.struct(*carry).alias("row"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        sort_hash.alias("turn"),
        # Buckets are contiguous hash ranges, so the bucket count does not affect row order.
        F.shiftright(
            sort_hash, 64 - (4 * get_shuffle_partitions(spark)).bit_length()
        ).alias("lane"),
    )
    with workspace(spark) as staging:
        cell_counts = staging.keep(
            keyed_docs.groupBy("source", "size", "lane").agg(
                F.count("*").alias("n_rows")
            )
        )
        source_sizes = cell_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
        )
        offsets = materialize(
            _compute_cell_offsets(
                cell_counts,
                compute_source_targets(source_sizes, weights, volume, max_epochs),
                seed,
            )
        )

    # Cast the join key to the exact stored type so that the join and the window share one shuffle.
    cell_key = F.struct("source", "size", "lane").cast(offsets.schema["cell"].dataType)
    joined = (
        keyed_docs.select("row", "size", "turn", cell_key.alias("cell"))
        .repartition("cell")
        .join(offsets, "cell")
    )
    running_window = (
        Window.partitionBy("cell")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    intervals = joined.withColumn(
        "end", F.col("start") + F.sum("expected").over(running_window)
    )
    copies = F.floor("end") - F.floor(F.col("end") - F.col("expected"))
    return intervals.select(
        "row", "size", "source_size", "target", copies.cast("bigint").alias("copies")
    )


def _compute_cell_offsets(
    cell_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the `expected` copies per row and the `start` offset of each (`source`, `size`, `lane`) cell.

    `start` is the source's random offset plus the expected copies in all of its preceding cells.
    """
    strata = cell_counts.groupBy("source", "size").agg(F.sum("n_rows").alias("n_rows"))
    n_smaller = F.sum("n_rows").over(
        Window.partitionBy("source").orderBy("size")
    ) - F.col("n_rows")
    strata = strata.withColumn("n_smaller", n_smaller).join(
        targets.withColumnRenamed("source", "targeted"), F.expr("source <=> targeted")
    )
    strata = strata.select(
        F.struct("source", "size").alias("stratum"),
        "n_smaller",
        "source_size",
        "target",
    )

    n_in_earlier_buckets = F.sum("n_rows").over(
        Window.partitionBy("stratum").orderBy("lane")
    ) - F.col("n_rows")
    n_preceding = (F.col("n_smaller") + n_in_earlier_buckets).cast("decimal(15, 0)")
    expected_copies = F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    ).cast(_COPIES_TYPE)
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), 1 << 32) / (1 << 32)
    ).cast(_COPIES_TYPE)
    return (
        cell_counts.withColumn("stratum", F.struct("source", "size"))
        .join(strata, "stratum")
        .select(
            F.struct("source", "size", "lane").alias("cell"),
            "source_size",
            "target",
            expected_copies.alias("expected"),
            (random_offset + n_preceding * expected_copies).alias("start"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return each input row, with all its columns, as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, weights, volume, max_epochs, seed)
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
