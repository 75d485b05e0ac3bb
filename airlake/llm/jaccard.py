"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets and order each set rarest first (`shingles`). Equal-sized sets that differ only
   in shingles unique to them, such as templated pages, form an *equivalence class* with one representative.
2. Partition the sets into *blocks* of bounded weight. Similar sets usually share a block, but correctness does not
   depend on it.
3. Join each set's prefix to the blocks' prefixes on shingle. The set then *probes* each block that contains a smaller
   candidate exactly once, regardless of how many shingles or candidates match.
4. Filter and verify pairs in *tiles* (`prefix_filter`), each made of a block and a bounded shard of its probe sets.
   Each pair is compared in only one tile.

A large cluster of near duplicates is therefore spread over many tasks, and its pairs are only materialised as rows on
request. A row whose text is null or has no words has an empty set and matches nothing. Null and duplicate ids are
treated like any other. Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.frames import pack_rows_with_key, workspace
from airlake.llm.prefix_filter import Threshold, Tile
from airlake.llm.ragged import flatten_lists
from airlake.llm.shingles import (
    SET_KEY,
    ShingleConfig,
    build_set_tables,
    find_shared_shingles,
)
from airlake.operators.components import connected_components
from airlake.sources.folders import Staging, materialize

# Takes a tile's sets and its matching pairs: the row indices of the larger and smaller sets, and their overlap.
_TileReducer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]

_SETS_PER_BLOCK = 512
_NEAR_DUPLICATE_KEY = ["size", "likeness"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets meet the `similarity` threshold. `tokens_per_block` only affects task size."""

    shingling: ShingleConfig = ShingleConfig(n_words=5)
    similarity: float = 0.8
    tokens_per_block: int = 1 << 18

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

        `component_id` is the smallest id in the row's connected component, and is null only if all of its ids are.
        `n_links` is the number of other rows that the row matches, including exact duplicates.
        """
        with workspace(docs.sparkSession) as staging:
            members = self._grouped(docs, staging)
            component_ids = (
                members.filter("size > 0")
                .groupBy("group")
                .agg(F.min("doc_id").alias("component_id"))
            )
            labelled = members.join(
                staging.keep(component_ids), "group", "left"
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"),
                "n_links",
            )
            return materialize(labelled)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges between distinct matching sets, and the document-to-set membership.

        Edges: `a`, `b`, `overlap` and `jaccard`, one row per pair. Membership: each row's `doc_id` and the
        `representative` that identifies its set in the edges, which is the smallest id with that set.
        """

        def build_edges(
            tile: pa.Table, larger: np.ndarray, smaller: np.ndarray, overlap: np.ndarray
        ) -> pa.Table:
            ids = tile["first_id"]
            sizes = tile["size"].to_numpy()
            jaccard = overlap / (sizes[larger] + sizes[smaller] - overlap)
            return pa.table(
                {
                    "a": ids.take(smaller),
                    "b": ids.take(larger),
                    "overlap": overlap,
                    "jaccard": jaccard,
                }
            )

        with workspace(docs.sparkSession) as staging:
            members, sets, records = self._records(docs, staging)
            tiles = self._tiles(
                staging.keep(records.drop("tokens").join(sets, SET_KEY)),
                records,
                staging,
            )
            edges = self._verify(
                tiles, build_edges, "a BIGINT, b BIGINT, overlap BIGINT, jaccard DOUBLE"
            )
            membership = members.join(sets, SET_KEY, "left").selectExpr(
                "doc_id", "coalesce(first_id, doc_id) AS representative"
            )
            return materialize(edges), materialize(membership)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the full row with the smallest id in each component. If that row is duplicated, keep one copy."""
        with workspace(docs.sparkSession) as staging:
            empty_set_key = F.when(F.col("size") == 0, F.col("row_key"))
            min_keys = (
                self._grouped(docs, staging)
                .groupBy("group", empty_set_key)
                .agg(F.min("row_key").alias("row_key"))
            )
            canonical_keys = materialize(min_keys.select("row_key"))
        hashable_columns = [
            f"row.`{name.replace('`', '``')}`"
            for name, dtype in docs.dtypes
            if "map<" not in dtype
        ]
        dedup_window = Window.partitionBy("row_key").orderBy("tie")
        packed_rows = pack_rows_with_key(docs).withColumn(
            "tie", F.xxhash64(*hashable_columns)
        )
        deduplicated = packed_rows.withColumn(
            "repeat", F.row_number().over(dedup_window)
        ).filter("repeat = 1")
        return deduplicated.join(canonical_keys, "row_key", "left_semi").select("row.*")

    def _grouped(self, docs: DataFrame, staging: Staging) -> DataFrame:
        """Return the members with `n_links` and a connected component label, `group`, which is null for empty sets."""
        members, sets, records = self._records(docs, staging)
        set_metadata = staging.keep(records.drop("tokens").join(sets, SET_KEY))
        representatives = set_metadata.groupBy(
            *_NEAR_DUPLICATE_KEY, "n_tokens", "family", "weight"
        ).agg(
            F.min("digest").alias("digest"),
            F.min("set_id").alias("set_id"),
            F.sum("n_copies").alias("n_copies"),
        )
        representatives = staging.keep(representatives)
        tiles = self._tiles(representatives, records, staging)
        forests = staging.keep(
            self._verify(
                tiles,
                _build_spanning_forest,
                "set_id BIGINT, root BIGINT, n_links BIGINT",
            )
        )
        components = connected_components(
            forests.selectExpr("set_id AS a", "root AS b")
        )

        # Sets in an equivalence class are connected if they match each other, or through any set that they all match.
        size = F.col("size")
        matches_within_class = Threshold.of(self.similarity).links(
            F.col("n_tokens"), size, size
        )
        degrees = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_others"))
        class_results = representatives.join(degrees, "set_id", "left").join(
            components, F.expr("set_id = node"), "left"
        )
        class_results = class_results.filter(
            matches_within_class | F.col("n_others").isNotNull()
        ).select(
            *_NEAR_DUPLICATE_KEY,
            F.coalesce("component", "set_id").alias("group"),
            F.when(matches_within_class, F.col("n_copies")).alias("n_twins"),
            "n_others",
        )
        matched_sets = set_metadata.select("digest", *_NEAR_DUPLICATE_KEY).join(
            class_results, _NEAR_DUPLICATE_KEY
        )
        groups = sets.join(matched_sets, SET_KEY, "left").select(
            *SET_KEY,
            F.coalesce("group", "set_id").alias("group"),
            (F.zeroifnull("n_others") + F.coalesce("n_twins", "n_copies") - 1).alias(
                "n_links"
            ),
        )
        return members.join(staging.keep(groups), SET_KEY, "left").fillna(
            0, ["n_links"]
        )

    def _records(
        self, docs: DataFrame, staging: Staging
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the members and sets from `build_set_tables`, and the `tokens` of sets that could match another."""
        members, sets, shingle_counts = build_set_tables(docs, self.shingling, staging)
        shared_shingles = find_shared_shingles(
            docs,
            sets,
            shingle_counts,
            self.shingling,
            Threshold.of(self.similarity).share,
        )
        # Edited shingles are rare, so they sort into the prefix. Most near duplicates share the minimum hash well past it.
        suffix = F.slice(
            "tokens",
            -F.ceil(F.col("size") * 0.9 * self.similarity).cast("int"),
            F.size("tokens"),
        )
        derived_columns = {
            "n_tokens": F.size("tokens").cast("bigint"),
            "likeness": F.xxhash64("tokens"),
            "family": F.array_min(F.transform(suffix, lambda token: F.xxhash64(token))),
            "weight": F.size("tokens") + self.tokens_per_block // _SETS_PER_BLOCK,
        }
        return members, sets, staging.keep(shared_shingles.withColumns(derived_columns))

    def _tiles(
        self, sets: DataFrame, records: DataFrame, staging: Staging
    ) -> DataFrame:
        """Replicate each set, with its tokens, to every tile (`block`, `share`) that needs it."""
        block_assignments = self._split(sets, "family").withColumn(
            "block", F.xxhash64("family", "share")
        )
        block_assignments = staging.keep(
            block_assignments.select(*SET_KEY, "weight", "block")
        )
        candidate_blocks = staging.keep(
            _find_candidate_blocks(
                records, block_assignments, Threshold.of(self.similarity), staging
            )
        )
        probe_sets = staging.keep(
            self._split(candidate_blocks, "block").select(*SET_KEY, "block", "share")
        )
        indexed_sets = block_assignments.drop("weight").join(
            probe_sets.select("block", "share").distinct(), "block"
        )
        tile_assignments = (
            probe_sets.withColumn("visits", F.lit(True))
            .unionByName(indexed_sets.withColumn("visits", F.lit(False)))
            .groupBy(*SET_KEY, "block", "share")
            .agg(
                F.bool_or("visits").alias("probes"),
                (~F.bool_and("visits")).alias("indexed"),
            )
        )
        return staging.keep(tile_assignments.join(sets, SET_KEY)).join(
            records.select(*SET_KEY, "tokens"), SET_KEY
        )

    def _split(self, sets: DataFrame, key: str) -> DataFrame:
        """Add a salt column, `share`, that splits each key's sets into shards weighing about `tokens_per_block`."""
        n_shards = F.ceil(F.sum("weight") / self.tokens_per_block).alias("n_shares")
        skewed_keys = sets.groupBy(key).agg(n_shards).filter("n_shares > 1")
        salt = F.pmod(F.xxhash64(*SET_KEY), F.coalesce("n_shares", F.lit(1)))
        return (
            sets.join(skewed_keys, key, "left")
            .withColumn("share", salt)
            .drop("n_shares")
        )

    def _verify(
        self, tiles: DataFrame, reducer: _TileReducer, schema: str
    ) -> DataFrame:
        threshold = Threshold.of(self.similarity)

        def verify_tile(sets: pa.Table) -> pa.Table:
            sets = sets.take(
                np.lexsort((sets["digest"].to_numpy(), sets["size"].to_numpy()))
            )
            tile = Tile(
                *flatten_lists(sets["tokens"]), sets["size"].to_numpy(), threshold
            )
            return reducer(
                sets, *tile.links(sets["probes"].to_numpy(), sets["indexed"].to_numpy())
            )

        return tiles.groupBy("block", "share").applyInArrow(verify_tile, schema)


def _find_candidate_blocks(
    records: DataFrame,
    block_assignments: DataFrame,
    threshold: Threshold,
    staging: Staging,
) -> DataFrame:
    """Pair each set with every `block` in which a smaller set passes the prefix, length and positional filters."""
    size, n_remaining = F.col("size"), F.col("n_left")
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(threshold) + 1).cast("int")
    )
    prefixes = records.select(*SET_KEY, "n_tokens", prefix.alias("prefix")).join(
        block_assignments, SET_KEY
    )
    postings = prefixes.select(
        *SET_KEY,
        "weight",
        "block",
        "n_tokens",
        F.posexplode("prefix").alias("place", "token"),
    )
    postings = postings.withColumn("n_left", F.col("n_tokens") - F.col("place"))

    sort_key = F.struct("size", "digest")
    grouped_postings = postings.filter(
        threshold.links(n_remaining, size, size)
    ).groupBy("token", "block")
    inverted_index = grouped_postings.agg(
        F.min(sort_key).alias("smallest"), F.max("size").alias("largest_size")
    )
    is_candidate = (
        (F.col("smallest") < sort_key)
        & threshold.covers(F.col("largest_size"), size)
        & threshold.links(n_remaining, size, F.col("smallest.size"))
    )
    candidates = (
        postings.drop("block")
        .join(staging.keep(inverted_index), "token")
        .filter(is_candidate)
    )
    return candidates.select(*SET_KEY, "weight", "block").distinct()


def _min_overlap(threshold: Threshold) -> Column:
    numerator, denominator = threshold.share.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _build_spanning_forest(
    tile: pa.Table, larger: np.ndarray, smaller: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Reduce a tile's edges to one row per matched set, with its component `root` and the number of rows it matches."""
    set_ids = tile["set_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    np.add.at(n_links, larger, n_copies[smaller])
    np.add.at(n_links, smaller, n_copies[larger])
    while (larger != smaller).any():
        np.minimum.at(root, np.maximum(larger, smaller), np.minimum(larger, smaller))
        while (root != root[root]).any():
            root = root[root]
        larger, smaller = root[larger], root[smaller]
    has_match = n_links > 0
    return pa.table(
        {
            "set_id": set_ids[has_match],
            "root": set_ids[root[has_match]],
            "n_links": n_links[has_match],
        }
    )
