"""Spatial distance searches, implemented as equi-joins on an Earth-centred 3D grid.

Cells are sized so that any two points in the same cell are within the search radius. To avoid all-pairs
comparisons in dense areas, a search checks a few representative points per cell and subdivides a crowded
cell only when those are inconclusive. The results are exact.

All points must have valid coordinates in double `latitude` and `longitude` columns.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.geo import EARTH_RADIUS_KM, to_cartesian, distance_km
from airlake.operators.groups import repartition_for_fanout, with_group_aggregates
from airlake.sources.folders import Staging, materialize

COORDINATE_COLUMNS = ("latitude", "longitude")
POINTS_PER_BLOCK = 128

_POINTS_PER_CELL = 16
_SPLIT_FACTOR = 4
# After this many splits a cell is about a millimetre wide, and all its points are compared.
_MAX_DEPTH = 12
# Allows for floating-point error in the pruning bounds; the actual distance determines every result.
_TOLERANCE_KM = 1e-9


def find_pairs_within(
    points: DataFrame,
    label_col: str,
    radius_km: float,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return all point pairs within `radius_km`: labels `a` < `b`, `distance_km`, `block_a` and `block_b`.

    A block is a grid zone or, in a dense zone, a hash bucket of about `points_per_block` points. Each point is
    joined to every nearby block, which spreads a dense area over many tasks. Use this for reports that list the
    pairs themselves. To cluster points, use `find_spanning_edges`.
    """
    zone_cols = ["zone_x", "zone_y", "zone_z"]
    grid_points = _Grid(radius_km).place(points).withColumn("cell", _cell_key(0))
    zoned_points = grid_points.select(
        label_col,
        *COORDINATE_COLUMNS,
        "cell",
        *(F.expr(f"floor(cell.{axis} / 4) AS zone_{axis}") for axis in "xyz"),
    )
    bucket_counts = zoned_points.groupBy(zone_cols).agg(
        F.ceil(F.count("*") / points_per_block).alias("n_shares")
    )
    salted_points = zoned_points.join(bucket_counts, zone_cols).withColumn(
        "share", F.pmod(F.xxhash64(label_col), F.col("n_shares"))
    )
    point = F.struct(
        F.col(label_col).alias("label"),
        *COORDINATE_COLUMNS,
        "cell",
        F.xxhash64(*zone_cols, "share").alias("block"),
    )

    replicated_points = _explode_neighbour_zones(
        salted_points.select(point.alias("a"))
    ).join(bucket_counts, zone_cols)
    replicated_points = replicated_points.withColumn(
        "share", F.expr("explode(sequence(0, n_shares - 1))")
    )
    return (
        repartition_for_fanout(replicated_points, *zone_cols, "share")
        .join(
            salted_points.select(*zone_cols, "share", point.alias("b")),
            [*zone_cols, "share"],
        )
        .withColumn("distance_km", _pair_distance_km())
        .filter(
            (F.col("a.label") < F.col("b.label")) & (F.col("distance_km") <= radius_km)
        )
        .selectExpr(
            "a.label AS a",
            "b.label AS b",
            "distance_km",
            "a.block AS block_a",
            "b.block AS block_b",
        )
    )


def find_spanning_edges(
    points: DataFrame, label_col: str, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return edges `(a, b)` between labels with the same connected components as all pairs within `radius_km`.

    The edge count is linear in the number of points: one from each point to its cell's minimum label, and one
    per pair of cells that have points within the radius. Only points with equal `by` columns are connected.
    """
    grid = _Grid(radius_km)
    grid_points = grid.place(
        points.select(*by, *COORDINATE_COLUMNS, F.col(label_col).alias("label"))
    )
    grid_points = grid_points.withColumn("root", _cell_key(0))
    with_min_label = with_group_aggregates(
        grid_points, [*by, "root"], {"b": (F.min, "label")}, spread_by=["label"]
    )
    edge_dfs = [with_min_label.selectExpr("label AS a", "b")]

    distinct_points = grid_points.groupBy(*by, *COORDINATE_COLUMNS, *"xyz", "root").agg(
        F.min("label").alias("label")
    )
    root_keys = [*by, "root_a", "root_b"]
    representatives = _select_cell_representatives(distinct_points, 0, by)
    pairs = _join_neighbour_cells(representatives, representatives, by).filter(
        "a.root < b.root"
    )
    with Staging(points.sparkSession) as staging:
        for depth in range(_MAX_DEPTH + 1):
            candidates = pairs.filter(grid.cell_gap_km(depth) <= radius_km)
            cell_pairs = staging.keep(_compare_cells(candidates, radius_km, by))
            linked = cell_pairs.filter("linked")
            edge_dfs.append(linked.select("a", "b"))
            undecided = cell_pairs.filter("NOT linked").join(
                linked, root_keys, "left_anti"
            )
            if undecided.isEmpty():
                break
            pairs = undecided.select(*by, "cell_a", "cell_b")
            for side in "ab":
                pairs = _refine_undecided_cells(
                    pairs, undecided, distinct_points, side, depth, by
                )
        return materialize(reduce(DataFrame.unionByName, edge_dfs))


def find_nearest_within(
    query_points: DataFrame, sites: DataFrame, label_col: str, radius_km: float
) -> DataFrame:
    """Return the nearest site's label and `distance_km` for each distinct query position with a site within `radius_km`.

    Ties are broken by the smallest label. A crowded cell is subdivided only if it could contain a site nearer
    than the best match so far.
    """
    grid = _Grid(radius_km)
    distinct_sites = grid.place(
        sites.groupBy(*COORDINATE_COLUMNS).agg(F.min(label_col).alias("label"))
    )
    distinct_queries = grid.place(
        query_points.select(*COORDINATE_COLUMNS).distinct()
    ).withColumn("cell", _cell_key(0))
    pairs = _join_neighbour_cells(
        distinct_queries, _select_cell_representatives(distinct_sites, 0)
    ).withColumn("bound_km", F.lit(radius_km))
    match_dfs = []
    with Staging(query_points.sparkSession) as staging:
        for depth in range(_MAX_DEPTH + 1):
            candidates = pairs.withColumn("gap_km", grid.point_gap_km(depth)).filter(
                "gap_km <= bound_km"
            )
            matches = staging.keep(
                candidates.groupBy("a", "bound_km").agg(
                    F.min(
                        F.struct(
                            _pair_distance_km().alias("distance_km"),
                            F.col("b.label").alias(label_col),
                        )
                    ).alias("best"),
                    F.expr(
                        "collect_list(IF(b.crowded, struct(b.cell AS cell_b, gap_km), NULL)) AS crowded"
                    ),
                )
            )
            match_dfs.append(matches.select("a.latitude", "a.longitude", "best"))
            undecided = matches.selectExpr(
                "a", "least(bound_km, best.distance_km) AS bound_km", "inline(crowded)"
            ).filter("gap_km <= bound_km")
            if undecided.isEmpty():
                break
            pairs = _refine_undecided_cells(
                undecided, undecided, distinct_sites, "b", depth
            )
        nearest = (
            reduce(DataFrame.unionByName, match_dfs)
            .groupBy(*COORDINATE_COLUMNS)
            .agg(F.min("best").alias("best"))
        )
        return materialize(
            nearest.select(*COORDINATE_COLUMNS, "best.*").filter(
                F.col("distance_km") <= radius_km
            )
        )


class _Grid:
    """A grid of cubic cells whose diagonal is just under the chord between two points `radius_km` apart."""

    def __init__(self, radius_km: float):
        chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
        self._side_km = 0.999 * chord_km / math.sqrt(3)

    def place(self, points: DataFrame) -> DataFrame:
        """Add Cartesian coordinates `x`, `y` and `z`, in units of cell width."""
        return points.withColumns(to_cartesian(self._side_km))

    def cell_gap_km(self, depth: int) -> Column:
        """Return a lower bound on the distance between the cells of `a` and `b`."""
        return self._length_km(
            [f"abs(a.cell.{axis} - b.cell.{axis}) - 1" for axis in "xyz"], depth
        )

    def point_gap_km(self, depth: int) -> Column:
        """Return a lower bound on the distance from point `a` to the cell of `b`."""
        return self._length_km(
            [
                f"abs(a.{axis} * {_SPLIT_FACTOR**depth} - b.cell.{axis} - 0.5) - 0.5"
                for axis in "xyz"
            ],
            depth,
        )

    def _length_km(self, gap_exprs: list[str], depth: int) -> Column:
        length_in_cells = F.expr(
            "sqrt({})".format(
                " + ".join(f"pow(greatest({gap}, 0), 2)" for gap in gap_exprs)
            )
        )
        return length_in_cells * (self._side_km / _SPLIT_FACTOR**depth) - _TOLERANCE_KM


def _cell_key(depth: int) -> Column:
    return F.expr(
        "struct({})".format(
            ", ".join(
                f"floor({axis} * {_SPLIT_FACTOR**depth}) AS {axis}" for axis in "xyz"
            )
        )
    )


def _pair_distance_km() -> Column:
    return distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")


def _select_cell_representatives(
    points: DataFrame, depth: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select representative points for each cell, flagging one as `crowded` if the cell may contain more."""
    cell_points = points.withColumn("cell", _cell_key(depth))
    if depth == _MAX_DEPTH:
        return cell_points.withColumn("crowded", F.lit(False))
    row_number = F.row_number().over(
        Window.partitionBy(*by, "cell").orderBy(
            F.xxhash64(*COORDINATE_COLUMNS), *COORDINATE_COLUMNS
        )
    )
    representatives = cell_points.withColumn("_place", row_number).filter(
        F.col("_place") <= _POINTS_PER_CELL
    )
    return representatives.withColumn(
        "crowded", F.col("_place") == _POINTS_PER_CELL
    ).drop("_place")


def _explode_neighbour_zones(df: DataFrame) -> DataFrame:
    """Replicate each row once per zone that may be within the search radius of its point `a`.

    The radius is under two cells and zones are four cells wide, so the search spans two zones along each axis.
    """
    for axis in "xyz":
        zones_expr = (
            f"array(floor((a.cell.{axis} - 2) / 4), floor((a.cell.{axis} + 2) / 4))"
        )
        df = df.withColumn(f"zone_{axis}", F.explode(F.expr(zones_expr)))
    return df


def _join_neighbour_cells(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose cells may be within the search radius of each other, as structs `a` and `b`."""
    left_zoned = _explode_neighbour_zones(left.select(*by, F.struct("*").alias("a")))
    right_zoned = right.selectExpr(
        *by,
        "struct(*) AS b",
        *(f"floor(cell.{axis} / 4) AS zone_{axis}" for axis in "xyz"),
    )
    return left_zoned.join(right_zoned, [*by, "zone_x", "zone_y", "zone_z"]).select(
        *by, "a", "b"
    )


def _compare_cells(pairs: DataFrame, radius_km: float, by: Sequence[str]) -> DataFrame:
    """Return cell pairs that are `linked` by their representatives or have unchecked points that might link them."""
    cell_cols = (
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("root", "cell")
        for side in "ab"
    )
    cell_pairs = pairs.groupBy(*by, *cell_cols).agg(
        F.bool_or(_pair_distance_km() <= radius_km).alias("linked"),
        F.expr("bool_or(a.crowded OR b.crowded) AS crowded"),
        F.min("a.label").alias("a"),
        F.min("b.label").alias("b"),
    )
    return cell_pairs.filter("linked OR crowded")


def _refine_undecided_cells(
    pairs: DataFrame,
    undecided: DataFrame,
    points: DataFrame,
    side: str,
    depth: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Subdivide the undecided cells of one side and join the child cells' representatives to `pairs`."""
    parent_keys = [*by, f"cell_{side}"]
    undecided_points = points.withColumn(f"cell_{side}", _cell_key(depth)).join(
        undecided, parent_keys, "left_semi"
    )
    return pairs.join(
        _select_cell_representatives(undecided_points, depth + 1, by).select(
            *parent_keys, F.struct("*").alias(side)
        ),
        parent_keys,
    )
