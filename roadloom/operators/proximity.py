"""Spatial distance joins, implemented as equi-joins on grid cells.

All three joins are exact. ``join_within_radius`` returns every pair in range, for callers that need them all. The
other two use finer cells in dense areas to avoid all-pairs comparisons within a cluster.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    sqrt,
    struct,
)

from roadloom.functions.columns import sum_of
from roadloom.functions.geo import (
    chord_to_arc_m,
    to_cartesian,
    arc_to_chord_m,
    haversine_distance_m,
)
from roadloom.operators.skew import Lookup, join_with_fan_out
from roadloom.sources.scratch import materialize

_AXES = ("x", "y", "z")
# Shrink cells and widen searches slightly to guard against rounding errors.
_MARGIN = 1.001
# Each level halves the search radius; 20 levels reduce 2 km to 2 mm.
_FINEST_LEVEL = 20
# Compare two cells by brute force if that takes at most this many distance calculations.
_MAX_DIRECT_COMPARISONS = 4096


def join_within_radius(
    locations: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Join each row of ``locations`` to all ``candidates`` within ``radius_m``, adding ``other`` and ``distance_m``.

    Both inputs need a ``place`` column. Collapse them to one row per ``place`` first.
    """
    radius = lit(radius_m)
    return _filter_within_radius(
        join_with_fan_out(
            *_prepare_cell_join(locations, candidates, radius, 2 * radius, by=[]),
            "cell",
        ),
        radius,
    )


def find_nearest_candidates(
    locations: DataFrame, candidates: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Return a subset of ``join_within_radius`` containing each location's ``k`` nearest neighbours, including ties.

    Each location gets its own search radius. Any enclosing cell with at least ``k`` candidates gives an upper bound:
    the distance to the farthest corner of their bounding box. Both inputs must have one row per ``place``. Other
    columns of ``locations`` are dropped.
    """
    levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    cell_size = 2 * radius_m / F.pow(2, "level")

    def explode_levels(df: DataFrame) -> DataFrame:
        points = df.select("place", to_cartesian("place").alias("point")).withColumn(
            "level", levels
        )
        return points.withColumn("cell", _cell(col("point"), cell_size))

    boxes = (
        explode_levels(candidates)
        .groupBy("level", "cell")
        .agg(F.count("*").alias("size"), *_bounding_box())
    )
    # Force a sort-merge join: Spark's estimate ignores the exploded levels, so it would broadcast too much data.
    eligible_boxes = boxes.filter(col("size") >= k).hint("merge")
    point = col("point")
    low = col("low")
    high = col("high")
    max_distance = _euclidean_norm(
        greatest(point[axis] - low[axis], high[axis] - point[axis]) for axis in _AXES
    )
    search_radius = least(
        chord_to_arc_m(F.min(max_distance)) + radius_m / 2**_FINEST_LEVEL, lit(radius_m)
    ).alias("reach")
    queries = (
        explode_levels(locations)
        .join(eligible_boxes, ["level", "cell"], "left")
        .groupBy("place")
        .agg(search_radius)
    )
    queries = materialize(
        queries.withColumn("level", floor(log2(radius_m / col("reach"))).cast("int"))
    )
    used_levels = lit(
        [row.level for row in queries.select("level").distinct().collect()]
    ).cast("array<int>")
    candidates_by_level = candidates.withColumn("level", explode(used_levels))
    probes, indexed = _prepare_cell_join(
        queries, candidates_by_level, col("reach"), cell_size, by=["level"]
    )
    pairs = probes.join(indexed.hint("merge"), ["level", "cell"])
    return _filter_within_radius(pairs, col("reach")).drop("level", "reach")


def build_connectivity_links(
    nodes: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    direct_comparisons: int = _MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Build sparse links (``node``, ``other``) with the same connected components as linking all pairs in range.

    ``nodes`` needs an integer ``node``, its ``place`` and the ``by`` columns, on which linked nodes must match. Cells
    are small enough that all nodes in one are within ``radius_m``, so each is linked only to the cell's minimum node.
    One pair in range is then enough to link two cells. If the cells are dense and their minimum nodes are out of range,
    they are subdivided, pruning subcell pairs whose bounding boxes are too far apart. Nodes at the same location are
    treated as one throughout, since subdividing could never separate them.
    """
    by = list(by)
    cell_size = _clique_side(radius_m)
    point = to_cartesian("place").alias("point")
    points = materialize(
        nodes.groupBy(*by, "place").agg(F.min("node").alias("node")).select("*", point)
    )

    def assign_cells(level: int) -> DataFrame:
        return points.withColumn("cell", _cell(col("point"), lit(cell_size / 2**level)))

    cells = materialize(_summarise_cells(assign_cells(0), by))
    representatives = Lookup(
        cells.select(*by, "cell", col("box.node").alias("other")), *by, "cell"
    )
    node_cells = nodes.select("*", point).withColumn(
        "cell", _cell(col("point"), lit(cell_size))
    )
    links = (
        representatives.join(node_cells)
        .select("node", "other")
        .filter(col("node") != col("other"))
    )

    pairs = _find_neighbouring_cells(cells, radius_m, cell_size, by)
    for level in count():
        is_in_range = haversine_distance_m("a.place", "b.place") <= radius_m
        is_dense = col("a.size") * col("b.size") > direct_comparisons
        pairs = materialize(
            pairs.filter(
                _box_distance(col("a"), col("b")) <= arc_to_chord_m(radius_m) + 1e-6
            )
        )
        brute_force_links = _compare_members(
            pairs.filter(~is_in_range & ~is_dense), assign_cells(level), radius_m, by
        )
        new_links = (
            pairs.filter(is_in_range)
            .select("node", "other")
            .unionByName(brute_force_links)
        )
        links = links.unionByName(new_links)
        unresolved = pairs.filter(~is_in_range & is_dense)
        if unresolved.isEmpty():
            return links
        unresolved = unresolved.join(new_links, ["node", "other"], "left_anti")
        pairs = _split_cells(
            unresolved, _summarise_cells(assign_cells(level + 1), by), by
        )


def _per_axis(axis_expr: Callable[[str], Column]) -> Column:
    return struct(*(axis_expr(axis).alias(axis) for axis in _AXES))


def _cell(point: Column, cell_size: Column) -> Column:
    return _per_axis(lambda axis: floor(point[axis] / cell_size))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum_of(component * component for component in components))


def _bounding_box() -> tuple[Column, Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of the ``point`` column's bounding box."""
    low = _per_axis(lambda axis: F.min(col("point")[axis]))
    high = _per_axis(lambda axis: F.max(col("point")[axis]))
    return low.alias("low"), high.alias("high")


def _clique_side(radius_m: float) -> float:
    """Return the side length of a cube in which any two locations are within ``radius_m`` of each other."""
    return arc_to_chord_m(radius_m) / math.sqrt(3) / _MARGIN


def _explode_to_nearby_cells(
    df: DataFrame, low: Column, high: Column, radius: Column, cell_size: Column
) -> DataFrame:
    """Explode each row into one row per ``cell`` within ``radius`` of the bounding box from ``low`` to ``high``."""
    for axis in _AXES:
        first = floor((low[axis] - radius) / cell_size)
        last = floor((high[axis] + radius) / cell_size)
        df = df.withColumn(axis, explode(sequence(first, last)))
    return df.withColumn("cell", struct(*_AXES)).drop(*_AXES)


def _prepare_cell_join(
    locations: DataFrame,
    candidates: DataFrame,
    radius: Column,
    cell_size: Column,
    by: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides: locations exploded to every ``cell`` in range, and candidates keyed by their own cell."""
    point = col("point")
    probes = _explode_to_nearby_cells(
        locations.withColumn("point", to_cartesian("place")),
        point,
        point,
        radius * _MARGIN,
        cell_size,
    )
    candidate = struct(*(name for name in candidates.columns if name not in by))
    return probes, candidates.select(
        *by,
        _cell(to_cartesian("place"), cell_size).alias("cell"),
        candidate.alias("other"),
    )


def _filter_within_radius(pairs: DataFrame, radius: Column) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance_m", haversine_distance_m("place", "other.place")
    )
    return with_distance.filter(col("distance_m") <= radius).drop("cell", "point")


def _summarise_cells(members: DataFrame, by: list[str]) -> DataFrame:
    """Aggregate each ``cell`` into a ``box`` struct: index, point count, bounds, and minimum node with its location."""
    representative = F.min(struct("node", "place"))
    box = struct(
        "cell",
        F.count("*").cast("double").alias("size"),
        *_bounding_box(),
        representative["node"].alias("node"),
        representative["place"].alias("place"),
    )
    return members.groupBy(*by, "cell").agg(box.alias("box"))


def _box_distance(a: Column, b: Column) -> Column:
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in _AXES
    ]
    return _euclidean_norm(gaps)


def _find_neighbouring_cells(
    cells: DataFrame, radius_m: float, cell_size: float, by: list[str]
) -> DataFrame:
    """Return cell pairs that may be in range, as boxes ``a`` and ``b`` with their candidate link."""
    block_size = lit(4 * cell_size)
    probes = _explode_to_nearby_cells(
        cells.select(*by, col("box").alias("a")),
        col("a.low"),
        col("a.high"),
        lit(radius_m * _MARGIN),
        block_size,
    )
    indexed = cells.select(
        *by, _cell(col("box.low"), block_size).alias("cell"), col("box").alias("b")
    )
    pairs = probes.join(indexed, [*by, "cell"]).filter(col("a.cell") < col("b.cell"))
    return pairs.select(
        *by, col("a.node").alias("node"), col("b.node").alias("other"), "a", "b"
    )


def _compare_members(
    pairs: DataFrame, members: DataFrame, radius_m: float, by: list[str]
) -> DataFrame:
    for side in ("a", "b"):
        locations = members.select(*by, "cell", col("place").alias(f"{side}_place"))
        pairs = pairs.withColumn("cell", col(side)["cell"]).join(
            locations, [*by, "cell"]
        )
    return (
        pairs.filter(haversine_distance_m("a_place", "b_place") <= radius_m)
        .select("node", "other")
        .distinct()
    )


def _split_cells(pairs: DataFrame, subcells: DataFrame, by: list[str]) -> DataFrame:
    subcells_by_parent = subcells.withColumn(
        "cell", _per_axis(lambda axis: shiftright(col("cell")[axis], 1))
    )
    for side in ("a", "b"):
        with_subcells = pairs.withColumn("cell", col(side)["cell"]).join(
            subcells_by_parent, [*by, "cell"]
        )
        pairs = with_subcells.drop(side, "cell").withColumnRenamed("box", side)
    return pairs
