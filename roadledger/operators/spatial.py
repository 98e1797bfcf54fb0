"""Exact spatial searches that avoid quadratic cost in dense areas.

Points are converted to 3D Cartesian coordinates and binned into cubic grid cells, so the poles and the antimeridian
need no special handling. Dense cells are never compared point by point: they are either resolved by their bounding box
or subdivided.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    radians,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    to_json,
)

from roadledger.functions.geo import EARTH_RADIUS_M, distance_m
from roadledger.operators.columns import union_all
from roadledger.operators.components import connected_components
from roadledger.operators.duplicates import top_n_per_key, keep_first
from roadledger.operators.skew import find_hot_keys, salted_join, with_group_totals
from roadledger.session import POINTS_PER_CELL
from roadledger.workspace import checkpoint, stage, run_concurrently

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
_PARENT_CELL_COLUMNS = ("parent_x", "parent_y", "parent_z")
_SLOT_CELL_COLUMNS = ("slot", *_CELL_COLUMNS)
# Each subdivision divides the cell's edge length by 2**_SPLIT_BITS.
_SPLIT_BITS = 2
# Well above the floating-point error of a coordinate, so pruning never drops a tied point.
_TOLERANCE_M = 1e-6
# Block size for the neighbour join, in cells per axis and in time slots.
_BLOCK_CELLS = 16
_BLOCK_SLOTS = 4


def find_nearest_within_radius(
    points_df: DataFrame, sites_df: DataFrame, radius_m: float, tiebreaker: str
) -> DataFrame:
    """Find the nearest row of ``sites_df`` within the radius for each distinct ``lat`` and ``lon`` in ``points_df``.

    Returns the query point's ``lat`` and ``lon``, the site's other columns and ``distance_m``. Ties go to the lowest
    ``tiebreaker``, which must be unique. Points with no site within the radius are omitted.
    """
    spark = points_df.sparkSession
    max_points = POINTS_PER_CELL.value(spark)
    site_columns = [name for name in sites_df.columns if name not in ("lat", "lon")]
    sites_df = _with_cartesian_coordinates(sites_df).withColumnsRenamed(
        {"lat": "site_lat", "lon": "site_lon"}
    )
    sites_df = checkpoint(keep_first(sites_df, _AXES, [tiebreaker]))

    max_chord_m = _arc_to_chord(radius_m) + _TOLERANCE_M
    cell_size = 2 * max_chord_m
    queries_df = _with_cartesian_coordinates(points_df.select("lat", "lon").distinct())
    queries_df = queries_df.select(
        "lat", "lon", struct(*_AXES).alias("place"), lit(max_chord_m).alias("bound")
    )
    for axis, parent in zip(_AXES, _PARENT_CELL_COLUMNS):
        centre = col(f"place.{axis}")
        cell_range = sequence(
            floor((centre - max_chord_m) / cell_size),
            floor((centre + max_chord_m) / cell_size),
        )
        queries_df = queries_df.withColumn(parent, explode(cell_range))

    candidate_dfs = []
    while True:
        cell_size /= 2**_SPLIT_BITS
        binned_df = _with_grid_cells(sites_df, cell_size)
        candidate_cells_df = stage(
            _refine_candidate_cells(
                queries_df,
                _compute_bounding_boxes(binned_df, _CELL_COLUMNS, tiebreaker),
            )
        )
        # The limit only reduces shuffle volume from dense cells; the cells joined here are already within it.
        capped_sites_df = top_n_per_key(
            binned_df, _CELL_COLUMNS, [tiebreaker], max_points, "_point_no"
        ).withColumn("site", struct(*_AXES))
        sparse_cells_df = candidate_cells_df.filter(col("n_points") <= max_points)
        pairs_df = salted_join(
            sparse_cells_df, capped_sites_df, _CELL_COLUMNS, spread_by=["lat", "lon"]
        )
        candidate_dfs.append(
            pairs_df.filter(_distance("place", "site") <= col("bound"))
        )
        queries_df = candidate_cells_df.filter(col("n_points") > max_points).drop(
            "n_points"
        )
        if queries_df.isEmpty():
            break
        queries_df = queries_df.withColumnsRenamed(
            dict(zip(_CELL_COLUMNS, _PARENT_CELL_COLUMNS))
        )

    distance = distance_m(*map(col, ("lat", "lon", "site_lat", "site_lon")))
    distances_df = union_all(candidate_dfs).select(
        "lat", "lon", *site_columns, distance.alias("distance_m")
    )
    return keep_first(distances_df, ["lat", "lon"], ["distance_m", tiebreaker]).filter(
        col("distance_m") <= radius_m
    )


def _refine_candidate_cells(queries_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Expand each candidate cell into its child cells, pruning those that cannot contain the nearest site."""
    parent_columns = {
        parent: shiftright(cell, _SPLIT_BITS)
        for parent, cell in zip(_PARENT_CELL_COLUMNS, _CELL_COLUMNS)
    }
    children_df = salted_join(
        queries_df,
        boxes_df.withColumns(parent_columns),
        _PARENT_CELL_COLUMNS,
        spread_by=["lat", "lon"],
    )
    upper_bound = F.min(_distance("place", "first") + _TOLERANCE_M).over(
        Window.partitionBy("lat", "lon")
    )
    return (
        children_df.withColumn(
            "gap", _min_box_distance("place", "place", "low", "high")
        )
        .filter("gap <= bound")
        .withColumn("bound", least("bound", upper_bound))
        .filter("gap <= bound")
        .select("lat", "lon", "place", "bound", *_CELL_COLUMNS, "n_points")
    )


def cluster_by_proximity(
    events_df: DataFrame, id_column: str, radius_m: float, window_s: int
) -> DataFrame:
    """Cluster events (``lat``, ``lon`` and ``moment`` in seconds) by transitive proximity in space and time.

    Returns the ID, ``group_id`` (the cluster's lowest ID) and ``group_size`` of every event in a cluster of two or
    more. Cells and time slots are small enough that all events sharing both are linked, so the graph has one node per
    occupied cell and slot, regardless of how many events it contains.
    """
    max_chord_m = _arc_to_chord(radius_m)
    cell_size = (max_chord_m - _TOLERANCE_M) / math.sqrt(3)
    points_df = _with_cartesian_coordinates(events_df).select(
        id_column, "moment", *_AXES, floor(col("moment") / window_s).alias("slot")
    )
    points_df = _with_grid_cells(checkpoint(points_df), cell_size)
    cells_df, hot_keys = run_concurrently(
        events_df.sparkSession,
        lambda: checkpoint(points_df.groupBy(*_SLOT_CELL_COLUMNS).count()),
        lambda: find_hot_keys(points_df, _SLOT_CELL_COLUMNS),
    )

    pairs_df = checkpoint(_find_neighbouring_cells(cells_df))
    candidate_cells_df = (
        pairs_df.select(inline(array("a", "b")))
        .union(cells_df.filter("count > 1").drop("count"))
        .distinct()
    )
    members_df = checkpoint(
        salted_join(
            points_df,
            candidate_cells_df,
            _SLOT_CELL_COLUMNS,
            "semi",
            spread_by=[id_column],
            hot=hot_keys,
        )
    )

    components_df = connected_components(
        _find_linked_cells(pairs_df, members_df, cell_size, max_chord_m, window_s)
    )
    members_df = members_df.select(
        id_column, to_json(struct(*_SLOT_CELL_COLUMNS)).alias("node")
    )
    labelled_df = salted_join(
        members_df, components_df, ["node"], "left", spread_by=[id_column]
    )
    labelled_df = checkpoint(
        labelled_df.select(id_column, coalesce("component", "node").alias("component"))
    )
    aggregates = [F.min(id_column).alias("group_id"), count("*").alias("group_size")]
    clusters_df = with_group_totals(
        labelled_df,
        ["component"],
        aggregates,
        spread_by=[id_column],
        having=col("group_size") > 1,
    )
    return clusters_df.drop("component")


def _find_neighbouring_cells(cells_df: DataFrame) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` at most two cells apart per axis, with ``b`` in the same or next time slot.

    Each cell is replicated to the blocks its neighbourhood overlaps. The grid bounds the number of cells per block.
    """
    dimensions = {
        "slot": (0, 1, _BLOCK_SLOTS),
        **dict.fromkeys(_CELL_COLUMNS, (-2, 2, _BLOCK_CELLS)),
    }
    left_df = cells_df.select(struct(*_SLOT_CELL_COLUMNS).alias("a"))
    right_df = cells_df.select(struct(*_SLOT_CELL_COLUMNS).alias("b"))
    is_neighbour = col("a") < col("b")
    for name, (min_offset, max_offset, block_size) in dimensions.items():
        index_a = col(f"a.{name}")
        index_b = col(f"b.{name}")
        block_range = sequence(
            floor((index_a + min_offset) / block_size),
            floor((index_a + max_offset) / block_size),
        )
        left_df = left_df.withColumn(name, explode(block_range))
        right_df = right_df.withColumn(name, floor(index_b / block_size))
        is_neighbour &= (index_b - index_a).between(min_offset, max_offset)
    # Force a sort-merge join: both sides grow with the input, so neither should be broadcast.
    return (
        left_df.join(right_df.hint("merge"), list(dimensions))
        .filter(is_neighbour)
        .select("a", "b")
    )


def _find_linked_cells(
    pairs_df: DataFrame,
    points_df: DataFrame,
    cell_size: float,
    max_chord_m: float,
    window_s: int,
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of nearby events, as an edge list of node IDs.

    A pair is rejected if its bounding boxes are too far apart, and accepted if the last event of one is close to the
    first event of the other. Only the remaining pairs are subdivided; single-location boxes are always resolved.
    """
    node_columns = ["node_a", "node_b"]
    pairs_df = pairs_df.withColumns({"node_a": to_json("a"), "node_b": to_json("b")})
    within_window = col("box_b.first.moment") - col("box_a.last.moment") <= window_s
    is_candidate = within_window & (
        _min_box_distance("box_a.low", "box_a.high", "box_b.low", "box_b.high")
        <= max_chord_m
    )
    is_linked = _distance("box_a.last", "box_b.first") <= max_chord_m
    box = struct(
        struct(*_SLOT_CELL_COLUMNS).alias("cell"), "low", "high", "first", "last"
    )

    edge_dfs = []
    split_bits = 0
    while True:
        cell_size /= 2**split_bits
        parent = struct(
            "slot",
            *(shiftright(cell, split_bits).alias(cell) for cell in _CELL_COLUMNS),
        )
        boxes_df = _compute_bounding_boxes(
            _with_grid_cells(points_df, cell_size), _SLOT_CELL_COLUMNS, "moment"
        ).select(parent, box)
        children_df = (
            pairs_df.join(boxes_df.toDF("a", "box_a"), "a")
            .join(boxes_df.toDF("b", "box_b"), "b")
            .filter(is_candidate)
        )
        flagged_df = stage(
            children_df.select(
                *node_columns, "box_a.cell", "box_b.cell", is_linked
            ).toDF(*node_columns, "a", "b", "linked")
        )
        edge_dfs.append(flagged_df.filter("linked").select(*node_columns))
        pairs_df = (
            flagged_df.filter("NOT linked")
            .drop("linked")
            .join(edge_dfs[-1], node_columns, "anti")
        )
        if pairs_df.isEmpty():
            return union_all(edge_dfs)
        split_bits = _SPLIT_BITS


def _arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in metres. The origin is offset outside the globe to keep precision uniform."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return df.withColumns(
        {
            axis: (component + 2) * EARTH_RADIUS_M
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _with_grid_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    return points_df.withColumns(
        {cell: floor(col(axis) / cell_size) for cell, axis in zip(_CELL_COLUMNS, _AXES)}
    )


def _compute_bounding_boxes(
    points_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return each cell's point count, bounding box corners, and first and last point by ``order_by``."""
    return points_df.groupBy(*keys).agg(
        count("*").alias("n_points"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(struct(order_by, *_AXES)).alias("first"),
        F.max(struct(order_by, *_AXES)).alias("last"),
    )


def _distance(a: str, b: str) -> Column:
    return _euclidean_norm(f"{a}.{axis} - {b}.{axis}" for axis in _AXES)


def _min_box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _euclidean_norm(
        f"greatest({low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}, 0)"
        for axis in _AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))
