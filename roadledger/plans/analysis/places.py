"""Reports on crash locations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
)

from roadledger.datasets import CRASH_ID
from roadledger.functions.temporal import to_epoch_seconds, parse_date, parse_time
from roadledger.functions.text import normalize_label_or_unknown
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.components import connected_components
from roadledger.operators.duplicates import top_n_per_key
from roadledger.operators.skew import with_group_totals
from roadledger.operators.spatial import cluster_by_proximity
from roadledger.plans.entities import (
    CASUALTY_COLUMNS,
    sum_casualties,
    read_current_crashes,
    filter_geolocated,
    with_casualties,
    with_intersection,
)
from roadledger.workspace import checkpoint


def _grid_cell_columns(cells_per_degree: Column | int) -> list[Column]:
    return [
        floor(col("lat") * cells_per_degree).alias("cell_y"),
        floor(col("lon") * cells_per_degree).alias("cell_x"),
    ]


def dangerous_intersections(
    spark: SparkSession, data_dir: str, *, per_borough: int = 20
) -> DataFrame:
    """Return the top intersections in each borough by number of people injured or killed."""
    crashes_df = with_casualties(
        with_intersection(read_current_crashes(spark, data_dir))
    ).filter("street_a IS NOT NULL")
    borough = normalize_label_or_unknown("borough").alias("borough")
    totals_df = crashes_df.groupBy(borough, "street_a", "street_b").agg(
        *sum_casualties()
    )
    order_by = [
        expr("n_injured + n_killed").desc(),
        desc("n_crashes"),
        "street_a",
        "street_b",
    ]
    ranked_df = top_n_per_key(
        totals_df, ["borough"], order_by, per_borough, "danger_rank"
    )
    return ranked_df.select(
        "borough", "danger_rank", "street_a", "street_b", "n_crashes", *CASUALTY_COLUMNS
    )


def crash_density_grid(
    spark: SparkSession, data_dir: str, *, grids: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Aggregate crashes and casualties per heat map cell, at each resolution in ``grids`` (cells per degree)."""
    crashes_df = with_casualties(
        filter_geolocated(read_current_crashes(spark, data_dir))
    )
    exploded_df = crashes_df.withColumn("cells_per_degree", explode(lit(list(grids))))
    return exploded_df.groupBy(
        "cells_per_degree", *_grid_cell_columns(col("cells_per_degree"))
    ).agg(*sum_casualties())


def hotspot_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 256,
    min_ratio: float = 2
) -> DataFrame:
    """Merge adjacent grid cells with at least ``min_ratio`` times the mean crash count into regions."""
    crashes_df = filter_geolocated(read_current_crashes(spark, data_dir))
    cells_df = checkpoint(
        crashes_df.groupBy(*_grid_cell_columns(cells_per_degree)).agg(
            count("*").alias("n_crashes")
        )
    )
    # Cell IDs are in row-major order. Padding keeps the end of one row from being adjacent to the start of the next.
    row_length = 360 * cells_per_degree + 3
    dense_cells_df = cells_df.filter(
        col("n_crashes") >= min_ratio * cells_df.agg(avg("n_crashes")).scalar()
    )
    dense_cells_df = checkpoint(
        dense_cells_df.withColumn("node", col("cell_y") * row_length + col("cell_x"))
    )

    # Offset 0 adds a self-loop, so that an isolated cell also forms a region.
    offsets_df = dense_cells_df.withColumn(
        "step", explode(lit([0, 1, row_length - 1, row_length, row_length + 1]))
    )
    edges_df = offsets_df.selectExpr("node AS origin", "node + step AS node").join(
        dense_cells_df, "node", "semi"
    )
    labelled_df = dense_cells_df.join(connected_components(edges_df), "node")
    aggregates = [
        min_by("cell_y", "node").alias("region_y"),
        min_by("cell_x", "node").alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("n_crashes").alias("region_crashes"),
    ]
    return with_group_totals(
        labelled_df, ["component"], aggregates, spread_by=["node"]
    ).drop("node", "component")


def double_reported_crashes(
    spark: SparkSession, data_dir: str, *, radius_m: float = 50, window_s: int = 600
) -> DataFrame:
    """Cluster crashes with different IDs that are close enough in time and location to be likely duplicates."""
    epoch_seconds = to_epoch_seconds(parse_date("crash_date"), parse_time("crash_time"))
    events_df = with_columns_no_pushdown(
        filter_geolocated(read_current_crashes(spark, data_dir)),
        {"moment": epoch_seconds},
    ).filter("moment IS NOT NULL")
    return cluster_by_proximity(events_df, CRASH_ID, radius_m, window_s)
