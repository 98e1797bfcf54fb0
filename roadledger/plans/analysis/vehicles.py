"""Reports on vehicle types and on physical vehicles involved in multiple crashes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadledger.datasets import CRASH_ID, VEHICLES
from roadledger.functions.keys import physical_vehicle
from roadledger.functions.temporal import parse_date
from roadledger.functions.text import clean_label
from roadledger.operators.components import connected_components
from roadledger.operators.skew import find_hot_keys, salted_join, with_group_totals
from roadledger.operators.spelling import find_canonical_spellings
from roadledger.plans.entities import (
    CASUALTY_COLUMNS,
    sum_casualties,
    read_current_crashes,
    first_vehicles,
    with_casualties,
)
from roadledger.session import get_shuffle_partitions
from roadledger.sources.landed import read_dataset
from roadledger.workspace import checkpoint, stage

_TYPES_PER_BLOCK = 128


def vehicle_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties for each pair of vehicle types involved in the same crash.

    Pairs are built from the distinct types in each known crash rather than from individual vehicles, so every pair maps
    to an output row. A crash's types are hashed into blocks and each pair of blocks (a tile) is processed separately,
    so no single crash can overload a task.
    """
    vehicles_df = first_vehicles(read_dataset(spark, data_dir, VEHICLES))
    types_df = vehicles_df.groupBy(CRASH_ID, clean_label("vehicle_type").alias("type"))
    types_df = stage(types_df.agg((count("*") > 1).alias("twice")).dropna())
    metric_columns = ["n_crashes", *CASUALTY_COLUMNS]
    block_counts_df = types_df.groupBy(CRASH_ID).agg(
        ceil(count("*") / _TYPES_PER_BLOCK).alias("n_blocks")
    )
    crashes_df = (
        with_casualties(read_current_crashes(spark, data_dir))
        .select(CRASH_ID, *metric_columns)
        .join(block_counts_df, CRASH_ID)
    )

    tiles_df = (
        salted_join(types_df, crashes_df, [CRASH_ID], spread_by=["type"])
        .withColumn("block", pmod(xxhash64("type"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        # Tiles are small but explode into many rows, so fix the partition count rather than let AQE coalesce by size.
        .repartition(get_shuffle_partitions(spark), CRASH_ID, "low", "high")
        .groupBy(CRASH_ID, "low", "high", *metric_columns)
        .agg(
            collect_list(when(expr("block = low"), struct("type", "twice"))).alias(
                "firsts"
            ),
            collect_list(when(expr("block = high"), col("type"))).alias("partners"),
        )
    )
    pairs_df = tiles_df.select("*", inline("firsts")).withColumn(
        "partner", explode("partners")
    )
    # Within a block, keep each unordered pair once, and keep a self-pair only if multiple vehicles have that type.
    unique_pairs_df = pairs_df.filter(
        "low < high OR type < partner OR (type = partner AND twice)"
    )
    pair_columns = least("type", "partner").alias("type_a"), greatest(
        "type", "partner"
    ).alias("type_b")
    return unique_pairs_df.groupBy(*pair_columns).agg(*sum_casualties())


def vehicle_type_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a vehicle type to the most frequent spelling within edit distance 1."""
    vehicles_df = first_vehicles(read_dataset(spark, data_dir, VEHICLES))
    spellings_df = vehicles_df.groupBy(
        clean_label("vehicle_type").alias("spelling")
    ).agg(count("*").alias("n_vehicles"))
    return find_canonical_spellings(
        spellings_df.dropna(), "spelling", "n_vehicles"
    ).selectExpr(
        "spelling",
        "n_vehicles",
        "best.spelling AS canonical_type",
        "best.n_vehicles AS n_canonical",
    )


def _get_vehicle_crash_pairs(vehicles_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of physical vehicle ID and crash ID."""
    physical_id = physical_vehicle("vehicle_id").alias("vehicle_id")
    return first_vehicles(vehicles_df).select(physical_id, CRASH_ID).dropna().distinct()


def repeat_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical vehicles involved in multiple crashes, with the minimum number of days between those crashes."""
    vehicles_df = read_dataset(spark, data_dir, VEHICLES)
    crashes_df = read_current_crashes(spark, data_dir).select(
        CRASH_ID, parse_date("crash_date").alias("day")
    )
    hot_keys = find_hot_keys(vehicles_df, [CRASH_ID])
    vehicle_crashes_df = salted_join(
        _get_vehicle_crash_pairs(vehicles_df),
        crashes_df,
        [CRASH_ID],
        spread_by=["vehicle_id"],
        hot=hot_keys,
    )

    # Pre-aggregate by day so that each vehicle's window partition has at most one row per calendar day.
    daily_counts_df = vehicle_crashes_df.groupBy("vehicle_id", "day").count()
    days_since_previous = datediff(
        "day", lag("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    )
    gaps_df = daily_counts_df.withColumn(
        "gap",
        when(isnotnull("day") & (col("count") > 1), 0).otherwise(days_since_previous),
    )
    history_df = gaps_df.groupBy("vehicle_id").agg(
        F.sum("count").alias("n_crashes"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("gap").alias("min_gap_days"),
    )
    return history_df.filter("n_crashes > 1")


def shared_vehicle_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of crashes linked, directly or transitively, by shared physical vehicles."""
    vehicle_crashes_df = checkpoint(
        _get_vehicle_crash_pairs(read_dataset(spark, data_dir, VEHICLES))
    )
    # Link each of a vehicle's crashes only to its lowest crash ID (the hub), which is enough to connect them all.
    aggregates = [F.min(CRASH_ID).alias("hub"), count("*").alias("n_crashes")]
    shared_vehicles_df = with_group_totals(
        vehicle_crashes_df,
        ["vehicle_id"],
        aggregates,
        spread_by=[CRASH_ID],
        having=col("n_crashes") > 1,
    )
    edges_df = checkpoint(shared_vehicles_df.select(CRASH_ID, "hub"))
    is_hub = col(CRASH_ID) == col("hub")
    hubs_df = edges_df.filter(is_hub).groupBy(CRASH_ID).agg(count("*").alias("n_hubs"))

    components_df = connected_components(edges_df.filter(~is_hub)).toDF(
        CRASH_ID, "component"
    )
    networks_df = (
        components_df.join(hubs_df, CRASH_ID, "left")
        .groupBy("component")
        .agg(
            F.min(CRASH_ID).alias("network_id"),
            count("*").alias("n_crashes"),
            F.sum("n_hubs").alias("n_shared_vehicles"),
        )
    )
    return salted_join(
        components_df, networks_df, ["component"], spread_by=[CRASH_ID]
    ).drop("component")
