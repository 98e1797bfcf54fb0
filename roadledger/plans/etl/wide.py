"""Build the denormalized wide table by joining crashes, vehicles and persons."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from roadledger.datasets import CRASH_ID, DATASETS, LANDED_ARRIVAL
from roadledger.functions.keys import build_crash_group_key, build_merge_key
from roadledger.functions.numeric import parse_integer
from roadledger.operators.columns import (
    create_empty_df,
    suffix_conflicting_columns,
    union_all,
)
from roadledger.operators.duplicates import require_unique_counts, require_unique
from roadledger.operators.packing import apply_with_packed_columns
from roadledger.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    count_rows,
    find_hot_keys,
    salted_join,
    estimate_num_partitions,
)
from roadledger.plans.etl.transforms import (
    REDUNDANT_CHILD_COLUMNS,
    REDUNDANT_CRASH_COLUMNS,
    prepare_crashes,
    prepare_persons,
    prepare_vehicles,
)
from roadledger.session import PLAIN_EXPORT_MAX_ROWS
from roadledger.sources.files import read_csv_header, read_csv, write_csv
from roadledger.sources.landed import build_landed_schema, read_datasets
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)

Materializer = Callable[[DataFrame], DataFrame]

_PERSON_KEY = (CRASH_ID, "merge_key_person")
_TASK_COLUMN = "_task"


@dataclass(frozen=True)
class WideJoin:
    """The two left joins that build the wide table. Each raises an error if it is not one-to-many.

    ``order`` names the columns that define the inputs' arrival order; they are dropped from the result. Null crash ids
    never match unless ``match_null_ids`` is set. Crashes with ids such as null and "nan" can share a merge key, which
    fails the second cardinality check unless ``keys_per_crash`` is set. If the output will be bucketed by crash id,
    set ``buckets`` to align the shuffle partitions with the buckets.
    """

    order: tuple[str, ...] = LANDED_ARRIVAL.order
    match_null_ids: bool = False
    keys_per_crash: bool = False
    date_formats: Sequence[str] = ()
    buckets: int = 1

    def from_raw(
        self, crashes: DataFrame, vehicles: DataFrame, persons: DataFrame
    ) -> DataFrame:
        """Build the wide table from the three raw datasets."""
        return self.both_from_raw(crashes, vehicles, persons)[1]

    def both_from_raw(
        self,
        crashes: DataFrame,
        vehicles: DataFrame,
        persons: DataFrame,
        materialize: Materializer | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Build the crash-vehicle table and the wide table from the three raw datasets.

        Each record is shuffled once, to its crash's partition. Only crashes too large for one task need salted joins.
        """
        spark = crashes.sparkSession
        raw_dfs = (crashes, vehicles, persons)
        group_key = build_crash_group_key(CRASH_ID)
        group_keys_df = union_all(
            df.select(group_key.alias("family")) for df in raw_dfs
        )
        min_partitions, hot_keys = run_concurrently(
            spark,
            lambda: estimate_num_partitions(*raw_dfs),
            lambda: find_hot_keys(group_keys_df, ["family"]),
        )
        num_partitions = next(
            n
            for n in count(min_partitions)
            if n % self.buckets == 0 or self.buckets % n == 0
        )
        if hot_keys:
            partial_results = run_concurrently(
                spark,
                lambda: self._both_by_task(
                    num_partitions,
                    *(df.filter(~hot_keys.include([group_key])) for df in raw_dfs),
                ),
                lambda: self._both_salted(
                    *(df.filter(hot_keys.include([group_key])) for df in raw_dfs)
                ),
            )
            crash_vehicles, wide_df = map(union_all, zip(*partial_results, strict=True))
        else:
            crash_vehicles, wide_df = self._both_by_task(num_partitions, *raw_dfs)
        return crash_vehicles, materialize(wide_df) if materialize else wide_df

    def add_raw_vehicles(self, crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
        """Prepare raw crashes and vehicles, and join them."""
        join_inputs = run_concurrently(
            crashes.sparkSession,
            lambda: prepare_crashes(crashes, self.order, self.date_formats),
            lambda: prepare_vehicles(vehicles, self.order),
            lambda: find_hot_keys(vehicles, [CRASH_ID]),
        )
        return self.add_vehicles(*join_inputs)

    def add_vehicles(
        self, crashes: DataFrame, vehicles: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Left join prepared vehicles to prepared crashes and materialize the result.

        Crashes without vehicles keep one row, and vehicles without a matching crash are dropped.
        """
        # Counting rows per crash id reuses the join's shuffle, and the uniqueness check reads only the staged count.
        counted_df = crashes.withColumn(
            "_n_copies", F.count("*").over(Window.partitionBy(CRASH_ID))
        )
        joined_df = stage(self._join_vehicles(counted_df, vehicles, hot))
        require_unique_counts(joined_df, CRASH_ID, "_n_copies")
        return joined_df.drop("_n_copies")

    def add_persons(
        self,
        crash_vehicles: DataFrame,
        persons: DataFrame,
        materialize: Materializer | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Left join prepared persons to the crash-vehicle rows. Unmatched persons are dropped.

        The uniqueness check fails if, for example, a crash has one vehicle with a null id and another with a blank id.
        Callers that read the result more than once should pass ``materialize``, which runs concurrently with the check.
        """

        def validate_unique_keys() -> None:
            require_unique(
                crash_vehicles,
                "merge_key_vehicle",
                within=[CRASH_ID] if self.keys_per_crash else [],
            )

        def build_wide_table() -> DataFrame:
            hot_keys = find_hot_keys(persons, _PERSON_KEY) if hot is None else hot
            wide_df = self._join_persons(crash_vehicles, persons, hot_keys)
            return materialize(wide_df) if materialize else wide_df

        return run_concurrently(
            persons.sparkSession, validate_unique_keys, build_wide_table
        )[1]

    def schema(self, spark: SparkSession) -> StructType:
        """Return the schema of the wide table without reading any data."""
        crashes, vehicles, persons = (
            create_empty_df(spark, build_landed_schema(dataset)) for dataset in DATASETS
        )
        crash_vehicles = self._join_vehicles(
            prepare_crashes(crashes), prepare_vehicles(vehicles), NO_HOT_KEYS
        )
        return self._join_persons(
            crash_vehicles, prepare_persons(persons), NO_HOT_KEYS
        ).schema

    def _both_by_task(
        self,
        num_partitions: int,
        crashes: DataFrame,
        vehicles: DataFrame,
        persons: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Build both tables from co-partitioned inputs.

        The partition id is part of every key, so Spark deduplicates and joins without another shuffle.
        """

        def repartition_by_crash(df: DataFrame, *unpacked_columns: str) -> DataFrame:
            keyed_df = df.drop(LANDED_ARRIVAL.page).withColumn(
                _TASK_COLUMN,
                pmod(F.hash(build_crash_group_key(CRASH_ID)), lit(num_partitions)),
            )
            # Unpacked columns are shuffled only for the steps that read them, and the checks read only keys.
            return apply_with_packed_columns(
                keyed_df,
                lambda packed_df: packed_df.repartitionById(
                    num_partitions, _TASK_COLUMN
                ),
                keep=[CRASH_ID, *unpacked_columns],
            )

        crashes = prepare_crashes(
            repartition_by_crash(crashes, *REDUNDANT_CRASH_COLUMNS),
            self.order,
            self.date_formats,
            [_TASK_COLUMN],
        )
        vehicles = prepare_vehicles(
            repartition_by_crash(vehicles, "unique_id", *REDUNDANT_CHILD_COLUMNS),
            self.order,
            [_TASK_COLUMN],
        )
        persons = prepare_persons(
            repartition_by_crash(persons, *REDUNDANT_CHILD_COLUMNS)
        )
        crash_vehicles = self._join_vehicles(
            crashes, vehicles, NO_HOT_KEYS, [_TASK_COLUMN]
        )
        uniqueness_scope = (
            [_TASK_COLUMN, CRASH_ID] if self.keys_per_crash else [_TASK_COLUMN]
        )
        run_concurrently(
            crashes.sparkSession,
            lambda: require_unique(crashes, CRASH_ID, within=[_TASK_COLUMN]),
            lambda: require_unique(
                crash_vehicles, "merge_key_vehicle", within=uniqueness_scope
            ),
        )
        wide_df = self._join_persons(
            crash_vehicles, persons, NO_HOT_KEYS, [_TASK_COLUMN]
        )
        return crash_vehicles.drop(_TASK_COLUMN), wide_df.drop(_TASK_COLUMN)

    def _both_salted(
        self, crashes: DataFrame, vehicles: DataFrame, persons: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        def prepare_persons_and_find_hot_keys() -> tuple[DataFrame, HotKeys]:
            prepared_persons = prepare_persons(persons)
            return prepared_persons, find_hot_keys(prepared_persons, _PERSON_KEY)

        crash_vehicles, (prepared_persons, hot_keys) = run_concurrently(
            persons.sparkSession,
            lambda: self.add_raw_vehicles(crashes, vehicles),
            prepare_persons_and_find_hot_keys,
        )
        return crash_vehicles, self.add_persons(
            crash_vehicles, prepared_persons, hot=hot_keys
        )

    def _join_vehicles(
        self,
        crashes: DataFrame,
        vehicles: DataFrame,
        hot: HotKeys | None,
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        joined_df = self._left_join(
            crashes.drop(*self.order), vehicles, [*partition_columns, CRASH_ID], hot
        )
        # Rebuild the merge key so that rows without a vehicle id can match persons without one.
        return joined_df.withColumn(
            "merge_key_vehicle", build_merge_key(CRASH_ID, "unique_id")
        )

    def _join_persons(
        self,
        crash_vehicles: DataFrame,
        persons: DataFrame,
        hot: HotKeys,
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        join_keys = {
            CRASH_ID: col(f"{CRASH_ID}_person"),
            "merge_key_vehicle": col("merge_key_person"),
        }
        keyed_persons = suffix_conflicting_columns(
            persons, crash_vehicles.drop(*partition_columns).columns, "_person"
        ).withColumns(join_keys)
        return self._left_join(
            crash_vehicles, keyed_persons, [*partition_columns, *join_keys], hot
        )

    def _left_join(
        self,
        parent_df: DataFrame,
        child_df: DataFrame,
        join_keys: list[str],
        hot: HotKeys | None,
    ) -> DataFrame:
        # The child table is the larger side regardless of its file size, so it is never broadcast.
        joined_df = salted_join(
            child_df.hint("merge"),
            parent_df,
            join_keys,
            "right",
            spread_by=self.order,
            nulls_equal=self.match_null_ids,
            hot=hot,
        )
        return joined_df.select(
            *parent_df.columns, *child_df.drop(*join_keys, *self.order).columns
        )


def crash_vehicle_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table with one row per crash and vehicle."""
    crashes, vehicles, _ = read_datasets(spark, data_dir)
    crash_vehicles = WideJoin().add_raw_vehicles(crashes, vehicles)
    write_csv(
        crash_vehicles, f"{resolve_output_folder(spark, output_dir)}/crash_vehicles"
    )
    return crash_vehicles


def wide_collision_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    match_null_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish the 60-column table with one row per crash, vehicle and person. Large tables are written as gzip."""
    folder = resolve_output_folder(spark, output_dir)
    wide_join = WideJoin(match_null_ids=match_null_ids, date_formats=date_formats)
    raw_dfs = read_datasets(spark, data_dir)
    crash_vehicles, wide_df = wide_join.both_from_raw(*raw_dfs, stage)
    use_gzip = _needs_gzip(raw_dfs)
    run_concurrently(
        spark,
        lambda: write_csv(crash_vehicles, f"{folder}/crash_vehicles", gzip=use_gzip),
        lambda: write_csv(wide_df, f"{folder}/collisions", gzip=use_gzip),
    )
    return wide_df


def _needs_gzip(raw_dfs: Sequence[DataFrame]) -> bool:
    """Return whether the export, which repeats the crash columns in every row, is too large for uncompressed CSV."""
    return count_rows(*raw_dfs) > PLAIN_EXPORT_MAX_ROWS.value(raw_dfs[0].sparkSession)


def load_wide_export(
    spark: SparkSession, data_dir: str, folder: str, export_path: str | None = None
) -> DataFrame:
    """Read the wide table from a CSV export. Empty strings are read back as null.

    If no ``export_path`` is given, an export is first written to ``folder`` from the landed tables.
    """
    if export_path:
        schema = WideJoin().schema(spark)
        if read_csv_header(spark, export_path) not in ([], schema.names):
            raise ValueError(
                f"{export_path} does not have the {len(schema)} columns of the wide table."
            )
        return read_csv(spark, export_path, schema)
    raw_dfs = read_datasets(spark, data_dir)
    wide_df = WideJoin().from_raw(*raw_dfs)
    write_csv(wide_df, f"{folder}/collisions", gzip=_needs_gzip(raw_dfs))
    return read_csv(spark, f"{folder}/collisions", wide_df.schema)


def filter_by_collision_id(wide_df: DataFrame, collision_id: int) -> DataFrame:
    """Return the rows whose id parses to ``collision_id``, allowing for whitespace, a sign and leading zeros."""
    # The substring filter is pushed down to the CSV reader, which skips converting the other columns of rejected rows.
    contains_id = col(CRASH_ID).contains(str(abs(collision_id)))
    return wide_df.filter(contains_id & (parse_integer(CRASH_ID) == collision_id))


def find_collision_in_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collision_id: int = 4030165,
    export: str | None = None,
) -> DataFrame:
    """Extract every row of one crash from a CSV ``export`` of the wide table, which is written if none is given."""
    folder = resolve_output_folder(spark, output_dir)
    matched_df = checkpoint(
        filter_by_collision_id(
            load_wide_export(spark, data_dir, folder, export), collision_id
        )
    )
    write_csv(matched_df, f"{folder}/collision_extract")
    return matched_df
