"""Registry of feed datasets: their fixed schemas, keys and arrival order."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

CRASH_ID = "collision_id"
# A feed is one dataset within one download; a page is identified by its offset within a feed.
FEED_KEY = ("pull_id", "dataset")
PAGE_KEY = (*FEED_KEY, "page_offset")

# Feed field names, in the column order of the fixed-schema tables.
STREET_COLUMNS = ("on_street_name", "off_street_name", "cross_street_name")
COUNT_COLUMNS = (
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
)
FACTOR_COLUMNS = (
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
)
VEHICLE_TYPE_COLUMNS = (
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
)
CRASH_COLUMNS = (
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    *STREET_COLUMNS,
    *COUNT_COLUMNS,
    *FACTOR_COLUMNS,
    "collision_id",
    *VEHICLE_TYPE_COLUMNS,
)
VEHICLE_COLUMNS = (
    "unique_id",
    "collision_id",
    "crash_date",
    "crash_time",
    "vehicle_id",
    "state_registration",
    "vehicle_type",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year",
    "travel_direction",
    "vehicle_occupants",
    "driver_sex",
    "driver_license_status",
    "driver_license_jurisdiction",
    "pre_crash",
    "point_of_impact",
    "vehicle_damage",
    "vehicle_damage_2",
    "vehicle_damage_3",
    "public_property_damage",
    "public_property_damage_type",
    "contributing_factor_1",
    "contributing_factor_2",
)
PERSON_COLUMNS = (
    "unique_id",
    "collision_id",
    "crash_date",
    "crash_time",
    "person_id",
    "person_type",
    "vehicle_id",
    "person_age",
    "ejection",
    "emotional_status",
    "bodily_injury",
    "position_in_vehicle",
    "safety_equipment",
    "ped_location",
    "ped_action",
    "complaint",
    "ped_role",
    "contributing_factor_1",
    "contributing_factor_2",
    "person_sex",
)


@dataclass(frozen=True)
class ArrivalColumns:
    """Names of the columns that identify a row's source page and arrival order."""

    page: str
    order: tuple[str, ...]


LANDED_ARRIVAL = ArrivalColumns(page="page_no", order=("row_no",))
FETCHED_ARRIVAL = ArrivalColumns(page="fetch_id", order=("fetch_id", "record_pos"))


@dataclass(frozen=True)
class Dataset:
    """Definition of a feed dataset.

    All schema columns are strings; ``value_types`` maps some of them to their logical types. If ``upsert_key`` is set,
    ingestion keeps the latest record per key. Otherwise it keeps every record.
    """

    name: str
    columns: tuple[str, ...]
    value_types: dict[str, str]
    upsert_key: str | None = None

    @property
    def schema(self) -> StructType:
        return build_string_schema(self.columns)


def build_string_schema(columns: tuple[str, ...]) -> StructType:
    """Build a schema with a string field for each of the given columns."""
    return StructType([StructField(name, StringType()) for name in columns])


_SHARED_TYPES = {"crash_date": "date", "crash_time": "time", "collision_id": "bigint"}

CRASHES = Dataset(
    "crashes",
    CRASH_COLUMNS,
    {
        **_SHARED_TYPES,
        "latitude": "decimal",
        "longitude": "decimal",
        **dict.fromkeys(COUNT_COLUMNS, "int"),
    },
    upsert_key=CRASH_ID,
)
VEHICLES = Dataset(
    "vehicles",
    VEHICLE_COLUMNS,
    {
        **_SHARED_TYPES,
        "unique_id": "bigint",
        "vehicle_year": "int",
        "vehicle_occupants": "int",
    },
)
PERSONS = Dataset(
    "persons",
    PERSON_COLUMNS,
    {
        **_SHARED_TYPES,
        "unique_id": "bigint",
        "vehicle_id": "bigint",
        "person_age": "int",
    },
)

DATASETS = (CRASHES, VEHICLES, PERSONS)
