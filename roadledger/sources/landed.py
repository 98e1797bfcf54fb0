"""Readers for the landed Parquet input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from roadledger.datasets import DATASETS, PAGE_KEY, Dataset
from roadledger.operators.skew import repartition_small_scan
from roadledger.sources.batches import BATCH_COLUMN

RESPONSE_SCHEMA = (
    "fetch_id bigint, pull_id bigint, dataset string, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
GEOCODER_CALL_SCHEMA = (
    "call_id bigint, called_at timestamp_ntz, latitude string, longitude string, borough string, zip_code string, "
    "on_street_name string, off_street_name string, cross_street_name string, http_status int, reply_text string"
)
MOVIE_SCHEMA = "title string, year int, score double"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def build_landed_schema(dataset: Dataset) -> StructType:
    """Return the dataset's pinned schema prefixed with ``row_no`` (arrival order) and ``page_no``."""
    return StructType(
        [
            StructField("row_no", LongType()),
            StructField("page_no", LongType()),
            *dataset.schema,
        ]
    )


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all landed versions of a dataset's records using its pinned schema."""
    return (
        spark.read.schema(build_landed_schema(dataset))
        .parquet(table_path(data_dir, dataset.name))
        .drop(BATCH_COLUMN)
    )


def read_datasets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the crashes, vehicles and persons datasets."""
    return [read_dataset(spark, data_dir, dataset) for dataset in DATASETS]


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed responses, including invalid ones."""
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(
        table_path(data_dir, "feed_pages")
    )
    return repartition_small_scan(responses, PAGE_KEY)


def read_geocoder_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded calls to the geocoding service."""
    return spark.read.schema(GEOCODER_CALL_SCHEMA).parquet(
        table_path(data_dir, "geocoder_calls")
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source rows for the movie table."""
    return spark.read.schema(MOVIE_SCHEMA).parquet(table_path(data_dir, "movies"))
