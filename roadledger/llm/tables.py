"""Corpus table schemas and readers, and shared helpers for the operators' intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from roadledger.llm.expressions import uniform_hash
from roadledger.session import temporary_settings
from roadledger.sources.landed import table_path
from roadledger.workspace import stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with exactly the columns defined in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few partitions to use half of the cores."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(documents.inputFiles()) >= n_cores:
        return documents
    n_partitions = documents.select(spark_partition_id()).distinct().count()
    return (
        documents
        if 2 * n_partitions >= n_cores
        else documents.repartition(n_cores, "doc_id")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in the shared directory and have Spark clean up its upstream shuffle files.

    Otherwise the shuffle files from every step of an operator stay on the executors' disks until the job ends.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage(df)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest key hashes, or all of them if there are fewer.

    A pre-filter on the hash keeps about twice that many rows, so the final sort is small regardless of table size.
    """
    sample_hash = uniform_hash(lit("sample"), *keys)
    candidates = df.filter(
        sample_hash < (2 * max_rows + 50) / max(df.count(), 1)
    ).distinct()
    return candidates.orderBy(sample_hash, *df.columns).limit(max_rows)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
