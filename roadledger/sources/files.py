"""CSV, JSON and Parquet I/O. Each output is a directory of part files, written in parallel."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

# Standard CSV, in which a quote is escaped by doubling it. A fixed line separator preserves carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 500_000
# Maximum number of columns that Spark's CSV reader accepts.
MAX_CSV_COLUMNS = 20_480
# Glob patterns for everything Spark writes to an output directory: part files, markers and checksums.
_SPARK_FILE_PATTERNS = "part-*,_*,.*.crc"


def create_overwrite_writer(
    rows: DataFrame, path: str, partition_column: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at ``path``. Raise if the path contains anything else.

    With ``partition_column``, the output is partitioned by that column.
    """
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    output_pattern = (
        f"{{{_SPARK_FILE_PATTERNS},{partition_column}=*}}"
        if partition_column
        else f"{{{_SPARK_FILE_PATTERNS}}}"
    )
    n_entries, n_spark_entries = (
        len(_glob(rows.sparkSession, f"{path}/{pattern}"))
        for pattern in ("*", output_pattern)
    )
    if n_entries > n_spark_entries or file_system.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run."
        )
    writer = rows.write.mode("overwrite")
    return (
        writer.partitionBy(partition_column).option("partitionOverwriteMode", "static")
        if partition_column
        else writer
    )


def write_csv(
    rows: DataFrame, path: str, *, keep_empty_text: bool = False, gzip: bool = False
) -> None:
    """Write CSV with a header, overwriting previous output. With ``gzip``, the files end in ``.csv.gz``.

    Strings round-trip exactly, except that empty strings and nulls are indistinguishable unless ``keep_empty_text``
    is set to quote empty strings. Arrays and structs are serialized as JSON.
    """
    json_columns = {
        field.name: to_json(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    }
    serialized_df = rows.withColumns(json_columns) if json_columns else rows
    writer = create_overwrite_writer(serialized_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    if gzip:
        writer = writer.option("compression", "gzip")
    empty_value = '""' if keep_empty_text else ""
    writer.csv(
        path,
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_if_nonempty(rows: DataFrame, path: str) -> None:
    """Write CSV only if there are rows, or if stale output from a previous run must be overwritten."""
    if not rows.isEmpty() or glob_paths(rows.sparkSession, path):
        write_csv(rows, path)


def append_csv_log(rows: DataFrame, path: str) -> None:
    """Append rows to a CSV log. Each run writes to its own ``run_id`` partition, so runs never conflict."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_csv(rows, f"{path}/run_id={run_id}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read :func:`write_csv` output. Without a schema, names come from the header and all columns are strings."""
    # Use a null sentinel that appears in no file, so quoted empty strings are not read as null.
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, nullValue=null_value
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV column names exactly as written. Spark would rename columns that differ only in case."""
    return list(
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, header=False, multiLine=True)
        .first()
        or ()
    )


def store_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting previous output, and read it back."""
    create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, overwriting previous output, and read it back."""
    create_overwrite_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme. Relative paths resolve against the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_task_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for an absolute path, and the path within it. For use on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
