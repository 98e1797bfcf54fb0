"""SparkSession defaults and the tuning settings that the library reads from the session config."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default cache size of 100, so its loops would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Generated code is cached per class loader, and isolation gives every session and stream a separate loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer tuning setting that can be overridden in the Spark config. These settings never affect results."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a key to be treated as a hot key.
HOT_KEY_MIN_ROWS = IntSetting("spark.roadledger.hotKeyRows", 5_000)
# Maximum row count for broadcasting a narrow table whose size is known from a count.
BROADCAST_MAX_ROWS = IntSetting("spark.roadledger.broadcastRows", 500_000)
# Target rows per task for joins and aggregations that derive their partition count from the input row count.
ROWS_PER_TASK = IntSetting("spark.roadledger.taskRows", 250_000)
# The wide-table export is gzip-compressed when the landed row count exceeds this threshold.
PLAIN_EXPORT_MAX_ROWS = IntSetting("spark.roadledger.plainExportRows", 1_000_000)
# A grid cell with more points than this is subdivided instead of searched by brute force.
POINTS_PER_CELL = IntSetting("spark.roadledger.cellPoints", 256)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence, highest first: ``settings``, ``spark-submit`` config, library defaults."""
    overrides = list((settings or {}).items())
    # The spark-submit config is only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in _DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
