"""Batch tables bucketed by key, so that small batches stay cheap regardless of table size.

Every batch is hash-partitioned by key into ``bucket=<n>`` directories, and a lookup reads only the buckets of its keys.
Once a bucket has accumulated enough batches, that bucket alone is compacted into a snapshot. Older directories are
retained for active readers. As in any :class:`BatchLog`, a batch or snapshot is visible only once fully committed.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from roadledger.operators.bloom import BloomFilter
from roadledger.operators.columns import union_all
from roadledger.operators.duplicates import keep_last
from roadledger.operators.packing import apply_with_packed_columns
from roadledger.operators.skew import salted_join
from roadledger.session import BROADCAST_MAX_ROWS, get_shuffle_partitions
from roadledger.sources.batches import BATCH_COLUMN, ROW_IN_FILE, BatchLog
from roadledger.sources.files import glob_paths
from roadledger.workspace import stage

_BUCKET_COLUMN = "bucket"
# One partition directory of a bucket, as (log, batch id, bucket id).
_BatchPart = tuple[BatchLog, int, int]


class BucketedLog:
    """An append-only table bucketed by the ``bucket_by`` columns.

    The first batch fixes the number of buckets, which defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket_by: Sequence[str],
        *,
        buckets: int | None = None,
        compact_every: int = 16,
    ) -> None:
        existing_dirs = glob_paths(spark, f"{path}/in_*_buckets")
        self.n_buckets = (
            int(re.findall(r"\d+", existing_dirs[0])[-1])
            if existing_dirs
            else buckets or get_shuffle_partitions(spark)
        )
        self.keys = list(bucket_by)
        self.compact_every = compact_every
        table_dir = f"{path}/in_{self.n_buckets}_buckets"
        self.changes = BatchLog(
            spark, f"{table_dir}/changes", schema, split_by=_BUCKET_COLUMN
        )
        self.snapshots = BatchLog(
            spark,
            f"{table_dir}/snapshots",
            self.changes.schema,
            split_by=_BUCKET_COLUMN,
        )

    def commit(self, batch_id: int, df: DataFrame, *, gathered: bool = False) -> None:
        """Write a batch unless it is already committed, then compact any affected buckets that are due.

        Set ``gathered`` to skip the shuffle when each input partition already holds rows of only a few buckets.
        """
        self.changes.commit(
            batch_id,
            (
                df.withColumn(_BUCKET_COLUMN, self._bucket())
                if gathered
                else self._in_buckets(df)
            ),
        )
        if batch_id + 1 >= self.compact_every:
            affected_buckets = [bucket for _, bucket in self.changes.parts([batch_id])]
            to_compact = [
                partitions
                for partitions in self._pieces(batch_id, affected_buckets)
                if len(partitions) >= self.compact_every
            ]
            if to_compact:
                self.snapshots.commit(
                    batch_id, self._in_buckets(self._merge(self._scan(to_compact)))
                )

    def read(
        self, as_of: int | None = None, *, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state as of the given batch.

        ``only`` filters the result to that DataFrame's keys, which must be distinct, and prunes all other buckets.
        """
        key_counts = (
            None
            if only is None
            else dict(only.groupBy(self._bucket()).count().collect())
        )
        buckets = self._pieces(as_of, key_counts)

        def scan(selected_buckets: list[list[_BatchPart]]) -> DataFrame:
            df = self._scan(selected_buckets)
            if only is None or not selected_buckets:
                return df
            return self._with_keys(
                df, only.select(*self.keys), sum(key_counts.values())
            )

        current_df = scan(
            [partitions for partitions in buckets if len(partitions) == 1]
        )
        if to_merge := [partitions for partitions in buckets if len(partitions) > 1]:
            current_df = union_all([current_df, self._merge(scan(to_merge))])
        return current_df.select(*self.changes.schema.names)

    def _with_keys(self, df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
        """Semi-join ``df`` to ``keys``, using a broadcast or Bloom filter so few non-matching rows are shuffled."""

        def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
            return salted_join(
                left,
                right,
                self.keys,
                "semi",
                spread_by=[ROW_IN_FILE],
                nulls_equal=True,
            )

        if n_keys <= BROADCAST_MAX_ROWS.value(df.sparkSession):
            return semi_join(df, broadcast(keys))
        candidate_df, _ = self._sift(df, keys)
        return apply_with_packed_columns(
            candidate_df,
            lambda packed: semi_join(packed.hint("merge"), keys),
            keep=self.keys,
        )

    def _sift(self, df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches of ``keys`` using a size-bounded Bloom filter."""
        key_hash = xxhash64(*self._typed_keys()).alias("_key_hash")
        bloom = BloomFilter.of(
            keys.select(key_hash),
            "_key_hash",
            BROADCAST_MAX_ROWS.value(df.sparkSession),
        )
        flagged_df = replace(bloom, words=stage(bloom.words)).mark(
            df.select("*", key_hash), "_key_hash", "_likely"
        )
        return flagged_df.filter("_likely").select(*df.columns), flagged_df.filter(
            "NOT _likely"
        ).select(*df.columns)

    def _pieces(
        self, as_of: int | None, buckets: Collection[int] | None
    ) -> list[list[_BatchPart]]:
        """List the partitions to read for each non-empty bucket: its latest snapshot and any later change batches."""
        change_ids = [
            batch_id
            for batch_id in self.changes.batches()
            if as_of is None or batch_id <= as_of
        ]
        snapshot_ids = [
            batch_id
            for batch_id in self.snapshots.batches()
            if as_of is None or batch_id <= as_of
        ]
        latest_snapshots = {
            bucket: batch_id
            for batch_id, bucket in self.snapshots.parts(snapshot_ids, buckets)
        }
        partitions_by_bucket = defaultdict(
            list,
            {
                bucket: [(self.snapshots, batch_id, bucket)]
                for bucket, batch_id in latest_snapshots.items()
            },
        )
        for batch_id, bucket in self.changes.parts(change_ids, buckets):
            if batch_id > latest_snapshots.get(bucket, -1):
                partitions_by_bucket[bucket].append((self.changes, batch_id, bucket))
        return list(partitions_by_bucket.values())

    def _scan(self, buckets: list[list[_BatchPart]]) -> DataFrame:
        partitions_by_log = defaultdict(list, {self.changes: []})
        for log, batch_id, bucket in (
            partition for partitions in buckets for partition in partitions
        ):
            partitions_by_log[log].append((batch_id, bucket))
        return union_all(
            log.read_parts(partitions) for log, partitions in partitions_by_log.items()
        )

    def _typed_keys(self) -> list[Column]:
        return [col(key).cast(self.changes.schema[key].dataType) for key in self.keys]

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._typed_keys()), lit(self.n_buckets))

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. The rebalance hint lets Spark split a skewed bucket across several tasks."""
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket())
        return apply_with_packed_columns(
            bucketed_df,
            lambda packed: packed.hint(
                "rebalance", _BUCKET_COLUMN
            ).sortWithinPartitions(_BUCKET_COLUMN),
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from several batches into the current state. An append-only table keeps them all."""
        return df


class KeyedTable(BucketedLog):
    """A table with one row per key, upserted by each batch. Null keys compare equal.

    With ``version``, the row with the highest value in that column is kept instead, regardless of batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        version: str = BATCH_COLUMN,
        **bucket_options: int,
    ) -> None:
        super().__init__(spark, path, schema, keys, **bucket_options)
        self.version = version

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        # Bucketing uses Spark's shuffle hash, so rows that were just deduplicated by key need no second shuffle.
        return df.repartition(self.n_buckets, *self.keys).withColumn(
            _BUCKET_COLUMN, self._bucket()
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.keys, [self.version])


class GroupedTable(BucketedLog):
    """A table with any number of rows per key, where a later batch replaces all rows for each key it contains."""

    def _merge(self, df: DataFrame) -> DataFrame:
        def keep_latest_batch(
            records_df: DataFrame, latest_batch_df: DataFrame
        ) -> DataFrame:
            joined_df = salted_join(
                records_df,
                latest_batch_df,
                self.keys,
                "left",
                spread_by=[ROW_IN_FILE],
                nulls_equal=True,
            )
            return joined_df.filter(
                col(BATCH_COLUMN) == coalesce("_newest", BATCH_COLUMN)
            ).drop("_newest")

        batch_ranges = df.groupBy(*self.keys).agg(
            F.min(BATCH_COLUMN).alias("_oldest"), F.max(BATCH_COLUMN).alias("_newest")
        )
        updated_keys = stage(batch_ranges.filter("_oldest < _newest").drop("_oldest"))
        if updated_keys.count() <= BROADCAST_MAX_ROWS.value(df.sparkSession):
            return keep_latest_batch(df, broadcast(updated_keys))
        candidate_df, unchanged_df = self._sift(df, updated_keys)
        return union_all(
            [unchanged_df, keep_latest_batch(candidate_df.hint("merge"), updated_keys)]
        )
