"""Idempotent Parquet sinks for streaming jobs.

On restart, Spark replays the last uncommitted micro-batch, so each sink makes writing the same batch again a no-op.
Rows are written to a hidden staging directory and renamed into place, so readers never see a partial write. Like
Spark's own checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    struct,
    unix_seconds,
)

from textwarden import filesystem
from textwarden.cluster import collect_bounded, create_local_df, spread
from textwarden.sources.store import current_version_path, is_published, new_version

MAX_DAYS = 1_000_000

# Number of uncompacted writes in a day partition that triggers compaction.
COMPACTION_INTERVAL = 32

_COMPACTED_MARKER = "_merged"


def run_stream(
    arrivals: DataFrame,
    take_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    follow: bool = False,
) -> None:
    """Call ``take_batch`` on each micro-batch, resuming from the checkpoint in ``output_dir`` if there is one.

    Blocks until all available input is processed or, with ``follow``, until the query is stopped.
    """
    writer = arrivals.writeStream.foreachBatch(
        lambda batch_df, batch_id: take_batch(spread(batch_df), batch_id)
    )
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table with one directory per batch. Unlike Spark's file sink, it allows per-batch joins and ranking."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        batch_dir = f"{self.folder}/batch={batch_id}"
        if not filesystem.exists(self.spark, batch_dir):
            filesystem.rename(
                self.spark,
                _write_staging(df, self.folder, self.partition_by),
                batch_dir,
            )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return _read_parquet_or_empty(
            self.spark,
            self.schema,
            [self.folder] if filesystem.exists(self.spark, self.folder) else [],
        )


class PartitionWrite(NamedTuple):
    """Metadata for a write to a ``KeyedTable`` day partition.

    Covers a single batch or, if ``is_merged``, a compacted range of batches ending at ``batch_no``.
    """

    day: date
    batch_no: int
    low: int
    high: int
    is_merged: bool = False

    @property
    def path(self) -> str:
        path = f"day={self.day}/write={self.batch_no}_{self.low}_{self.high}"
        return f"{_COMPACTED_MARKER}/{path}" if self.is_merged else path


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per integer key. Duplicates of a key must have the same ``time`` value.

    Input is deduplicated against the table itself, so arbitrarily late duplicates are detected and no watermark drops
    late data. The table is partitioned by day, and each write's directory name records its min and max key. A batch
    scans only writes whose range covers one of its keys, so if keys increase over time, its cost does not grow with
    table size.

    Once a partition accumulates ``merge_every`` writes, they are compacted into one, which replaces them in later
    reads. Each row is compacted at most once. Compacted files go in a hidden directory and the originals are retained,
    so other Parquet readers still see each row once. ``merge_every=None`` disables compaction, which suits large
    batches.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    time: str
    merge_every: int | None = COMPACTION_INTERVAL

    def upsert(
        self,
        arrivals: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> list[PartitionWrite]:
        """Apply ``transform`` to rows with new keys and insert the result. Existing keys never reach ``transform``.

        Returns all writes for this batch, including those committed by an earlier, interrupted attempt.
        """
        arrivals = arrivals.dropDuplicates([self.key]).persist()
        try:
            keys_df = arrivals.select(utc_day(self.time).alias("day"), self.key)
            days = collect_bounded(
                keys_df.select("day").distinct(), MAX_DAYS, "the list of days"
            )[0].to_pylist()
            writes = [
                write
                for day in days
                for write in self._compact(self._writes_of(day), batch_id)
            ]
            new_df = (
                arrivals.join(self._known(keys_df, writes), self.key, "left_anti")
                if writes
                else arrivals
            )
            writes += self._commit(transform(new_df), batch_id)
        finally:
            arrivals.unpersist()
        return [write for write in writes if write.batch_no == batch_id]

    def read(self, writes: Sequence[PartitionWrite] | None = None) -> DataFrame:
        """Read the given writes, or the whole table if ``writes`` is None."""
        paths = (
            self._all_paths() if writes is None else [write.path for write in writes]
        )
        return _read_parquet_or_empty(
            self.spark,
            self.schema,
            [f"{self.folder}/{path}" for path in paths],
            recursiveFileLookup=True,
        )

    def _all_paths(self) -> list[str]:
        compacted = set(
            filesystem.list_names(
                self.spark, f"{self.folder}/{_COMPACTED_MARKER}", "day=*"
            )
        )
        uncompacted = [
            name
            for name in filesystem.list_names(self.spark, self.folder, "day=*")
            if name not in compacted
        ]
        compacted_days = sorted(
            date.fromisoformat(name.removeprefix("day=")) for name in compacted
        )
        return uncompacted + [
            write.path for day in compacted_days for write in self._writes_of(day)
        ]

    def _writes_of(self, day: date) -> list[PartitionWrite]:
        """List a partition's compacted writes and any later ones, which together contain each row exactly once."""

        def list_writes(base_dir: str, is_merged: bool) -> list[PartitionWrite]:
            names = filesystem.list_names(
                self.spark, f"{base_dir}/day={day}", "write=*"
            )
            return [
                PartitionWrite(
                    day, *map(int, name.removeprefix("write=").split("_")), is_merged
                )
                for name in names
            ]

        compacted = list_writes(f"{self.folder}/{_COMPACTED_MARKER}", is_merged=True)
        last_compacted_id = max((write.batch_no for write in compacted), default=-1)
        return compacted + [
            write
            for write in list_writes(self.folder, is_merged=False)
            if write.batch_no > last_compacted_id
        ]

    def _compact(
        self, writes: list[PartitionWrite], batch_id: int
    ) -> list[PartitionWrite]:
        """Compact a partition if it has reached the threshold, and return its resulting writes.

        The current batch's writes are not compacted, because a replay needs to identify them.
        """
        eligible = [
            write
            for write in writes
            if not write.is_merged and write.batch_no < batch_id
        ]
        if not self.merge_every or len(eligible) < self.merge_every:
            return writes
        days, batch_ids, min_keys, max_keys, _ = zip(*eligible)
        compacted = PartitionWrite(
            days[0], max(batch_ids), min(min_keys), max(max_keys), is_merged=True
        )
        staging_dir = _write_staging(
            self.read(eligible).orderBy(self.key), self.folder, []
        )
        filesystem.rename(self.spark, staging_dir, f"{self.folder}/{compacted.path}")
        return [compacted, *(write for write in writes if write not in eligible)]

    def _known(self, keys_df: DataFrame, writes: Sequence[PartitionWrite]) -> DataFrame:
        writes_df = create_local_df(
            self.spark,
            writes,
            "day date, batch_no bigint, low bigint, high bigint, merged boolean",
        )
        in_range = (writes_df["day"] == keys_df["day"]) & keys_df[self.key].between(
            writes_df["low"], writes_df["high"]
        )
        matches_df = writes_df.join(keys_df, in_range).select(
            struct(writes_df["*"]).alias("write"), keys_df[self.key].alias("key")
        )
        candidates = (
            matches_df.groupBy("write")
            .agg(F.min("key").alias("low"), F.max("key").alias("high"))
            .collect()
        )
        # Files are sorted by key, so filtering on the candidate key range lets the scan skip most of a compacted write.
        key_range = min((row.low for row in candidates), default=0), max(
            (row.high for row in candidates), default=0
        )
        existing_df = self.read(
            [PartitionWrite(*row.write) for row in candidates]
        ).filter(col(self.key).between(*key_range))
        # Semi-join on the batch's keys first, so Spark can avoid shuffling the stored keys when the batch is small.
        return existing_df.select(self.key).join(keys_df, self.key, "left_semi")

    def _commit(self, df: DataFrame, batch_id: int) -> list[PartitionWrite]:
        df = (
            df.withColumn("day", utc_day(self.time))
            .hint("rebalance", "day")
            .sortWithinPartitions("day", self.key)
        )
        staging_dir = _write_staging(df, self.folder, ["day"])
        staged_df = self.spark.read.schema(df.schema).parquet(staging_dir)
        key_ranges_df = staged_df.groupBy("day").agg(F.min(self.key), F.max(self.key))
        writes = [
            PartitionWrite(day, batch_id, min_key, max_key)
            for day, min_key, max_key in key_ranges_df.collect()
        ]
        for write in writes:
            filesystem.rename(
                self.spark,
                f"{staging_dir}/day={write.day}",
                f"{self.folder}/{write.path}",
            )
        return writes


@dataclass
class RunningCounts:
    """A small table of incrementally updated counts. ``schema`` lists the key columns followed by the count column.

    Each row records the ID of the last applied batch, so replayed batches are skipped.
    """

    spark: SparkSession
    folder: str
    schema: str
    initial_rows: Sequence[Sequence[object]] = ()
    _last_written: str | None = field(default=None, init=False)

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the running totals and publish them as a new version."""
        current_df = self._stored()
        if current_df.filter(col("batch") >= batch_id).isEmpty():
            *key_cols, count_col, _ = current_df.columns
            totals_df = (
                current_df.drop("batch")
                .unionByName(counts_df)
                .groupBy(*key_cols)
                .agg(F.sum(count_col).alias(count_col))
            )
            with new_version(self.spark, self.folder, self._last_written) as path:
                totals_df.withColumn("batch", lit(batch_id).cast("bigint")).repartition(
                    1
                ).write.parquet(path)
            self._last_written = path

    def read(self) -> DataFrame:
        """Return the current counts, or ``initial_rows`` if no batch has been applied."""
        return self._stored().drop("batch")

    def _stored(self) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not self._last_written and not is_published(self.spark, self.folder):
            return create_local_df(
                self.spark, ((*row, None) for row in self.initial_rows), schema
            )
        return self.spark.read.schema(schema).parquet(
            self._last_written or current_version_path(self.spark, self.folder)
        )


def _write_staging(df: DataFrame, table_dir: str, partition_by: Sequence[str]) -> str:
    """Write to a new staging directory hidden from readers of ``table_dir``, and return its path."""
    staging_dir = f"{table_dir}/_staging/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging_dir)
    return staging_dir


def _read_parquet_or_empty(
    spark: SparkSession, schema: str, paths: Sequence[str], **options: bool
) -> DataFrame:
    empty_df = create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*empty_df.columns)
        if paths
        else empty_df
    )
