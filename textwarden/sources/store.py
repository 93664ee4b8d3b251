"""Versioned storage that replaces results without deleting data.

Each run writes a new numbered version in the output directory and adds a commit marker on completion. Readers use the
latest committed version. As a result, reruns do not duplicate rows, a failed run leaves the previous version current,
and a model that is being served is never overwritten. Expiring old versions is left to the storage lifecycle policy.
Concurrent writers to the same directory are not supported.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from textwarden import filesystem
from textwarden.cluster import run_concurrently

_COMMIT_MARKER = "_PUBLISHED"

# Version numbers are zero-padded so that lexicographic order matches numeric order.
_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS


@contextmanager
def new_version(
    spark: SparkSession, folder: str, last_written: str | None = None
) -> Iterator[str]:
    """Yield the next version path in ``folder`` and commit it if the block exits without an error.

    Pass the most recently written version path as ``last_written`` to avoid listing all versions.
    """
    latest_version = last_written or next(
        filesystem.list_names(spark, folder, _VERSION_PATTERN), "0"
    )
    path = f"{folder}/v{int(latest_version[-_VERSION_DIGITS:]) + 1:0{_VERSION_DIGITS}}"
    yield path
    filesystem.touch(spark, f"{path}/{_COMMIT_MARKER}")


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in ``folder``."""
    for version in filesystem.list_names(spark, folder, _VERSION_PATTERN):
        if filesystem.exists(spark, f"{folder}/{version}/{_COMMIT_MARKER}"):
            return f"{folder}/{version}"
    raise FileNotFoundError(f"nothing is published in {folder}")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` contains a committed version."""
    try:
        current_version_path(spark, folder)
    except FileNotFoundError:
        return False
    return True


def publish_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of a Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with new_version(spark, folder) as path:
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in ``folder``."""
    published_dfs = run_concurrently(
        spark,
        (partial(publish_table, df, f"{folder}/{name}") for name, df in tables.items()),
    )
    return dict(zip(tables, published_dfs, strict=True))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by ``publish_table``."""
    return spark.read.parquet(current_version_path(spark, folder))
