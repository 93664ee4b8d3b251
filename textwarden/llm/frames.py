"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from textwarden.cluster import materialise

# A narrow table with this many rows takes tens of megabytes in a hash join.
MAX_BROADCAST_ROWS = 200_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def document_key() -> Column:
    """Build a non-null join key that matches only rows with the same ``doc_id`` and ``text``."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` as a struct column, and return the joined DataFrame and that column's name.

    ``lookup`` must have at most one row per ``key``. No column of ``df`` is shadowed or made ambiguous.
    """
    struct_name = unique_column_name(df, "found")
    packed = lookup.select(struct("*").alias(struct_name))
    return df.join(packed, key == col(struct_name)["key"], "left"), struct_name


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame of at most ``max_rows`` rows, to avoid a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df


def materialise_step(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result, deleting its shuffle files immediately so they do not accumulate on disk."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialise(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for DataFrames built in this block.

    Spark reads the setting when a DataFrame is built.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
