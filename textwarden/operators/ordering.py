"""Global row numbering without an unpartitioned window.

Rows are range-partitioned on the sort key. Each range is numbered independently, then offset by the total row count of
the preceding ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64

from textwarden.cluster import create_local_df, materialise

SEED = 42

RANGES_PER_PARTITION = 4
MAX_RANGES = 50_000


def random_key(key_cols: Sequence[Column | str], salt: str, seed: int = SEED) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of ``key_cols``.

    The hash is stable across partitionings and task retries. Different salts give independent hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def fit_range_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Fit a Bucketizer that adds ``_range``, splitting the numeric ``column`` into ordered, evenly sized buckets.

    Equal values fall in the same bucket, so a column with many duplicates should be aggregated to value counts first.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    quantiles = df.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )
    # Always split at zero, because Spark requires at least two buckets even for empty input.
    return Bucketizer(
        splits=sorted({-math.inf, 0.0, *quantiles, math.inf}),
        inputCol=column,
        outputCol="_range",
    )


def with_row_number(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``row_no`` ordered by ``sort_cols``.

    The first sort column must be numeric and should have few duplicates.
    """
    keys_df = materialise(df.select(sort_cols[0]))
    bucketizer = fit_range_bucketizer(keys_df, sort_cols[0])
    range_sizes = sorted(
        bucketizer.transform(keys_df).groupBy("_range").count().collect()
    )
    offsets = zip(
        (range_id for range_id, _ in range_sizes),
        accumulate((size for _, size in range_sizes), initial=0),
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*sort_cols)
    )
    return (
        bucketizer.transform(df)
        .join(
            broadcast(
                create_local_df(
                    df.sparkSession, offsets, "_range double, _start bigint"
                )
            ),
            "_range",
            "left",
        )
        .withColumn("row_no", col("_start") + local_row_number - 1)
        .drop("_range", "_start")
    )


def shuffle(df: DataFrame, key_cols: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``row_no``, each row's position in a reproducible random order."""
    hashed_df = df.withColumn("_draw", random_key(key_cols, "shuffle", seed))
    return with_row_number(hashed_df, ["_draw", *key_cols]).drop("_draw")
