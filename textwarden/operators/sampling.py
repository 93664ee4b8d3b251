"""Exact-size random splits and samples.

Each row's key is hashed, and the rows with the lowest hashes are selected. Only the threshold (the highest selected
hash) has to be computed; selection is then a per-row comparison. The input rows are never sorted, shuffled or joined.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, greatest, lit, when

from textwarden.cluster import collect_bounded
from textwarden.operators.ordering import SEED, random_key

TRAIN, TEST = "train", "test"

MAX_STRATA = 100

# Half-width of the band searched for the threshold hash, in standard deviations of its rank.
BAND_DEVIATIONS = 5.0

# Large enough for the band of a trillion-row table.
MAX_BAND_ROWS = 10_000_000

_LOWEST_DRAW, _HIGHEST_DRAW = -(2**63), 2**63 - 1


def train_test_split_column(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: Fraction,
    stratify_by: str | None = None,
    seed: int = SEED,
) -> Column:
    """Return a ``side`` column: 'test' for exactly ``ceil(test_fraction * n)`` of the n rows, 'train' for the rest.

    If ``stratify_by`` (a non-null integer column) is given, both splits preserve the class proportions. The expression
    depends only on the key and class columns, so it can also be applied to any DataFrame derived from ``df``.
    """

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, int]:
        return allocate_quotas(math.ceil(test_fraction * sum(sizes.values())), sizes)

    stratum = col(stratify_by) if stratify_by else lit(0)
    is_test = _stratified_sample_condition(
        df, random_key(key_cols, "split", seed), stratum, compute_quotas
    )
    return when(is_test, TEST).otherwise(TRAIN).alias("side")


def sample(
    df: DataFrame,
    key_cols: Sequence[str],
    size: int,
    seed: int = SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    If ``stratify_by`` (a non-null integer column) is given, the sample preserves the class proportions.
    """

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, int]:
        return allocate_quotas(min(size, sum(sizes.values())), sizes)

    stratum = col(stratify_by) if stratify_by else lit(0)
    return df.where(
        _stratified_sample_condition(
            df, random_key(key_cols, "sample", seed), stratum, compute_quotas
        )
    )


def allocate_quotas(sample_size: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``sample_size`` across strata by the largest remainder method. Ties go to the lowest stratum."""
    total = sum(sizes.values())
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sample_size * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _stratified_sample_condition(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    quota_fn: Callable[[Mapping[int, int]], dict[int, int]],
) -> Column:
    """Return a predicate that selects the rows with the lowest hashes in each stratum, up to its quota."""
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("draw"))
    counts = collect_bounded(
        hashes_df.groupBy("stratum").count(), MAX_STRATA, "the list of classes"
    ).to_pydict()
    sizes = dict(zip(counts["stratum"], counts["count"]))
    quotas = {value: quota for value, quota in quota_fn(sizes).items() if quota}
    thresholds = {
        value: _HIGHEST_DRAW for value, quota in quotas.items() if quota == sizes[value]
    }
    num_stddevs = BAND_DEVIATIONS
    while pending_quotas := {
        value: quota for value, quota in quotas.items() if value not in thresholds
    }:
        thresholds |= _find_thresholds_in_bands(
            hashes_df, sizes, pending_quotas, num_stddevs
        )
        num_stddevs *= 4
    return (
        row_hash <= _lookup_by_stratum(stratum, thresholds)
        if thresholds
        else lit(False)
    )


def _find_thresholds_in_bands(
    hashes_df: DataFrame,
    sizes: Mapping[int, int],
    quotas: Mapping[int, int],
    num_stddevs: float,
) -> dict[int, int]:
    """Find each stratum's threshold hash in a band around its expected value, omitting strata where it lies outside.

    Hashes are uniform, so a band of ``O(sqrt(n))`` rows contains the threshold with high probability (Meng 2013,
    "Scalable Simple Random Sampling and Stratified Sampling"). Only that band is collected; rows below it are counted.
    """
    lows, highs = {}, {}
    for stratum, quota in quotas.items():
        size = sizes[stratum]
        margin = num_stddevs * (math.sqrt(quota * (1 - quota / size)) + 1)
        lows[stratum], highs[stratum] = _draw_at_quantile(
            (quota - margin) / size
        ), _draw_at_quantile((quota + margin) / size)
    low = _lookup_by_stratum(col("stratum"), lows)
    high = _lookup_by_stratum(col("stratum"), highs)
    counts_df = (
        hashes_df.where(col("draw") <= high)
        .groupBy("stratum", greatest("draw", low).alias("draw"))
        .count()
    )
    bands = collect_bounded(
        counts_df, MAX_BAND_ROWS, "the band around the highest chosen draw"
    ).to_pandas()
    thresholds = {}
    for stratum, band in bands.sort_values("draw").groupby("stratum"):
        position = np.searchsorted(band["count"].cumsum(), quotas[stratum])
        if position < len(band) and band["draw"].iloc[position] > lows[stratum]:
            thresholds[int(stratum)] = int(band["draw"].iloc[position])
    return thresholds


def _draw_at_quantile(quantile: float) -> int:
    return min(max(_LOWEST_DRAW + int(quantile * 2**64), _LOWEST_DRAW), _HIGHEST_DRAW)


def _lookup_by_stratum(stratum: Column, values: Mapping[int, int]) -> Column:
    return create_map(*(lit(item) for pair in values.items() for item in pair))[stratum]
