"""Tree reduction that sums one array per partition, limiting the number of arrays each task receives."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from textwarden.cluster import map_batches

FAN_IN = 32

_PARTIAL_SUM_SCHEMA = "place bigint, numbers binary"


def sum_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition of a materialised DataFrame and sum the resulting float32 arrays.

    Arrays are summed in partition order, so the result is deterministic.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _row(
            TaskContext.get().partitionId(), aggregate_fn(batches)
        ).to_batches()

    def merge_group(group: pa.Table) -> pa.Table:
        return _row(group["parent"][0].as_py(), _sum_partials(group))

    partials_df = map_batches(df, aggregate_partition, _PARTIAL_SUM_SCHEMA)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > fan_in:
        num_partials = math.ceil(num_partials / fan_in)
        keyed_df = partials_df.withColumn(
            "parent", expr(f"place DIV {fan_in}")
        ).repartition(num_partials, "parent")
        partials_df = keyed_df.groupBy("parent").applyInArrow(
            merge_group, _PARTIAL_SUM_SCHEMA
        )
    return _sum_partials(partials_df.toArrow())


def _row(position: int, partial_sum: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "place": [position],
            "numbers": [partial_sum.astype(np.float32, copy=False).tobytes()],
        }
    )


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(partial.as_buffer(), np.float32)
        for partial in partials.sort_by("place")["numbers"]
    )
