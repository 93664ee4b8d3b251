"""Block nested-loop cross join of two DataFrames, without shuffling a row for every pair.

Both sides are materialised once, with each block of rows serialised into a single row. A task reads one partition of
each side from shared storage, so shuffle and disk usage stay linear in the input size regardless of the number of
block pairs.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textwarden.cluster import map_batches, materialise, split_batch

BLOCK_ROWS, BLOCK_BYTES = 4096, 16 * 2**20


def map_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    max_left_shares: int | None = None,
) -> DataFrame:
    """Apply ``func`` to every pair of a left and a right block.

    Each task holds its partition of ``right_df`` in memory and streams the blocks of ``left_df``.
    ``max_left_shares`` caps the number of left partitions, and therefore how many tasks read each right block.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply_to_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                blocks = (
                    pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair
                )
                yield from func(*blocks).cast(arrow_schema).to_batches()

    left_blocks, right_blocks = (
        materialise(map_batches(df, _serialize_batches, "block binary"))
        for df in (left_df, right_df)
    )
    if max_left_shares:
        left_blocks = left_blocks.coalesce(max_left_shares)
    # The hint prevents Spark from broadcasting either side.
    pairs_df = left_blocks.toDF("left").crossJoin(
        right_blocks.toDF("right").hint("shuffle_replicate_nl")
    )
    return map_batches(pairs_df, apply_to_pairs, schema)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows, num_bytes = [], 0, 0
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        if buffer and (
            num_rows + chunk.num_rows > BLOCK_ROWS
            or num_bytes + chunk.nbytes > BLOCK_BYTES
        ):
            yield _serialize_block(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
        buffer.append(chunk)
        num_rows = num_rows + chunk.num_rows
        num_bytes = num_bytes + chunk.nbytes
    if num_rows:
        yield _serialize_block(buffer)


def _serialize_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, chunks[0].schema) as writer:
        writer.write_batch(pa.concat_batches(chunks))
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})
