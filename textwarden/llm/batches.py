"""Running array code over texts in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textwarden.cluster import apply_arrow_udf
from textwarden.llm.frames import whole_text

# Array code needs some dozens of bytes per byte of text. This much text keeps them well below 100 MB.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

# In UTF-8, the last byte but one of every white-space character outside ASCII is one of these.
_MULTIBYTE_SPACE_INNER_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes at which a blank or a line feed follows a character that is surely no white space."""
    gaps = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    return gaps[
        (data[gaps - 1] > ord(" "))
        & ~np.isin(data.take(gaps - 2, mode="clip"), _MULTIBYTE_SPACE_INNER_BYTES)
    ]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The values between consecutive byte offsets of an array, which is not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """The characters of UTF-8 bytes, as numbers."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with about ``SLICE_BYTES`` of text each. A longer text has a range of its own."""
    offsets = get_bytes_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def with_text_udf_columns(
    docs: DataFrame, measure: Callable[..., list[tuple]], fields: str, *more: Column
) -> DataFrame:
    """Add ``fields``, which ``measure`` gives as one tuple per row of a slice of texts and of any ``more`` columns.

    Only those columns go to Python, and nothing is shuffled. A field replaces a column of the same name.
    """
    schema = StructType.fromDDL(fields)
    kind = to_arrow_type(schema)

    def measure_batch(texts: pa.Array, *others: pa.Array) -> pa.Array:
        parts = (
            measure(*(column[rows] for column in (texts, *others)))
            for rows in iter_text_slices(texts)
        )
        return pa.chunked_array(
            [pa.array(part, kind) for part in parts], kind
        ).combine_chunks()

    measure_batch.__name__ = measure.__name__
    result = apply_arrow_udf(measure_batch, schema, whole_text(), *more)
    return docs.withColumns({name: result[name] for name in schema.names})
