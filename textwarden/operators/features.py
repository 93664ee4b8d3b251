"""Single-pass, shuffle-free assembly of feature vectors from blocks such as signals, term weights and embeddings."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, inline, unwrap_udt

from textwarden.cluster import apply_arrow_udf, split_batch
from textwarden.operators.sparse import SparseRows


@dataclass(frozen=True)
class FeatureBlock:
    """A contiguous range of features, defined by a source column and a function that encodes batches of it."""

    source: Column | str
    encode: Callable[[pa.Array], SparseRows]
    dense: bool


def numeric_block(source_col: Column | str, width: int) -> FeatureBlock:
    """Create a feature block from an ``array<double>`` column with exactly ``width`` values in every row."""

    def encode(arrays: pa.Array) -> SparseRows:
        return SparseRows.from_dense(
            arrays.flatten().to_numpy().reshape(len(arrays), width)
        )

    return FeatureBlock(source_col, encode, dense=True)


def assemble_features(*blocks: FeatureBlock) -> Column:
    """Concatenate the blocks into a Spark ML vector, which is sparse unless every block is dense.

    Spark chains this UDF with a model that scores the vector in the same plan, so the vectors never leave the
    Python worker.
    """
    encoders = [block.encode for block in blocks]
    all_dense = all(block.dense for block in blocks)

    def assemble(*sources: pa.Array) -> pa.Array:
        vectors = []
        for chunk in split_batch(
            pa.record_batch(list(sources), names=[str(i) for i in range(len(sources))])
        ):
            encoded = [
                encode(source)
                for encode, source in zip(encoders, chunk.columns, strict=True)
            ]
            vectors.append(SparseRows.side_by_side(encoded).to_vectors(all_dense))
        return pa.concat_arrays(vectors)

    return apply_arrow_udf(assemble, VectorUDT(), *(block.source for block in blocks))


def sparse_columns(vector_col: str = "features") -> list[Column]:
    """Unpack a sparse vector into ``width``, ``slots`` and ``features`` columns that any Parquet reader can use."""
    struct = unwrap_udt(vector_col)
    return [
        struct["size"].alias("width"),
        struct["indices"].alias("slots"),
        struct["values"].alias("features"),
    ]


def dense_values(vector_col: str = "features") -> Column:
    """Convert a dense vector to ``array<double>``."""
    return unwrap_udt(vector_col)["values"]


def explode_sparse_vector(vector_col: str = "features") -> Column:
    """Explode a sparse vector into one ``(idx, value)`` row per stored entry."""
    struct = unwrap_udt(vector_col)
    return inline(arrays_zip(struct["indices"], struct["values"])).alias("idx", "value")
