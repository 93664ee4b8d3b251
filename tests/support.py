"""Helpers for building small inputs and comparing results."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textwarden.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        actual_col = actual_col.combine_chunks()
        expected_col = expected_col.combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                tolerance,
                tolerance,
                False,
                name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    """Read the named Parquet table from ``data_dir`` as an Arrow table."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def derive_data_dir(
    target_dir: Path,
    base_dir: str,
    **overrides: pa.Table | Iterable[Sequence[Any]] | None,
) -> str:
    """Create a data directory from ``base_dir``. Each override replaces a table's rows, or omits the table if None."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        source = Path(base_dir, f"{name}.parquet")
        target = target_dir / f"{name}.parquet"
        if name not in overrides:
            target.symlink_to(source.resolve())
        elif (rows := overrides[name]) is not None:
            schema = pq.ParquetDataset(source).schema
            if not isinstance(rows, pa.Table):
                rows = pa.Table.from_pylist(
                    [dict(zip(schema.names, row, strict=True)) for row in rows], schema
                )
            pq.write_table(rows, target)
    return str(target_dir)


def create_features_df(
    spark: SparkSession,
    matrix: np.ndarray,
    labels: Sequence[int] | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Create a DataFrame with a zero-based ``id``, a ``label`` and a ``features`` vector for each matrix row."""
    labels = [0] * len(matrix) if labels is None else labels
    vectors = (
        (
            Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
            if sparse
            else Vectors.dense(row)
        )
        for row in matrix
    )
    schema = StructType.fromDDL("id bigint, label int").add("features", VectorUDT())
    return spark.createDataFrame(
        list(zip(range(len(matrix)), map(int, labels), vectors)), schema
    )


def fit_reference_logistic(
    matrix: np.ndarray, labels: np.ndarray, loss_weight: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method with step halving. Return (weights, intercept)."""
    inputs = np.column_stack([matrix, np.ones(len(matrix))])
    penalty = np.append(np.ones(matrix.shape[1]), 0)

    def objective(params: np.ndarray) -> float:
        log_odds = inputs @ params
        return (
            penalty @ params**2 / 2
            + loss_weight * (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        )

    params = np.zeros(inputs.shape[1])
    for _ in range(100):
        probability = logistic(inputs @ params)
        gradient = penalty * params + loss_weight * inputs.T @ (probability - labels)
        if np.abs(gradient).max() < 1e-6:
            return params[:-1], params[-1]
        hessian = (
            np.diag(penalty)
            + loss_weight * (inputs.T * (probability * (1 - probability))) @ inputs
        )
        step = np.linalg.solve(hessian, gradient)
        while objective(params - step) > objective(params) + 1e-9:
            step /= 2
        params -= step
    raise AssertionError("Newton's method did not converge")


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
