"""How jobs use the cluster: shared scratch space, parallelism, and small tables in and out."""

import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

MAX_CONCURRENT_JOBS = 8

# Turning text into terms or vectors takes tens of times its size, so a worker takes on about this much at a time.
SLICE_ROWS, SLICE_BYTES = 1024, 2**19

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if context.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="textwarden-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where they outlive any executor."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spread(scan: DataFrame) -> DataFrame:
    """Give every core an even share of a small scan. A scan of at least two splits per core is not shuffled.

    Below that, some cores would stay idle: Spark cuts a small file into more splits than it has row groups.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < 2 * cores else scan


def collect_bounded(rows: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Fetch a table that is small by nature, and fail instead of fetching more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{what} has more than {max_rows:,} rows")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """A DataFrame of a few rows held by the application, such as fitted weights or hand-written samples."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order.

    One action's tasks then fill the cores that another leaves idle between its stages.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def apply_arrow_udf(
    function: Callable[..., pa.Array], result: DataType | str, *arguments: Column | str
) -> Column:
    """A column that ``function`` computes on the executors, from one Arrow array per argument."""
    ship_package(SparkSession.active())

    def compute(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    compute.__name__ = function.__name__
    return arrow_udf(compute, result)(*arguments)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition through ``function`` as a stream of Arrow batches."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def split_batch(
    batch: pa.RecordBatch, max_rows: int = SLICE_ROWS, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """All rows of a batch in order, in runs within both bounds. A row above ``max_bytes`` is a run of its own."""
    if batch.num_rows <= 1 or (
        batch.num_rows <= max_rows and batch.nbytes <= max_bytes
    ):
        yield batch
        return
    height = math.ceil(
        batch.num_rows
        / math.ceil(max(batch.num_rows / max_rows, batch.nbytes / max_bytes))
    )
    for start in range(0, batch.num_rows, height):
        yield from split_batch(batch.slice(start, height), max_rows, max_bytes)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Pass the rows of both tables that share a key to ``function``. The caller keeps these groups small."""
    ship_package(left.sparkSession)
    declared = to_arrow_schema(schema)

    def apply(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        # Timestamps arrive in the session's time zone but have to go back in UTC.
        return function(left_rows, right_rows).cast(declared)

    # Spark confuses the columns of two sides that derive from one table, unless one side has aliases of its own.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(apply, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    with _setup_lock:
        if context in _contexts_with_package:
            return
        # Spark serves its own file area to the executors for as long as the application lives, also to late ones.
        target = Path(
            SparkFiles.getRootDirectory(),
            uuid.uuid4().hex,
            f"{__package__}-shipped.zip",
        )
        target.parent.mkdir(parents=True)
        with zipfile.ZipFile(target, "x", zipfile.ZIP_DEFLATED) as archive:
            for path, module in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(path, module.read_bytes())
        context.addPyFile(str(target))
        _contexts_with_package.add(context)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py") and not entry.name.endswith("_sql.py"):
            yield f"{path}/{entry.name}", entry
