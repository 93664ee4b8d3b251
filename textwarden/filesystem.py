"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system configured for the cluster.

None of these functions deletes or overwrites data.
"""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def literal(path: str) -> str:
    """Escape the glob metacharacters in ``path`` so that it matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Iterate in reverse order over the names in ``folder`` that match a glob pattern. Names are fetched lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``. Fails if ``target`` exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
