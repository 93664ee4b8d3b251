"""Registry of the jobs available from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a CLI job with the same name."""
    JOBS[function.__name__] = function
    return function
