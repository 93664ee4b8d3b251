"""Run any job from the command line: ``python -m textwarden JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from textwarden import plans, streaming
from textwarden.operators.encoders import sentence_transformer
from textwarden.registry import JOBS, Job
from textwarden.sources.store import publish_table

# Command-line option definitions, keyed by the job parameter they set.
_OPTIONS = {
    "output_dir": {
        "help": "folder for the job's tables and model (default: a new one in spark.checkpoint.dir)"
    },
    "model_dir": {"help": "an exported model to use"},
    "models": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "compare only these models, such as 'Random Forest'",
    },
    "max_train_rows": {
        "type": int,
        "metavar": "N",
        "help": "fit on at most N labelled rows (default: %(default)s)",
    },
    "opening_characters": {
        "type": int,
        "metavar": "N",
        "help": "average word vectors over a body's first N characters, or with 0 over all (default: %(default)s)",
    },
    "recall": {
        "type": float,
        "metavar": "SHARE",
        "help": "widen the search until it finds this share of neighbours",
    },
    "tokenizer_dir": {
        "help": "folder with the vocabulary files (default: the one in TOKENIZER_DIR)"
    },
    "watch_dir": {"help": "folder in which CSV files arrive"},
    "follow": {"action": "store_true", "help": "keep waiting for new files"},
    "encoder": {
        "nargs": 2,
        "metavar": ("MODEL", "WIDTH"),
        "help": "a sentence-transformers model and its width",
    },
}


def get_all_jobs() -> dict[str, Job]:
    """Import the batch and streaming job modules and return all registered jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``jobs`` (default: ``get_all_jobs()``) and show the first rows of its result.

    Session settings come from the standard Spark configuration.
    """
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = options.pop("run")
    result_dir = options.pop("result_dir")
    if options.get("encoder"):
        model_name, embedding_dim = options["encoder"]
        options["encoder"] = sentence_transformer(model_name, int(embedding_dim))
    spark = SparkSession.builder.appName(f"textwarden {job.__name__}").getOrCreate()
    result_df = job(spark, **options)
    if result_dir:
        result_df = publish_table(result_df, result_dir)
    result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textwarden", description="Run a text-processing job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--result-dir",
            help="also publish the whole result as a table in this folder",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in _OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=parameter.default,
                    **_OPTIONS[option],
                )
    return parser
