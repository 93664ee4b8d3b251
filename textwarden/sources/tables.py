"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textwarden import filesystem
from textwarden.cluster import collect_bounded, new_scratch_path, spread
from textwarden.sources.corpus_files import read_corpus_files
from textwarden.sources.csv import publish_records

logger = logging.getLogger(__name__)

_ARTICLE_SCHEMA = (
    "article_id bigint, title string, text string, subject string, published string"
)

SCHEMAS = {
    "fake_articles": _ARTICLE_SCHEMA,
    "real_articles": _ARTICLE_SCHEMA,
    "mixed_articles": "article_id bigint, title string, text string, label int",
    "email_corpus": (
        "email_id bigint, sender string, receiver string, sent_at timestamp, subject string, body string, label int"
    ),
    "news_inbox": "item_id bigint, received_at timestamp, text string",
    "form_posts": "post_id bigint, posted_at timestamp, subject string, body string",
    "csv_files": "file_id bigint, corpus string, file_name string, content string",
    "stop_words": "word string",
    "word_vectors": "token string, embedding array<float>",
    "encoder_vectors": "token string, embedding array<float>",
    "encoder_units": "unit_name string, matrix string, unit int, weights array<double>",
    "served_features": "feature string, slot int, idf double, centre double, spread double",
    "served_units": "unit_name string, layer int, unit int, bias double, weights array<double>",
}

# Required columns of each labelled corpus. A corpus may also be supplied as a ``<name>.csv`` file or directory.
CORPORA = {
    "fake_articles": ("text",),
    "real_articles": ("text",),
    "mixed_articles": ("text", "label"),
    "email_corpus": ("body", "label"),
}

MAX_STOP_WORDS = 20_000

# Maximum number of files per micro-batch, so that a backlog is processed incrementally.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema. Corpora fall back to CSV if there is no Parquet input."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if (
        name in CORPORA
        and not filesystem.exists(spark, parquet_path)
        and filesystem.exists(spark, csv_path)
    ):
        schema = StructType.fromDDL(SCHEMAS[name])
        scratch_dir = new_scratch_path(spark, name)
        logger.warning(
            "loading %s into %s, where any rejected records are kept too",
            csv_path,
            scratch_dir,
        )
        return publish_records(
            read_corpus_files(spark, csv_path, schema, CORPORA[name]),
            scratch_dir,
            schema.names,
        )
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read and repartition a table so that expensive per-row processing uses all cores, even for one small file."""
    return spread(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream that picks up both existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # The file stream source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Return the stop words to remove during text cleaning."""
    words = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop_words"
    )
    return frozenset(words["word"].drop_null().to_pylist())
