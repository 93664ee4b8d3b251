"""Corpus pipeline: language filtering, line deduplication, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the ``documents`` columns. Null, empty and duplicate rows are
handled as each stage's operator defines, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from textwarden.cluster import new_scratch_path, spread
from textwarden.llm.decontamination import drop_contaminated
from textwarden.llm.jobs import compute_encoding_digests
from textwarden.llm.language import drop_unidentified, fit_language_model
from textwarden.llm.line_templates import drop_recurring_lines
from textwarden.llm.simhash import drop_near_duplicates
from textwarden.llm.tables import read_corpus_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents whose language it cannot identify."""
    return drop_unidentified(spread(docs), fit_language_model(docs))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines whose template recurs across documents and recompute ``n_chars``. No documents are dropped."""
    return drop_recurring_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the ``benchmark`` table."""
    return drop_contaminated(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    return compute_encoding_digests(spread(docs), None, "token_ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to Parquet under the stage name and read back.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
