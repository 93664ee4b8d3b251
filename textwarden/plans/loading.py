"""Jobs that ingest and audit the source CSV files of each corpus, stored as one file per row of ``csv_files``."""

from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from textwarden.cluster import new_scratch_path
from textwarden.registry import job
from textwarden.sources.csv import (
    field_values,
    parse_records,
    publish_records,
    extract_raw_records,
    parse_fields,
    split_records,
)
from textwarden.sources.tables import read_table_repartitioned

# Record schemas, keyed by the ``corpus`` values of the files they apply to.
CORPUS_SCHEMAS = {
    (
        "email",
    ): "id bigint not null, sender string, receiver string, subject string, body string, label int",
    ("fake", "real"): "id bigint not null, title string, text string",
    ("mixed",): "id bigint not null, title string, text string, label int",
}


def parse_corpus_records(files: DataFrame, *corpora: str) -> DataFrame:
    """Parse the files of corpora that share a schema, returning both valid and invalid records."""
    records = extract_raw_records(files.filter(col("corpus").isin(*corpora)))
    return parse_records(records, StructType.fromDDL(CORPUS_SCHEMAS[corpora]))


@job
def email_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered emails, and quarantine records with surplus fields or a bad id or label."""
    records = parse_corpus_records(
        read_table_repartitioned(spark, data_dir, "csv_files"), "email"
    )
    output_path = f"{output_dir or new_scratch_path(spark, 'load')}/emails"
    return publish_records(
        records,
        output_path,
        ["file_id", "id", "sender", "receiver", "subject", "body", "label"],
    )


@job
def news_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load fake (label 1) and real (label 0) articles from CSV into one table, and quarantine invalid records."""
    records = parse_corpus_records(
        read_table_repartitioned(spark, data_dir, "csv_files"), "fake", "real"
    )
    articles = records.fillna("", ["title", "text"]).withColumn(
        "label", (col("corpus") == "fake").cast("int")
    )
    output_path = f"{output_dir or new_scratch_path(spark, 'load')}/news_articles"
    return publish_records(
        articles, output_path, ["file_id", "id", "title", "text", "label"]
    )


@job
def grid_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load mixed-corpus articles with non-null text from CSV, and quarantine invalid records."""
    records = parse_corpus_records(
        read_table_repartitioned(spark, data_dir, "csv_files"), "mixed"
    )
    articles = records.filter(
        col("text").isNotNull() | col("reason").isNotNull()
    ).fillna("", ["title"])
    output_path = f"{output_dir or new_scratch_path(spark, 'load')}/mixed_articles"
    return publish_records(
        articles, output_path, ["file_id", "id", "title", "text", "label"]
    )


@job
def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's total, rejected and accepted records, and the null fields in its accepted records."""
    files = read_table_repartitioned(spark, data_dir, "csv_files").filter(
        col("corpus").isin(*chain(*CORPUS_SCHEMAS))
    )
    records = F.filter(split_records("content"), lambda record, index: index > 0)
    null_counts_df = files.withColumn(
        "nulls", transform(transform(records, field_values), _null_count_if_valid)
    )
    n_records, n_accepted = (
        size(counts).cast("bigint") for counts in ("nulls", array_compact("nulls"))
    )
    return null_counts_df.select(
        "file_id",
        "corpus",
        n_records.alias("n_records"),
        (n_records - n_accepted).alias("n_rejected"),
        n_accepted.alias("n_accepted"),
        aggregate(
            array_compact("nulls"), expr("0L"), lambda acc, null_count: acc + null_count
        ).alias("n_null_fields"),
    )


def _null_count_if_valid(fields: Column) -> Column:
    """Count a record's null fields under the schema of its file's ``corpus``, or return null if it is rejected."""
    counts_per_schema = []
    for corpora, schema_ddl in CORPUS_SCHEMAS.items():
        schema = StructType.fromDDL(schema_ddl)
        values, rejection_reason = parse_fields(fields, lit(schema.names), schema)
        null_count = reduce(
            add, (value.isNull().cast("int") for value in values.values())
        )
        counts_per_schema.append(
            when(col("corpus").isin(*corpora) & rejection_reason.isNull(), null_count)
        )
    return coalesce(*counts_per_schema)
