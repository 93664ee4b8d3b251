"""Jobs that apply individual cleaning steps to whole tables, for inspecting the rules or building custom features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from textwarden.functions import text
from textwarden.registry import job
from textwarden.sources.tables import read_stop_words, read_table_repartitioned


@job
def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from each raw email body, comparing the news pattern with the stricter email pattern."""
    return read_table_repartitioned(spark, data_dir, "email_corpus").select(
        "email_id",
        text.strip_news_urls("body").alias("news_style"),
        text.strip_email_urls("body").alias("email_style"),
    )


@job
def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each raw email body, comparing the news (single-line) and email (multiline) patterns."""
    return read_table_repartitioned(spark, data_dir, "email_corpus").select(
        "email_id",
        text.strip_news_tags("body").alias("news_style"),
        text.strip_email_tags("body").alias("email_style"),
    )


@job
def inbox_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each news inbox item, drop stop words, then drop short tokens, returning the output of each step."""
    normalised_text = text.strip_punctuation_and_digits(
        lower(text.null_to_empty("text"))
    )
    return (
        read_table_repartitioned(spark, data_dir, "news_inbox")
        .select("item_id", text.tokenize(normalised_text).alias("tokens"))
        .withColumn(
            "content_tokens",
            text.drop_stop_words("tokens", read_stop_words(spark, data_dir)),
        )
        .withColumn("long_tokens", text.drop_short_tokens("content_tokens"))
    )
