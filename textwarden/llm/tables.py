"""Training corpus tables. Each is stored in the data directory as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``benchmark``: ``item_id``, ``text``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    - ``captures``: ``url``, ``fetched_at``
    - ``url_list_changes``: ``list_name``, ``pattern``, ``action``, ``changed_at``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
