"""Tests for the physical plan properties that keep jobs fast on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import derive_data_dir, read_arrow_table
from textwarden.detectors.phishing import PhishingDetector
from textwarden.plans import email_corpus, grid_corpus, news_corpus, serving
from textwarden.sources.tables import read_table_repartitioned


@pytest.fixture(scope="module")
def many_files_dir(spark, tiny_dir, tmp_path_factory):
    """An email corpus with enough input splits to be treated as a large table."""
    input_dir = tmp_path_factory.mktemp("many_files")
    (input_dir / "email_corpus.parquet").mkdir()
    emails = read_arrow_table(tiny_dir, "email_corpus")
    for part in range(80 * spark.sparkContext.defaultParallelism):
        pq.write_table(
            emails.slice(part, 1), input_dir / f"email_corpus.parquet/{part}.parquet"
        )
    return derive_data_dir(input_dir, tiny_dir, email_corpus=None)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [email_corpus.email_clean_text, email_corpus.email_metadata]
)
def test_text_processing_avoids_python_udfs_and_shuffles(
    spark, many_files_dir, plan_of, job
):
    assert not re.search(
        "Python|Arrow|Exchange|sender", plan_of(job(spark, many_files_dir))
    )


def test_scoring_cleans_text_once_with_one_python_stage_and_no_shuffle(
    spark, many_files_dir, plan_of
):
    scored_df = PhishingDetector.load(spark, many_files_dir).score(
        read_table_repartitioned(spark, many_files_dir, "email_corpus")
    )
    plan = plan_of(scored_df.select("email_id", "probability"))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("array_join"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "struct<email_id:bigint,subject:string,body:string>" in plan


def test_stratified_split_uses_filter_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(email_corpus.email_stratified_split(spark, tiny_dir))
    assert "Exchange" not in plan
    assert (
        "PushedFilters: [In(label" in plan
        and "struct<email_id:bigint,label:int>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        grid_corpus.grid_prepare,
        grid_corpus.grid_ngram_counts,
        news_corpus.news_shuffle,
        serving.served_permutation_importance,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    spark, tiny_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop", plan_of(job(spark, tiny_dir))
    )
