"""Edge-case tests: jobs without reference SQL must preserve every row and handle duplicates consistently."""

import numpy as np
import pytest

from tests.support import read_arrow_table
from textwarden.plans import email_corpus, news_corpus
from textwarden.streaming import jobs

# Each tuple holds a job's input table, the filter for eligible rows, and the columns its output may depend on.
INBOX = ("news_inbox", "item_id.notna()", ["text"])
ARTICLES = ("mixed_articles", "text.notna() and label in (0, 1)", ["title", "text"])
EMAILS = ("email_corpus", "label in (0, 1)", ["subject", "body"])
POSTS = (
    "form_posts",
    "subject.str.strip().str.len() > 0 or body.str.strip().str.len() > 0",
    ["subject", "body"],
)


@pytest.mark.parametrize(
    "job",
    [
        news_corpus.news_shuffle,
        news_corpus.news_stratified_split,
        news_corpus.news_embeddings_pretrained,
    ],
)
def test_preserves_articles_with_same_id_across_sources(spark, awkward_dir, job):
    expected = [
        (label, article_id)
        for table, label in news_corpus.SOURCE_LABELS.items()
        for article_id in read_arrow_table(awkward_dir, table)["article_id"].to_pylist()
    ]
    assert sorted(
        job(spark, awkward_dir).select("label", "article_id").collect()
    ) == sorted(expected)
