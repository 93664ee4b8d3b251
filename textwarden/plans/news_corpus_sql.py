"""DuckDB reference queries that the tests use to verify the ``news_corpus`` jobs."""

from textwarden.plans.text_steps_sql import SPACE, STOP_LIST, cleaned_news
from textwarden.plans.vectors_sql import mean_vectors

_DATELINE_PATTERN = rf"^(?:[a-zA-Z]|{SPACE})+ \((?i:Reuters|AP|AFP)\){SPACE}*-{SPACE}*"

LABELLED_ARTICLES = """
SELECT label, article_id, coalesce(title, '') AS title, coalesce(text, '') AS text, subject, published,
    concat(title, ' ', text) AS full_text
FROM (SELECT 1 AS label, * FROM fake_articles UNION ALL BY NAME SELECT 0 AS label, * FROM real_articles)
"""

ARTICLES_WITHOUT_DATELINES = f"""
SELECT label, article_id, regexp_replace(full_text, '{_DATELINE_PATTERN}', '') AS full_text,
    regexp_replace(text, '{_DATELINE_PATTERN}', '') AS body_text
FROM ({LABELLED_ARTICLES})
"""

CLEANED_ARTICLES = f"""
SELECT label, article_id, {cleaned_news("full_text")} AS cleaned_text FROM ({ARTICLES_WITHOUT_DATELINES}), {STOP_LIST}
"""

ARTICLE_EMBEDDINGS = mean_vectors(
    CLEANED_ARTICLES, "label, article_id", "encoder_vectors", 384, unit_length=True
)
