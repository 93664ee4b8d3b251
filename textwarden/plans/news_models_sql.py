"""Brute-force DuckDB reference queries that the tests use to verify the nearest-neighbour jobs in ``news_models``."""

from textwarden.plans.news_corpus_sql import ARTICLE_EMBEDDINGS
from textwarden.plans.text_steps_sql import STOP_LIST, cleaned_news
from textwarden.plans.vectors_sql import mean_vectors

CLEANED_INBOX = f"SELECT item_id, {cleaned_news('text')} AS cleaned_text FROM news_inbox, {STOP_LIST}"

NEAREST_ARTICLES = f"""
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY distance, article_id, label))::INT AS rank,
    label, article_id, distance
FROM (
    SELECT item_id, label, article_id, sqrt(round(list_distance(item.embedding, article.embedding) ^ 2, 9)) AS distance
    FROM ({mean_vectors(CLEANED_INBOX, "item_id", "encoder_vectors", 384, unit_length=True)}) AS item,
        ({ARTICLE_EMBEDDINGS}) AS article
)
QUALIFY rank <= 5
"""

NEIGHBOUR_VERDICTS = f"""
SELECT item_id, if(fake > 50, 'FAKE', 'REAL') AS verdict, round(greatest(fake, 100 - fake), 2) AS confidence,
    round(100 - fake, 2) AS prob_real, round(fake, 2) AS prob_fake
FROM (SELECT item_id, 100 * avg(label) AS fake FROM ({NEAREST_ARTICLES}) GROUP BY item_id)
"""
