"""Brute-force DuckDB reference query that the tests use to verify the nearest-neighbour job in ``grid_models``."""

from textwarden.plans.grid_corpus_sql import (
    BAG_OF_WORDS,
    NUMBERED_ARTICLES,
    VOCABULARY,
    term_occurrences,
)
from textwarden.plans.news_models_sql import CLEANED_INBOX
from textwarden.plans.vectors_sql import term_weights

TWO_NEAREST_BY_TERM_COUNTS = f"""
WITH article_terms AS MATERIALIZED ({BAG_OF_WORDS}),
item_terms AS MATERIALIZED (
    SELECT id AS item_id, idx, n FROM ({term_weights(term_occurrences(CLEANED_INBOX, "item_id"), VOCABULARY)})
),
articles AS (
    SELECT article_id, label, coalesce(sum(n * n), 0) AS square
    FROM ({NUMBERED_ARTICLES}) LEFT JOIN article_terms USING (article_id) WHERE label IN (0, 1) GROUP BY ALL
),
items AS (
    SELECT item_id, coalesce(sum(n * n), 0) AS square FROM news_inbox LEFT JOIN item_terms USING (item_id) GROUP BY ALL
),
products AS (
    SELECT item_id, article_id, sum(item_terms.n * article_terms.n) AS product
    FROM item_terms JOIN article_terms USING (idx) GROUP BY ALL
),
nearest AS (
    SELECT item_id, article_id, label, row_number() OVER (
        PARTITION BY item_id ORDER BY items.square + articles.square - 2 * coalesce(product, 0), article_id
    ) AS rank
    FROM items JOIN articles ON true LEFT JOIN products USING (item_id, article_id)
    QUALIFY rank <= 2
)
SELECT item_id, min(article_id) FILTER (rank = 1) AS nearest_id, min(article_id) FILTER (rank = 2) AS second_id,
    avg(label) AS probability, (avg(label) > 0.5)::INT AS prediction
FROM nearest GROUP BY item_id
"""
