"""DuckDB reference queries that the tests use to verify the ``grid_corpus`` jobs."""

from textwarden.plans.text_steps_sql import STOP_LIST, cleaned_news
from textwarden.plans.vectors_sql import (
    mean_vectors,
    term_counts,
    term_weights,
    vocabulary,
)


def term_occurrences(texts_sql: str, id_column: str) -> str:
    """Build a query returning one (``id``, ``term``) row per unigram, bigram and trigram occurrence in ``cleaned_text``."""
    return rf"""
    WITH texts AS (SELECT {id_column} AS id, regexp_extract_all(cleaned_text, '[\pL\pN_][\pL\pN_]+') AS words FROM ({texts_sql})),
    words AS (SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
    runs AS (
        SELECT id, word, word || ' ' || lead(word) OVER text AS pair, lead(word, 2) OVER text AS third
        FROM words WINDOW text AS (PARTITION BY id ORDER BY place)
    )
    FROM (SELECT id, unnest([word, pair, pair || ' ' || third]) AS term FROM runs) WHERE term IS NOT NULL
    """


NUMBERED_ARTICLES = """
SELECT article_id, row_number() OVER (ORDER BY article_id) - 1 AS row_no, concat(title, ' ', text) AS full_text, label
FROM mixed_articles WHERE text IS NOT NULL
"""

CLEANED_ARTICLES = f"""
SELECT article_id, {cleaned_news("full_text")} AS cleaned_text, label FROM ({NUMBERED_ARTICLES}), {STOP_LIST}
"""

_OCCURRENCES = term_occurrences(CLEANED_ARTICLES, "article_id")

TERM_COUNTS = f"""
SELECT term, len(string_split(term, ' '))::INT AS n_words, total_count, doc_count FROM ({term_counts(_OCCURRENCES)})
"""

VOCABULARY = vocabulary(_OCCURRENCES, NUMBERED_ARTICLES, 5000)

BAG_OF_WORDS = f"SELECT id AS article_id, idx, term, n FROM ({term_weights(_OCCURRENCES, VOCABULARY)})"

TFIDF_WEIGHTS = f"SELECT id AS article_id, idx, term, weight FROM ({term_weights(_OCCURRENCES, VOCABULARY)})"

ARTICLE_EMBEDDINGS = mean_vectors(
    CLEANED_ARTICLES, "article_id, label", "encoder_vectors", 384, unit_length=True
)

HYBRID_FEATURES = f"""
SELECT article_id, max(slot) + 1 AS width, list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS features
FROM (
    SELECT article_id, idx AS slot, weight AS value FROM ({TFIDF_WEIGHTS})
    UNION ALL
    SELECT article_id, (terms + generate_subscripts(embedding, 1) - 1)::INT, unnest(embedding)
    FROM ({ARTICLE_EMBEDDINGS}), (SELECT count(*) AS terms FROM ({VOCABULARY}))
)
GROUP BY article_id
"""
