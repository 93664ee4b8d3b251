"""DuckDB reference queries that the tests use to verify the ``email_corpus`` jobs.

Each function takes ``messages_sql``, a query returning a unique ``id``, ``subject``, ``body`` and ``cleaned_text``.
"""

from textwarden.functions.signals import SIGNAL_NAMES, URGENCY_WORDS
from textwarden.plans.text_steps_sql import EMAIL_URL, STOP_LIST, cleaned_email
from textwarden.plans.vectors_sql import mean_vectors, term_weights, vocabulary

UPPERCASE_COUNT = r"len(regexp_extract_all(body, '\p{Lu}'))"


def signals(messages_sql: str) -> str:
    """Build a query for the six structural signals of each message."""
    return f"""
    SELECT id, len(regexp_extract_all(body, '{EMAIL_URL}'))::INT AS url_count,
        regexp_matches(subject || ' ' || body, '(?i){"|".join(URGENCY_WORDS)}')::INT AS urgency_flag,
        length(body)::INT AS body_length, length(subject)::INT AS subject_length,
        {UPPERCASE_COUNT} / (length(body) + 1) AS uppercase_ratio, len(regexp_extract_all(body, '!'))::INT AS exclamation_count
    FROM (SELECT id, coalesce(subject, '') AS subject, coalesce(body, '') AS body FROM ({messages_sql}))
    """


def word_occurrences(messages_sql: str) -> str:
    """Build a query returning one (``id``, ``term``) row per token."""
    return f"SELECT id, unnest(regexp_extract_all(cleaned_text, '[^ ]+')) AS term FROM ({messages_sql})"


def opening_embeddings(messages_sql: str) -> str:
    """Build a query for the mean word vector of the first 1,000 characters of each message's cleaned text."""
    return mean_vectors(
        f"SELECT id, cleaned_text[:1000] AS cleaned_text FROM ({messages_sql})",
        "id",
        "word_vectors",
        96,
    )


def sparse_feature_entries(messages_sql: str, vocabulary_sql: str) -> str:
    """Build a query returning one (``id``, ``slot``, ``value``) row per stored entry of each message's sparse vector."""
    return f"""
    WITH messages AS MATERIALIZED ({messages_sql}), terms AS MATERIALIZED ({vocabulary_sql})
    SELECT id, unnest(range(6))::INT AS slot, unnest([{", ".join(SIGNAL_NAMES)}]) AS value
    FROM ({signals("FROM messages")})
    UNION ALL
    SELECT id, 6 + idx, weight FROM ({term_weights(word_occurrences("FROM messages"), "FROM terms")})
    UNION ALL
    SELECT id, (5 + (SELECT count(*) FROM terms) + generate_subscripts(embedding, 1))::INT, unnest(embedding)
    FROM ({opening_embeddings("FROM messages")})
    """


MESSAGES = f"""
SELECT email_id AS id, subject, body, {cleaned_email("body", lower_first=True)} AS cleaned_text
FROM email_corpus, {STOP_LIST}
"""

PREPARED_EMAILS = """
SELECT email_id, coalesce(receiver, '') AS receiver, coalesce(subject, '') AS subject, coalesce(body, '') AS body, label
FROM email_corpus
"""

SIGNALS = f"SELECT id AS email_id, * EXCLUDE (id) FROM ({signals(MESSAGES)})"

CLEANED_BODIES = f"SELECT id AS email_id, cleaned_text FROM ({MESSAGES})"

VOCABULARY = vocabulary(word_occurrences(MESSAGES), "FROM email_corpus", 3000)

TFIDF_WEIGHTS = f"""
SELECT id AS email_id, idx, term, weight FROM ({term_weights(word_occurrences(MESSAGES), VOCABULARY)})
"""

OPENING_EMBEDDINGS = (
    f"SELECT id AS email_id, embedding FROM ({opening_embeddings(MESSAGES)})"
)

BODY_EMBEDDINGS = mean_vectors(CLEANED_BODIES, "email_id", "word_vectors", 96)

FEATURE_MATRIX = f"""
SELECT email_id, label, max(slot) + 1 AS width, list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS features
FROM ({sparse_feature_entries(MESSAGES, VOCABULARY)}) JOIN email_corpus ON id = email_id
GROUP BY ALL
"""

FEATURE_CATALOG = f"""
SELECT (row_number() OVER (ORDER BY block, place) - 1)::INT AS slot, feature, feature_type
FROM (
    SELECT 1 AS block, unnest(range(6)) AS place, unnest({list(SIGNAL_NAMES)}) AS feature, 'Metadata' AS feature_type
    UNION ALL SELECT 2, idx, 'tfidf_' || term, 'TF-IDF' FROM ({VOCABULARY})
    UNION ALL SELECT 3, range, 'embed_dim_' || range, 'Word Embedding' FROM range(96)
)
"""

LABELLED_FEATURE_VALUES = f"""
WITH listed AS MATERIALIZED ({sparse_feature_entries(MESSAGES, VOCABULARY)})
SELECT label, slot, coalesce(value, 0) AS value
FROM (SELECT email_id AS id, label, slot FROM email_corpus, (SELECT DISTINCT slot FROM listed) WHERE label IN (0, 1))
LEFT JOIN listed USING (id, slot)
"""

SCALER_PARAMETERS = f"""
SELECT slot, feature, avg(value) AS centre, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
FROM ({LABELLED_FEATURE_VALUES}) JOIN ({FEATURE_CATALOG}) USING (slot)
GROUP BY ALL
"""
