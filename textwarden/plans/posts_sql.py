"""DuckDB reference queries that the tests use to verify the ``posts`` jobs."""

from textwarden.plans.email_corpus_sql import (
    UPPERCASE_COUNT,
    SCALER_PARAMETERS,
    VOCABULARY,
    sparse_feature_entries,
    signals,
    word_occurrences,
)
from textwarden.plans.text_steps_sql import (
    SPACE,
    STOP_LIST,
    cleaned_email,
    remove_patterns,
)
from textwarden.plans.vectors_sql import term_weights

_TRIM_PATTERN = f"^{SPACE}+|{SPACE}+$"

SERVED_VOCABULARY = """
SELECT feature[7:] AS term, slot - 6 AS idx, idf FROM served_features WHERE starts_with(feature, 'tfidf_')
"""

ACCEPTED_POSTS = f"""
SELECT DISTINCT * FROM (
    SELECT post_id, posted_at, {remove_patterns("coalesce(subject, '')", _TRIM_PATTERN)} AS subject,
        {remove_patterns("coalesce(body, '')", _TRIM_PATTERN)} AS body
    FROM form_posts
)
WHERE subject <> '' OR body <> ''
"""

MESSAGES = f"""
SELECT post_id AS id, subject, body, {cleaned_email("body", lower_first=False)} AS cleaned_text
FROM ({ACCEPTED_POSTS}), {STOP_LIST}
"""

DISPLAY_SIGNALS = f"""
SELECT id AS post_id, url_count, urgency_flag = 1 AS urgency_flag, exclamation_count,
    (part // whole + (2 * (part % whole) + part // whole % 2 > whole)::INT) / 10 AS uppercase_ratio
FROM ({signals(MESSAGES)})
JOIN (SELECT post_id AS id, 1000 * {UPPERCASE_COUNT} AS part, length(body) + 1 AS whole FROM ({ACCEPTED_POSTS})) USING (id)
"""

CLEANED_POSTS = f"SELECT id AS post_id, cleaned_text FROM ({MESSAGES})"

SERVED_TFIDF_WEIGHTS = f"""
SELECT id AS post_id, idx + 6 AS slot, term, weight FROM ({term_weights(word_occurrences(MESSAGES), SERVED_VOCABULARY)})
"""

SCALED_FEATURE_VALUES = f"""
SELECT id AS post_id, slot, (coalesce(value, 0) - centre) / spread AS scaled
FROM (SELECT post_id AS id, slot, centre, spread FROM ({ACCEPTED_POSTS}), ({SCALER_PARAMETERS}))
LEFT JOIN ({sparse_feature_entries(MESSAGES, VOCABULARY)}) USING (id, slot)
"""

SCALED_FEATURES = f"SELECT post_id, list(scaled ORDER BY slot) AS features FROM ({SCALED_FEATURE_VALUES}) GROUP BY post_id"
