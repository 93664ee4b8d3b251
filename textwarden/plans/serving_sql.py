"""DuckDB reference queries that the tests use to verify the ``serving`` jobs."""

from textwarden.plans import email_corpus_sql, posts_sql
from textwarden.plans.text_steps_sql import STOP_LIST, cleaned_email
from textwarden.plans.vectors_sql import email_verdict


def served_log_odds(messages_sql: str) -> str:
    """Build a query that computes the served network's log-odds ``z`` for each ``id``."""
    return f"""
    WITH links AS (
        SELECT layer, unit, bias, generate_subscripts(weights, 1) - 1 AS input, unnest(weights) AS weight
        FROM served_units
    ),
    first_links AS (
        SELECT unit, slot, weight / spread AS gain,
            bias - sum(weight * centre / spread) OVER (PARTITION BY unit) AS at_zero
        FROM links JOIN served_features ON input = slot WHERE layer = 1
    ),
    layer_1 AS (
        SELECT id, unit AS input, greatest(any_value(at_zero) + sum(gain * value), 0) AS output
        FROM ({email_corpus_sql.sparse_feature_entries(messages_sql, posts_sql.SERVED_VOCABULARY)}) JOIN first_links USING (slot)
        GROUP BY id, unit
    ),
    layer_2 AS (
        SELECT id, unit AS input, greatest(any_value(bias) + sum(weight * output), 0) AS output
        FROM layer_1 JOIN links USING (input) WHERE layer = 2 GROUP BY id, unit
    )
    SELECT id, any_value(bias) + sum(weight * output) AS z
    FROM layer_2 JOIN links USING (input) WHERE layer = 3 GROUP BY id
    """


EMAIL_VERDICTS = f"SELECT id AS email_id, {email_verdict('z', 2)} FROM ({served_log_odds(email_corpus_sql.MESSAGES)})"

FORM_RESPONSES = f"""
FROM (SELECT id AS post_id, {email_verdict("z", 1)} FROM ({served_log_odds(posts_sql.MESSAGES)}))
JOIN ({posts_sql.DISPLAY_SIGNALS}) USING (post_id)
"""

CLEANER_DIFFERENCES = f"""
WITH differing AS MATERIALIZED (
    FROM (
        SELECT *, {cleaned_email("body", lower_first=False)} AS serving_text
        FROM ({email_corpus_sql.MESSAGES}), {STOP_LIST}
    )
    WHERE cleaned_text <> serving_text
)
SELECT id AS email_id, cleaned_text AS training_text, serving_text,
    (training.z > 0)::INT AS training_prediction, (serving.z > 0)::INT AS serving_prediction
FROM differing
JOIN ({served_log_odds("FROM differing")}) AS training USING (id)
JOIN ({served_log_odds("SELECT id, subject, body, serving_text AS cleaned_text FROM differing")}) AS serving USING (id)
"""

MODEL_MANIFEST = """
SELECT 'Neural Network (MLP)' AS best_model, count(*)::INT AS total_features,
    (count(*) FILTER (NOT regexp_matches(feature, '^(tfidf|embed_dim)_')))::INT AS metadata_features,
    (count(*) FILTER (starts_with(feature, 'tfidf_')))::INT AS tfidf_features,
    (count(*) FILTER (starts_with(feature, 'embed_dim_')))::INT AS embedding_dims,
    NOT EXISTS (
        FROM served_units AS this
        WHERE len(weights) <> if(
            layer = 1,
            (SELECT count(*) FROM served_features),
            (SELECT count(*) FROM served_units WHERE layer = this.layer - 1)
        )
    ) AS widths_agree
FROM served_features
"""

CONFUSION_MATRIX = f"""
SELECT label, prediction, count(email_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
LEFT JOIN (FROM ({EMAIL_VERDICTS}) JOIN email_corpus USING (email_id)) USING (label, prediction)
GROUP BY ALL
"""

CLASS_METRICS = f"""
SELECT positive, tp + fp + fn + tn AS n, tp, fp, fn, tn,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT positive,
        max(n) FILTER (label = positive AND prediction = positive) AS tp,
        max(n) FILTER (label <> positive AND prediction = positive) AS fp,
        max(n) FILTER (label = positive AND prediction <> positive) AS fn,
        max(n) FILTER (label <> positive AND prediction <> positive) AS tn
    FROM ({CONFUSION_MATRIX}), (VALUES (0), (1)) AS classes(positive) GROUP BY positive
)
"""

METRICS = f"SELECT * EXCLUDE (positive) FROM ({CLASS_METRICS}) WHERE positive = 1"

CLASSIFICATION_REPORT = f"""
WITH classes AS MATERIALIZED (SELECT *, coalesce((tp + fn) / nullif(n, 0), 0) AS share FROM ({CLASS_METRICS}))
SELECT if(positive = 1, 'Phishing', 'Legitimate') AS class_name, precision, recall, f1, tp + fn AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, max(accuracy), max(n) FROM classes
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM classes
UNION ALL SELECT 'weighted avg', sum(share * precision), sum(share * recall), sum(share * f1), max(n) FROM classes
"""
