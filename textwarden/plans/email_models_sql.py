"""DuckDB reference queries that the tests use to verify the naive Bayes jobs in ``email_models``."""

from textwarden.plans.email_corpus_sql import LABELLED_FEATURE_VALUES, SCALER_PARAMETERS
from textwarden.plans.posts_sql import SCALED_FEATURE_VALUES
from textwarden.plans.vectors_sql import email_verdict

NAIVE_BAYES_MODEL = f"""
WITH cells AS MATERIALIZED (
    SELECT label, slot, (value - centre) / spread AS scaled FROM ({LABELLED_FEATURE_VALUES}) JOIN ({SCALER_PARAMETERS}) USING (slot)
)
SELECT label, slot, count(*) / sum(count(*)) OVER (PARTITION BY slot) AS prior, avg(scaled) AS mean,
    var_pop(scaled) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(scaled) AS v FROM cells GROUP BY slot)) AS variance
FROM cells GROUP BY label, slot
"""

NAIVE_BAYES_VERDICTS = f"""
WITH model AS MATERIALIZED ({NAIVE_BAYES_MODEL}),
evidence AS (
    SELECT post_id, slot, sum((1 - 2 * label) * (ln(variance) + (scaled - mean) ^ 2 / variance) / 2) AS weight
    FROM ({SCALED_FEATURE_VALUES}) JOIN model USING (slot) GROUP BY ALL
)
SELECT post_id, {email_verdict("z", 2)}
FROM (
    SELECT post_id, sum(weight) + (SELECT sum((2 * label - 1) * ln(prior)) FROM model WHERE slot = 0) AS z
    FROM evidence GROUP BY post_id
)
"""
