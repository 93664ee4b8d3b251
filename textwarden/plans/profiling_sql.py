"""DuckDB reference queries that the tests use to verify the exact (non-approximate) ``profiling`` jobs."""

from textwarden.plans.email_corpus_sql import SIGNALS
from textwarden.sources.tables import CORPORA

_STATISTICS = """
count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
max(value) AS max_value
"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{corpus}' AS corpus, column_name, n_rows, (count(*) OVER ())::INT AS n_columns, n_rows - filled AS n_null
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {corpus})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    """ for corpus in CORPORA)

CLASS_COUNTS = """
SELECT corpus, label, count(*) AS n,
    (row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, label))::INT AS rank
FROM (
    SELECT 'news' AS corpus, 1 AS label FROM fake_articles
    UNION ALL SELECT 'news', 0 FROM real_articles
    UNION ALL SELECT 'grid', label FROM mixed_articles
    UNION ALL SELECT 'email', label FROM email_corpus
)
WHERE label IS NOT NULL GROUP BY corpus, label
"""

FIRST_RECORDS = """
FROM (
    SELECT 'fake_articles' AS corpus, article_id AS id, title AS heading, text AS content, 1 AS label FROM fake_articles
    UNION ALL SELECT 'real_articles', article_id, title, text, 0 FROM real_articles
    UNION ALL SELECT 'mixed_articles', article_id, title, text, label FROM mixed_articles
    UNION ALL SELECT 'email_corpus', email_id, subject, body, label FROM email_corpus
)
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY id) <= 5
"""

MIXED_CORPUS_STATISTICS = f"""
SELECT 'article_id' AS column_name, {_STATISTICS} FROM (SELECT article_id::DOUBLE AS value FROM mixed_articles)
UNION ALL SELECT 'label', {_STATISTICS} FROM (SELECT label::DOUBLE AS value FROM mixed_articles)
"""

SIGNAL_STATISTICS = f"""
SELECT label, feature, {_STATISTICS}
FROM (UNPIVOT ({SIGNALS}) ON COLUMNS(* EXCLUDE (email_id)) INTO NAME feature VALUE value)
JOIN email_corpus USING (email_id)
WHERE label IN (0, 1) GROUP BY label, feature
"""
