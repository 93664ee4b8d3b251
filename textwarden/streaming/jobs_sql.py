"""DuckDB reference queries used to test the phishing streams' output after all input has been processed."""

from textwarden.plans.loading_sql import LOADED_EMAILS
from textwarden.plans.serving_sql import FORM_RESPONSES, served_log_odds
from textwarden.plans.text_steps_sql import STOP_LIST, cleaned_email
from textwarden.plans.vectors_sql import email_verdict

POST_RESPONSES = f"""
SELECT post_id, posted_at, answers.* EXCLUDE (post_id) FROM form_posts JOIN ({FORM_RESPONSES}) AS answers USING (post_id)
"""

POST_VERDICTS = f"""
SELECT DISTINCT post_id, posted_at, prediction, verdict, confidence, phishing_prob, legit_prob
FROM ({POST_RESPONSES})
"""

DAILY_VERDICT_COUNTS = f"""
SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, verdict, count(*) AS n_posts
FROM ({POST_VERDICTS}) GROUP BY ALL
"""

RECORD_VERDICTS = f"""
WITH loaded AS MATERIALIZED (
    SELECT row_number() OVER () AS id, file_id, id AS record_id, subject, body,
        {cleaned_email("body", lower_first=True)} AS cleaned_text
    FROM ({LOADED_EMAILS}), {STOP_LIST}
)
SELECT file_id, record_id AS id, {email_verdict("z", 2)}
FROM loaded JOIN ({served_log_odds("FROM loaded")}) USING (id)
"""
