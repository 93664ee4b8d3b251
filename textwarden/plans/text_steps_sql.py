"""DuckDB reference SQL that the tests use to verify the text cleaning rules and the ``text_steps`` jobs."""

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
NON_LETTER = r"[^a-zA-Z\t-\r\x1c-\x1f\x85\p{Z}]"
PUNCTUATION_OR_DIGIT = "[[:punct:]0-9]"
NEWS_URL = f"(?:http|www){NON_SPACE}+"
EMAIL_URL = f"https?://{NON_SPACE}+"
NEWS_TAG, EMAIL_TAG = r"<[^>\n]*>", "<[^>]+>"

# Single-row subquery providing the ``stop`` column that the cleaning expressions below require.
STOP_LIST = "(SELECT coalesce(list(word), []) AS stop FROM stop_words)"


def remove_patterns(text_expr: str, *patterns: str) -> str:
    """Build an expression that removes all matches of each pattern from ``text_expr``, in order."""
    for pattern in patterns:
        text_expr = f"regexp_replace({text_expr}, '{pattern}', '', 'g')"
    return text_expr


def cleaned_news(raw_expr: str) -> str:
    """Build the expression that cleans news text."""
    normalised_expr = remove_patterns(
        f"lower(coalesce({raw_expr}, ''))", NEWS_URL, NEWS_TAG, PUNCTUATION_OR_DIGIT
    )
    return _content_words(
        f"regexp_extract_all({normalised_expr}, '{NON_SPACE}+')", min_length=1
    )


def cleaned_email(raw_expr: str, lower_first: bool) -> str:
    """Build the email cleaning expression: the training variant if ``lower_first`` is set, else the serving variant."""
    text_expr = (
        f"lower(coalesce({raw_expr}, ''))"
        if lower_first
        else f"coalesce({raw_expr}, '')"
    )
    tokens_expr = f"regexp_extract_all(lower({remove_patterns(text_expr, EMAIL_TAG, EMAIL_URL, NON_LETTER)}), '[a-z]+')"
    split_contraction_expr = "if(t IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [t[:3], t[4:]], [t])"
    return _content_words(
        f"flatten(list_transform({tokens_expr}, lambda t: {split_contraction_expr}))",
        min_length=3,
    )


def _content_words(tokens_expr: str, min_length: int) -> str:
    filtered_expr = f"list_filter({tokens_expr}, lambda t: length(t) >= {min_length} AND NOT list_contains(stop, t))"
    return f"coalesce(array_to_string({filtered_expr}, ' '), '')"


BODIES_WITHOUT_URLS = f"""
SELECT email_id, {remove_patterns("body", NEWS_URL)} AS news_style, {remove_patterns("body", EMAIL_URL)} AS email_style
FROM email_corpus
"""

BODIES_WITHOUT_TAGS = f"""
SELECT email_id, {remove_patterns("body", NEWS_TAG)} AS news_style, {remove_patterns("body", EMAIL_TAG)} AS email_style
FROM email_corpus
"""

INBOX_TOKENS = f"""
SELECT item_id, tokens, content_tokens, list_filter(content_tokens, lambda t: length(t) >= 3) AS long_tokens
FROM (
    SELECT *, list_filter(tokens, lambda t: NOT list_contains(stop, t)) AS content_tokens
    FROM (
        SELECT item_id,
            regexp_extract_all({remove_patterns("lower(coalesce(text, ''))", PUNCTUATION_OR_DIGIT)}, '{NON_SPACE}+') AS tokens
        FROM news_inbox
    ), {STOP_LIST}
)
"""
