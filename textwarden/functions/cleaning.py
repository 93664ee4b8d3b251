"""Text cleaners for news, emails and posts. Each converts raw text to space-separated tokens, and null to ``''``.

Fitted models depend on the order of the cleaning steps, so any change here requires retraining.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lower

from textwarden.functions import text

MIN_EMAIL_TOKEN_LENGTH = 3

Cleaner = Callable[[Column | str, Collection[str]], Column]


def clean_news(raw: Column | str, stop_words: Collection[str]) -> Column:
    """Lowercase an article and remove URLs, tags, ASCII punctuation, digits and stop words."""
    plain_text = text.strip_news_tags(
        text.strip_news_urls(lower(text.null_to_empty(raw)))
    )
    tokens = text.tokenize(text.strip_punctuation_and_digits(plain_text))
    return array_join(text.drop_stop_words(tokens, stop_words), " ")


def clean_email(raw: Column | str, stop_words: Collection[str]) -> Column:
    """Clean an email body for training: lowercase it, strip tags and URLs, and keep the ASCII words."""
    return _extract_content_words(
        _strip_markup_and_non_letters(lower(text.null_to_empty(raw))), stop_words
    )


def clean_post(raw: Column | str, stop_words: Collection[str]) -> Column:
    """Clean a body submitted through the form. Lowercasing comes last, so ``HTTP://a.test`` is kept as a token."""
    return _extract_content_words(
        lower(_strip_markup_and_non_letters(text.null_to_empty(raw))), stop_words
    )


def cleaners_may_differ(raw: Column | str) -> Column:
    """Return a cheap predicate that is true for every body on which ``clean_email`` and ``clean_post`` differ.

    They can only differ on a URL scheme containing an uppercase letter, or on the two non-ASCII characters whose
    lowercase form contains an ASCII letter: the dotted capital I and the Kelvin sign.
    """
    pattern = "://(?<!http://)(?<!https://)|[\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}]"
    return text.strip_email_tags(text.null_to_empty(raw)).rlike(pattern)


def _strip_markup_and_non_letters(body: Column) -> Column:
    return text.keep_ascii_letters(text.strip_email_urls(text.strip_email_tags(body)))


def _extract_content_words(
    normalised_text: Column, stop_words: Collection[str]
) -> Column:
    tokens = text.tokenize_letters(normalised_text, MIN_EMAIL_TOKEN_LENGTH)
    return array_join(text.drop_stop_words(tokens, stop_words), " ")
