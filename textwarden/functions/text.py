"""Text cleaning primitives. Every regex runs in linear time, even on adversarial input."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# Body of a regex character class: Unicode whitespace and the separators U+001C to U+001F.
# Java's \s and Spark's trim cover only a few of these.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

NEWS_URL_PATTERN = rf"(?:http|www)[^{WHITESPACE}]+"
EMAIL_URL_PATTERN = rf"https?://[^{WHITESPACE}]+"

# News agencies recognised in a dateline.
NEWS_AGENCIES = ("Reuters", "AP", "AFP")

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def concat_title_and_text(title: Column | str, text: Column | str) -> Column:
    """Concatenate title and text with a space, which is kept even if either is null or empty."""
    return concat(null_to_empty(title), lit(" "), null_to_empty(text))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, rf"(?s)^[{WHITESPACE}]*+(.*[^{WHITESPACE}])?", 1)


def strip_dateline(text: Column | str) -> Column:
    """Remove a leading dateline such as ``NEW YORK (AP) - ``, which would leak the article's source to the model."""
    agency = "|".join(NEWS_AGENCIES)
    return regexp_replace(
        text,
        rf"(?i)^[a-z{WHITESPACE}]+ \((?:{agency})\)[{WHITESPACE}]*-[{WHITESPACE}]*",
        "",
    )


def strip_news_urls(text: Column | str) -> Column:
    """Remove URLs, from ``http`` or ``www`` to the next whitespace, even when they start mid-word."""
    return _replace_if_present(
        text,
        lambda value: value.contains("http") | value.contains("www"),
        NEWS_URL_PATTERN,
    )


def strip_email_urls(text: Column | str) -> Column:
    """Remove URLs, from a lowercase ``http://`` or ``https://`` to the next whitespace."""
    return _replace_if_present(
        text, lambda value: value.contains("://"), EMAIL_URL_PATTERN
    )


def strip_news_tags(text: Column | str) -> Column:
    """Remove tags, from ``<`` to the next ``>`` on the same line."""
    return _strip_tags(text, content=r"[^>\n]*+", unclosed=r"[^>\n]*+")


def strip_email_tags(text: Column | str) -> Column:
    """Remove tags, from ``<`` to the next ``>``, across lines. An empty ``<>`` is kept."""
    return _strip_tags(text, content=r"[^>]++", unclosed=r"[^>]*+")


def strip_punctuation_and_digits(text: Column | str) -> Column:
    """Remove ASCII punctuation, symbols and digits without inserting spaces. Non-ASCII characters are kept."""
    return regexp_replace(text, r"[\p{Punct}0-9]+", "")


def keep_ascii_letters(text: Column | str) -> Column:
    """Remove everything except ASCII letters and whitespace, without inserting spaces."""
    return regexp_replace(text, rf"[^a-zA-Z{WHITESPACE}]+", "")


def tokenize(text: Column | str) -> Column:
    """Split on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(rf"[^{WHITESPACE}]+"), 0)


def tokenize_letters(text: Column | str, min_length: int = 1) -> Column:
    """Extract tokens of at least ``min_length`` letters (a-z), splitting contractions such as ``gonna`` in two."""
    prefix_patterns = [f"{word[:3]}(?={word[3:]}(?![a-z]))" for word in CONTRACTIONS]
    word_pattern = f"[a-z]{{{min(min_length, 3)},}}"
    tokens = regexp_extract_all(
        text, lit(f"(?=[a-z])(?:{'|'.join(prefix_patterns)}|{word_pattern})"), 0
    )
    return tokens if min_length <= 3 else drop_short_tokens(tokens, min_length)


def extract_term_words(text: Column | str) -> Column:
    """Extract the tokens used to build terms (two or more letters, numbers or ``_``), joined by single spaces."""
    return array_join(regexp_extract_all(text, lit(r"[\p{L}\p{N}_]{2,}"), 0), " ")


def drop_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def drop_short_tokens(tokens: Column | str, min_length: int = 3) -> Column:
    """Remove tokens shorter than ``min_length`` code points, preserving order and duplicates."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def _strip_tags(text: Column | str, content: str, unclosed: str) -> Column:
    # An unclosed "<" is also matched, then restored from the capture groups. Matching resumes after the consumed text,
    # whereas a naive pattern would rescan that text for every further "<" in it.
    pattern = rf"<(?:{content}>|(?<=(<))({unclosed}))"
    return _replace_if_present(text, lambda value: value.contains("<"), pattern, "$1$2")


def _replace_if_present(
    text: Column | str,
    may_match: Callable[[Column], Column],
    pattern: str,
    replacement: str = "",
) -> Column:
    """Apply a regex replacement only to texts that pass a substring check, which is much cheaper than a regex scan."""

    def replace(value: Column) -> Column:
        return when(
            may_match(value), regexp_replace(value, pattern, replacement)
        ).otherwise(value)

    # The one-element array binds the text to a lambda variable, so the upstream expression is evaluated only once.
    return transform(array(text), replace)[0]
