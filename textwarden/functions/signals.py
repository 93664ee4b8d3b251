"""Structural phishing signals, computed from the raw subject and body because cleaning would remove them."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    concat_ws,
    exists,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    when,
)

from textwarden.functions.text import EMAIL_URL_PATTERN, null_to_empty

# The order matches the first slots of a phishing model's feature vector.
SIGNAL_NAMES = (
    "url_count",
    "urgency_flag",
    "body_length",
    "subject_length",
    "uppercase_ratio",
    "exclamation_count",
)

# Keywords that flag a message as urgent, matched as case-insensitive substrings.
URGENCY_WORDS = (
    "urgent",
    "verify",
    "account",
    "bank",
    "suspend",
    "immediate",
    "security",
    "login",
)


def url_count(text: Column) -> Column:
    """Count the URLs with a lowercase ``http`` or ``https`` scheme."""
    return when(
        text.contains("://"), regexp_count(text, lit(EMAIL_URL_PATTERN))
    ).otherwise(0)


def is_urgent(*fields: Column) -> Column:
    """Return whether any of the fields contains an urgency keyword."""
    lowercased = lower(concat_ws("\n", *fields))
    return exists(
        array(lowercased),
        lambda text: reduce(or_, (text.contains(word) for word in URGENCY_WORDS)),
    )


def uppercase_count(text: Column) -> Column:
    """Count the characters with the Unicode Uppercase property."""
    return regexp_count(text, lit(r"\p{IsUppercase}"))


def exclamation_count(text: Column) -> Column:
    """Count the exclamation marks."""
    return octet_length(text) - octet_length(replace(text, lit("!")))


def model_signals(subject: Column | str, body: Column | str) -> list[Column]:
    """Return the six numeric model signals, named and ordered as in ``SIGNAL_NAMES``. Null is treated as ``''``."""
    subject = null_to_empty(subject)
    body = null_to_empty(body)
    signals = (
        url_count(body),
        is_urgent(subject, body).cast("int"),
        length(body),
        length(subject),
        uppercase_count(body) / (length(body) + 1),
        exclamation_count(body),
    )
    return [
        signal.alias(name) for signal, name in zip(signals, SIGNAL_NAMES, strict=True)
    ]


def display_signals(subject: Column | str, body: Column | str) -> list[Column]:
    """Return the four signals displayed with a verdict. ``uppercase_ratio`` is a percentage rounded to one decimal."""
    subject = null_to_empty(subject)
    body = null_to_empty(body)
    # A single division of whole numbers represents ties exactly, so half-even rounding applies correctly.
    per_mille = bround(uppercase_count(body) * 1000.0 / (length(body) + 1))
    return [
        url_count(body).alias("url_count"),
        is_urgent(subject, body).alias("urgency_flag"),
        exclamation_count(body).alias("exclamation_count"),
        (per_mille / 10).alias("uppercase_ratio"),
    ]
