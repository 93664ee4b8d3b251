"""Tests for text cleaning and structural signals. All texts and addresses are synthetic."""

import random
import sys
import time

import pytest
from pyspark.sql.functions import length, lit

from tests.support import assert_same_rows, derive_data_dir, run_sql
from textwarden.cluster import create_local_df
from textwarden.functions import signals, text
from textwarden.functions.cleaning import (
    cleaners_may_differ,
    clean_email,
    clean_news,
    clean_post,
)
from textwarden.plans.text_steps_sql import STOP_LIST, cleaned_email, cleaned_news
from textwarden.sources.tables import read_stop_words, read_table

STOP_WORDS = {"a", "the", "of", "can", "not"}

# Each case is a raw text followed by the expected output of the news, training and form cleaners.
CLEANING_CASES = [
    ("The U.S. cover-up of 2017!", "us coverup", "coverup", "coverup"),
    (
        "See www.example.com/a today",
        "see today",
        "see wwwexamplecoma today",
        "see wwwexamplecoma today",
    ),
    ('<a href="http://x.test">Click</a> link', "href link", "click link", "click link"),
    (
        "Visit HTTP://Bad.test/x today",
        "visit today",
        "visit today",
        "visit httpbadtestx today",
    ),
    ("Don't panic", "dont panic", "dont panic", "dont panic"),
    ("awwww nice", "nice", "awwww nice", "awwww nice"),
    ("Café — “news”", "café — “news”", "caf news", "caf news"),
    ("x<b\ny>z", "xb yz", "", ""),
    ("ab<b\ry>cd", "abcd", "abcd", "abcd"),
    ("alpha\N{NO-BREAK SPACE}beta", "alpha beta", "alpha beta", "alpha beta"),
    (
        "cannot gonna wanna cannoted",
        "cannot gonna wanna cannoted",
        "gon wan cannoted",
        "gon wan cannoted",
    ),
    ("", "", "", ""),
    (None, "", "", ""),
]


def evaluate_columns(spark, texts, *columns):
    rows = (
        create_local_df(spark, enumerate(texts), "place int, text string")
        .orderBy("place")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_news_email_and_post_cleaners(spark):
    cleaners = [
        cleaner("text", STOP_WORDS) for cleaner in (clean_news, clean_email, clean_post)
    ]
    assert evaluate_columns(spark, [case[0] for case in CLEANING_CASES], *cleaners) == [
        case[1:] for case in CLEANING_CASES
    ]


def test_cleaning_without_stop_words(spark):
    assert evaluate_columns(
        spark, ["The end"], clean_news("text", ()), clean_email("text", ())
    ) == [("the end", "the end")]


def test_strip_dateline(spark):
    cases = {
        " PORT TOWN (Reuters) - Members voted": "Members voted",
        "Council passes bill PORT TOWN (Reuters) - Members voted": "Members voted",
        "U.S. bill PORT TOWN (Reuters) - Voted": "U.S. bill PORT TOWN (Reuters) - Voted",
        " Lyon (afp)- Rain (AP) - twice": "Rain (AP) - twice",
        " (AP) - Rain": " (AP) - Rain",
        " PORT TOWN - Rain": " PORT TOWN - Rain",
    }
    assert evaluate_columns(spark, cases, text.strip_dateline("text")) == list(
        cases.values()
    )


def test_whitespace_handling_matches_python(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + ["\N{ZERO WIDTH SPACE}", "\0"]
    texts = [f"{character}a{character}b{character}" for character in characters]
    assert evaluate_columns(
        spark, texts, text.strip_whitespace("text"), text.tokenize("text")
    ) == [(raw.strip(), raw.split()) for raw in texts]


@pytest.mark.parametrize(
    ("min_length", "tokens"), [(1, "a gim me word"), (3, "gim word"), (4, "word")]
)
def test_tokenize_letters_respects_min_length(spark, min_length, tokens):
    assert evaluate_columns(
        spark, ["a gimme word"], text.tokenize_letters("text", min_length)
    ) == [tokens.split()]


def test_cleaners_match_reference_sql_on_random_input(spark, tiny_dir, tmp_path):
    fragments = [
        "<",
        ">",
        "\n",
        "\r",
        " ",
        "http",
        "HT",
        "tp",
        "s",
        "://",
        "www",
        "can",
        "not",
        "Word",
        "7",
        "é",
        "$1",
    ]
    fragments += ["\N{KELVIN SIGN}", "\N{EM SPACE}", "\\"]
    rng = random.Random(7)
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    emails = [(n, None, None, None, None, body, None) for n, body in enumerate(bodies)]
    data_dir = derive_data_dir(tmp_path, tiny_dir, email_corpus=emails)
    stop_words = read_stop_words(spark, data_dir)
    cleaned_df = read_table(spark, data_dir, "email_corpus").select(
        "email_id",
        clean_news("body", stop_words).alias("news"),
        clean_email("body", stop_words).alias("training"),
        clean_post("body", stop_words).alias("form"),
        cleaners_may_differ("body").alias("suspect"),
    )
    expected_sql = f"""
    SELECT email_id, {cleaned_news("body")} AS news, {cleaned_email("body", lower_first=True)} AS training,
        {cleaned_email("body", lower_first=False)} AS form
    FROM email_corpus, {STOP_LIST}
    """
    assert_same_rows(cleaned_df.drop("suspect"), run_sql(data_dir, expected_sql))
    assert {row.suspect for row in cleaned_df.filter("training <> form").collect()} == {
        True
    }


def test_pathological_inputs_are_cleaned_in_linear_time(spark):
    size = 1_000_000
    texts = ["<" * size, "x" + " " * size + "y", "ab " * size + "(AP)"]
    columns = [
        clean_news("text", STOP_WORDS),
        clean_email("text", STOP_WORDS),
        text.strip_whitespace("text"),
    ]
    start_time = time.monotonic()
    lengths = evaluate_columns(
        spark, texts, *map(length, [*columns, text.strip_dateline("text")])
    )
    assert time.monotonic() - start_time < 60
    assert lengths[:2] == [(0, 0, size, size), (3, 0, size + 2, size + 2)]
    assert lengths[2][0] == 3 * size + 2


def test_model_signals(spark):
    cases = {
        ("Hi!", "GO to http://a.b/c!"): (1, 0, 19, 3, 0.1, 1),
        ("Embankment", "Été"): (0, 1, 3, 10, 0.25, 0),
        ("log", "in HTTP://x.y/z"): (0, 0, 15, 3, 0.25, 0),
        ("🙂", "\N{CIRCLED LATIN CAPITAL LETTER A}"): (0, 0, 1, 1, 0.5, 0),
        (None, None): (0, 0, 0, 0, 0.0, 0),
    }
    messages_df = create_local_df(spark, cases, "subject string, body string")
    assert messages_df.select(
        *signals.model_signals("subject", "body")
    ).collect() == list(cases.values())


def test_displayed_uppercase_percentage_rounds_half_to_even(spark):
    bodies = [
        "A" + "a" * 14,
        "AAA" + "a" * 12,
        "A" * 7 + "a" * 1992,
        "A" * 9 + "a" * 1990,
    ]
    assert evaluate_columns(
        spark, bodies, signals.display_signals(lit(""), "text")[-1]
    ) == [6.2, 18.8, 0.4, 0.4]
