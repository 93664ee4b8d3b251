"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.support import derive_data_dir
from textwarden.plans import email_corpus, grid_corpus, loading

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def vector(size, *leading):
    return [*leading, *[0.0] * (size - len(leading))]


def email(email_id, subject, body, label):
    return email_id, None, None, None, subject, body, label


def collect_by_key(df):
    return {row[0]: row for row in df.collect()}


@pytest.fixture(scope="module")
def mail_dir(tmp_path_factory, tiny_dir):
    """Email data with terms 'aaa' (index 6) and 'bbb' (index 7). Subject lengths: 1, 3 in class 0; 5, 7 in class 1."""
    emails = [email(n, "s" * (2 * n + 1), "aaa", n // 2) for n in range(4)] + [
        email(9, "Urgent", "BBB bbb aaa!", None)
    ]
    return derive_data_dir(
        tmp_path_factory.mktemp("mail"),
        tiny_dir,
        email_corpus=emails,
        word_vectors=[("aaa", vector(96, 3.0)), ("bbb", vector(96, 0.0, 6.0))],
        form_posts=[
            (1, NOON, " sssss ", "aaa"),
            (2, NOON, "ss", "aaa"),
            (3, NOON, "ssss", "<i>bbb</i> new"),
        ],
    )


def test_email_feature_matrix(spark, mail_dir):
    rows = collect_by_key(email_corpus.email_feature_matrix(spark, mail_dir))
    assert rows[0][1:4] == (0, 104, [*range(7), *range(8, 104)])
    assert rows[0].features == [0, 0, 3, 1, 0, 0, 1, *vector(96, 3)]
    weights = np.array([1, 2 * (math.log(6 / 2) + 1)])
    assert rows[9][1:4] == (None, 104, list(range(104)))
    assert rows[9].features == pytest.approx(
        [0, 1, 12, 6, 3 / 13, 1, *weights / np.hypot(*weights), *vector(96, 1, 4)]
    )


def test_word_truncated_at_character_1000_is_looked_up_in_truncated_form(
    spark, tiny_dir, tmp_path
):
    vectors = [
        ("abc", vector(96, 0.0, 1.0)),
        ("abcd", vector(96, 1.0)),
        ("abcdef", vector(96, 0.0, 0.0, 1.0)),
    ]
    emails = [email(1, "", "zzz " * 249 + "abcdef abc", 0)]
    input_dir = derive_data_dir(
        tmp_path, tiny_dir, email_corpus=emails, word_vectors=vectors
    )
    assert email_corpus.email_word_embeddings(spark, input_dir).collect() == [
        (1, vector(96, 1))
    ]
    assert email_corpus.email_body_embeddings(spark, input_dir).collect() == [
        (1, vector(96, 0, 0.5, 0.5))
    ]


@pytest.fixture(scope="module")
def news_dir(tmp_path_factory, tiny_dir):
    """News data with five articles. The terms 'aa', 'aa bb' and 'bb' have document frequencies 3, 1 and 2."""
    return derive_data_dir(
        tmp_path_factory.mktemp("news"),
        tiny_dir,
        mixed_articles=[
            (1, "Aa", "bb", 1),
            (2, None, "aa", 1),
            (3, None, "bb", 0),
            (4, "", "!", 0),
            (5, "", "aa", 7),
        ],
        encoder_vectors=[("aa", vector(384, 3.0)), ("bb", vector(384, 0.0, 4.0))],
        news_inbox=[(1, NOON, "aa bb unknown"), (2, NOON, None), (3, NOON, "bb bb")],
    )


def test_hybrid_features(spark, news_dir):
    rows = collect_by_key(grid_corpus.grid_hybrid_features(spark, news_dir))
    idf = np.log([6 / 4, 6 / 2, 6 / 3]) + 1
    assert rows[1].features == pytest.approx(
        [*idf / np.linalg.norm(idf), *vector(384, 0.6, 0.8)]
    )
    assert rows[3] == (3, 387, list(range(2, 387)), [1, *vector(384, 0, 1)])
    assert rows[4] == (4, 387, list(range(3, 387)), vector(384))


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory, tiny_dir):
    files = [
        (
            1,
            "fake",
            "a.csv",
            'id,title,text\n1,NA,"two\r\n""lines"""\n\n2,short\n2,short\nx,bad,id\n',
        ),
        (2, "real", "b.csv", "﻿id,title,text\r\n1,t,x\r\n3,one,too,many"),
        (
            3,
            "mixed",
            "c.csv",
            "id,title,text,label\n1,,kept,1\n2,t,,0\n3,t,null,0\n4,t, ,\n5,t,x,yes\n",
        ),
        (4, "mixed", "d.csv", "id,title,text,label\n"),
    ]
    return derive_data_dir(tmp_path_factory.mktemp("files"), tiny_dir, csv_files=files)


def test_loads_news_csv_files(spark, files_dir):
    rows = sorted(loading.news_csv_load(spark, files_dir).collect())
    assert rows == [
        (1, 1, "", 'two\r\n"lines"', 1),
        *[(1, 2, "short", "", 1)] * 2,
        (2, 1, "t", "x", 0),
    ]


def test_loads_mixed_csv_files(spark, files_dir):
    assert sorted(loading.grid_csv_load(spark, files_dir).collect()) == [
        (3, 1, "", "kept", 1),
        (3, 4, "t", " ", None),
    ]


def test_audits_csv_files_in_single_scan(spark, files_dir, capsys):
    audit_df = loading.csv_load_audit(spark, files_dir)
    audit_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert sorted(audit_df.collect()) == [
        (1, "fake", 4, 1, 3, 3),
        (2, "real", 2, 1, 1, 0),
        (3, "mixed", 5, 1, 4, 4),
        (4, "mixed", 0, 0, 0, 0),
    ]
