"""Tests for summary statistics and classifier metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from textwarden.cluster import create_local_df
from textwarden.functions.verdicts import EMAIL_CLASSES
from textwarden.operators import evaluation
from textwarden.plans.email_corpus import email_metadata


def build_outcome_counts(spark, scored_rows):
    return evaluation.count_outcomes(
        create_local_df(spark, scored_rows, "label int, probability double")
    )


def test_metrics_and_confusion_matrix_match_expected_values(spark):
    scored_rows = (
        [(1, 0.9)] * 3
        + [(0, 0.6)]
        + [(1, 0.5)] * 2
        + [(0, 0.1)] * 4
        + [(None, 0.9), (2, 0.9)]
    )
    outcomes_df = build_outcome_counts(spark, scored_rows)
    assert evaluation.with_metrics(outcomes_df).first() == pytest.approx(
        (3, 1, 2, 4, 0.7, 0.75, 0.6, 2 / 3)
    )
    assert sorted(evaluation.confusion_matrix(outcomes_df).collect()) == [
        (0, 0, 4),
        (0, 1, 1),
        (1, 0, 2),
        (1, 1, 3),
    ]


def test_metrics_are_zero_when_denominator_is_zero(spark):
    outcomes_df = build_outcome_counts(spark, [])
    assert set(evaluation.with_metrics(outcomes_df).first()) == {0}
    assert [row.n for row in evaluation.confusion_matrix(outcomes_df).collect()] == [
        0
    ] * 4
    assert [
        row.f1
        for row in evaluation.classification_report(
            outcomes_df, EMAIL_CLASSES
        ).collect()
    ] == [0] * 5
