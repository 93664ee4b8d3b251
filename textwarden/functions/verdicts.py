"""Convert a label or the positive-class ``probability`` into human-readable verdict columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, greatest, when


@dataclass(frozen=True)
class ClassNames:
    """Display names of a detector's negative (0) and positive (1) classes."""

    negative: str
    positive: str

    def verdict(self, label: Column) -> Column:
        """Map a label to its uppercase class name."""
        return when(label == 1, self.positive.upper()).otherwise(self.negative.upper())


NEWS_CLASSES = ClassNames("Real", "Fake")
EMAIL_CLASSES = ClassNames("Legitimate", "Phishing")


def has_valid_label() -> Column:
    """Return whether ``label`` is 0 or 1. Null and any other value are invalid."""
    return col("label").isin(0, 1)


def prediction() -> Column:
    """Return the predicted label: 1 if ``probability`` exceeds 0.5, otherwise 0."""
    return (col("probability") > 0.5).cast("int").alias("prediction")


def news_verdict() -> list[Column]:
    """Return ``verdict``, plus ``confidence``, ``prob_real`` and ``prob_fake`` as percentages to two decimals."""
    real_pct, fake_pct = _class_percentages(2)
    return [
        NEWS_CLASSES.verdict(prediction()).alias("verdict"),
        greatest(real_pct, fake_pct).alias("confidence"),
        real_pct.alias("prob_real"),
        fake_pct.alias("prob_fake"),
    ]


def email_verdict(decimals: int = 2) -> list[Column]:
    """Return ``prediction``, ``verdict`` and the percentages ``confidence``, ``phishing_prob`` and ``legit_prob``."""
    legitimate_pct, phishing_pct = _class_percentages(decimals)
    return [
        prediction(),
        EMAIL_CLASSES.verdict(prediction()).alias("verdict"),
        greatest(legitimate_pct, phishing_pct).alias("confidence"),
        phishing_pct.alias("phishing_prob"),
        legitimate_pct.alias("legit_prob"),
    ]


def _class_percentages(decimals: int) -> tuple[Column, Column]:
    probability = col("probability")
    return bround((1 - probability) * 100, decimals), bround(
        probability * 100, decimals
    )
