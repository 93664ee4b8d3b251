"""Binary classification metrics. All derive from the confusion matrix, so scored rows are aggregated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, stack, try_divide

from textwarden.functions.verdicts import ClassNames, prediction

# Maps each outcome to its (true label, prediction) pair.
CONFUSION_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_CLASS_METRIC_NAMES = ("precision", "recall", "f1")


def count_outcomes(scored_df: DataFrame) -> DataFrame:
    """Aggregate ``label`` and the class 1 ``probability`` into one row of ``tp``, ``fp``, ``fn`` and ``tn``."""
    count_exprs = (
        expr(f"count_if(label = {label} AND prediction = {predicted}) AS {outcome}")
        for outcome, (label, predicted) in CONFUSION_OUTCOMES.items()
    )
    return scored_df.select("label", prediction()).agg(*count_exprs)


def total() -> Column:
    """Return the total row count as the sum of the four outcome counts."""
    return expr(" + ".join(CONFUSION_OUTCOMES))


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the class 1 ``precision``, ``recall`` and ``f1``. A zero denominator gives 0."""
    return counts_df.withColumns(
        {
            "accuracy": _accuracy(),
            **dict(zip(_CLASS_METRIC_NAMES, _precision_recall_f1("tp", "fp", "fn"))),
        }
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot the outcome counts into four rows of ``label``, ``prediction`` and ``n``, including zero counts."""
    cells = ", ".join(
        f"{label}, {predicted}, {outcome}"
        for outcome, (label, predicted) in CONFUSION_OUTCOMES.items()
    )
    return counts_df.selectExpr(
        f"stack({len(CONFUSION_OUTCOMES)}, {cells}) AS (label, prediction, n)"
    )


def classification_report(counts_df: DataFrame, class_names: ClassNames) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and the macro and weighted averages."""
    neg_metrics = _precision_recall_f1("tn", "fn", "fp")
    pos_metrics = _precision_recall_f1("tp", "fp", "fn")
    neg_support = expr("tn + fp")
    pos_support = expr("tp + fn")
    n = total()
    macro_avg = [(neg + pos) / 2 for neg, pos in zip(neg_metrics, pos_metrics)]
    weighted_avg = [
        _safe_divide(neg * neg_support + pos * pos_support, n)
        for neg, pos in zip(neg_metrics, pos_metrics)
    ]
    null_metric = lit(None).cast("double")
    rows = {
        class_names.negative: (*neg_metrics, neg_support),
        class_names.positive: (*pos_metrics, pos_support),
        "accuracy": (null_metric, null_metric, _accuracy(), n),
        "macro avg": (*macro_avg, n),
        "weighted avg": (*weighted_avg, n),
    }
    cells = [cell for name, row in rows.items() for cell in (lit(name), *row)]
    return counts_df.select(
        stack(lit(len(rows)), *cells).alias(
            "class_name", *_CLASS_METRIC_NAMES, "support"
        )
    )


def _accuracy() -> Column:
    return _safe_divide(expr("tp + tn"), total())


def _precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    tp = col(tp_col)
    predicted = tp + col(fp_col)
    actual = tp + col(fn_col)
    return [
        _safe_divide(tp, predicted),
        _safe_divide(tp, actual),
        _safe_divide(2 * tp, predicted + actual),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
