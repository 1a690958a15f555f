"""Binary classification metrics, with class 1 as the positive class.

``confusion_aggregates`` is the only aggregation. Scores and reports are derived from its ``tp``,
``fp``, ``fn`` and ``tn`` columns, so any report takes one pass with map-side partial aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.common import format_fixed_point

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
SCORES = ("accuracy", *CLASS_SCORES)
# Maps the metric names used in experiment logs and run summaries to score columns.
LOGGED_SCORES = dict(zip(("accuracy", "precision", "recall", "f1_score"), SCORES))

# Layout of the text report: a right-aligned name and four right-aligned cells.
_REPORT_LINE_FORMAT = "%12s %10s%10s%10s%10s\n"
_REPORT_HEADINGS = ("", "precision", "recall", "f1-score", "support")


def confusion_aggregates(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates from 0/1 labels and predictions.

    Each row counts as ``weight`` examples.
    """
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.zeroifnull(
            F.sum(F.when((label == y_true) & (prediction == y_pred), weight))
        ).alias(name)
        for name, (y_true, y_pred) in outcomes.items()
    ]


def predict(probability: Column) -> Column:
    """Return 1 if the purchase probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute per-row log loss (natural log) in a form that stays finite for extreme log-odds."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def scores(*names: str) -> list[Column]:
    """Return the requested metric columns, defaulting to all of ``SCORES``."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    metrics = {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        **_class_scores(tp, fp, fn),
    }
    return [metrics[name].alias(name) for name in names or SCORES]


def f1_score() -> Column:
    """Compute the F1 score of the positive class."""
    return _class_scores(F.col("tp"), F.col("fp"), F.col("fn"))["f1_score"]


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def report_rows() -> Column:
    """Build the classification report as a struct array: observed classes, then three summaries."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    neg_scores = _class_scores(tn, fn, fp)
    pos_scores = _class_scores(tp, fp, fn)
    has_negative = tp < total
    has_positive = tn < total
    n_classes = has_negative.cast("int") + has_positive.cast("int")
    macro = {
        name: safe_divide(neg_scores[name] + pos_scores[name], n_classes)
        for name in CLASS_SCORES
    }
    weighted = {
        name: safe_divide(
            neg_scores[name] * (tn + fp) + pos_scores[name] * (tp + fn), total
        )
        for name in CLASS_SCORES
    }
    rows = F.array(
        F.when(has_negative, _report_row("0", neg_scores, tn + fp)),
        F.when(has_positive, _report_row("1", pos_scores, tp + fn)),
        _report_row("accuracy", {"f1_score": safe_divide(tp + tn, total)}, total),
        _report_row("macro avg", macro, total),
        _report_row("weighted avg", weighted, total),
    )
    return F.array_compact(rows)


def _report_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
    null_score = F.lit(None).cast("double")
    cells = [metrics.get(score, null_score).alias(score) for score in CLASS_SCORES]
    return F.struct(F.lit(name).alias("row_name"), *cells, support.alias("support"))


def report_text() -> Column:
    """Format the classification report as a fixed-width table with two decimal places."""

    def format_row(row: Column) -> Column:
        cells = [
            F.coalesce(format_fixed_point(row[score], 2), F.lit(""))
            for score in CLASS_SCORES
        ]
        separator = F.when(row["row_name"] == "accuracy", "\n").otherwise("")
        return F.concat(
            separator,
            F.format_string(
                _REPORT_LINE_FORMAT, row["row_name"], *cells, row["support"]
            ),
        )

    header = F.lit(_REPORT_LINE_FORMAT % _REPORT_HEADINGS + "\n")
    return F.concat(header, F.array_join(F.transform(report_rows(), format_row), ""))
