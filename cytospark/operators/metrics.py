"""Binary classification metrics derived from confusion counts.

*Scored* rows have ``label`` (0 or 1), ``prediction`` (0 or 1) and ``score``. Each metric is a
single partial aggregation per ``by`` group, so it scales to groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.functions.labels import positive_class_score, threshold_score
from cytospark.functions.numbers import safe_divide

# Scores are clipped this far from 0 and 1 to keep the loss finite for confident misclassifications.
SCORE_CLIP = 1e-7

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def with_predictions(outputs: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` to raw outputs that have a ``probabilities`` array."""
    scored = outputs.withColumn("score", positive_class_score("probabilities"))
    return scored.withColumn("prediction", threshold_score(F.col("score")))


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Add predictions to raw outputs and keep the rows with a binary label and a valid score."""
    return with_predictions(outputs).filter("label IN (0, 1) AND score IS NOT NULL")


def confusion_aggregates() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return F.try_divide(F.expr("count_if(label = prediction)"), F.count("*"))


def binary_f1() -> Column:
    """Return an aggregate for the F1 of class 1, or 0 if no label or prediction is positive."""
    return safe_divide(
        F.expr("2 * sum(label * prediction)"), F.expr("sum(label + prediction)")
    )


def log_loss(clip: float = SCORE_CLIP) -> Column:
    """Return an aggregate for the mean natural-log cross-entropy of the clipped scores."""
    score = F.least(F.greatest("score", F.lit(clip)), F.lit(1 - clip))
    return F.avg(-F.ln(F.when(F.col("label") == 1, score).otherwise(1 - score)))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, tn, fp, fn, tp, accuracy, f1)``. Supports streaming DataFrames."""
    return scored.groupBy(*by).agg(
        *confusion_aggregates(), accuracy().alias("accuracy"), binary_f1().alias("f1")
    )


def summary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n, accuracy, error_rate, f1, log_loss)``."""
    return scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        accuracy().alias("accuracy"),
        F.try_divide(F.expr("count_if(label != prediction)"), F.count("*")).alias(
            "error_rate"
        ),
        binary_f1().alias("f1"),
        log_loss().alias("log_loss"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all four cells as ``(*by, label, prediction, n, percent)``, percent by true class."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(name).alias("n"),
            F.try_divide(100.0 * F.col(name), _support(label)).alias("percent"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        scored.groupBy(*by)
        .agg(*confusion_aggregates())
        .select(*by, F.inline(F.array(*cells)))
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, entry, precision, recall, f1, support)`` for both classes and three summaries.

    The ``accuracy`` entry stores its value in ``f1``. Any 0/0 evaluates to 0.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    negatives, positives = _support(0), _support(1)
    total = negatives + positives
    neg_metrics = (
        safe_divide(tn, tn + fn),
        safe_divide(tn, negatives),
        safe_divide(2 * tn, 2 * tn + fp + fn),
    )
    pos_metrics = (
        safe_divide(tp, tp + fp),
        safe_divide(tp, positives),
        safe_divide(2 * tp, 2 * tp + fp + fn),
    )
    pairs = list(zip(neg_metrics, pos_metrics))
    null_metric = F.lit(None).cast("double")
    entries = {
        "0": (*neg_metrics, negatives),
        "1": (*pos_metrics, positives),
        "accuracy": (null_metric, null_metric, safe_divide(tn + tp, total), total),
        "macro avg": (*((a + b) / 2 for a, b in pairs), total),
        "weighted avg": (
            *(safe_divide(a * negatives + b * positives, total) for a, b in pairs),
            total,
        ),
    }
    values = [
        value for name, metrics in entries.items() for value in (F.lit(name), *metrics)
    ]
    report = F.stack(F.lit(len(entries)), *values)
    counts = scored.groupBy(*by).agg(*confusion_aggregates())
    return counts.select(
        *by, report.alias("entry", "precision", "recall", "f1", "support")
    )


def _support(label: int) -> Column:
    return F.expr("fn + tp" if label else "tn + fp")
