"""Compute per-run evaluation metrics from stored model outputs."""

from pyspark.sql import DataFrame, SparkSession

from cytospark.execution.joins import Lookup
from cytospark.operators import curves, metrics, selection
from cytospark.operators.models.calibration import fit_sigmoids
from cytospark.sources.tables import load_table

RUN_KEYS = ["run_id"]


def score_thresholding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positive-class probability and predicted class for each raw model output."""
    outputs = metrics.with_predictions(load_table(spark, folder, "model_outputs"))
    return outputs.select("run_id", "id", "label", "score", "prediction")


def run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, error rate, positive-class F1 and log loss."""
    return metrics.summary_metrics(_load_scored_outputs(spark, folder), RUN_KEYS)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix as counts and as percentages of the true class."""
    return metrics.confusion_matrix(_load_scored_outputs(spark, folder), RUN_KEYS)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    return metrics.classification_report(_load_scored_outputs(spark, folder), RUN_KEYS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant intermediate points."""
    thresholds = curves.threshold_table(
        _load_scored_outputs(spark, folder), RUN_KEYS, for_curves=True
    )
    return curves.roc_curve(thresholds, RUN_KEYS)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact precision-recall curve."""
    thresholds = curves.threshold_table(
        _load_scored_outputs(spark, folder), RUN_KEYS, for_curves=True
    )
    return curves.pr_curve(thresholds, RUN_KEYS)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return _compute_ranking_metrics(spark, folder).drop("average_precision")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact average precision as a stepwise sum, without interpolation."""
    return _compute_ranking_metrics(spark, folder).selectExpr(
        "run_id", "positives + negatives AS n", "positives", "average_precision"
    )


def ranking_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC within 0.002 and average precision within 0.005 from a score histogram."""
    return curves.approximate_ranking_metrics(
        _load_scored_outputs(spark, folder), RUN_KEYS
    )


def roc_curve_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC curve with 101 points, so it can be plotted regardless of input size."""
    return curves.approximate_roc_curve(_load_scored_outputs(spark, folder), RUN_KEYS)


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, variance and standard deviation of the fold accuracies."""
    cv_outputs = _load_scored_outputs(spark, folder).filter("fold IS NOT NULL")
    return selection.cv_summary(
        selection.fold_accuracies(cv_outputs, RUN_KEYS), RUN_KEYS
    )


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Select each model family's best run by mean fold accuracy, breaking ties by grid order."""
    best_runs = selection.best_runs(
        _load_scored_outputs(spark, folder), load_table(spark, folder, "model_runs")
    )
    return best_runs.select(
        "family", "candidates", "run_id", "grid_position", "params.*", "mean_accuracy"
    )


def metrics_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Compute false negatives, accuracy and ROC AUC per site to show where a run underperforms."""
    site_lookup = Lookup.of(load_table(spark, folder, "biopsies").select("id", "site"))
    scored = _load_scored_outputs(spark, folder).select(
        "run_id", "id", "label", "score"
    )
    return curves.misses_and_area(
        site_lookup.join_to(scored, ["id"], "left"), [*RUN_KEYS, "site"]
    )


def margin_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a sigmoid per run that calibrates its held-out margins to probabilities."""
    return fit_sigmoids(load_table(spark, folder, "model_outputs"), "run_id")


def _load_scored_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_valid_outputs(load_table(spark, folder, "model_outputs"))


def _compute_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return curves.ranking_metrics(
        curves.threshold_table(_load_scored_outputs(spark, folder), RUN_KEYS), RUN_KEYS
    )
