"""Test metrics against hand-computed values, and approximate metrics against exact results."""

import numpy as np
import pyarrow as pa
import pytest

from cytospark.operators import metrics
from cytospark.queries import evaluation
from tests.helpers import assert_same_rows, frame, run_sql


@pytest.fixture
def scored(spark):
    rows = zip([1, 1, 0, 1, 0, 0, 0, 0], [0.9, 0.8, 0.7, 0.5, 0.5, 0.3, 0.2, 0.1])
    rows_with_prediction = ((label, score, int(score > 0.5)) for label, score in rows)
    return frame(
        spark, "label int, score double, prediction int", *rows_with_prediction
    )


def test_classification_metrics_match_hand_computed_values(scored):
    assert metrics.summary_metrics(scored).first() == pytest.approx(
        (8, 0.75, 0.25, 2 / 3, 0.450494)
    )
    expected_cells = [
        (0, 0, 4, 80.0),
        (0, 1, 1, 20.0),
        (1, 0, 1, 100 / 3),
        (1, 1, 2, 200 / 3),
    ]
    assert_same_rows(metrics.confusion_matrix(scored), expected_cells)
    expected_f1 = {
        "0": 0.8,
        "1": 2 / 3,
        "accuracy": 0.75,
        "macro avg": 11 / 15,
        "weighted avg": 0.75,
    }
    assert_same_rows(
        metrics.classification_report(scored).select("entry", "f1"),
        [*expected_f1.items()],
    )


@pytest.fixture(scope="module")
def hard_runs():
    """Return runs with dispersed, saturated, near-constant or tied scores, rare positives or separable classes."""
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.4).astype(np.int32)
    imbalanced_labels = (rng.random(20_000) < 0.002).astype(np.int32)
    noise = rng.normal(size=20_000)

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    return {
        "spread": (labels, sigmoid(noise + labels)),
        "ends": (labels, sigmoid(60 * (noise + labels - 1))),
        "middle": (labels, 0.3 + 1e-9 * (noise + labels)),
        "ties": (labels, np.round(sigmoid(noise + labels), 1)),
        "rare": (imbalanced_labels, sigmoid(noise + 3 * imbalanced_labels)),
        "separated": (labels, labels.astype(float)),
    }


def _make_runs_df(spark, runs):
    tables = (
        pa.table({"run": [name] * len(labels), "label": labels, "score": scores})
        for name, (labels, scores) in runs.items()
    )
    return spark.createDataFrame(pa.concat_tables(tables))


def _exact_counts(labels, scores):
    ranks = np.unique(-scores, return_inverse=True)[1]
    return (
        np.append(0, np.bincount(ranks, labels == label).cumsum()) for label in (0, 1)
    )


def _assert_areas_match(actual_rows, runs):
    assert {row[0] for row in actual_rows} == set(runs)
    for run, positives, negatives, auc, precision in actual_rows:
        fp, tp = _exact_counts(*runs[run])
        assert (positives, negatives) == (tp[-1], fp[-1])
        exact_auc = np.trapezoid(tp, fp) / max(positives * negatives, 1)
        exact_precision = np.diff(tp) @ (tp[1:] / (tp + fp)[1:]) / max(positives, 1)
        assert auc == (
            pytest.approx(exact_auc, abs=0.002) if positives and negatives else None
        )
        assert precision == (
            pytest.approx(exact_precision, abs=0.005) if positives else None
        )


def _assert_curves_match(actual_pdf, runs):
    assert {*actual_pdf.iloc[:, 0]} == {
        run for run, (labels, _) in runs.items() if np.ptp(labels)
    }
    for run, points in actual_pdf.sort_values("step").groupby(actual_pdf.columns[0]):
        fp, tp = _exact_counts(*runs[run])
        lower_bound, upper_bound = (
            np.interp(points.fpr + shift, fp / fp[-1], tp / tp[-1], 0, 1) + shift
            for shift in (-0.005, 0.005)
        )
        assert points.step.tolist() == [*range(101)]
        assert points.tpr.between(lower_bound, upper_bound).all()
        assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1


def test_approximate_metrics_are_within_tolerance_on_sample_runs(spark, tables):
    valid_condition = "label IN (0, 1) AND probabilities[-1] BETWEEN 0 AND 1"
    model_outputs = run_sql(
        tables,
        f"SELECT *, probabilities[-1] AS score FROM model_outputs WHERE {valid_condition}",
    )
    groups = model_outputs.to_pandas().groupby("run_id")
    runs = {
        run: (group.label.to_numpy(), group.score.to_numpy()) for run, group in groups
    }
    _assert_areas_match(
        evaluation.ranking_metrics_approx(spark, tables).collect(), runs
    )
    _assert_curves_match(evaluation.roc_curve_approx(spark, tables).toPandas(), runs)


def _assert_sigmoid_converged(fit, labels, margins):
    """Assert that the gradient is near zero, which implies a minimum because the loss is convex."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    assert (fit.positives, fit.negatives) == (positives, negatives)
    if not (positives and negatives and np.ptp(margins)):
        assert (fit.a, fit.b, fit.loss) == (None, None, None)
        return
    target = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    z = fit.a * margins + fit.b
    residual = target - np.exp(-np.logaddexp(0, z))
    assert abs(residual.mean()) < 1e-8
    assert (
        abs(residual @ (margins - margins.mean())) / len(margins) < 1e-8 * margins.std()
    )
    assert fit.loss == pytest.approx(np.mean(np.logaddexp(0, z) - (1 - target) * z))


def test_sigmoid_calibration_converges_on_sample_runs(spark, tables):
    model_outputs = run_sql(
        tables, "FROM model_outputs WHERE label IN (0, 1) AND isfinite(margin)"
    )
    runs = dict(iter(model_outputs.to_pandas().groupby("run_id")))
    fits = evaluation.margin_calibration(spark, tables).collect()
    assert {fit.run_id for fit in fits} == set(runs)
    for fit in fits:
        _assert_sigmoid_converged(
            fit, runs[fit.run_id].label.to_numpy(), runs[fit.run_id].margin.to_numpy()
        )
