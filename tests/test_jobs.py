"""End-to-end tests for the jobs, their outputs and the CLI."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from cytospark.cli import main
from cytospark.plans.diagnosis import run_diagnosis_job
from cytospark.sources.outputs import Results
from tests.helpers import (
    assert_same_rows,
    frame,
    make_circles,
)


@pytest.fixture
def rings_csv(tmp_path):
    """Write a synthetic CSV with a trailing comma, non-numeric value, unknown code, unclosed quote and decimal comma."""
    points, labels = make_circles(102, 0)
    pdf = pd.DataFrame(points, columns=["x.1", " y value"]).astype(object)
    pdf = pdf.assign(
        id=range(102), diagnosis=np.array(["B", "M"])[labels], **{"": None}
    )
    pdf.loc[0, "x.1"], pdf.loc[1, "diagnosis"] = "see note", "?"
    header, *lines = pdf.to_csv(index=False).splitlines()
    malformed_lines = ['0.5,"0.5,200,M,', "0,5,0.5,201,B,"]
    (tmp_path / "rings.csv").write_text(
        "\n".join([header, *lines[:10], *malformed_lines, *lines[10:]])
    )
    return str(tmp_path / "rings.csv")


def test_knn_job_runs_from_cli(spark, rings_csv, tmp_path, capsys):
    main(["knn", rings_csv, str(tmp_path / "out"), "--features", "x.1", "y value"])
    results = Results(spark, str(tmp_path / "out"))
    summary = results["summary"].first()
    expected_counts = {
        "profile": 5,
        "set_aside": 4,
        "error_rates": 19,
        "fold_accuracies": 5,
        "scored": 20,
    }
    expected_counts |= {
        "classification_report": 5,
        "confusion_matrix": 4,
        "roc_curve": 3,
        "pr_curve": 3,
    }
    assert "best_k" in capsys.readouterr().out
    assert (summary.best_k, summary.train_rows, summary.accuracy, summary.auc) == (
        1,
        80,
        1.0,
        1.0,
    )
    assert results["row_counts"].first() == (100, 4)
    assert {name: results[name].count() for name in expected_counts} == expected_counts


@pytest.mark.parametrize("job", ["forest", "correlation", "ontology", "load-csv"])
def test_cli_reports_missing_input(spark, tmp_path, capsys, job):
    with pytest.raises(SystemExit):
        main([job, str(tmp_path / "absent"), str(tmp_path / "out")])
    assert "Input not found" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", ["knn", "forest", "svm", "network", "clustering", "check"]
)
def test_cli_reports_missing_columns(spark, tmp_path, capsys, job):
    pd.DataFrame({"id": [1], "diagnosis": ["M"]}).to_parquet(tmp_path / "table.parquet")
    with pytest.raises(SystemExit):
        main([job, str(tmp_path / "table.parquet"), str(tmp_path / "out")])
    assert "lacks the columns ['radius_mean'" in capsys.readouterr().err


def test_diagnosis_job_accounts_for_every_line_and_column(spark, tmp_path, caplog):
    # Synthetic test data.
    lines = [f"{n},{'BM01'[n % 4]},{n % 2 * 100 + n},7,north," for n in range(20)]
    lines += [
        "20,NA,101,faint,,",
        "21,X,1,7",
        "22,M,,7",
        ",M,1,7",
        "23,M,1,7",
        "23,,1,7",
        '24,"M',
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["id,diagnosis,size,stain,site,", *lines])
    )
    main(["diagnose", str(tmp_path / "in.csv"), str(tmp_path / "out")])
    results = Results(spark, str(tmp_path / "out"))
    reasons = ["unknown_diagnosis", "missing_feature", "missing_id", "malformed_line"]
    expected_counts = [
        (None, 21),
        ("repeated_id", 2),
        *((reason, 1) for reason in reasons),
    ]
    roles = [row.role for row in results["profile"].orderBy("position").collect()]
    assert_same_rows(results["row_counts"], expected_counts)
    assert_same_rows(results["mixed_columns"], [("stain", 25, 1, "faint")])
    assert_same_rows(
        results["scored"].where("role = 'new'"), [(20, "new", None, 1, 1.0, 1, 1)]
    )
    assert roles == [
        "dropped",
        "label",
        "feature",
        "categorical",
        "categorical",
        "dropped",
    ]
    assert results["quarantine"].count() == 6 and "stain is no feature" in caplog.text


@pytest.mark.parametrize(
    ("schema", "row", "complaint"),
    [
        ("id int, x double", (1, 1.0), "lacks the columns"),
        ("id int, diagnosis string, x string", (1, "M", "a"), "numeric feature"),
        ("id int, diagnosis string, x double", (1, None, 1.0), "to train on"),
    ],
)
def test_diagnosis_job_rejects_invalid_input(spark, tmp_path, schema, row, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_diagnosis_job(frame(spark, schema, row), str(tmp_path))


def test_diagnosis_job_does_not_checkpoint_features_or_neighbours(
    spark, tmp_path, monkeypatch
):
    records = [(n, "BM"[n % 2], n % 2 * 100.0 + n) for n in range(20)]
    df = frame(spark, "id int, diagnosis string, size double", *records)
    checkpointed_columns = set()
    original_checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpointed_columns.update(self.columns)
        or original_checkpoint(self),
    )
    scored_rows = run_diagnosis_job(df, str(tmp_path))["scored"].collect()
    assert len(scored_rows) == 4 and all(
        row.label == row.prediction for row in scored_rows
    )
    assert checkpointed_columns and not checkpointed_columns & {
        "features",
        "neighbour_id",
    }
