"""Tests that physical query plans include the optimisations needed for large inputs."""

import re

import pytest

from cytospark.queries import evaluation, graph, preparation


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_metrics_prune_columns_and_partially_aggregate_before_single_shuffle(plan_of):
    plan = plan_of(evaluation.classification_report)
    assert (
        "ReadSchema: struct<run_id:bigint,label:int,probabilities:array<double>>"
        in plan
    )
    assert "partial_count" in plan and len(re.findall(r"\) Exchange", plan)) == 1


def test_graph_predicate_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(predicate,rdf:type)" in plan_of(graph.ontology_catalog)


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.scale_screenings,
    ],
)
def test_splitting_fold_assignment_and_scaling_avoid_shuffles_sorts_and_python_udfs(
    plan_of, query
):
    assert not re.search("Exchange|Sort|Python", plan_of(query))
