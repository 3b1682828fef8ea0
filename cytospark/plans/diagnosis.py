"""Predict diagnoses for the unlabelled records of a table whose schema is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import (
    materialise_with_metrics,
    materialise_as_parquet,
)
from cytospark.execution.joins import Lookup
from cytospark.functions.labels import map_values
from cytospark.functions.numbers import all_finite, double_array, parse_integer
from cytospark.operators.columns import (
    columns_of_kind,
    require_columns,
    strip_column_names,
)
from cytospark.operators.models import knn
from cytospark.operators.profile import mixed_columns, profile_table
from cytospark.operators.samples import feature_columns
from cytospark.operators.splits import split_train_test
from cytospark.plans.classification import TEST_SIZE
from cytospark.plans.intake import features_by_type, is_malformed, well_formed
from cytospark.schema import LABELS
from cytospark.sources.outputs import Results, publish_tables

# A diagnosis may also be given as its numeric label.
DIAGNOSIS_TO_LABEL = LABELS | {str(label): label for label in LABELS.values()}


def run_diagnosis_job(
    table: DataFrame, output: str, max_k: int = knn.MAX_NEIGHBOURS
) -> Results:
    """Select features by type, tune a nearest-neighbour classifier and score unlabelled records.

    20% of the labelled records are held out to select k. Publishes ``scored`` (held-out records
    with role ``test``, unlabelled ones with ``new``), ``error_rates``, ``profile`` (with each
    column's role), ``mixed_columns`` (excluded from the features by non-numeric values),
    ``quarantine`` (invalid rows with their ``set_aside_for`` reason) and ``row_counts`` by reason.
    """
    table = strip_column_names(table)
    require_columns(table, ["id", "diagnosis"])
    features = features_by_type(table)
    validated = materialise_as_parquet(_validate_samples(table, features), "judged")
    samples = validated.filter(F.isnull("set_aside_for")).select(
        "id", "label", "features"
    )
    train, test = split_train_test(samples.filter(F.isnotnull("label")), TEST_SIZE)
    model = knn.KnnModel.fit(train, max_k)
    if not model.scaler.rows:
        raise ValueError("No record is left to train on")

    queries = test.unionByName(samples.filter(F.isnull("label")))
    neighbours = materialise_as_parquet(model.neighbours(queries), "neighbours")
    error_rates, best = materialise_with_metrics(
        knn.error_sweep(neighbours.filter(F.isnotnull("label")), max_k),
        k=F.max_by("k", "is_best"),
    )
    scored = knn.vote(neighbours.filter(F.col("rank") <= best["k"])).selectExpr(
        *("id", "nvl2(label, 'test', 'new') AS role", "label", "prediction", "score"),
        f"{best['k']} AS best_k",
        f"{len(features)} AS feature_count",
    )
    categorical = feature_columns(table)["categorical"]
    profile = profile_table(well_formed(table)).withColumn(
        "role", _column_role(features, categorical)
    )
    rejected = validated.filter(F.isnotnull("set_aside_for"))
    tables = {
        "scored": scored,
        "error_rates": error_rates,
        "profile": profile,
        "mixed_columns": mixed_columns(table, categorical),
        "quarantine": rejected.select("set_aside_for", "record"),
        "row_counts": validated.groupBy("set_aside_for").count(),
    }
    return publish_tables(output, tables)


def _validate_samples(table: DataFrame, features: list[str]) -> DataFrame:
    """Convert every row to a sample, setting ``set_aside_for`` and ``record`` on invalid rows."""
    numeric = columns_of_kind(table, "numeric")
    raw_id = F.col("id")
    diagnosis = F.col("diagnosis")
    if "id" in numeric:
        parsed_id = F.when(
            raw_id == raw_id.try_cast("bigint"), raw_id.try_cast("bigint")
        )
    else:
        parsed_id = parse_integer(raw_id.cast("string"))
    if "diagnosis" in numeric:
        label = F.when(diagnosis.isin(0, 1), diagnosis.try_cast("int"))
    else:
        label = map_values(diagnosis.cast("string"), DIAGNOSIS_TO_LABEL)
    validation_error = (
        F.when(is_malformed(table), "malformed_line")
        .when(parsed_id.isNull(), "missing_id")
        .when(diagnosis.isNotNull() & label.isNull(), "unknown_diagnosis")
        .when(~all_finite(features), "missing_feature")
    )
    samples = table.select(
        parsed_id.alias("id"),
        label.alias("label"),
        double_array(features).alias("features"),
        validation_error.alias("fault"),
        F.struct("*").alias("record"),
    )
    duplicate_ids = Lookup.of(samples.groupBy("id").count().filter("count > 1"))
    reason = F.coalesce("fault", F.when(F.col("count") > 1, "repeated_id"))
    return duplicate_ids.join_to(samples, ["id"], "left").select(
        *("id", "label", "features"),
        reason.alias("set_aside_for"),
        F.when(reason.isNotNull(), F.col("record")).alias("record"),
    )


def _column_role(features: list[str], categorical: list[str]) -> Column:
    name = F.col("column_name")
    return (
        F.when(name.isin(features), "feature")
        .when(name.isin(categorical), "categorical")
        .when(name == "diagnosis", "label")
        .otherwise("dropped")
    )
