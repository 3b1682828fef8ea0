"""Ingest, clean, profile and split the sample tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.arrays import create_local_df
from cytospark.execution.checkpoints import new_scratch_path
from cytospark.functions.labels import encode_diagnosis, replace_values
from cytospark.operators import correlation, splits
from cytospark.operators.columns import (
    drop_columns,
    drop_columns_matching,
    reorder_columns,
)
from cytospark.operators.profile import profile_table
from cytospark.operators.samples import assemble_features, labelled_samples
from cytospark.operators.scaling import feature_statistics
from cytospark.plans.exports import ExportStore, run_correlation_job
from cytospark.plans.intake import run_input_check
from cytospark.plans.registry import Registry
from cytospark.queries.inputs import load_csv_archive, fit_registry_scaler
from cytospark.schema import LABELS, MEASUREMENTS
from cytospark.sources.csv_exports import infer_schemas, split_into_lines
from cytospark.sources.tables import export_csv, load_table


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV archive's well-formed records, inferring the schema from all of them."""
    return load_csv_archive(spark, folder).records


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw CSV exports into typed and quarantine tables and return each line's status."""
    store = ExportStore(spark, new_scratch_path(spark, "exports"))
    store.load_contents(load_table(spark, folder, "biopsy_files"))
    return store.all_lines()


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export's schema and report whether a model would use or drop each column."""
    return infer_schemas(split_into_lines(load_table(spark, folder, "biopsy_files")))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned registry to CSV losslessly, with the diagnosis last, and read it back."""
    cleaned = drop_columns_matching(load_table(spark, folder, "biopsies"))
    return export_csv(
        reorder_columns(cleaned, ["diagnosis"]), new_scratch_path(spark, "csv")
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each registry column's position, type, kind and value count."""
    return profile_table(load_table(spark, folder, "biopsies"))


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the diagnosis two ways: ``mapped`` nulls unknown codes and ``replaced`` keeps them."""
    return load_table(spark, folder, "biopsies").select(
        "id",
        "diagnosis",
        encode_diagnosis().alias("mapped"),
        replace_values(F.col("diagnosis"), LABELS).alias("replaced"),
    )


def feature_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each biopsy's label and a feature vector assembled from its numeric columns."""
    return assemble_features(load_table(spark, folder, "biopsies"))


def model_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid values that exclude a biopsy from training, and the site that can fix them."""
    biopsies = load_table(spark, folder, "biopsies")
    return run_input_check(biopsies, new_scratch_path(spark, "input-check"))["problems"]


def feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new and corrected reports into the registry and return the result."""
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    registry.initialise(load_table(spark, folder, "biopsies"))
    registry.apply(load_table(spark, folder, "biopsy_feed"))
    return registry.samples.read().drop("reported_at")


def correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the raw exports' numeric columns and encoded diagnosis."""
    lines = split_into_lines(load_table(spark, folder, "biopsy_files"))
    return run_correlation_job(lines, new_scratch_path(spark, "correlation"))["matrix"]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the registry's numeric columns and encoded diagnosis."""
    cleaned = drop_columns_matching(
        drop_columns(load_table(spark, folder, "biopsies"), ["id"])
    )
    return correlation.correlation_matrix(
        cleaned.withColumn("diagnosis", encode_diagnosis())
    )


def correlation_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the measurements and encoded diagnosis for each site."""
    encoded = load_table(spark, folder, "biopsies").withColumn(
        "diagnosis", encode_diagnosis()
    )
    return correlation.correlation_by_group(
        encoded, ["diagnosis", *MEASUREMENTS], ["site"]
    )


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's mean, population standard deviation and scale on finite values."""
    samples = assemble_features(load_table(spark, folder, "biopsies"), MEASUREMENTS)
    feature_names = create_local_df(
        spark, enumerate(MEASUREMENTS), "position int, feature string"
    )
    feature_stats = feature_names.join(feature_statistics(samples), "position", "left")
    return feature_stats.drop("position").fillna(0, ["n"])


def scale_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the screenings with a scaler fitted on the biopsies, preserving column names."""
    scaler = fit_registry_scaler(spark, folder)
    screenings = load_table(spark, folder, "screenings")
    return screenings.select("id", *scaler.standardised_columns(MEASUREMENTS))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each trainable biopsy to train or test in stratified 80/20 and 85/15 splits."""
    samples = labelled_samples(load_table(spark, folder, "biopsies")).drop("features")
    return splits.stratified_splits(samples, {"split_20": 0.2, "split_15": 0.15})


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each trainable biopsy to one of five stratified folds, without shuffling."""
    samples = labelled_samples(load_table(spark, folder, "biopsies")).drop("features")
    return splits.assign_stratified_folds(samples)


def shuffled_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each trainable biopsy to one of five shuffled folds of exact size."""
    samples = labelled_samples(load_table(spark, folder, "biopsies")).drop("features")
    return splits.assign_shuffled_folds(samples)
