"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from cytospark.operators.models.clustering import ClusterModel
from cytospark.operators.samples import (
    assemble_features,
    labelled_samples,
    scorable_samples,
)
from cytospark.operators.scaling import Scaler
from cytospark.schema import MEASUREMENTS
from cytospark.sources.csv_exports import split_into_lines
from cytospark.sources.csv_table import CsvTable
from cytospark.sources.tables import load_table


def load_labelled_biopsies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled biopsies used to train classifiers."""
    return labelled_samples(load_table(spark, folder, "biopsies"))


def load_measured_biopsies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the biopsies with valid measurements for clustering."""
    return scorable_samples(load_table(spark, folder, "biopsies"))


def load_measured_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the screenings with valid measurements for scoring."""
    return scorable_samples(load_table(spark, folder, "screenings"))


def fit_registry_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Fit a scaler on each measurement's finite values across all biopsies."""
    return Scaler.fit(
        assemble_features(load_table(spark, folder, "biopsies"), MEASUREMENTS)
    )


def load_cluster_model(spark: SparkSession, folder: str) -> ClusterModel:
    """Load the predefined centres, standardised using the biopsies with valid measurements."""
    scaler = Scaler.fit(load_measured_biopsies(spark, folder))
    return ClusterModel.from_table(load_table(spark, folder, "centres"), scaler)


def load_csv_archive(spark: SparkSession, folder: str) -> CsvTable:
    """Load the raw CSV archive of historical samples."""
    return CsvTable.of(split_into_lines(load_table(spark, folder, "archive_files")))
