"""Cluster the samples and export them with their cluster assignments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.names import quote_identifier
from cytospark.operators.models.clustering import (
    CLUSTERS,
    MAX_CLUSTERS,
    ClusterModel,
    elbow_sweep,
)
from cytospark.operators.models.kmeans import KMeansSettings
from cytospark.operators.scaling import Scaler
from cytospark.plans.intake import take_in
from cytospark.schema import MEASUREMENTS
from cytospark.sources.outputs import atomic_publish, write_tables
from cytospark.sources.tables import read_csv, write_csv


def run_clustering_job(
    table: DataFrame,
    output: str,
    features: Sequence[str] | None = MEASUREMENTS,
    k: int = CLUSTERS,
    max_k: int = MAX_CLUSTERS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Run an elbow sweep, assign samples to ``k`` clusters and return the CSV export, read back.

    Publishes ``clusters`` (CSV: id, the unscaled features, cluster, encoded diagnosis), ``elbow``,
    ``summary`` (the sweep's row for ``k``), ``profile``, ``set_aside`` and ``row_counts``. The
    model for ``k`` is reused from the sweep rather than refitted.
    """
    spark = table.sparkSession
    intake = take_in(table, features, needs_label=False)
    scaler = Scaler.fit(intake.samples)
    elbow = elbow_sweep(
        intake.samples, max(k, max_k), settings, f"{output}/progress", scaler
    )
    summary = elbow.filter(F.col("k") == k)
    model = ClusterModel(scaler, list(range(k)), np.array(summary.first().centres))
    assigned = model.transform(intake.samples.withColumn("unscaled", F.col("features")))
    clustered = assigned.selectExpr(
        "id",
        *(
            f"unscaled[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(intake.features)
        ),
        "int(centre_id) AS cluster",
        "label AS diagnosis",
    )
    with atomic_publish(spark, output) as version_path:
        write_tables(
            version_path, {**intake.tables, "elbow": elbow, "summary": summary}
        )
        write_csv(clustered, f"{version_path}/clusters")
    return read_csv(spark, f"{version_path}/clusters", clustered.schema)
