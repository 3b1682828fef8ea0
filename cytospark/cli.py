"""The command line: each job reads one input and writes to one output folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cytospark.operators.columns import strip_column_names
from cytospark.plans import classification
from cytospark.plans.clustering import run_clustering_job
from cytospark.plans.comparison import run_selection_job
from cytospark.plans.diagnosis import run_diagnosis_job
from cytospark.plans.exports import ExportStore, run_correlation_job
from cytospark.plans.intake import run_input_check
from cytospark.plans.ontologies import convert_ontologies, run_ontology_job
from cytospark.schema import MEASUREMENTS
from cytospark.session import build_session
from cytospark.sources.csv_exports import read_lines
from cytospark.sources.outputs import Results
from cytospark.sources.owl_reader import read_documents
from cytospark.sources.tables import read_table

# Jobs that read a sample table (Parquet or CSV with a header): name -> (job, result to print).
TABLE_JOBS = {
    "knn": (classification.run_knn_job, "summary"),
    "forest": (classification.run_forest_job, "summary"),
    "svm": (classification.run_svm_job, "summary"),
    "network": (classification.run_network_job, "summary"),
    "clustering": (run_clustering_job, "summary"),
    "select": (run_selection_job, "summary"),
    "diagnose": (run_diagnosis_job, "scored"),
    "check": (run_input_check, "problems"),
}

# Jobs that read a directory of raw files: name -> (job, reader, result to print).
FOLDER_JOBS = {
    "correlation": (run_correlation_job, read_lines, "line_counts"),
    "ontology": (run_ontology_job, read_documents, "patients"),
    "triples": (convert_ontologies, read_documents, "triples"),
}

LOAD_CSV = "load-csv"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its main result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = _run_command(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    result_df.show(truncate=80, vertical=len(result_df.columns) > 8)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job == LOAD_CSV:
        store = ExportStore(spark, args.output)
        store.load_folder(args.input)
        return store.ledger.read()
    if args.job in FOLDER_JOBS:
        job, reader, result_name = FOLDER_JOBS[args.job]
        return job(reader(spark, args.input), args.output)[result_name]
    job, result_name = TABLE_JOBS[args.job]
    paths = [args.input, *args.new_samples]
    input_dfs = [
        strip_column_names(read_table(spark, path, args.multi_line)) for path in paths
    ]
    job_kwargs = {"features": args.features} if "features" in args else {}
    job(*input_dfs, args.output, **job_kwargs)
    return Results(spark, args.output)[result_name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cytospark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    job_funcs = {name: entry[0] for name, entry in (TABLE_JOBS | FOLDER_JOBS).items()}
    for name, func in (job_funcs | {LOAD_CSV: ExportStore.load_folder}).items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.add_argument("input", help="a file or folder")
        subparser.set_defaults(new_samples=[])
        if func is run_selection_job:
            subparser.add_argument(
                "new_samples", nargs=1, help="the table that the best model scores"
            )
        subparser.add_argument("output", help="the folder for the results")
        if name in TABLE_JOBS:
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="CSV values may hold line breaks; each file is then read by one task",
            )
        if name in TABLE_JOBS and func is not run_diagnosis_job:
            feature_group = subparser.add_mutually_exclusive_group()
            feature_group.add_argument(
                "--features",
                nargs="+",
                default=MEASUREMENTS,
                help="default: the 30 measurements",
            )
            feature_group.add_argument(
                "--all-numeric",
                dest="features",
                action="store_const",
                const=None,
                help="use every numeric column but the id",
            )
    return parser
