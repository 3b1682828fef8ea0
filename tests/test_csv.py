"""Tests for CSV directory reads, schema inference, exports and exactly-once loading."""

import csv
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cytospark.plans.exports import ExportStore, run_correlation_job
from cytospark.queries.preparation import csv_scan
from cytospark.sources import files
from cytospark.sources.csv_exports import (
    split_into_lines,
    read_lines,
    parse_typed_records,
)
from cytospark.sources.tables import export_csv, read_table, scan_csv
from cytospark.streaming.ingest import ingest_exports
from cytospark.streaming.replay import replay
from tests.awkward_rows import CSV_FILES
from tests.helpers import assert_same_rows, frame

# Synthetic data with a padded column name, a missing value, an unknown code and a trailing comma.
DIRTY_CSV = """id,diagnosis,radius_mean ,concave points_mean,site,constant,
1,M,1.5,0.1,north,7,
2,B,NA,0.2,south,7,
3,X,2.5,0.4,north,7,
4,B,4.0,0.3,,7,
"""


def write_files(path: Path, *contents: str) -> str:
    path.mkdir(exist_ok=True)
    for index, content in enumerate(contents, len(list(path.iterdir()))):
        (path / f"{index}.csv").write_bytes(content.encode())
    return str(path)


def make_exports_df(spark, *contents):
    return frame(spark, "file_id bigint, content string", *enumerate(contents))


def test_invalid_lines_get_first_matching_status(spark):
    records_df = parse_typed_records(
        split_into_lines(make_exports_df(spark, CSV_FILES[9]))
    ).orderBy("line_no")
    rows = records_df.select("status", "id", "diagnosis", "area_mean").collect()
    expected_valid_rows = [
        (7, " M", 1e3),
        (8, None, None),
        (9, "B", 0.5),
        (10, "B", 5),
        (22, "B", 1),
        (23, "M", 2),
    ]
    status_runs = [
        ("ok", 4),
        ("bad_id", 2),
        ("bad_number", 7),
        ("malformed", 4),
        ("ok", 1),
        ("bad_id", 2),
    ]
    assert [row.status for row in rows] == [
        status for status, n in status_runs for _ in range(n)
    ] + ["ok"]
    assert [row[1:] for row in rows if row.status == "ok"] == expected_valid_rows


def test_reading_file_splits_matches_splitting_file_contents(spark, tmp_path):
    contents = CSV_FILES[1:]
    input_dir = write_files(tmp_path, *contents)
    columns = ["line_no", "is_header", "text", "fields", "names"]
    file_number = (
        F.regexp_extract("_metadata.file_name", r"\d+", 0)
        .cast("bigint")
        .alias("number")
    )
    file_numbers_df = (
        spark.read.text(input_dir).select(files.file_id(), file_number).distinct()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        actual_df = (
            read_lines(spark, input_dir)
            .join(file_numbers_df, "file_id")
            .select("number", *columns)
        )
        expected_df = split_into_lines(make_exports_df(spark, *contents)).select(
            "file_id", *columns
        )
        assert_same_rows(actual_df, expected_df)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_table_infers_schema_from_all_values(spark, tmp_path):
    df = read_table(spark, write_files(tmp_path, DIRTY_CSV))
    names, types = zip(*df.dtypes)
    assert names[2:] == (
        "radius_mean",
        "concave points_mean",
        "site",
        "constant",
        "unnamed_6",
    )
    assert " ".join(types) == "bigint string double double string bigint double"
    assert df.filter("id = 2").first() == (2, "B", None, 0.2, "south", 7, None)


def test_read_table_rejects_mismatched_headers(spark, tmp_path):
    with pytest.raises(ValueError, match="different headers"):
        read_table(spark, write_files(tmp_path, "a,b\n1,2\n", "b,a\n2,1\n"))


def test_scan_partitions_large_file_and_quarantines_only_malformed_lines(
    spark, tmp_path
):
    lines = [f"{i},M,{i}.5,ok" for i in range(1000)]
    lines[10], lines[500], lines[900] = '10,M,1.5,"open', "500,M,1,5,ok", '900,"B"'
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        scan = scan_csv(
            spark, write_files(tmp_path, "\n".join(["id,diagnosis,x,note", *lines]))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert scan.records.rdd.getNumPartitions() > 3
    assert (scan.record_count, scan.records.count(), scan.malformed_count) == (
        998,
        998,
        2,
    )
    assert scan.records.filter("id = 900").first() == (900, "B", None, None)
    expected = [(12, lines[10], "broken_quote"), (502, lines[500], "too_many_fields")]
    assert_same_rows(scan.quarantine.drop("file_id"), expected)


def test_archive_scan_matches_strict_python_csv_parsing(spark, tables):
    actual_df, expected = csv_scan(spark, tables), []
    converters = [
        {"bigint": int, "double": float, "string": str}[dtype]
        for _, dtype in actual_df.dtypes
    ]
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    for content in pq.read_table(f"{tables}/archive_files.parquet")[
        "content"
    ].to_pylist():
        lines = re.split("\r?\n", (content or "").removeprefix("\N{BYTE ORDER MARK}"))
        for line in list(filter(None, lines))[1:]:
            [fields] = csv.reader([line])
            if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line) and len(
                fields
            ) <= len(converters):
                pairs = zip(converters, fields + [""] * len(converters))
                expected.append(
                    [
                        None if x in ("", "NA", "NaN") else convert(x)
                        for convert, x in pairs
                    ]
                )
    dtypes = dict(actual_df.dtypes)
    assert [dtypes[name] for name in ("cell_count", "age", "site")] == [
        "bigint",
        "double",
        "string",
    ]
    assert_same_rows(actual_df, expected)


def test_multiline_mode_reads_embedded_newlines_and_fails_on_malformed_records(
    spark, tmp_path
):
    df = read_table(
        spark, write_files(tmp_path / "a", 'id,note,\n1,"two\nlines",\n'), True
    )
    assert df.first().asDict() == {"id": 1, "note": "two\nlines", "unnamed_2": None}
    with pytest.raises(ValueError, match="unclosed quote"):
        read_table(spark, write_files(tmp_path / "b", 'id,note\n1,"open\n2,x\n'), True)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_table(spark, write_files(tmp_path / "c", "id,x\n1,2,5\n"), True)


def test_read_lines_skips_files_older_than_selected_files(spark, tmp_path):
    input_dir = write_files(tmp_path, "id\n1\n", "id\n2\n3\n")
    (tmp_path / "unreadable.csv.gz").write_text("made up, and not compressed at all")
    os.utime(tmp_path / "unreadable.csv.gz", (1, 1))
    selected_files_df = files.list_files(spark, input_dir).filter(
        F.col("file_name").endswith("/0.csv")
    )
    assert read_lines(spark, input_dir, selected_files_df).count() == 2


def test_list_files_includes_empty_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "NAMES_PER_PAGE", 2)
    listing_df = files.list_files(spark, write_files(tmp_path, "id\n", "", "id\n"))
    actual_df = listing_df.selectExpr("right(file_name, 5)", "modified IS NULL")
    assert_same_rows(actual_df, [("0.csv", False), ("1.csv", True), ("2.csv", False)])


def test_correlation_job_matches_columns_by_name_and_counts_malformed_lines(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", DIRTY_CSV, 'extra,diagnosis\n1,B\n2,M\n"broken\n'
    )
    results = run_correlation_job(read_lines(spark, input_dir), str(tmp_path / "out"))
    matrix = {(a, b): (n, r) for a, b, n, r in results["matrix"].collect()}
    assert len(matrix) == 25
    assert matrix["radius_mean", "concave points_mean"] == (3, pytest.approx(0.563621))
    assert matrix["extra", "diagnosis"] == (2, pytest.approx(1.0))
    assert matrix["constant", "diagnosis"] == (3, None)
    assert matrix["extra", "constant"] == (0, None)
    assert results["line_counts"].first() == (6, 1)


def test_export_is_overwritten_on_rerun_and_preserved_on_failure(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path))
    current_df = export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped halfway"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('stopped halfway')) AS id"
        )
        export_csv(failing_df, str(tmp_path))
    assert_same_rows(current_df, [(0,), (1,)])
    assert_same_rows(read_table(spark, str(tmp_path)), [(0,), (1,)])


def test_interrupted_commit_preserves_previous_export(spark, tmp_path, monkeypatch):
    export_csv(spark.range(1), str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", raise_interrupted)
        export_csv(spark.range(5), str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)), [(0,)])
    export_csv(spark.range(7, 8), str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)), [(7,)])


def test_streaming_ingest_appends_to_earlier_loads(spark, tmp_path):
    exports_df = make_exports_df(spark, "id\n1\n", "id\n2\n", "id\n3\n").withColumn(
        "file_name", F.lit("a.csv")
    )
    store = ExportStore(spark, str(tmp_path))
    store.load_contents(exports_df.filter("file_id < 2"))
    ledger_df = ingest_exports(
        replay(exports_df.filter("file_id > 0"), batches=1), str(tmp_path)
    ).drain()
    assert_same_rows(store.accepted.read().select("id"), [(1,), (2,), (3,)])
    assert_same_rows(ledger_df.select("file_id"), [(0,), (1,), (2,)])


def test_load_is_idempotent_per_file_id(spark, tmp_path):
    store = ExportStore(spark, str(tmp_path))
    for contents in (["id\n1\n", None], ["id\n7\n", "id\n8\n", "id\n1\n"]):
        store.load_contents(
            make_exports_df(spark, *contents).withColumn("file_name", F.lit("a.csv"))
        )
    accepted_df = read_table(spark, store.accepted.path)
    assert_same_rows(accepted_df.select("file_id", "id"), [(0, 1), (2, 1)])


def test_files_are_loaded_exactly_once_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    store = ExportStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "in"
    store.load_folder(write_files(input_dir, "id\n1\nx\n"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.ledger, "append", raise_interrupted)
        store.load_folder(write_files(input_dir, "id\n2\n"))
    store.load_folder(write_files(input_dir, "id\n3\n"))
    store.load_folder(str(input_dir))
    assert_same_rows(store.accepted.read().select("id"), [(1,), (2,), (3,)])
    assert_same_rows(store.quarantine.read().drop("file_id"), [(3, "bad_id", "x")])
    assert store.ledger.read().count() == 3
