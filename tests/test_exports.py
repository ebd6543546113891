"""Tests for reading CSV files from disk and for ingestion output and logs. All lines are synthetic, some corrupted."""

import gzip
import logging

import pytest
from pyspark.sql import functions as F

from swipewatch.analytics import exports
from swipewatch.plans import ingest, ingest_sql
from swipewatch.sources.tables import small_table
from tests import made_up
from tests.support import assert_same_table, run_sql


def normalize_file_names(df):
    return df.withColumn(
        "file_name",
        F.url_decode(F.regexp_extract("file_name", r"([^/]+\.csv)(\.gz)?$", 1)),
    )


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the edge-case exports to disk, one with CRLF line endings and a byte order mark, and one gzipped."""
    exports_dir = tmp_path_factory.mktemp("csv")
    for name, lines in made_up.edge_case_exports().items():
        if name == "quoted.csv":
            (exports_dir / name).write_bytes(
                "\r\n".join([*lines, ""]).encode("utf-8-sig")
            )
        elif name == "odd components.csv":
            (exports_dir / f"{name}.gz").write_bytes(
                gzip.compress("\n".join(lines).encode())
            )
        else:
            (exports_dir / name.replace("ünï", "uni")).write_bytes(
                "\n".join([*lines, ""]).encode()
            )
    return str(exports_dir)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that reads files in input splits of a few lines each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_preserves_line_numbers_across_splits(splitting, csv_dir):
    actual = normalize_file_names(exports.read_lines(splitting, csv_dir)).collect()
    files = {
        name.replace("ünï", "uni"): lines
        for name, lines in made_up.edge_case_exports().items()
    }
    assert sorted(map(tuple, actual)) == sorted(made_up.to_csv_line_rows(files))


def test_ingesting_csv_files_matches_ingesting_csv_lines_table(
    splitting, csv_dir, awkward_dir
):
    query = f"SELECT * REPLACE (replace(file_name, 'ünï', 'uni') AS file_name) FROM ({ingest_sql.INGEST_CSV_FILES})"
    assert_same_table(
        normalize_file_names(ingest.ingest_csv_files(splitting, csv_dir)),
        run_sql(query, awkward_dir),
    )


def test_ingestion_reports_validation_errors_and_overwrites_output(
    spark, awkward_dir, lone_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "swipewatch"):
        ingest.ingest_csv_files(spark, awkward_dir, str(tmp_path))
    assert f"rejected 4 of 10 files; {tmp_path}/file_checks" in caplog.text
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/file_checks")
        .select("file_name", "reason")
        .collect()
    )
    assert (
        reasons["wrong case.csv"]
        == "header lacks Time, Amount; bad_time in 1 lines; bad_amount in 1 lines"
    )
    assert (
        reasons["broken.csv"]
        == "bad_time in 4 lines; bad_amount in 4 lines; bad_class in 5 lines"
    )
    assert "null values per column: {'v3': 15}" in caplog.text
    assert (
        "processed 121 rows: 47 fraud, 74 legit, amounts from 0.0 to 2.5" in caplog.text
    )
    assert ingest.ingest_csv_files(spark, lone_dir, str(tmp_path)).count() == 1


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result_df = ingest.ingest_csv_with_quarantine(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        result_df, run_sql(ingest_sql.INGEST_CSV_WITH_QUARANTINE, awkward_dir)
    )
    files = made_up.edge_case_exports()
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert quarantined
    assert all(
        row.line_text == files[row.file_name][row.line_no - 1] for row in quarantined
    )


@pytest.mark.parametrize("job", [name for name in ingest.__all__ if "csv" in name])
def test_ignores_any_number_of_extra_fields(spark, tmp_path, job):
    header = ",".join(made_up.HEADER)
    extra_columns = ",".join(f"junk{index}" for index in range(3000))
    files = {
        "wide lines.csv": [
            header,
            made_up.make_export_line() + ",9" * 21_000,
            made_up.make_export_line() + ',"a,b"' * 21_000,
        ],
        "junk header.csv": [extra_columns, made_up.make_export_line()],
        "late columns.csv": [
            f"{extra_columns},{header}",
            "," * 3000 + made_up.make_export_line(Amount="7"),
        ],
    }
    made_up.write_table(
        tmp_path / "csv_lines.parquet", "csv_lines", made_up.to_csv_line_rows(files)
    )
    assert_same_table(
        getattr(ingest, job)(spark, str(tmp_path)),
        run_sql(getattr(ingest_sql, job.upper()), tmp_path),
    )


def test_raises_when_directory_has_no_exports(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileNotFoundError, match="holds no"):
        ingest.ingest_csv_files(spark, str(tmp_path))


def test_line_ids_follow_file_names_in_code_point_order(spark):
    lines = [("b", 2), ("B", 9), ("é", 2), ("a", 5), ("B", 3), ("😀", 2), ("～", 4)]
    file_names, line_numbers = zip(*lines)
    actual = (
        exports.with_line_ids(
            small_table(spark, file_name=file_names, line_no=line_numbers)
        )
        .orderBy("id")
        .collect()
    )
    assert [(row.file_name, row.line_no) for row in actual] == sorted(lines)
    assert len({row.id for row in actual}) == len(lines)
