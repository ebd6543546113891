"""Tests the CLI and checks that jobs expressible in plain SQL match their reference queries."""

import duckdb
import pytest

from swipewatch.llm import cli, jobs, jobs_sql
from tests.llm.support import sort_for_comparison

STATEMENTS = {
    name.lower(): text for name, text in vars(jobs_sql).items() if name.isupper()
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(STATEMENTS[job])
        actual = getattr(jobs, job)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sort_for_comparison(actual.collect()) == sort_for_comparison(
            expected.fetchall()
        )


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    cli.main(["lines_deduplicated", small_dir, str(tmp_path / "clean")])
    assert (
        spark.read.parquet(str(tmp_path / "clean")).count()
        == jobs.read_table(spark, small_dir, "documents").count()
    )
