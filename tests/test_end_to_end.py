"""End-to-end tests for the pipeline from CSV exports to predictions: output, restarts and downstream reports."""

import dataclasses

import pytest

from swipewatch.analytics.evaluation import confusion_at, held_out
from swipewatch.models import experiments
from swipewatch.plans import (
    common_sql,
    dashboard,
    end_to_end,
    evaluation,
    features,
    ingest_sql,
    patterns,
    scoring,
)
from swipewatch.plans.end_to_end import STAGES, PipelineRun
from swipewatch.sources.results import Results
from tests.made_up import HEADER, QUICK_EXPERIMENTS, make_export_line
from tests.support import assert_same_table, average_precision, run_sql

ACCEPTED_ROWS = f"""
SELECT id, time_seconds, hour_of_day, amount, {common_sql.BUCKET} AS amount_bucket, {common_sql.NIGHT} AS is_night,
    class, if(row_number() OVER (ORDER BY time_seconds, id) <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM (
    SELECT * REPLACE (amount::VARCHAR::DECIMAL(12, 2) AS amount), row_number() OVER (ORDER BY file_name, line_no) AS id
    FROM ({ingest_sql.INGEST_CSV_FILES}))"""


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    """Return a pipeline run that was resumed after failing in the training stage."""
    grid = [experiments.LR_WEIGHTED, QUICK_EXPERIMENTS[-2]]
    run = PipelineRun(spark, sample_dir, str(tmp_path_factory.mktemp("run")), grid)
    with pytest.raises(ValueError, match="label of its own"):
        dataclasses.replace(run, grid=grid * 2).resume()
    assert run.pending() == ["train", "score"]
    ingested_files = run.output("ingest").inputFiles()
    run.resume()
    assert run.output("ingest").inputFiles() == ingested_files
    return run


def test_best_model_scores_every_accepted_line(spark, run, sample_dir):
    predictions_df = end_to_end.run_end_to_end(spark, sample_dir, run.folder)
    expected = run_sql(ACCEPTED_ROWS, sample_dir)
    assert_same_table(predictions_df.select(expected.column_names), expected)

    predictions_pdf = predictions_df.toArrow().to_pandas()
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    train_result = run.output("train").first()
    assert set(predictions_pdf["model"]) == {train_result.best_model}
    assert average_precision(test_pdf["class"], test_pdf["fraud_prob"]) >= 0.4
    assert (predictions_pdf["pred_05"] == (predictions_pdf["fraud_prob"] >= 0.5)).all()
    assert (
        predictions_pdf["pred_optimal"] == (predictions_pdf["fraud_prob"] >= 0.46)
    ).all()


def test_reports_accept_pipeline_output_as_data_dir(spark, run):
    best_model = experiments.load_best(Results(spark, run.folder)).label
    assert (
        patterns.fraud_summary(spark, run.folder).first().total_transactions
        == run.output("load").count()
    )
    assert (
        evaluation.select_best_model(spark, run.folder).first().best_model == best_model
    )
    assert dashboard.dashboard_business_impact(spark, run.folder).count() == 2 * len(
        run.grid
    )

    expected_df = confusion_at(evaluation.read_scored(spark, run.folder), 0.5).where(
        f"model = '{best_model}'"
    )
    assert_same_table(confusion_at(held_out(run.output("score")), 0.5), expected_df)


def test_saved_model_reproduces_pipeline_scores(spark, run):
    scored_df = scoring.score_transactions(
        spark, run.folder, model_dir=run.folder, threshold=0.46
    )
    assert_same_table(scored_df, run.output("score"))


def test_feature_build_refuses_to_overwrite_input(spark, run):
    with pytest.raises(ValueError, match="would be lost"):
        features.build_transaction_features(spark, run.folder, f"{run.folder}/")


def test_rerunning_stage_invalidates_only_downstream_stages(spark, lone_dir, tmp_path):
    run = PipelineRun(spark, lone_dir, str(tmp_path))
    with pytest.raises(RuntimeError, match="needs these stages first: ingest"):
        run.run_stage("load")
    with pytest.raises(ValueError, match="unknown stage"):
        run.run_stage("deploy")
    for stage in ("ingest", "load", "ingest"):
        assert (
            end_to_end.run_end_to_end(spark, lone_dir, run.folder, stage).count() == 1
        )
        assert run.pending() == list(STAGES[STAGES.index(stage) + 1 :])


def test_resume_scores_newly_added_exports(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    run = PipelineRun(
        spark, str(exports_dir), str(tmp_path / "out"), [experiments.LR_WEIGHTED]
    )
    for day, name in enumerate(("monday.csv", "tuesday.csv")):
        lines = [
            make_export_line(
                Time=str(86_400 * day + n), Class=str(n % 2), V1=str(n % 2)
            )
            for n in range(10)
        ]
        (exports_dir / name).write_text("\n".join([",".join(HEADER), *lines]))
        assert run.pending() == list(STAGES)
        run.resume()
        assert (run.output("score").count(), run.pending()) == (10 * (day + 1), [])
