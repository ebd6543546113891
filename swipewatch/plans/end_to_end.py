"""End-to-end pipeline from raw CSV exports to published predictions, with resumable stages."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics.exports import with_line_ids
from swipewatch.models import experiments, split
from swipewatch.models.dataset import Dataset
from swipewatch.models.experiments import STANDARD_EXPERIMENTS, Experiment
from swipewatch.plans import features, ingest, scoring, warehouse
from swipewatch.sources import files
from swipewatch.sources.results import Results
from swipewatch.sources.tables import FEATURE_FOLDER, PREDICTION_FOLDER
from swipewatch.sources.workspace import output_folder

__all__ = ["run_end_to_end"]

log = logging.getLogger(__name__)

STAGES = ("ingest", "load", "features", "train", "score")


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run that writes to ``folder``. Each stage reads only the persisted output of upstream stages.

    A completed stage writes a marker recording its input version: the upstream stage's output version, or the version
    of the exports. ``resume`` reruns stages whose marker is missing (interrupted) or stale (input changed).
    """

    spark: SparkSession
    data_dir: str
    folder: str
    grid: Sequence[Experiment] = STANDARD_EXPERIMENTS

    def pending(self) -> list[str]:
        """Return the stages that ``resume`` would run."""
        expected_input = ingest.exports_version(self.spark, self.data_dir)
        for index, stage in enumerate(STAGES):
            marker = self._stamp(stage)
            if marker is None or marker["input"] != expected_input:
                return list(STAGES[index:])
            expected_input = marker["output"]
        return []

    def resume(self) -> None:
        """Run every stage that is not up to date."""
        for stage in self.pending():
            self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed. Upstream stages must be up to date."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        upstream = STAGES[: STAGES.index(stage)]
        pending_upstream = [name for name in self.pending() if name in upstream]
        if pending_upstream:
            raise RuntimeError(
                f"{stage} needs these stages first: {', '.join(pending_upstream)}"
            )
        log.info("stage %s", stage)
        handlers = dict(
            zip(
                STAGES,
                (self._ingest, self._load, self._features, self._train, self._score),
            )
        )
        input_version = (
            self._stamp(upstream[-1])["output"]
            if upstream
            else ingest.exports_version(self.spark, self.data_dir)
        )
        marker = {"input": input_version, "output": uuid.uuid4().hex}
        files.write_text(self.spark, self._stamp_path(stage))
        handlers[stage]()
        files.write_text(self.spark, self._stamp_path(stage), json.dumps(marker))

    def output(self, stage: str) -> DataFrame:
        """Read the persisted output of a stage."""
        if stage == "load":
            return warehouse.warehouse_table(self.spark, self.folder).read()
        if stage == "train":
            return self._results().read_metadata(experiments.METADATA_SCHEMA)
        subdir = {
            "ingest": "processed",
            "features": FEATURE_FOLDER,
            "score": PREDICTION_FOLDER,
        }[stage]
        return self.spark.read.parquet(f"{self.folder}/{subdir}")

    def _ingest(self) -> None:
        ingest.ingest_csv_files(self.spark, self.data_dir, self.folder)

    def _load(self) -> None:
        warehouse.reload_warehouse(with_line_ids(self.output("ingest")), self.folder)

    def _features(self) -> None:
        features.store_features(self.output("load").drop("source_id"), self.folder)

    def _train(self) -> None:
        experiments.compare_experiments(
            Dataset.from_features(self.output("features")), self._results(), self.grid
        )

    def _score(self) -> None:
        scored_df = experiments.load_best(self._results()).score(
            split.with_split(self.output("features"))
        )
        scoring.store_predictions(scored_df, f"{self.folder}/{PREDICTION_FOLDER}")

    def _results(self) -> Results:
        return Results(self.spark, self.folder)

    def _stamp_path(self, stage: str) -> str:
        return f"{self.folder}/stages/{stage}.json"

    def _stamp(self, stage: str) -> dict | None:
        text = files.read_text(self.spark, self._stamp_path(stage))
        return json.loads(text) if text else None


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Ingest the exports, load the warehouse, build features, train six models, and publish the best one's predictions.

    Reusing the ``output_dir`` of a previous run resumes from the first incomplete stage, or restarts if the exports
    have changed. If ``stage`` is given, only that stage runs and its output is returned. Afterwards ``output_dir``
    can be used as the ``data_dir`` of any report.
    """
    run = PipelineRun(spark, data_dir, output_folder(spark, "end-to-end", output_dir))
    if stage is None:
        run.resume()
    else:
        run.run_stage(stage)
    return run.output(stage or STAGES[-1])
