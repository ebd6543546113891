"""Training and evaluation artifacts for users, dashboards and downstream jobs: logs, sweeps, scores and models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.sources import storage

SWEEP_SCHEMA = (
    "model string, threshold decimal(5,4), precision double, recall double, f1 double, "
    "tp bigint, fp bigint, fn bigint, tn bigint, total_cost bigint, fraud_caught_pct double"
)

# Spark's CSV writer trims whitespace by default, but model names must match exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Results:
    """A results directory. Each ``write_`` method overwrites existing data and returns the rows read back."""

    spark: SparkSession
    path: str

    def model_path(self, name: str = "best_model") -> str:
        """Return the save path of a fitted model."""
        return f"{self.path}/{name}"

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table such as ``model_scores``, so downstream jobs can use this path as their data directory."""
        return storage.overwrite(df, f"{self.path}/{name}.parquet")

    def write_log(
        self, report_df: DataFrame, name: str = "experiment_log"
    ) -> DataFrame:
        """Write a report with one row per model as a single CSV file."""
        report_df.coalesce(1).write.options(**_CSV_OPTIONS).csv(
            f"{self.path}/{name}", "overwrite"
        )
        return self.read_log(report_df.schema, name)

    def read_log(
        self, schema: StructType | str, name: str = "experiment_log"
    ) -> DataFrame:
        """Read a CSV log. Fails if the header or a value does not match the schema."""
        return self._csv_reader(schema).csv(f"{self.path}/{name}")

    def write_sweeps(self, sweeps_df: DataFrame) -> DataFrame:
        """Write threshold sweeps as one CSV file per model."""
        partitioned_df = sweeps_df.withColumn("sweep", F.col("model")).repartition(
            "sweep"
        )
        writer = partitioned_df.sortWithinPartitions(
            "sweep", "threshold"
        ).write.partitionBy("sweep")
        writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").csv(
            f"{self.path}/threshold_sweeps", "overwrite"
        )
        return self.read_sweeps()

    def read_sweeps(self, model: str | None = None) -> DataFrame:
        """Read all threshold sweeps, or a single model's sweep using partition pruning."""
        sweeps_df = self._csv_reader(f"{SWEEP_SCHEMA}, sweep string").csv(
            f"{self.path}/threshold_sweeps"
        )
        return (
            sweeps_df if model is None else sweeps_df.filter(F.col("sweep") == model)
        ).drop("sweep")

    def write_metadata(self, metadata_df: DataFrame) -> DataFrame:
        """Write the single metadata row of the model selected for deployment as JSON."""
        metadata_df.coalesce(1).write.json(f"{self.path}/best_model_meta", "overwrite")
        return self.read_metadata(metadata_df.schema)

    def read_metadata(self, schema: StructType | str) -> DataFrame:
        """Read the metadata of the model selected for deployment."""
        return self.spark.read.schema(schema).json(
            f"{self.path}/best_model_meta", mode="FAILFAST"
        )

    def _csv_reader(self, schema: StructType | str):
        return self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
