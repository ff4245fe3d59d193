"""Storage for model artifacts and output files, shared by training and scoring jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import run_in_parallel, new_scratch_path
from salesmart.sources import files
from salesmart.sources.csv_files import export_csv

SEED = 42


@dataclass(frozen=True)
class SavedRun:
    """The metadata and artifacts of a saved training run."""

    spark: SparkSession
    folder: str
    metadata: dict[str, Any]

    @property
    def model_name(self) -> str | None:
        """The name of the best model, or None if there was too little training data."""
        return self.metadata["best_model_name"]

    def table(self, artifact: str, ddl: str) -> DataFrame:
        path = files.require_path(
            self.spark, f"{self.folder}/{artifact}", f"saved {artifact}"
        )
        return self.spark.read.schema(ddl).parquet(path)

    def document(self, artifact: str) -> dict[str, Any]:
        path = files.require_path(
            self.spark, f"{self.folder}/{artifact}.json", f"saved {artifact}"
        )
        return files.read_json(self.spark, path)


@dataclass(frozen=True)
class ModelStore:
    """Stores models in ``<root>/models`` (Parquet, JSON) and outputs in ``<root>/outputs`` (CSV)."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> ModelStore:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "models"))

    def save(
        self,
        task: str,
        metadata: Mapping[str, Any],
        **artifacts: DataFrame | dict[str, Any],
    ) -> None:
        """Save a run and mark it as the task's current run.

        Artifacts are written to a per-run directory and the metadata pointing to it is written
        last, so a scoring job never pairs one run's model with another run's metadata.
        """
        saved_at = datetime.now(UTC)
        run_id = f"run-{saved_at:%Y%m%dT%H%M%S%f}"
        for name, artifact in artifacts.items():
            path = f"{self.root}/models/{task}/{run_id}/{name}"
            if isinstance(artifact, DataFrame):
                artifact.write.parquet(path)
            else:
                files.write_json(self.spark, f"{path}.json", artifact)
        run_metadata = {
            "task": task,
            **metadata,
            "run": run_id,
            "saved_at": saved_at.isoformat(),
        }
        files.write_json(
            self.spark, f"{self.root}/models/{task}/metadata.json", run_metadata
        )

    def load(self, task: str) -> SavedRun:
        """Load the task's current run.

        Raises:
            FileNotFoundError: If no model has been trained for the task.
        """
        task_dir = f"{self.root}/models/{task}"
        path = files.require_path(
            self.spark, f"{task_dir}/metadata.json", f"trained {task} model"
        )
        metadata = files.read_json(self.spark, path)
        return SavedRun(self.spark, f"{task_dir}/{metadata['run']}", metadata)

    def output_path(self, name: str) -> str:
        return f"{self.root}/outputs/{name}"

    def export(self, outputs: Mapping[str, DataFrame]) -> None:
        """Overwrite each named output with a directory of CSV files with headers."""
        run_in_parallel(
            self.spark,
            lambda name: export_csv(outputs[name], self.output_path(name)),
            outputs,
        )
