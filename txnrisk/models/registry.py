"""Model registry that tracks the saved versions of a named model and its current champion."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Row

from txnrisk.functions.literals import records_to_df
from txnrisk.models.boosted import FraudModel
from txnrisk.sources.workspace import Workspace

SERVING_MODEL = "serving"
VERSION_SCHEMA = (
    "model_version int, saved_as string, registered_at timestamp, record string"
)


class ModelRegistry:
    """Saves, registers and promotes models in that order, so an interruption leaves the previous champion in place."""

    def __init__(self, workspace: Workspace, name: str = SERVING_MODEL):
        self._spark = workspace.spark
        self.folder = workspace.within(f"models/{name}")
        self._versions = self.folder.table("versions", schema=VERSION_SCHEMA)
        self._champion = self.folder.table("champion")

    def register(self, model: FraudModel, metadata: dict | None = None) -> int:
        """Save the model as the next version, starting at 1. The version and its ``metadata`` are registered in one write."""
        relative_path = f"saved/{uuid.uuid4().hex}"
        version = self.newest_version() + 1
        model.pipeline.save(self.folder.path(relative_path))
        entry = {
            "model_version": version,
            "saved_as": relative_path,
            "registered_at": datetime.now(UTC).isoformat(),
        }
        self._versions.append(
            records_to_df(
                self._spark, [entry | {"record": json.dumps(metadata)}], VERSION_SCHEMA
            )
        )
        return version

    def newest_version(self) -> int:
        """Return the latest version number, or 0 if no version is registered."""
        return self._versions.next_number()

    def record(self, version: int) -> dict | None:
        return json.loads(self._entry(version).record)

    def promote(self, version: int) -> None:
        self._champion.replace(
            records_to_df(
                self._spark, [{"model_version": version}], "model_version int"
            )
        )

    def champion_version(self) -> int | None:
        return (
            self._champion.read().first().model_version
            if self._champion.exists()
            else None
        )

    def load(self, version: int) -> FraudModel:
        return FraudModel(
            PipelineModel.load(self.folder.path(self._entry(version).saved_as))
        )

    def export(self, version: int, output_dir: str | None = None) -> str:
        """Export a version to a new directory as a self-contained pipeline that also adds a ``model_version`` column."""
        output_dir = output_dir or self.folder.path(
            f"exports/{version}-{uuid.uuid4().hex}"
        )
        version_stage = SQLTransformer(
            statement=f"select *, {version} as model_version from __THIS__"
        )
        PipelineModel([*self.load(version).pipeline.stages, version_stage]).save(
            output_dir
        )
        return output_dir

    def _entry(self, version: int) -> Row:
        entry_df = self._versions.added(version - 1)
        if entry_df is None:
            raise LookupError(f"no version {version} in {self.folder.root}")
        return entry_df.first()
