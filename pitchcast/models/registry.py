"""Register, version and deploy trained models."""

import time
from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from pitchcast.functions.wording import format_registration_message
from pitchcast.models.model import Model
from pitchcast.sources.store import Commit, Store
from pitchcast.sources.tables import create_local_df

_ENTRY_SCHEMA = "model_version bigint, family string, f1_score double"


@dataclass(frozen=True)
class Registry:
    """Stores each model as one commit, with its encoders and its row in the ``versions`` table.

    Version numbers continue after ``earlier_version``, the highest version assigned elsewhere.
    """

    store: Store
    earlier_version: int = 0

    def commits(self) -> dict[int, Commit]:
        """Return the stored commits keyed by model version, in ascending order."""
        return {
            commit.details["model_version"]: commit for commit in self.store.current()
        }

    def version_from(self, run_id: str) -> int | None:
        """Return the highest version produced by training run ``run_id``, or None."""
        commits = self.commits()
        matches = [
            version
            for version in commits
            if commits[version].details["training"] == run_id
        ]
        return max(matches, default=None)

    def register(self, model: Model, f1_score: float, run_id: str) -> int:
        """Register a model and return its version.

        ``run_id`` identifies the training run that produced the model. This is a no-op if the
        latest version came from the same run; re-registering an older run creates a new version.
        """
        latest = self._newest_details()
        if latest.get("training") == run_id:
            return latest["model_version"]
        version = max(self.earlier_version, latest.get("model_version", 0)) + 1
        self._add(
            replace(model, version=version), time.time_ns() // 1000, f1_score, run_id
        )
        return version

    def adopt(self, model: Model, registered_micros: int) -> None:
        """Import a model under its existing version, unless an equal or higher version exists."""
        latest = self._newest_details()
        if not latest or model.version > latest["model_version"]:
            self._add(model, registered_micros, None, None)

    def deploy_newest(self, deployment: Store) -> Model:
        """Overwrite the deployment with the latest version and load the deployed copy."""
        latest = self.store.latest()
        return Model.load(Model.load(latest).save(deployment, token=latest.name))

    def _newest_details(self) -> dict:
        return self.store.latest().details if self.store.exists() else {}

    def _add(
        self, model: Model, micros: int, f1_score: float | None, run_id: str | None
    ) -> None:
        entry = (model.version, model.ensemble.family, f1_score)
        message = format_registration_message(F.col("family"), F.col("f1_score"))
        versions = create_local_df(
            self.store.spark, [entry], _ENTRY_SCHEMA
        ).withColumns(
            {
                "commit_message": message,
                "registered_at": F.timestamp_micros(F.lit(micros)),
            }
        )
        details = {**model.details, "training": run_id, "registered_micros": micros}
        self.store.append({"versions": versions}, model.tables, details=details)
