"""Versioned ML model storage. Retraining adds a version, so scoring jobs never load a partially written model."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tallyhouse.storage.folders import Folder

_PREFIX = "model-"


def save_model(model: PipelineModel, folder: Folder) -> PipelineModel:
    """Save a new model version and return it reloaded, without the training summary that ties it to the session."""
    with folder.publish(f"{_PREFIX}{_get_latest_version(folder) + 1}") as temp_folder:
        model.save(f"{temp_folder}/stages")
    return load_model(folder)


def load_model(folder: Folder) -> PipelineModel:
    """Load the latest model version."""
    return PipelineModel.load(f"{folder}/{_PREFIX}{_get_latest_version(folder)}/stages")


def _get_latest_version(folder: Folder) -> int:
    return max(
        (
            int(name.removeprefix(_PREFIX))
            for name in folder.names()
            if name.startswith(_PREFIX)
        ),
        default=0,
    )
