"""Saving and restoring the fitted classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from songsift.operators.model import model_labels
from songsift.settings import LOAD_ERROR


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Persist every fitted stage with its data; ``overwrite`` replaces an earlier model."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Restore a saved classifier; raises when any stage or the label index is missing."""
    model = PipelineModel.load(path)
    model_labels(model)
    return model


def try_load(path: str) -> tuple[PipelineModel | None, str | None]:
    try:
        return load_model(path), None
    except Exception:  # any load failure is reported, not raised
        return None, LOAD_ERROR


def probe_locations(spark: SparkSession, locations: list[str]) -> DataFrame:
    """One row per location: whether a usable model loads from it, and its label count.

    A location that merely exists does not count as a model.
    """
    rows = []
    for location in locations:
        model, error = try_load(location)
        rows.append((location, model is not None, error,
                     len(model_labels(model)) if model is not None else None))
    return spark.createDataFrame(
        rows, "location string, loaded boolean, error string, label_count int")
