"""Keeping a model in service while new ones are trained, saved and put in its place.

A service folder holds any number of saved models and a log of which one served from when.
Each log entry is a small numbered file that names a model. The last readable entry counts.
A model is saved in full before its entry is written, so a failure at any point leaves the
model before it in service.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from songsift.sources.models import load_model, save_model
from songsift.workspace import list_names, read_text, write_new_text

_END = "\n"  # an entry without it was cut off while it was written


def model_in_service(spark: SparkSession, folder: str) -> str | None:
    """Where the model in service is saved, or None if there has never been one."""
    for name in reversed(list_names(spark, f"{folder}/log")):
        entry = read_text(spark, f"{folder}/log/{name}")
        if entry.endswith(_END):
            return f"{folder}/models/{entry.strip()}"
    return None


def load_model_in_service(spark: SparkSession, folder: str) -> PipelineModel:
    path = model_in_service(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no model in service at {folder}")
    return load_model(path)


def put_in_service(spark: SparkSession, folder: str, model: PipelineModel) -> str:
    """Save ``model`` and make it the one in service; returns where it is saved.

    Fails, and changes nothing, if another model was put in service meanwhile.
    """
    entries = list_names(spark, f"{folder}/log")
    name = f"model-{uuid.uuid4().hex[:12]}"
    path = f"{folder}/models/{name}"
    save_model(model, path, overwrite=False)
    load_model(path)  # what can't be read back must not go into service
    number = int(entries[-1]) + 1 if entries else 1
    write_new_text(spark, f"{folder}/log/{number:09d}", name + _END)
    return path
