"""The shared, reusable artefacts of one data folder: merged corpus and trained model.

Jobs that score or inspect "the trained model" use the one the training job
saved for the same data folder. It is fitted once and then loaded, never
refitted per query.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from songsift.operators.corpus import keyed_split, merged_corpus
from songsift.operators.model import fit_classifier
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings
from songsift.sources.models import load_model, save_model
from songsift.sources.tables import read_sources
from songsift.workspace import artefact_dir, path_exists

_MODELS: dict[tuple[str, str], PipelineModel] = {}
# Bumped whenever the featurisation changes, so older saved models are not reused.
MODEL_LAYOUT = 5


def training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus that ``data_dir``'s model is trained on.

    Every path that trains the shared model starts from this same frame, so the
    fitted trees do not depend on which job trained it.
    """
    return merged_corpus(read_sources(spark, data_dir))


def model_location(spark: SparkSession, data_dir: str,
                   settings: ClassifierSettings = DEFAULT_SETTINGS) -> str:
    """Where the trained model of ``data_dir`` lives; distinct per settings."""
    text = repr((MODEL_LAYOUT, sorted(asdict(settings).items())))
    return artefact_dir(spark, data_dir, "model-" + hashlib.sha1(text.encode()).hexdigest()[:10])


def remember_model(spark: SparkSession, path: str, model: PipelineModel) -> None:
    _MODELS[(spark.sparkContext.applicationId, path)] = model


def trained_model(spark: SparkSession, data_dir: str,
                  settings: ClassifierSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """The model trained on ``data_dir``'s corpora; trained and saved when none exists yet.

    Something at the model's location that does not load is a fault: the job
    fails instead of scoring with another model (running the training job
    replaces it).
    """
    from songsift.plans.jobs import train_and_evaluate

    path = model_location(spark, data_dir, settings)
    key = (spark.sparkContext.applicationId, path)
    if key in _MODELS:
        return _MODELS[key]
    if path_exists(spark, path):
        model = load_model(path)
    else:
        model = train_and_evaluate(spark, training_corpus(spark, data_dir), path, settings).model
    _MODELS[key] = model
    return model


def fitted_model(spark: SparkSession, data_dir: str,
                 settings: ClassifierSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """A model fitted now on ``data_dir``'s training rows; it replaces the saved one."""
    rows = keyed_split(training_corpus(spark, data_dir), settings).filter("is_train")
    model = fit_classifier(spark, rows, settings)
    path = model_location(spark, data_dir, settings)
    save_model(model, path, overwrite=True)
    remember_model(spark, path, model)
    return model
