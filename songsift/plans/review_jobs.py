"""Jobs that let people judge predictions and labels: confidence, explanations, suspect genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.operators import explanations
from songsift.operators.calibration import fit_confidence, with_confidence
from songsift.operators.corpus import apply_null_markers, project_columns, union_sources, usable_rows
from songsift.operators.label_review import suspect_labels
from songsift.plans import table_jobs as J
from songsift.plans.artefacts import model_location, trained_model
from songsift.sources.tables import CORPUS_A, CORPUS_B, read_sources
from songsift.workspace import artefact_dir


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's top genre, with how often such a prediction is right on the hold-out."""
    curve = fit_confidence(J.holdout_predictions(spark, data_dir))
    if curve is not None:
        curve.write().overwrite().save(confidence_location(spark, data_dir))
    return with_confidence(J.top_label(spark, data_dir), curve)


def confidence_location(spark: SparkSession, data_dir: str) -> str:
    """Where the curve from probability to confidence is saved."""
    return artefact_dir(spark, data_dir, "confidence")


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each request spoke for or against its top genre."""
    model = trained_model(spark, data_dir)
    return explanations.explain_requests(J.deliveries(spark, data_dir), model, model_location(spark, data_dir))


def suspect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable song with its likely genre; the suspect ones are also written for review."""
    songs = suspect_labels(identified_songs(read_sources(spark, data_dir)), ("source", "song_id"))
    songs.where("suspect").write.mode("overwrite").parquet(suspects_location(spark, data_dir))
    return songs


def suspects_location(spark: SparkSession, data_dir: str) -> str:
    """The table of songs whose genre people should check."""
    return artefact_dir(spark, data_dir, "suspect_songs")


def identified_songs(sources: dict[str, DataFrame]) -> DataFrame:
    """Usable songs of both corpora with their source and id there, replayed submissions once."""
    parts = [(CORPUS_A, sources[CORPUS_A], "entry_id"),
             (CORPUS_B, sources[CORPUS_B].select("submission_id", "genre", "lyrics").dropDuplicates(
                 ["submission_id"]), "submission_id")]
    frames = [apply_null_markers(project_columns(df.withColumnRenamed(key, "song_id"), (
        "song_id", "genre", "lyrics"), name), ("genre", "lyrics")) for name, df, key in parts]
    return usable_rows(union_sources(frames)).withColumn("song_id", F.col("song_id").cast("long"))
