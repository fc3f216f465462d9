"""Scoring requests with a fitted classifier, for batches and streams alike."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.operators.corpus import request_error
from songsift.operators.model import model_labels
from songsift.operators.results import (
    class_probabilities, probability_map, ranked_pairs, result_json, top_of,
)
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings


def score_requests(requests: DataFrame, model: PipelineModel,
                   settings: ClassifierSettings = DEFAULT_SETTINGS,
                   id_col: str = "request_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every request with ``error`` and its k class probabilities ``p`` (NULL on errors).

    Missing or empty text becomes an error row; any other text, even one without
    a single token, is scored. Scoring is a narrow, shuffle-free projection.
    ``carry`` names request columns passed through unchanged.
    """
    labels = model_labels(model)
    text = F.col(settings.text_col)
    staged = requests.select(id_col, *carry, request_error(text).alias("error"),
                             F.coalesce(text, F.lit("")).alias(settings.text_col))
    scored = model.transform(staged)
    ok = F.col("error").isNull()
    return scored.select(id_col, *carry, "error",
                         F.when(ok, class_probabilities("probability", len(labels))).alias("p"))


def classify(requests: DataFrame, model: PipelineModel,
             settings: ClassifierSettings = DEFAULT_SETTINGS, id_col: str = "request_id",
             with_json: bool = False, one_per_request: bool = False,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Per request: error, top label and probability, and the label-to-probability map.

    Ties for the top label go to the lowest label in code-point order. With
    ``one_per_request``, replayed deliveries (identical rows) give one result; the
    de-duplication runs on the compact scores, after scoring, so it never
    shuffles the texts.
    """
    labels = model_labels(model)
    scored = score_requests(requests, model, settings, id_col, carry)
    if one_per_request:
        scored = scored.distinct()
    p = F.col("p")
    ranked = scored.select(id_col, *carry, "error", "p", ranked_pairs(labels, p).alias("ranked"))
    top_label, top_p = top_of(F.col("ranked"))
    probs = F.when(p.isNotNull(), probability_map(labels, p))
    out = ranked.select(id_col, "error", top_label.alias("top_label"),
                        top_p.alias("top_probability"), probs.alias("probabilities"), *carry)
    if with_json:
        out = out.withColumn("json", result_json(F.col("error"), F.col("probabilities")))
    return out


def classify_texts(spark, texts: list[str | None], model: PipelineModel,
                   settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scores a few caller-supplied texts, one result row per text, in the given order."""
    from songsift.sources.inline import inline_texts
    return classify(inline_texts(spark, texts), model, settings, with_json=True).orderBy("request_id")
