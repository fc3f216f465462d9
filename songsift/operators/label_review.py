"""Finding songs whose genre looks wrong to models that never saw their lyrics."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.operators.model import (
    build_pipeline, fit_forest, fits_at_a_time, model_labels, term_count_rows,
)
from songsift.operators.profile import normal_label
from songsift.operators.results import class_probabilities, probability_map, ranked_pairs
from songsift.operators.tuning import fold_of
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings
from songsift.workspace import working_copy

# Averages of equal probabilities can differ from them by rounding.
ROUNDING = 1e-12


def out_of_fold_scores(songs: DataFrame, keys: tuple[str, ...], settings: ClassifierSettings = DEFAULT_SETTINGS,
                       folds: int = 3, parallelism: int = 3) -> DataFrame:
    """Each song's label, ``probabilities`` per label and ``likely`` label, by models of the other folds.

    All copies of a text share a fold. Every stage that learns is fitted on the other folds
    only; a label they lack has probability 0. If they are empty, both results are NULL.
    Up to ``parallelism`` models are fitted at a time, fewer if there are many songs.
    """
    label = settings.label_col
    tagged = songs.withColumn("fold", fold_of(F.col(settings.text_col), folds, settings.seed))
    with term_count_rows(tagged, settings, carry=(*keys, "fold")) as rows:
        # As many rows as labels and folds.
        counts = rows.groupBy(label, "fold").count().collect()
        labels = sorted({r[label] for r in counts})

        def score(fold: int) -> DataFrame:
            own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
            if all(r["fold"] == fold for r in counts):
                return own.select(*keys, label, F.lit(None).cast("array<double>").alias("p"))
            stages = build_pipeline(settings).getStages()
            prepared = Pipeline(stages=stages[3:5]).fit(others)
            forest = fit_forest(stages[5], prepared.transform(others), prepared.stages[0].numDocs, settings)
            model = PipelineModel(stages=[*prepared.stages, forest])
            known = {name: i for i, name in enumerate(model_labels(model))}
            p = class_probabilities("probability", len(known))
            return model.transform(own).select(*keys, label, F.array(
                *[p[known[name]] if name in known else F.lit(0.0) for name in labels]).alias("p"))

        total = sum(r["count"] for r in counts)
        with ThreadPool(fits_at_a_time(total, settings, parallelism)) as pool:
            parts = pool.map(inheritable_thread_target(songs.sparkSession)(score), sorted({r["fold"] for r in counts}))
        if not parts:
            parts = [rows.select(*keys, label, F.lit(None).cast("array<double>").alias("p"))]
        scored = working_copy(reduce(DataFrame.unionByName, parts), "out-of-fold-scores")
    if not labels:
        return scored.select(*keys, label, F.lit(None).cast("map<string,double>").alias("probabilities"),
                             F.lit(None).cast("string").alias("likely"))
    p = F.col("p")
    return scored.select(*keys, label, F.when(p.isNotNull(), probability_map(labels, p)).alias("probabilities"),
                         F.when(p.isNotNull(), ranked_pairs(labels, p)[0]["label"]).alias("likely"))


def suspect_labels(songs: DataFrame, keys: tuple[str, ...], settings: ClassifierSettings = DEFAULT_SETTINGS,
                   folds: int = 3) -> DataFrame:
    """``songs`` with the label they most likely have, and whether the stored one is ``suspect``.

    It is when another label is likelier, and at least as probable as that label is on average
    for songs that carry it. Labels are compared without regard to case and edge white space.
    """
    label = F.col(settings.label_col)
    scores = out_of_fold_scores(songs.withColumn(settings.label_col, normal_label(label)), keys, settings, folds)
    usual = scores.groupBy(label.alias("likely")).agg(F.avg(F.element_at("probabilities", label)).alias("usual"))
    sure = F.element_at("probabilities", F.col("likely")) >= F.col("usual") - ROUNDING
    return scores.join(usual, "likely", "left").select(
        *keys, label, "probabilities", F.col("likely").alias(f"likely_{settings.label_col}"),
        F.coalesce((F.col("likely") != label) & sure, F.lit(False)).alias("suspect"))
