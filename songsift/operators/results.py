"""Shaping scores into per-label results: maps, long form, top label, ranks, captions.

All of it is array and map arithmetic inside each row, so no step shuffles; the
k training labels are a literal taken from the fitted label index. Arrays are
exploded with the outer generators followed by a null filter: a plain explode
lets Spark infer a non-empty filter and push it below the scoring projection,
which would evaluate the whole model once more per reference.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.functions.formatting import caption, percent_text


def class_probabilities(probability_vector: str, k: int) -> Column:
    """The first k probabilities; the extra unknown-label slot is dropped, not renormalised."""
    return F.slice(vector_to_array(probability_vector), 1, k)


def probability_map(labels: list[str], probs: Column) -> Column:
    """Label to probability, with keys in ascending code-point order."""
    order = sorted(range(len(labels)), key=lambda i: labels[i])
    return F.map_from_arrays(F.array(*[F.lit(labels[i]) for i in order]),
                             F.array(*[probs[i] for i in order]))


def ranked_pairs(labels: list[str], probs: Column) -> Column:
    """Array of (label, probability) sorted by probability descending, then label ascending."""
    keyed = F.array(*[F.struct((-probs[i]).alias("neg"), F.lit(label).alias("label"),
                               probs[i].alias("probability"))
                      for i, label in enumerate(labels)])
    return F.transform(F.sort_array(keyed),
                       lambda s: F.struct(s["label"].alias("label"),
                                          s["probability"].alias("probability")))


def top_of(ranked: Column) -> tuple[Column, Column]:
    """Top label and its probability; both NULL when no probability is above zero."""
    first = ranked[0]
    has = first["probability"] > F.lit(0.0)
    return F.when(has, first["label"]), F.when(has, first["probability"])


def long_form(df: DataFrame, id_col: str, labels: list[str], probs_col: str) -> DataFrame:
    """One row per id and training label with its probability and the label count."""
    exploded = df.select(id_col, F.posexplode_outer(probs_col).alias("pos", "probability"))
    return exploded.filter(F.col("pos").isNotNull()).select(
        id_col, F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("pos") + 1).alias("label"),
        "probability", F.lit(len(labels)).alias("label_count"))


def ranked_rows(df: DataFrame, id_col: str, ranked_col: str) -> DataFrame:
    """One row per id and rank (1 = most probable)."""
    exploded = df.select(id_col, F.posexplode_outer(ranked_col).alias("pos", "r"))
    return exploded.filter(F.col("pos").isNotNull()).select(
        id_col, (F.col("pos") + 1).alias("rank"), F.col("r.label").alias("label"),
        F.col("r.probability").alias("probability"))


def percent_rows(long_rows: DataFrame, id_col: str) -> DataFrame:
    pct = percent_text(F.col("probability"))
    return long_rows.select(id_col, "label", pct.alias("percent"),
                            caption(F.col("label"), pct).alias("caption"))


def result_json(error: Column, probabilities: Column) -> Column:
    """``{"error": ...}`` for failed rows, else the label-to-probability object."""
    return F.when(error.isNotNull(), F.to_json(F.struct(error.alias("error")))).otherwise(
        F.to_json(probabilities))
