"""Which words spoke for or against a predicted label.

A request passes each tree from the root to a leaf. At every node on its way, the label's share
of the node's training weight changes, and the change is credited to the hashed bucket that the
node tests. The share at the root and all credits, averaged over the trees, add up to the
probability that the forest gives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.functions.text import hashing_tf, missing_text
from songsift.operators.model import model_labels, saved_forest_nodes
from songsift.operators.results import class_probabilities, ranked_pairs
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings

#: Requests that a task holds as a dense table of the forest's buckets at a time.
ROWS_AT_ONCE = 256


@dataclass
class ForestPaths:
    """All nodes of a forest in flat arrays; children and roots are positions in them."""
    roots: np.ndarray
    left: np.ndarray  # -1 at leaves
    right: np.ndarray
    column: np.ndarray  # of the tested bucket in ``buckets``
    threshold: np.ndarray
    shares: np.ndarray  # training weight per label slot, as shares of the node's
    buckets: np.ndarray

    def explain(self, features: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row of ``features``: the share at the roots, each bucket's credit, and whether it was tested."""
        n, width = features.shape
        node = np.tile(self.roots, (n, 1))
        row = np.arange(n)[:, None] + np.zeros_like(node)
        wanted = label[:, None] + np.zeros_like(node)
        base = self.shares[node, wanted].mean(axis=1)
        credit, tests = np.zeros(n * width), np.zeros(n * width)
        node, row, wanted = node.ravel(), row.ravel(), wanted.ravel()
        while True:
            inner = self.left[node] >= 0
            node, row, wanted = node[inner], row[inner], wanted[inner]
            if not len(node):
                break
            column = self.column[node]
            goes_left = features[row, column] <= self.threshold[node]
            child = np.where(goes_left, self.left[node], self.right[node])
            change = self.shares[child, wanted] - self.shares[node, wanted]
            credit += np.bincount(row * width + column, change, n * width)
            tests += np.bincount(row * width + column, minlength=n * width)
            node = child
        return base, credit.reshape(n, width) / len(self.roots), tests.reshape(n, width) > 0


def forest_paths(spark: SparkSession, model_path: str) -> ForestPaths:
    """The saved forest's nodes; their number depends on the settings, not on the data."""
    n = F.col("nodeData")
    nodes = saved_forest_nodes(spark, model_path).select(
        "treeID", n["id"].alias("id"), n["leftChild"].alias("left"), n["rightChild"].alias("right"),
        n["split"]["featureIndex"].alias("bucket"), F.get(n["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias(
            "threshold"), n["impurityStats"].alias("weights")).orderBy("treeID", "id").toPandas()
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    offset = np.repeat(roots, np.diff(np.append(roots, len(nodes))))
    inner = nodes["left"].to_numpy() >= 0
    tested = nodes["bucket"].to_numpy()
    buckets = np.unique(tested[inner])
    weights = np.array(nodes["weights"].tolist(), dtype=float)
    return ForestPaths(
        roots=roots,
        left=np.where(inner, nodes["left"].to_numpy() + offset, -1),
        right=np.where(inner, nodes["right"].to_numpy() + offset, -1),
        column=np.where(inner, np.searchsorted(buckets, tested), 0),
        threshold=nodes["threshold"].to_numpy(dtype=float),
        shares=weights / weights.sum(axis=1, keepdims=True),
        buckets=buckets)


def _credits(paths: ForestPaths):
    """A column function: sparse features and a label's index to base, tested buckets and credits."""
    @F.pandas_udf("base double, buckets array<int>, credits array<double>")
    def credits(indices: pd.Series, values: pd.Series, label: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(label), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            labels = label.iloc[part].to_numpy(dtype=int)
            features = np.zeros((len(labels), len(paths.buckets)))
            for i, (at, value) in enumerate(zip(indices.iloc[part], values.iloc[part])):
                _, column, own = np.intersect1d(paths.buckets, at, assume_unique=True, return_indices=True)
                features[i, column] = np.asarray(value)[own]
            base, credit, tested = paths.explain(features, labels)
            found += [(b, paths.buckets[t], c[t]) for b, c, t in zip(base, credit, tested)]
        return pd.DataFrame(found, columns=["base", "buckets", "credits"])
    return credits


def _runs(words: str) -> Column:
    """Each distinct word of a sorted array with how often it occurs."""
    is_first = F.transform(words, lambda w, i: F.when(~F.get(words, i - 1).eqNullSafe(w), i))
    starts = F.array_compact(is_first)
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(words), F.lit(1))), F.array(F.size(words)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(
        F.get(words, a).alias("term"), (b - a).alias("n")))


def explain_requests(requests: DataFrame, model: PipelineModel, model_path: str,
                     settings: ClassifierSettings = DEFAULT_SETTINGS, id_col: str = "request_id") -> DataFrame:
    """Per request with text: its top label, and what each of its words added to the probability.

    ``model`` is the one saved at ``model_path``. ``words`` has one entry per tested bucket that
    holds a kept token of the request, under the commonest such token, ties to the lowest.
    ``absent`` is what all other tested buckets added, ``base`` the label's share before any test.
    Replayed requests give one row. Texts don't leave their task; only credited words are shuffled.
    """
    spark, labels = requests.sparkSession, model_labels(model)
    scored = model.transform(requests.where(~missing_text(F.col(settings.text_col))).select(
        id_col, settings.text_col))
    features = F.unwrap_udt("features")
    top = scored.select(
        id_col, F.sort_array("filtered_words").alias("sorted_words"), features["indices"].alias("indices"),
        features["values"].alias("values"),
        ranked_pairs(labels, class_probabilities("probability", len(labels)))[0].alias("top"))
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("top.label")) - 1
    explained = top.select(id_col, "top", "sorted_words", _credits(forest_paths(spark, model_path))(
        "indices", "values", index).alias("path"))
    # The entry without a term keeps requests of which no word was tested.
    none = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("n")))
    terms = explained.select(
        id_col, F.col("top.label").alias("top_label"), F.col("top.probability").alias("top_probability"),
        F.col("path.base").alias("base"), F.map_from_arrays("path.buckets", "path.credits").alias("credits"),
        F.aggregate("path.credits", F.lit(0.0), lambda a, x: a + x).alias("credited"),
        F.inline_outer(F.concat(none, _runs("sorted_words"))))
    hashed = hashing_tf("one", "hashed", settings).transform(
        terms.withColumn("one", F.array(F.coalesce("term", F.lit("")))))
    placed = hashed.withColumn("bucket", F.unwrap_udt("hashed")["indices"][0])
    credit = F.when(F.col("term").isNotNull(), F.element_at("credits", F.col("bucket")))
    fixed = [id_col, "top_label", "top_probability", "base", "credited"]
    candidates = placed.select(*fixed, "term", "n", "bucket", credit.alias("credit")).where(
        "term is null or credit is not null")
    # A set, because a replayed request brings the same words again.
    grouped = candidates.groupBy(*fixed).agg(F.sort_array(F.collect_set(F.when(
        F.col("term").isNotNull(), F.struct("bucket", (-F.col("n")).alias("rarity"), "term", "credit")))).alias("found"))
    named = grouped.withColumn("named", F.filter("found", lambda x, i: ~F.get("found", i - 1)["bucket"].eqNullSafe(
        x["bucket"])))
    return named.select(
        id_col, "top_label", "top_probability", "base",
        F.map_from_entries(F.transform("named", lambda x: F.struct(x["term"], x["credit"]))).alias("words"),
        (F.col("credited") - F.aggregate("named", F.lit(0.0), lambda a, x: a + x["credit"])).alias("absent"))
