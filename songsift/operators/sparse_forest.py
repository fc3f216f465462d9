"""Random forests grown on rows that hold only the terms of their texts.

Spark ML's own forest holds an integer for every row and feature: 40 KB a row with 10,000
features. Here a row keeps a few bytes for each feature it has, and one for each tree.

All trees grow by one level at a time. Each task counts labels per node, candidate feature
and bin of values; a feature's zeros are what its other values leave of the node. The counts
are shuffled by node, and each node takes the split with the highest gain. The result is a
``RandomForestClassificationModel`` like any other.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songsift.functions.text import sparse_entries
from songsift.workspace import delete_tree, shared_dir

#: Counts that a task holds before it passes them on.
TASK_COUNTS = 2_000_000
#: Rows, and cells of their dense form, that a task looks at together.
ROWS, CELLS = 256, 1 << 23

_NODE = ("id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
         "leftChild int, rightChild int, "
         "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>")
_FOREST_ONLY = ("bootstrap", "featureSubsetStrategy", "numTrees", "subsamplingRate")


def features_per_node(strategy: str, num_features: int) -> int:
    """How many features a node chooses from, by Spark ML's names, a number or a share."""
    root = math.ceil(math.sqrt(num_features))
    named = {"all": num_features, "auto": root, "sqrt": root, "onethird": math.ceil(num_features / 3),
             "log2": max(1, math.ceil(math.log2(num_features)))}
    if strategy in named:
        return named[strategy]
    return min(num_features, int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * num_features))


def bin_limits(rows: DataFrame, features: str, num_features: int, max_bins: int) -> np.ndarray:
    """Per feature, the highest values of up to ``max_bins - 1`` bins, then infinity.

    Zeros have a bin of their own and aren't among these. So has each value if there are few
    enough; otherwise bins hold about as many rows each.
    """
    counts = rows.select(F.inline(sparse_entries(features))).where("value > 0").groupBy(
        "bucket", "value").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("bucket")
    upwards = whole.orderBy("value")
    share = F.sum("n").over(upwards) * (max_bins - 1) / F.sum("n").over(whole)
    place = F.when(F.count("*").over(whole) < max_bins, F.row_number().over(upwards)).otherwise(F.ceil(share))
    tops = counts.select("bucket", "value", place.alias("bin")).groupBy("bucket", "bin").agg(
        F.max("value").alias("top")).groupBy("bucket").agg(F.sort_array(F.collect_list("top")).alias("tops"))
    limits = np.full((num_features, max_bins - 1), np.inf)
    for r in tops.toLocalIterator():  # as many numbers as features and bins
        limits[r["bucket"], :len(r["tops"])] = r["tops"]
    return limits


def binned_rows(rows: DataFrame, forest: RandomForestClassifier, limits: np.ndarray) -> DataFrame:
    """Each row's label, features above zero with their bins, and how often each tree draws it."""
    trees, rate, seed = forest.getNumTrees(), forest.getSubsamplingRate(), forest.getSeed()
    repeats = forest.getBootstrap()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed % (1 << 63), TaskContext.get().partitionId()])
        for batch in batches:
            shape = len(batch), trees
            draws = random.poisson(rate, shape) if repeats else random.random(shape) < rate
            buckets, bins = [], []
            for b, v in zip(batch["buckets"], batch["values"]):
                b, v = np.asarray(b, np.int32), np.asarray(v, np.float64)
                b, v = b[v > 0], v[v > 0]
                buckets.append(b.tobytes())
                bins.append((1 + (limits[b] < v[:, None]).sum(axis=1)).astype(np.uint16).tobytes())
            yield pd.DataFrame({"label": batch["label"], "buckets": buckets, "bins": bins,
                                "draws": [d.tobytes() for d in draws.astype(np.uint8)]})

    entries = sparse_entries(forest.getFeaturesCol())
    return rows.select(F.col(forest.getLabelCol()).cast("int").alias("label"), entries["bucket"].alias("buckets"),
                       entries["value"].alias("values")).mapInPandas(
        pack, "label int, buckets binary, bins binary, draws binary")


class Trees:
    """The nodes of all trees in one list: first the roots, then level by level."""

    def __init__(self, trees: int) -> None:
        self.tree = np.arange(trees)
        self.left = np.full(trees, -1)
        self.bucket, self.cut = np.zeros(trees, int), np.zeros(trees, int)

    def add_children(self, node: int, bucket: int, cut: int) -> None:
        self.left[node], self.bucket[node], self.cut[node] = len(self.tree), bucket, cut
        self.tree = np.append(self.tree, [self.tree[node]] * 2)
        self.left = np.append(self.left, [-1, -1])
        self.bucket, self.cut = np.append(self.bucket, [0, 0]), np.append(self.cut, [0, 0])

    def find(self, dense: np.ndarray, trees: int) -> np.ndarray:
        """The lowest node that each row of bins reaches in each tree."""
        at = np.tile(np.arange(trees), (len(dense), 1))
        row = np.arange(len(dense))[:, None]
        while (self.left[at] >= 0).any():
            below = self.left[at] + (dense[row, self.bucket[at]] > self.cut[at])
            at = np.where(self.left[at] >= 0, below, at)
        return at


def label_counts(rows: DataFrame, grown: Trees, first: int, choices: np.ndarray, num_features: int,
                 trees: int, bins: int, classes: int) -> DataFrame:
    """Drawn rows per node from ``first`` on, and ``cell``: candidate feature, bin and label.

    ``choices`` has a row of candidate features per node. The whole node is counted as one
    more candidate, in bin 0.
    """
    nodes, width = choices.shape
    order = np.argsort(choices, axis=None, kind="stable")
    starts = np.searchsorted(choices.ravel()[order], np.arange(num_features + 1))
    per_node = (width + 1) * bins * classes
    step = max(1, min(ROWS, CELLS // num_features, ROWS * 64 * num_features // choices.size))

    def count(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        buckets = [np.frombuffer(b, np.int32) for b in batch["buckets"]]
        row = np.repeat(np.arange(len(batch)), [len(b) for b in buckets])
        bucket, value = np.concatenate(buckets), np.frombuffer(b"".join(batch["bins"]), np.uint16)
        label = batch["label"].to_numpy(np.int64)
        draws = np.frombuffer(b"".join(batch["draws"]), np.uint8).reshape(len(batch), trees)
        dense = np.zeros((len(batch), num_features), np.uint16)
        dense[row, bucket] = value
        at = grown.find(dense, trees)
        # Each value meets the nodes that have its feature among their candidates.
        times = starts[bucket + 1] - starts[bucket]
        entry = np.repeat(np.arange(len(bucket)), times)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
        choice = order[starts[bucket[entry]] + nth]
        node, tree = choice // width, grown.tree[first + choice // width]
        n = np.where(at[row[entry], tree] == first + node, draws[row[entry], tree], 0)
        met = n > 0
        entry, choice, node = entry[met], choice[met], node[met]
        cells = node * per_node + ((choice % width) * bins + value[entry]) * classes + label[row[entry]]
        r, t = np.nonzero((at >= first) & (draws > 0))
        whole = (at[r, t] - first) * per_node + width * bins * classes + label[r]
        return np.concatenate([cells, whole]), np.concatenate([n[met], draws[r, t]]).astype(np.int64)

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        cells, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return cells, np.bincount(at, np.concatenate([n for _, n in parts]), len(cells)).astype(np.int64)

    def table(cells: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"node": first + cells // per_node, "cell": cells % per_node, "n": n})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for i in range(0, len(batch), step):
                parts.append(count(batch.iloc[i:i + step]))
                held += len(parts[-1][0])
                if held > 2 * TASK_COUNTS:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > TASK_COUNTS:
                        yield table(*parts[0])
                        parts, held = [], 0
        if parts:
            yield table(*merged(parts))

    return rows.mapInPandas(run, "node long, cell long, n long")


def impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Gini impurity or entropy of label counts along the last axis; 0 without any."""
    p = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    if kind == "gini":
        return np.where(counts.sum(axis=-1) > 0, 1 - (p * p).sum(axis=-1), 0.0)
    return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)


def best_splits(counts: DataFrame, forest: RandomForestClassifier, width: int, bins: int, classes: int) -> DataFrame:
    """Per node, its label counts and its best split: the candidate's place, the last bin on the left, the gain.

    ``choice`` is -1 where no split gains anything.
    """
    kind, least, least_gain = forest.getImpurity(), forest.getMinInstancesPerNode(), forest.getMinInfoGain()

    def best(node: pd.DataFrame) -> pd.DataFrame:
        table = np.bincount(node["cell"], node["n"], (width + 1) * bins * classes).reshape(width + 1, bins, classes)
        total, table = table[width, 0], table[:width]
        table[:, 0] = total - table[:, 1:].sum(axis=1)
        left = table.cumsum(axis=1)[:, :-1]
        right = total - left
        n_left, n_right = left.sum(axis=2), right.sum(axis=2)
        own = float(impurity(total, kind))
        gain = own - (n_left * impurity(left, kind) + n_right * impurity(right, kind)) / total.sum()
        gain[(n_left < max(least, 1)) | (n_right < max(least, 1)) | (gain < least_gain)] = 0
        choice, cut = np.unravel_index(gain.argmax(), gain.shape)
        # Differences this small are rounding.
        splits = gain[choice, cut] > 1e-12
        return pd.DataFrame({"node": [node["node"].iloc[0]], "choice": choice if splits else -1, "cut": cut,
                             "gain": gain[choice, cut], "total": [total],
                             "left": [left[choice, cut]], "right": [right[choice, cut]]})

    # The counts are few bytes, but many nodes.
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartition(partitions, "node").groupBy("node").applyInPandas(
        best, "node long, choice long, cut long, gain double, total array<double>, left array<double>, "
              "right array<double>")


def fit_sparse_forest(forest: RandomForestClassifier, rows: DataFrame) -> RandomForestClassificationModel:
    """Fit ``forest`` on sparse vectors of weights that are zero or more.

    The label column has to come from a label index, which knows the number of classes.
    """
    spark = rows.sparkSession
    classes = len(rows.schema[forest.getLabelCol()].metadata["ml_attr"]["vals"])
    num_features = rows.select(F.unwrap_udt(forest.getFeaturesCol())["size"]).first()[0]
    trees, bins = forest.getNumTrees(), forest.getMaxBins()
    width = features_per_node(forest.getFeatureSubsetStrategy(), num_features)
    limits = bin_limits(rows, forest.getFeaturesCol(), num_features, bins)
    packed = binned_rows(rows, forest, limits).persist(StorageLevel.MEMORY_AND_DISK)
    random = np.random.default_rng(forest.getSeed() % (1 << 63))
    grown, first = Trees(trees), 0
    stats, gains = {t: np.zeros(classes) for t in range(trees)}, {}
    try:
        for _ in range(forest.getMaxDepth()):
            end = len(grown.tree)
            if first == end:
                break
            choices = np.array([random.choice(num_features, width, replace=False) for _ in range(first, end)])
            counts = label_counts(packed, grown, first, choices, num_features, trees, bins, classes)
            for s in sorted(best_splits(counts, forest, width, bins, classes).collect(), key=lambda s: s["node"]):
                node = s["node"]
                stats[node] = np.array(s["total"])
                if s["choice"] >= 0:
                    stats[len(grown.tree)], stats[len(grown.tree) + 1] = np.array(s["left"]), np.array(s["right"])
                    grown.add_children(node, int(choices[node - first, s["choice"]]), s["cut"])
                    gains[node] = s["gain"]
            first = end
    finally:
        packed.unpersist()
    return _as_model(spark, forest, grown, stats, gains, limits, num_features, classes)


def merged_leaves(lefts: list[int], predictions: list[int]) -> list[int]:
    """Each node's left child, -1 for leaves, once sibling leaves that predict the same are one.

    Spark ML merges them too. Children come after their parents, right after left.
    """
    lefts = list(lefts)
    for i in reversed(range(len(lefts))):
        c = lefts[i]
        if c >= 0 and lefts[c] < 0 and lefts[c + 1] < 0 and predictions[c] == predictions[c + 1]:
            lefts[i] = -1
    return lefts


def _as_model(spark: SparkSession, forest: RandomForestClassifier, grown: Trees, stats: dict, gains: dict, limits: np.ndarray,
              num_features: int, classes: int) -> RandomForestClassificationModel:
    """The trees, written as Spark ML saves a forest and loaded from there."""
    lefts = merged_leaves(grown.left.tolist(), [int(stats[i].argmax()) for i in range(len(grown.tree))])
    # Within a tree, nodes are numbered in the order of the list.
    number, sizes = {}, [0] * forest.getNumTrees()
    kept = set(range(forest.getNumTrees())).union(*((c, c + 1) for c in lefts if c >= 0))
    for i in sorted(kept):
        number[i] = sizes[grown.tree[i]]
        sizes[grown.tree[i]] += 1
    nodes = []
    for i in number:
        t, counts, left = int(grown.tree[i]), stats[i], lefts[i]
        cut = int(grown.cut[i])
        split = (-1, [], -1) if left < 0 else (
            int(grown.bucket[i]), [float(limits[grown.bucket[i], cut - 1]) if cut else 0.0], -1)
        children = (-1, -1) if left < 0 else (number[left], number[left + 1])
        nodes.append((t, (number[i], float(counts.argmax()), float(impurity(counts, forest.getImpurity())),
                          counts.tolist(), int(counts.sum()), float(gains[i]) if left >= 0 else -1.0, *children, split)))

    def described(kind: str, uid: str, without: tuple = (), **more) -> str:
        known = [p for p in forest.params if forest.isDefined(p) and p.name not in without]
        return json.dumps({
            "class": f"org.apache.spark.ml.classification.{kind}", "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version, "uid": uid,
            "paramMap": {p.name: forest.getOrDefault(p) for p in known if forest.isSet(p)},
            "defaultParamMap": {p.name: forest.getOrDefault(p) for p in known}, **more})

    about = described("RandomForestClassificationModel", forest.uid, numFeatures=num_features, numClasses=classes,
                      numTrees=forest.getNumTrees())
    each = [(t, described("DecisionTreeClassificationModel", f"dtc_{uuid.uuid4().hex[:12]}", _FOREST_ONLY), 1.0)
            for t in range(forest.getNumTrees())]
    path = f"{shared_dir(spark)}/songsift/steps/forest-{uuid.uuid4().hex[:12]}"
    try:
        spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        spark.createDataFrame(each, "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes, f"treeID int, nodeData struct<{_NODE}>").write.parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)
    finally:
        delete_tree(spark, path)
