"""The forest that grows on sparse rows: its splits, its draws and its use for many rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors

from songsift.operators import model as M
from songsift.operators.sparse_forest import features_per_node, fit_sparse_forest
from songsift.settings import DEFAULT_SETTINGS

WORDS = ("road", "night", "love", "truck", "beat", "rain", "gold", "smoke")


def gini(labels):
    return 1 - sum((np.count_nonzero(labels == c) / len(labels)) ** 2 for c in set(labels.tolist()))


def best_gain(x, y):
    """The highest gain of any split of the rows, tried one by one."""
    gains = [0.0]
    for f in range(x.shape[1]):
        for v in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= v
            gains.append(gini(y) - left.mean() * gini(y[left]) - (1 - left.mean()) * gini(y[~left]))
    return max(gains)


def test_every_node_takes_the_best_split(spark):
    random = np.random.default_rng(5)
    x = random.poisson(0.7, (300, 6)) * np.array([0.5, 1.0, 1.5, 2.0, 2.5, 3.0])
    names = np.where(x[:, 1] + x[:, 4] > 2, "rock", np.where(x[:, 2] > 1, "folk", "jazz"))
    names[random.random(300) < 0.1] = "soul"
    rows = spark.createDataFrame(
        [(Vectors.sparse(6, np.flatnonzero(r).tolist(), r[r > 0].tolist()), str(n)) for r, n in zip(x, names)],
        ["features", "genre"]).repartition(3)
    index = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep").fit(rows)
    forest = RandomForestClassifier(numTrees=1, maxDepth=3, bootstrap=False, featureSubsetStrategy="all", seed=1)
    model = fit_sparse_forest(forest, index.transform(rows))
    assert model.numClasses == 5 and model.numFeatures == 6 and model.getMaxDepth() == 3
    y = np.array([index.labels.index(n) for n in names])

    def check(node, at):
        assert node.impurityStats().stats() is not None
        assert list(node.impurityStats().stats()) == np.bincount(y[at], minlength=5).tolist()
        if node.subtreeDepth() == 0:
            return 1
        left = at & (x[:, node.split().featureIndex()] <= node.split().threshold())
        assert node.gain() == pytest.approx(best_gain(x[at], y[at]), abs=1e-12)
        return 1 + check(node.leftChild(), left) + check(node.rightChild(), at & ~left)

    assert check(model.trees[0]._call_java("rootNode"), np.full(300, True)) == model.trees[0].numNodes > 7


def test_leaves_are_those_of_a_dense_fit(spark):
    random = np.random.default_rng(8)
    x = random.poisson(0.8, (400, 5)) * np.array([0.5, 1.0, 1.5, 2.0, 2.5])
    names = np.where(x[:, 0] + x[:, 3] > 2, "rock", "folk")
    names[random.random(400) < 0.15] = "jazz"
    rows = spark.createDataFrame([(i, Vectors.sparse(5, np.flatnonzero(r).tolist(), r[r > 0].tolist()), str(n))
                                  for i, (r, n) in enumerate(zip(x, names))], ["id", "features", "genre"])
    rows = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep").fit(rows).transform(rows)
    forest = RandomForestClassifier(numTrees=1, maxDepth=4, bootstrap=False, featureSubsetStrategy="all", seed=1)
    sparse, dense = fit_sparse_forest(forest, rows), forest.fit(rows)
    assert sparse.trees[0].numNodes == dense.trees[0].numNodes
    shares = [[r["probability"].toArray() for r in m.transform(rows).orderBy("id").collect()] for m in (sparse, dense)]
    assert np.allclose(*shares)


def test_many_rows_need_no_dense_copy(spark, monkeypatch):
    random = np.random.default_rng(3)
    genres = ("country", "disco")
    songs = [(" ".join([*random.choice(WORDS[4:], 5), *random.choice(WORDS[2 * g:2 * g + 2], 3)]), genres[g])
             for g in random.integers(0, 2, 200).tolist()]
    rows = spark.createDataFrame(songs, "lyrics string, genre string")
    settings = replace(DEFAULT_SETTINGS, num_features=40, num_trees=12, max_depth=3)
    monkeypatch.setattr(M, "BINNED_BYTES", 4 * 40 * 199)
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *_: pytest.fail("every row would be held densely"))
    model = M.fit_classifier(spark, rows, settings)
    again = M.fit_classifier(spark, rows.repartition(5), settings)
    forest = M.forest_of(model)
    assert forest.getNumTrees == 12 and forest.numClasses == 3 and forest.getSeed() == 42
    assert forest.toDebugString.split("\n")[1:] == M.forest_of(again).toDebugString.split("\n")[1:]
    assert len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) > 6
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)
    assert M.accuracy(model, rows, settings).first()["accuracy"] > 0.9


def test_features_per_node_follow_the_strategy():
    assert [features_per_node(s, 10000) for s in ("sqrt", "auto", "all", "log2", "onethird", "7", "0.25")] == [
        100, 100, 10000, 14, 3334, 7, 2500]
