"""The six-stage classifier: build, fit, inspect, score and evaluate.

Stages: word tokenizer, English stop words, hashed term counts, IDF weights,
frequency-ordered label index (unseen labels map to an extra slot), and a
random forest. All are stock Spark ML stages, so fitting and scoring run as
distributed jobs and the fitted unit persists as a ``PipelineModel``. Only the
trees of forests on many rows are grown by :mod:`songsift.operators.sparse_forest`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (
    HashingTF, IDF, IDFModel, RegexTokenizer, StopWordsRemover, StringIndexer, StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.functions.text import hashing_tf, stop_words_remover, tokenizer
from songsift.operators.sparse_forest import fit_sparse_forest
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings

# A fit on few rows still uses this many partitions.
MIN_FIT_PARTITIONS = 8
# What forests that are fitted side by side may hold of binned rows, in bytes.
SIDE_BY_SIDE_BYTES = 2 << 30
# What Spark ML may hold of them for a single forest.
BINNED_BYTES = 2 << 30


def build_pipeline(settings: ClassifierSettings = DEFAULT_SETTINGS) -> Pipeline:
    """The unfitted six stages: tokenize, stop words, hashing, weights, label index, forest."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        impurity=settings.impurity, featureSubsetStrategy=settings.feature_subset,
        bootstrap=settings.bootstrap, subsamplingRate=settings.subsampling_rate,
        minInstancesPerNode=settings.min_instances_per_node,
        minInfoGain=settings.min_info_gain, seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb,
    )
    return Pipeline(stages=[
        tokenizer(settings.text_col, "words", settings),
        stop_words_remover("words", "filtered_words", settings),
        hashing_tf("filtered_words", "rawFeatures", settings),
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=settings.min_doc_freq),
        StringIndexer(inputCol=settings.label_col, outputCol="label",
                      handleInvalid=settings.handle_invalid,
                      stringOrderType=settings.label_order),
        forest,
    ])


@contextmanager
def term_count_rows(rows: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS,
                    carry: tuple[str, ...] = ()) -> Iterator[DataFrame]:
    """The rows' hashed term counts, labels and ``carry``, kept at hand while the block runs.

    The bootstrap draws of a forest follow partitions and row order. Dealing and sorting the
    compact counts by a hash of the row makes both the same however the input is stored.
    Identical rows are interchangeable. The number of partitions follows the number of rows,
    up to ``max_fit_partitions``.
    """
    text, label = settings.text_col, settings.label_col
    featurizer = PipelineModel(stages=build_pipeline(settings).getStages()[:3])
    hashed = featurizer.transform(rows.select(
        text, label, *carry, F.xxhash64(text, label).alias("row_hash"))).select(
        "rawFeatures", label, *carry, "row_hash").persist(StorageLevel.MEMORY_AND_DISK)
    dealt = None
    try:
        wanted = math.ceil(hashed.count() / settings.rows_per_fit_partition)
        partitions = max(MIN_FIT_PARTITIONS, min(wanted, settings.max_fit_partitions))
        dealt = hashed.repartition(partitions, "row_hash").sortWithinPartitions(
            "row_hash", label).drop("row_hash").persist(StorageLevel.MEMORY_AND_DISK)
        dealt.count()  # from here on, the first copy is no longer needed
        hashed.unpersist()
        yield dealt
    finally:
        hashed.unpersist()
        if dealt is not None:
            dealt.unpersist()


def fits_at_a_time(rows: int, settings: ClassifierSettings = DEFAULT_SETTINGS, most: int = 3) -> int:
    """How many forests to fit side by side on ``rows`` rows: up to ``most``, one if they are many.

    Spark ML holds an integer for every row and feature, in memory or else on disk. With many
    rows a single fit keeps the cluster busy, and several would only need more room.
    """
    return max(1, min(most, SIDE_BY_SIDE_BYTES // max(1, 4 * rows * settings.num_features)))


def fit_forest(forest: RandomForestClassifier, weighted: DataFrame, rows: int,
               settings: ClassifierSettings = DEFAULT_SETTINGS) -> RandomForestClassificationModel:
    """The forest fitted on ``rows`` rows of term weights and label indices.

    Where Spark ML would hold more than ``BINNED_BYTES``, the trees are grown on sparse rows:
    with the same settings, but with other random draws.
    """
    if 4 * rows * settings.num_features <= BINNED_BYTES:
        return forest.fit(weighted)
    return fit_sparse_forest(forest, weighted)


def fit_classifier(spark: SparkSession, train_rows: DataFrame,
                   settings: ClassifierSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """Fit all six stages on the training rows only.

    The first three stages learn nothing, so the text is tokenized and hashed
    once and only the sparse term counts and labels are persisted; the weights,
    label index and forest then fit on them in their own passes. The result is
    the same six-stage model that fitting the whole pipeline gives.
    """
    stages = build_pipeline(settings).getStages()
    with term_count_rows(train_rows, settings) as hashed:
        prepared = Pipeline(stages=stages[3:5]).fit(hashed)
        weighted, rows = prepared.transform(hashed), prepared.stages[0].numDocs
        if settings.forest_sample_fraction < 1.0:
            weighted = weighted.sample(fraction=settings.forest_sample_fraction, seed=settings.seed)
            rows = math.ceil(rows * settings.forest_sample_fraction)
        learned = prepared.stages + [fit_forest(stages[5], weighted, rows, settings)]
    return PipelineModel(stages=stages[:3] + learned)


def stage_of(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    return None


def model_labels(model: PipelineModel) -> list[str]:
    """Index-to-label list of the first label-index stage; an error if there is none."""
    indexer = stage_of(model, StringIndexerModel)
    if indexer is None:
        raise ValueError("the model has no label-index stage")
    return list(indexer.labels)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    forest = stage_of(model, RandomForestClassificationModel)
    if forest is None:
        raise ValueError("the model has no forest stage")
    return forest


def classifier_settings(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Every setting of the fitted unit as (stage_index, stage, setting, value) text rows."""
    def text(v) -> str:
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    rows: list[tuple[int, str, str, str]] = []
    for index, stage in enumerate(model.stages):
        if isinstance(stage, RegexTokenizer):
            pairs = [("pattern", stage.getPattern()),
                     ("lower_case", stage.getToLowercase()),
                     ("min_token_length", stage.getMinTokenLength())]
            name = "tokenize"
        elif isinstance(stage, StopWordsRemover):
            pairs = [("words", len(stage.getStopWords())),
                     ("case_sensitive", stage.getCaseSensitive())]
            name = "stop_words"
        elif isinstance(stage, HashingTF):
            pairs = [("num_features", stage.getNumFeatures()), ("binary", stage.getBinary())]
            name = "hashing"
        elif isinstance(stage, IDFModel):
            pairs = [("min_doc_freq", stage.getMinDocFreq()), ("num_docs", stage.numDocs)]
            name = "weights"
        elif isinstance(stage, StringIndexerModel):
            order = {"frequencyDesc": "frequency_desc", "frequencyAsc": "frequency_asc",
                     "alphabetDesc": "alphabet_desc", "alphabetAsc": "alphabet_asc"}
            pairs = [("labels", len(stage.labels)),
                     ("order", order.get(stage.getStringOrderType(), stage.getStringOrderType())),
                     ("handle_invalid", stage.getHandleInvalid())]
            name = "label_index"
        elif isinstance(stage, RandomForestClassificationModel):
            pairs = [("num_trees", stage.getNumTrees), ("max_depth", stage.getMaxDepth()),
                     ("max_bins", stage.getMaxBins()), ("impurity", stage.getImpurity()),
                     ("feature_subset", stage.getFeatureSubsetStrategy()),
                     ("bootstrap", stage.getBootstrap()),
                     ("subsampling_rate", stage.getSubsamplingRate()),
                     ("min_instances_per_node", stage.getMinInstancesPerNode()),
                     ("min_info_gain", stage.getMinInfoGain()), ("seed", stage.getSeed()),
                     ("num_classes", stage.numClasses)]
            name = "forest"
        else:
            pairs, name = [], type(stage).__name__
        rows.extend((index, name, setting, text(value)) for setting, value in pairs)
    return spark.createDataFrame(rows, "stage_index int, stage string, setting string, value string")


def forest_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: depth, node count, leaf count and class slots (model-sized)."""
    forest = forest_of(model)
    rows = [(i, t.depth, t.numNodes, (t.numNodes + 1) // 2, forest.numClasses)
            for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(
        rows, "tree_id int, depth int, nodes int, leaves int, num_classes int")


def saved_forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The node table that the forest stage of the model at ``model_path`` was saved as."""
    from songsift.workspace import list_names
    stages = [n for n in list_names(spark, f"{model_path}/stages") if "RandomForest" in n]
    if not stages:
        raise ValueError(f"no forest stage saved under {model_path}")
    return spark.read.parquet(f"{model_path}/stages/{stages[0]}/data")


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Every node of the saved forest: split feature and threshold, children, leaf class shares.

    Read from the forest stage's persisted node table, so it describes exactly the
    model that scoring loads. Leaves carry their training label shares.
    """
    nodes = saved_forest_nodes(spark, model_path)
    n = F.col("nodeData")
    leaf = n["leftChild"] < 0
    total = F.aggregate(n["impurityStats"], F.lit(0.0), lambda acc, x: acc + x)
    shares = F.transform(n["impurityStats"], lambda x: x / total)
    return nodes.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].cast("int").alias("node_id"),
        F.when(~leaf, n["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(~leaf, n["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(~leaf, n["leftChild"]).cast("int").alias("left_child"),
        F.when(~leaf, n["rightChild"]).cast("int").alias("right_child"),
        F.when(leaf, shares).alias("class_shares"),
    )


def score_arrays(scored: DataFrame) -> list:
    """Raw votes, probabilities and predicted index of a transformed frame as plain columns."""
    return [vector_to_array("rawPrediction").alias("raw_prediction"),
            vector_to_array("probability").alias("probability"),
            F.col("prediction")]


def accuracy(model: PipelineModel, test_rows: DataFrame,
             settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Test rows, correct rows and their share; unseen labels encode to k and always miss."""
    scored = model.transform(test_rows.select(settings.text_col, settings.label_col))
    hit = F.col("label") == F.col("prediction")
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.count_if(hit).alias("correct_rows")).withColumn(
        "accuracy", F.when(F.col("test_rows") > 0, F.col("correct_rows") / F.col("test_rows")))
