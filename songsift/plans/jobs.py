"""The end-to-end jobs: merge the sources, train and evaluate, build what is missing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.operators.corpus import check_required_columns, keyed_split, merged_corpus
from songsift.operators.model import accuracy, fit_classifier, forest_of, model_labels, stage_of
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings
from songsift.sources.csv import read_headed_csv, read_merged_csv, write_csv
from songsift.sources.models import load_model, save_model, try_load
from songsift.workspace import is_complete_output, path_exists, working_copy

log = logging.getLogger("songsift")


@dataclass
class MergeResult:
    corpus: DataFrame
    rows: int
    distribution: DataFrame


def merge_corpora(spark: SparkSession, sources: dict[str, DataFrame], output_path: str,
                  mode: str = "overwrite") -> MergeResult:
    """Validate, align, union and write the sources as lossless CSV, then profile the result.

    The returned corpus is read back from the written files, which also cuts the
    lineage for later jobs. The profile collects one row per distinct label, as
    many as a label index fitted on the corpus would hold.
    """
    merged = merged_corpus(sources)
    write_csv(merged, output_path, mode)
    written = read_merged_csv(spark, output_path)
    # Profiling the sources scans only their genre column.
    rows, distribution = profile_corpus(spark, merged)
    return MergeResult(written, rows, distribution)


def profile_corpus(spark: SparkSession, corpus: DataFrame) -> tuple[int, DataFrame]:
    """Report the number of rows, and of rows per genre, largest first; both are also returned.

    One pass gives both: rows per label, NULL included.
    """
    per_label = corpus.groupBy("genre").agg(F.count(F.lit(1)).alias("rows")).collect()
    rows = sum(r["rows"] for r in per_label)
    known = sorted((r for r in per_label if r["genre"] is not None),
                   key=lambda r: (-r["rows"], r["genre"].encode("utf-8")))
    distribution = spark.createDataFrame(
        [(r["genre"], r["rows"], i + 1) for i, r in enumerate(known)],
        "genre string, rows bigint, rank int")
    log.info("merged corpus has %d rows", rows)
    for r in known:
        log.info("  %s: %d songs", r["genre"], r["rows"])
    return rows, distribution


@dataclass
class TrainResult:
    model: PipelineModel
    report: DataFrame


def train_and_evaluate(spark: SparkSession, corpus: DataFrame, model_path: str | None,
                       settings: ClassifierSettings = DEFAULT_SETTINGS,
                       overwrite: bool = True) -> TrainResult:
    """Profile labels, split by key, fit on the training side, score the hold-out, save.

    Rows with missing text or label are dropped before the split. The saved model
    is the one fitted on the training side; it is not refitted on all rows. Only
    model-sized results reach the Spark driver: one row per distinct label (the
    label index holds as many) and one row of accuracy counts.
    """
    check_required_columns({"merged corpus": corpus})
    # The profile scans only the labels. The fit and the evaluation count their own rows.
    per_label = corpus.groupBy(F.col(settings.label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")).collect()
    names = sorted((r["label"] for r in per_label if r["label"] is not None),
                   key=lambda x: x.encode("utf-8"))
    split = keyed_split(corpus, settings)
    model = fit_classifier(spark, split.filter("is_train"), settings)
    evaluation = accuracy(model, split.filter(~F.col("is_train")), settings).first()
    train_rows, test_rows = stage_of(model, IDFModel).numDocs, evaluation["test_rows"]
    if model_path is not None:
        save_model(model, model_path, overwrite)
    total = sum(r["rows"] for r in per_label)
    log.info("labels %d (%s), train %d, test %d, dropped %d, accuracy %s", len(per_label),
             ", ".join(names), train_rows, test_rows, total - train_rows - test_rows,
             evaluation["accuracy"])
    report = spark.createDataFrame(
        [(len(per_label), ", ".join(names), train_rows, test_rows, evaluation["accuracy"])],
        "distinct_labels bigint, labels string, train_rows bigint, test_rows bigint, "
        "accuracy double")
    return TrainResult(model, report)


def train_from_csv(spark: SparkSession, source_paths: dict[str, str], merged_path: str,
                   model_path: str, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """From headed CSV sources to a merged corpus and a saved, evaluated model.

    ``source_paths`` names each source and says where it is. A source without files and
    missing required columns fail the job before anything is written. Returns one row: rows
    merged, trained on and tested on, the model's labels, size and depth as they stand in the
    saved model, and the share of test rows it gets right (NULL without any).
    """
    sources = {name: read_headed_csv(spark, path) for name, path in source_paths.items()}
    # Multi-line CSV is slow to parse, so the sources are read once and everything else
    # works on a columnar copy.
    corpus = working_copy(merged_corpus(sources), "merged-corpus")
    write_csv(corpus, merged_path)
    trained = train_and_evaluate(spark, corpus, model_path, settings)
    saved = load_model(model_path)
    forest = forest_of(saved)
    row = trained.report.first()
    return spark.createDataFrame(
        [(corpus.count(), row["train_rows"], row["test_rows"], len(model_labels(saved)),
          stage_of(saved, HashingTF).getNumFeatures(), forest.getNumTrees, forest.getMaxDepth(),
          row["accuracy"])],
        "merged_rows bigint, train_rows bigint, test_rows bigint, labels bigint, num_features int, "
        "num_trees int, max_depth int, accuracy double")


class DamagedArtefactError(RuntimeError):
    """An artefact location holds something incomplete or unloadable; it is left untouched."""


def build_if_missing(spark: SparkSession, sources: dict[str, DataFrame], merged_path: str,
                     model_path: str,
                     settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the merged corpus and the model only where absent; reuse complete ones.

    A location counts as usable only when complete: the corpus needs its
    ``_SUCCESS`` marker, the model has to load. New artefacts are written with
    ``errorifexists``; a damaged artefact is reported and the job fails without
    overwriting it. Training reads the merged CSV once, into a columnar copy that its
    passes then share.
    """
    report: list[tuple[str, str, int | None]] = []
    damaged: list[str] = []

    train = not path_exists(spark, model_path)

    def readable(corpus: DataFrame) -> DataFrame:
        return working_copy(corpus, "merged-corpus") if train else corpus

    if not path_exists(spark, merged_path):
        merged = merge_corpora(spark, sources, merged_path, mode="errorifexists")
        report.append(("merged_corpus", "built", merged.rows))
        corpus = readable(merged.corpus)
    elif is_complete_output(spark, merged_path):
        corpus = readable(read_merged_csv(spark, merged_path))
        report.append(("merged_corpus", "reused", corpus.count()))
    else:
        corpus = None
        report.append(("merged_corpus", "damaged", None))
        damaged.append(merged_path)

    if train:
        if corpus is None:
            report.append(("model", "not built", None))
        else:
            train_and_evaluate(spark, corpus, model_path, settings, overwrite=False)
            report.append(("model", "built", None))
    else:
        model, _ = try_load(model_path)
        if model is None:
            report.append(("model", "damaged", None))
            damaged.append(model_path)
        else:
            report.append(("model", "reused", None))

    for artefact, action, rows in report:
        log.info("%s: %s%s", artefact, action, "" if rows is None else f" ({rows} rows)")
    if damaged:
        raise DamagedArtefactError(
            "damaged artefacts left in place: " + ", ".join(damaged) + "; report: "
            + ", ".join(f"{a}={b}" for a, b, _ in report))
    return spark.createDataFrame(report, "artefact string, action string, rows bigint")
