"""Validating, projecting, combining and splitting source corpora."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.functions.text import missing_text, null_if_marker
from songsift.settings import (
    DEFAULT_SETTINGS, NO_LYRICS_ERROR, NULL_MARKERS, REQUIRED_COLUMNS, ClassifierSettings,
)


class MissingColumnsError(ValueError):
    """Raised when sources lack required columns; lists every (source, column) pair."""

    def __init__(self, missing: list[tuple[str, str]]):
        self.missing = missing
        detail = "; ".join(f"{src} lacks {col}" for src, col in missing)
        super().__init__(f"missing required columns: {detail}")


def missing_columns(sources: dict[str, DataFrame],
                    required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[tuple[str, str]]:
    """Every (source, column) pair where a required name is absent; reads schemas only."""
    return [(name, col) for name, df in sources.items() for col in required
            if col not in df.columns]


def check_required_columns(sources: dict[str, DataFrame],
                           required: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    missing = missing_columns(sources, required)
    if missing:
        raise MissingColumnsError(missing)


def require_columns(spark: SparkSession, sources: dict[str, DataFrame],
                    required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per source and required name saying whether the column is present.

    Case-sensitive, position-independent, computed from the schemas alone.
    """
    rows = [(name, col, col in df.columns) for name, df in sources.items() for col in required]
    return spark.createDataFrame(rows, "source string, column_name string, present boolean")


def schema_conflicts(spark: SparkSession, source_a: DataFrame, source_b: DataFrame,
                     required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Declared types of each required column in both sources, and whether they agree."""
    types_a = {f.name: f.dataType.simpleString() for f in source_a.schema.fields}
    types_b = {f.name: f.dataType.simpleString() for f in source_b.schema.fields}
    rows = [(c, types_a[c], types_b[c], types_a[c] == types_b[c], "string")
            for c in required if c in types_a and c in types_b]
    return spark.createDataFrame(
        rows, "column_name string, type_a string, type_b string, agree boolean, target string")


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name)
    # Integral years become their plain decimal digits; other types use Spark's text form.
    return F.col(name).cast("string")


def project_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS,
                    source: str | None = None) -> DataFrame:
    """The required columns by name, in canonical order, cast to strings; extras dropped."""
    cols = [_as_text(df, c).alias(c) for c in required]
    if source is not None:
        cols = [F.lit(source).alias("source")] + cols
    return df.select(*cols)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL matched by column name; nothing is de-duplicated."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def apply_null_markers(df: DataFrame, columns: tuple[str, ...] = REQUIRED_COLUMNS,
                       markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    return df.select(*[null_if_marker(F.col(c), markers).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def merged_corpus(sources: dict[str, DataFrame], tag_source: bool = False,
                  required: tuple[str, ...] = REQUIRED_COLUMNS,
                  markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Project each source to the five string columns, null its markers, and union them.

    Casting happens per source before the union, so an integer column in one source
    and a text column in the other combine without failing.
    """
    check_required_columns(sources, required)
    frames = [apply_null_markers(project_columns(df, required, name if tag_source else None),
                                 required, markers)
              for name, df in sources.items()]
    return union_sources(frames)


def usable_rows(corpus: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows training can use: text present and non-empty, label present."""
    text, label = F.col(settings.text_col), F.col(settings.label_col)
    return corpus.filter(~missing_text(text) & label.isNotNull())


def keyed_train_flag(key: Column, settings: ClassifierSettings = DEFAULT_SETTINGS) -> Column:
    """True when md5("<seed>:<key>")'s first 8 hex digits mod buckets fall below the cut.

    The side depends only on the key, never on partitioning or row order, so equal
    texts always land on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{settings.split_seed}:"), key))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(settings.split_buckets)
    cut = int(round(settings.train_fraction * settings.split_buckets))
    return bucket < F.lit(cut)


def keyed_split(corpus: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usable rows with an ``is_train`` column from the keyed hash of the text."""
    return usable_rows(corpus, settings).withColumn(
        "is_train", keyed_train_flag(F.col(settings.text_col), settings))


def random_train_flag(seed: int = 42, train_weight: float = 0.8) -> Column:
    """Seeded uniform draw; the same input partitioning gives the same sides."""
    return F.rand(seed) < F.lit(train_weight)


def random_split_sizes(corpus: DataFrame, seed: int = 42, train_weight: float = 0.8,
                       settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Side sizes of a seeded random 0.8/0.2 split of the usable rows, in one pass."""
    flagged = usable_rows(corpus, settings).select(random_train_flag(seed, train_weight).alias("t"))
    return (flagged.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_if(F.col("t")).alias("train_rows"),
                        F.count_if(~F.col("t")).alias("test_rows"))
            .withColumn("train_share", F.when(F.col("total_rows") > 0,
                                              F.col("train_rows") / F.col("total_rows"))))


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; replayed deliveries are identical copies."""
    return requests.dropDuplicates([key])


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per request from per-delivery results computed deterministically.

    Replays are identical copies and every result is a function of the row, so
    whole-row distinct equals keeping one row per request id, and it runs as a
    hash aggregation instead of a sort-based first-value aggregation.
    """
    return results.distinct()


def request_error(text: Column) -> Column:
    """The error message for a request with missing or empty text, else NULL."""
    return F.when(missing_text(text), F.lit(NO_LYRICS_ERROR))


def reject_empty_text(requests: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """Each distinct request with ``accepted`` and a ``reason`` for rejected ones."""
    text = F.col(text_col)
    return distinct_results(requests.select(
        "request_id", (~missing_text(text)).alias("accepted"), request_error(text).alias("reason")))


def write_rejects(requests: DataFrame, path: str, text_col: str = "lyrics") -> None:
    """Write each distinct request with missing or empty text, all its columns, to ``path``."""
    distinct_requests(requests.filter(missing_text(F.col(text_col)))).write.mode("overwrite").parquet(path)
