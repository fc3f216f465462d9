"""Label and corpus profiles, each computed as one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.functions.text import is_marker, missing_text
from songsift.operators.corpus import keyed_train_flag
from songsift.settings import DEFAULT_SETTINGS, NULL_MARKERS, ClassifierSettings


def row_counts(corpus: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Merged, training and test row counts in a single scan."""
    text, label = F.col(settings.text_col), F.col(settings.label_col)
    usable = ~missing_text(text) & label.isNotNull()
    train = keyed_train_flag(text, settings)
    return corpus.agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(usable & train).alias("train_rows"),
        F.count_if(usable & ~train).alias("test_rows"),
    )


def distinct_label_count(corpus: DataFrame, label_col: str = "genre") -> DataFrame:
    """Exact number of distinct labels, a NULL label counting as one value."""
    return corpus.select(label_col).distinct().agg(F.count(F.lit(1)).alias("labels"))


def distinct_labels(corpus: DataFrame, label_col: str = "genre") -> DataFrame:
    """Distinct non-null labels, compared exactly."""
    return corpus.filter(F.col(label_col).isNotNull()).select(label_col).distinct()


def label_distribution(corpus: DataFrame, label_col: str = "genre") -> DataFrame:
    """Rows per non-null label with a unique rank: most rows first, ties by label.

    The ranking window sees one row per distinct label only.
    """
    counts = corpus.filter(F.col(label_col).isNotNull()).groupBy(label_col).agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc(label_col))
    return counts.withColumn("rank", F.row_number().over(order))


def genre_distribution_by_source(tagged: DataFrame, label_col: str = "genre") -> DataFrame:
    """Rows per source and non-null label, with the label's share of that source."""
    counts = tagged.filter(F.col(label_col).isNotNull()).groupBy("source", label_col).agg(
        F.count(F.lit(1)).alias("rows"))
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_source))


def normal_label(label: Column) -> Column:
    """The label without white space at its ends, in lower case; inner spaces and hyphens stay."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def label_variants(corpus: DataFrame, label_col: str = "genre") -> DataFrame:
    """Labels that differ only in case or surrounding white space.

    They share a :func:`normal_label`. ``main_spelling`` has most rows, ties to the lowest.
    """
    label = F.col(label_col)
    spellings = (corpus.filter(label.isNotNull())
                 .groupBy(normal_label(label).alias("normal_form"), label.alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (spellings.groupBy("normal_form").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("main_spelling"),
    ).filter(F.col("spellings") >= 2))


def null_marker_counts(sources: dict[str, DataFrame],
                       markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Per source string column: values equal to a null marker, and NULL values.

    Each source is scanned once; the per-column counters are unpivoted afterwards.
    """
    frames = []
    for name, df in sources.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs.append(F.count_if(is_marker(F.col(c), markers)).alias(f"m_{c}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("markers"),
                     F.col(f"n_{c}").alias("nulls")) for c in cols]))
        frames.append(wide.select(F.lit(name).alias("table_name"), stacked.alias("s"))
                      .select("table_name", "s.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_lyrics(tagged: DataFrame, source_a: str, source_b: str,
                     settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Texts stored two or more times, with copies per source and the number of labels.

    Texts are grouped by the MD5 digest of their UTF-8 bytes, the key of the
    result: the digest is computed before the shuffle, so 32 characters move per
    text instead of the text itself. Counting is partially aggregated, so a text
    copied millions of times costs one small record per map task.
    """
    text, label = F.col(settings.text_col), F.col(settings.label_col)
    keyed = tagged.filter(text.isNotNull()).select(
        F.md5(text).alias("lyrics_md5"), "source", label.alias("_label"))
    groups = keyed.groupBy("lyrics_md5").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("source") == F.lit(source_a)).alias("copies_a"),
        F.count_if(F.col("source") == F.lit(source_b)).alias("copies_b"),
        F.count_distinct("_label").alias("distinct_genres"),
    )
    return groups.filter(F.col("copies") >= 2)


# Reasons a merged row is dropped before training, in reporting order.
REJECT_REASONS = ("missing_lyrics", "missing_genre", "usable")


def training_input_rejects(corpus: DataFrame,
                           settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows per reason (missing text, missing label, usable): always three rows, one pass."""
    text, label = F.col(settings.text_col), F.col(settings.label_col)
    no_text = missing_text(text)
    wide = corpus.agg(
        F.count_if(no_text).alias("missing_lyrics"),
        F.count_if(~no_text & label.isNull()).alias("missing_genre"),
        F.count_if(~no_text & label.isNotNull()).alias("usable"),
    )
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows"))
                               for r in REJECT_REASONS]))
    return wide.select(rows.alias("r")).select("r.*")


def split_label_balance(split: DataFrame, label_col: str = "genre") -> DataFrame:
    """Usable rows per label on each side of the split."""
    return split.groupBy(label_col).agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
    )


def majority_baseline(split: DataFrame, label_col: str = "genre") -> DataFrame:
    """Accuracy on test rows of always answering the most frequent training label.

    The majority label is the first of the frequency-ordered label index (most
    training rows, ties to the lowest label). Everything is derived from the
    per-label side counts, so the final step sees one row per label.
    """
    balance = split_label_balance(split, label_col)
    first_in_index = F.struct(F.col("train_rows") == 0, -F.col("train_rows"), F.col(label_col))
    has_train = F.max("train_rows") > 0
    totals = balance.agg(
        F.when(has_train, F.min_by(label_col, first_in_index)).alias("majority_genre"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.when(has_train, F.min_by("test_rows", first_in_index)), F.lit(0))
        .cast("long").alias("correct_rows"),
    )
    return totals.withColumn(
        "accuracy",
        F.when(F.col("test_rows") > 0, F.col("correct_rows") / F.col("test_rows")))


def text_length_quantiles(lengths: DataFrame, length_col: str = "n_chars",
                          accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 (rank error at most 1/accuracy) and exact max of lengths.

    NULL lengths (missing texts) are left out; the empty text counts as 0.
    """
    n = F.col(length_col)
    values = lengths.filter(n.isNotNull()).select(n.alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("requests"), q.alias("q"),
                      F.max("n").alias("max_chars")).select(
        "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max_chars")
