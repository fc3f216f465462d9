"""Tokens, hashed term frequencies, IDF weights and label indices, in long form.

The same Spark ML stages that the classifier chains are applied here one by one,
so every table below reports exactly what the model sees. Sparse vectors are
never densified: their (bucket, value) entries are exploded instead.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, IDFModel, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songsift.functions.text import hashing_tf, sparse_entries, stop_words_remover, tokenizer
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings

_TEXT = "_tokenized_text"
# Largest weight table that is broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_BUCKETS = 4_000_000
# Largest label index that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_LABELS = 1_000_000


def with_tokens(df: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS,
                text_col: str | None = None, pattern: str | None = None,
                words: str = "words", kept: str | None = "filtered_words") -> DataFrame:
    """Adds the token array (and the stop-word-free array when ``kept`` is set).

    NULL text tokenizes as the empty string, giving empty arrays.
    """
    text_col = text_col or settings.text_col
    staged = df.withColumn(_TEXT, F.coalesce(F.col(text_col), F.lit("")))
    out = tokenizer(_TEXT, words, settings, pattern).transform(staged)
    if kept:
        out = stop_words_remover(words, kept, settings).transform(out)
    return out.drop(_TEXT)


def with_term_counts(df: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS,
                     text_col: str | None = None, output_col: str = "rawFeatures") -> DataFrame:
    """Adds the hashed term-count vector of the stop-word-free tokens."""
    tokens = with_tokens(df, settings, text_col)
    return hashing_tf("filtered_words", output_col, settings).transform(tokens)


def token_rows(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """One row per token: (id, zero-based position, token), order and repeats kept.

    The outer generator plus a null filter keeps Spark from inferring a
    non-empty-array filter that would run the tokenizer twice.
    """
    return (df.select(id_col, F.posexplode_outer(array_col).alias("position", "token"))
            .filter(F.col("position").isNotNull()))


def token_counts(df: DataFrame, id_col: str,
                 settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tokens before and after stop-word removal, and distinct kept tokens, per row."""
    tokens = with_tokens(df.select(id_col, settings.text_col), settings)
    return tokens.select(
        id_col,
        F.size("words").alias("n_tokens"),
        F.size("filtered_words").alias("n_kept"),
        F.size(F.array_distinct("filtered_words")).alias("n_distinct_kept"),
    )


def hashed_tf_rows(df: DataFrame, id_col: str,
                   settings: ClassifierSettings = DEFAULT_SETTINGS,
                   one_per_id: bool = False) -> DataFrame:
    """One row per id and bucket holding a kept token, with the bucket's token count.

    ``one_per_id`` keeps one copy of ids delivered several times as identical
    rows; the de-duplication (a hash aggregation over whole rows) shuffles the
    compact bucket arrays, not the text.
    """
    hashed = with_term_counts(df.select(id_col, settings.text_col), settings)
    entries = hashed.select(id_col, sparse_entries("rawFeatures").alias("entries"))
    if one_per_id:
        entries = entries.distinct()
    return entries.select(id_col, F.inline_outer("entries")).filter(
        F.col("bucket").isNotNull()).select(
        id_col, F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("count"))


def _term_events(df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Explodes each row's kept tokens into (term, occurrences, docs) increments.

    Every occurrence adds one occurrence; every distinct term of a row adds one
    document. One explode of one scan feeds both counts.
    """
    occ = F.transform("filtered_words", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                                           F.lit(0).alias("doc")))
    docs = F.transform(F.array_distinct("filtered_words"),
                       lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                          F.lit(1).alias("doc")))
    keep = [label_col] if label_col else []
    return df.select(*keep, F.inline_outer(F.concat(occ, docs))).filter(F.col("term").isNotNull())


def term_doc_freq(rows: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct kept terms with document frequency and total occurrences.

    Partial aggregation before the shuffle keeps very common terms cheap.
    """
    tokens = with_tokens(rows.select(settings.text_col), settings)
    return _term_events(tokens).groupBy("term").agg(
        F.sum("doc").cast("long").alias("doc_freq"),
        F.sum("occ").cast("long").alias("occurrences"))


def top_terms_per_label(rows: DataFrame, k: int = 10,
                        settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``k`` most frequent kept terms of each label, ties by term.

    The rank filter lets Spark limit each label's candidates before the final
    shuffle, so a dominant label does not move its whole vocabulary.
    """
    label = settings.label_col
    tokens = with_tokens(rows.select(label, settings.text_col), settings)
    stats = _term_events(tokens, label).groupBy(label, "term").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("doc").cast("long").alias("doc_freq"))
    order = Window.partitionBy(label).orderBy(F.desc("occurrences"), F.asc("term"))
    ranked = stats.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(label, "rank", "term", "occurrences", "doc_freq")


def vocabulary_estimate(rows: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS,
                        relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct kept terms against the feature width."""
    tokens = with_tokens(rows.select(settings.text_col), settings)
    terms = tokens.select(F.explode_outer("filtered_words").alias("term"))
    return terms.agg(F.approx_count_distinct("term", relative_sd).alias("approx_terms")).select(
        "approx_terms", F.lit(settings.num_features).alias("buckets"),
        (F.col("approx_terms") / F.lit(float(settings.num_features))).alias("terms_per_bucket"))


def fit_idf(train_rows: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> IDFModel:
    """IDF weights ln((N + 1) / (df + 1)) fitted on the given (training) rows."""
    hashed = with_term_counts(train_rows.select(settings.text_col), settings)
    return IDF(inputCol="rawFeatures", outputCol="features",
               minDocFreq=settings.min_doc_freq).fit(hashed)


def idf_table(spark: SparkSession, idf_model: IDFModel) -> DataFrame:
    """One row per bucket with document frequency, weight and the number of documents.

    The weight vector is model-sized (one value per bucket), not data-sized.
    """
    idf = idf_model.idf.toArray().tolist()
    doc_freq = [int(d) for d in idf_model.docFreq]
    n = int(idf_model.numDocs)
    rows = [(i, doc_freq[i], float(idf[i]), n) for i in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double, num_docs bigint")


def _weights_side(weights: DataFrame, num_features: int) -> DataFrame:
    return F.broadcast(weights) if num_features <= MAX_BROADCAST_BUCKETS else weights


def weighted_rows(hashed: DataFrame, weights: DataFrame,
                  settings: ClassifierSettings = DEFAULT_SETTINGS,
                  count_col: str = "count") -> DataFrame:
    """Multiplies bucket counts by their fitted weights; no length normalisation."""
    w = _weights_side(weights.select("bucket", "idf"), settings.num_features)
    return hashed.join(w, "bucket").withColumn("value", F.col(count_col) * F.col("idf")).drop("idf")


def bucket_collisions(train_rows: DataFrame, weights: DataFrame,
                      settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct training terms per bucket, the bucket's document frequency and first term.

    ``weights`` is the IDF table fitted on the same rows (see :func:`idf_table`);
    its document frequency is the bucket's.
    """
    tokens = with_tokens(train_rows.select(settings.text_col), settings)
    terms = (tokens.select(F.explode_outer("filtered_words").alias("term"))
             .filter(F.col("term").isNotNull()).distinct())
    bucketed = hashing_tf("one", "v", settings).transform(
        terms.withColumn("one", F.array("term")))
    per_bucket = bucketed.select(F.unwrap_udt("v")["indices"][0].alias("bucket"), "term").groupBy(
        "bucket").agg(F.count(F.lit(1)).alias("terms"), F.min("term").alias("first_term"))
    df_side = _weights_side(weights.select("bucket", "doc_freq"), settings.num_features)
    return per_bucket.join(df_side, "bucket").select(
        F.col("bucket").cast("int"), "terms", "doc_freq", "first_term")


def fit_label_index(train_rows: DataFrame,
                    settings: ClassifierSettings = DEFAULT_SETTINGS) -> StringIndexerModel:
    """Labels numbered from 0 by descending frequency, ties by label."""
    return StringIndexer(inputCol=settings.label_col, outputCol="label",
                         handleInvalid=settings.handle_invalid,
                         stringOrderType=settings.label_order).fit(
        train_rows.select(settings.label_col))


def label_index_table(spark: SparkSession, labels: list[str]) -> DataFrame:
    """(label_index, genre) rows of a fitted label index; as many rows as classes."""
    return spark.createDataFrame(list(enumerate(labels)), "label_index int, genre string")


def _labels_side(index: DataFrame, k: int) -> DataFrame:
    return F.broadcast(index) if k <= MAX_BROADCAST_LABELS else index


def label_index_with_counts(spark: SparkSession, train_rows: DataFrame,
                            settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The fitted label index joined with each label's training row count."""
    model = fit_label_index(train_rows, settings)
    label = settings.label_col
    index = label_index_table(spark, list(model.labels)).withColumnRenamed("genre", label)
    counts = train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    side = _labels_side(index, len(model.labels))
    return counts.join(side, label).select(label, "label_index", "train_rows")


def label_encode(spark: SparkSession, corpus: DataFrame, labels: list[str],
                 settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each distinct label value (NULL included) with its index; unknown and NULL get k."""
    label = settings.label_col
    k = len(labels)
    index = label_index_table(spark, labels).withColumnRenamed("genre", label)
    values = corpus.select(label).distinct()
    joined = values.join(_labels_side(index, k), label, "left")
    return joined.select(label, F.coalesce(F.col("label_index"), F.lit(k)).cast("double")
                         .alias("label"))
