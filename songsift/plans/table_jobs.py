"""Every job as a function of (spark, data_dir), reading the lyric tables in ``data_dir``.

Artefacts (merged CSV, models, JSON lines, rejects) go to the shared folder named
by the session's ``spark.checkpoint.dir``. The jobs are grouped as the data flows:
sources and corpus shaping, profiles, text features, model, and result shaping.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songsift.functions.text import UNICODE_GAP_PATTERN, char_count, lowercase, missing_text
from songsift.operators import corpus as C
from songsift.operators import features as X
from songsift.operators import model as M
from songsift.operators import profile as P
from songsift.operators import results as R
from songsift.plans import jobs
from songsift.plans.artefacts import (
    fitted_model, model_location, remember_model, trained_model, training_corpus,
)
from songsift.plans.classify import classify, score_requests
from songsift.sources import csv as csvio
from songsift.sources.json_results import read_json_lines, write_json_lines
from songsift.sources.models import load_model, save_model
from songsift.sources.tables import CORPUS_A, CORPUS_B, read_requests, read_sources, read_table
from songsift.workspace import artefact_dir
from songsift.settings import DEFAULT_SETTINGS

S = DEFAULT_SETTINGS


# --- inputs shared by the jobs -------------------------------------------------------------

def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus in stored order (for order-sensitive work such as seeded draws)."""
    return C.merged_corpus(read_sources(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus of both sources."""
    return merged(spark, data_dir)


def tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus with a ``source`` column naming each row's table."""
    return C.merged_corpus(read_sources(spark, data_dir), tag_source=True)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the merged corpus with the keyed ``is_train`` flag."""
    return C.keyed_split(corpus(spark, data_dir), S)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training side of the keyed split."""
    return split(spark, data_dir).filter("is_train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out side of the keyed split."""
    return split(spark, data_dir).filter(~F.col("is_train"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered request, replays included.

    Replays are identical copies, so jobs compute their small per-request result
    first and de-duplicate that by request id: the shuffle then moves a few
    numbers per request instead of its full text.
    """
    return read_requests(spark, data_dir)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id, text included (for callers that need the text itself)."""
    return C.distinct_requests(deliveries(spark, data_dir))


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests whose text is present and non-empty."""
    return requests(spark, data_dir).filter(~missing_text(F.col("lyrics")))


def _accepted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose text is present and non-empty, replays included."""
    return deliveries(spark, data_dir).filter(~missing_text(F.col("lyrics")))


# --- sources, validation and corpus shaping -----------------------------------------------

def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and required column, that it is present; fails naming any that is missing."""
    sources = read_sources(spark, data_dir)
    C.check_required_columns(sources)
    return C.require_columns(spark, sources)


def schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared types of each required column in both sources, and the common target type."""
    src = read_sources(spark, data_dir)
    return C.schema_conflicts(spark, src[CORPUS_A], src[CORPUS_B])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's five required columns as text, tagged with the source; values unchanged."""
    return C.union_sources([C.project_columns(df, source=name)
                            for name, df in read_sources(spark, data_dir).items()])


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both projected sources appended by column name, every row kept."""
    return C.union_sources([C.project_columns(df) for df in read_sources(spark, data_dir).values()])


def merge_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged corpus: validated, aligned, null markers removed, written as lossless CSV, read back."""
    out = artefact_dir(spark, data_dir, "merged_corpus")
    sources = read_sources(spark, data_dir)
    return jobs.merge_corpora(spark, sources, out).corpus


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged corpus written as headed CSV (replacing earlier files) and read back."""
    out = artefact_dir(spark, data_dir, "csv_write")
    csvio.write_csv(corpus(spark, data_dir), out, mode="overwrite")
    return csvio.read_merged_csv(spark, out)


def csv_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged corpus read back from CSV with types inferred from the files."""
    out = artefact_dir(spark, data_dir, "csv_infer_scan")
    csvio.write_csv(corpus(spark, data_dir), out, mode="overwrite")
    return csvio.read_csv_inferred(spark, out)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable merged rows with their keyed (md5 of the lyrics) train/test side."""
    return split(spark, data_dir)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side sizes of a seeded random 0.8/0.2 split of the usable rows."""
    return C.random_split_sizes(merged(spark, data_dir), seed=42, train_weight=0.8)


def reject_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected requests; the rejected ones are also written to their own table."""
    C.write_rejects(deliveries(spark, data_dir), rejects_location(spark, data_dir))
    return C.reject_empty_text(deliveries(spark, data_dir))


def rejects_location(spark: SparkSession, data_dir: str) -> str:
    """Where the rejected requests of ``data_dir`` are written."""
    return artefact_dir(spark, data_dir, "rejected_requests")


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request, its error message or a result flag, never both."""
    return C.distinct_results(deliveries(spark, data_dir).select(
        "request_id", C.request_error(F.col("lyrics")).alias("error"),
        (~missing_text(F.col("lyrics"))).alias("has_result")))


# --- profiles -----------------------------------------------------------------------------

def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows and usable rows on each side of the keyed split, in one pass."""
    return P.row_counts(corpus(spark, data_dir), S)


def training_input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows that training drops, by reason, and the rows it keeps."""
    return P.training_input_rejects(corpus(spark, data_dir), S)


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows per genre on each side of the keyed split."""
    return P.split_label_balance(split(spark, data_dir))


def distinct_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct genre values, a missing genre counted once."""
    return P.distinct_label_count(merged(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null genre values."""
    return P.distinct_labels(merged(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null genre with a unique rank, most rows first."""
    return P.label_distribution(merged(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres spelt several ways that differ only in case or edge white space."""
    return P.label_variants(merged(spark, data_dir))


def genre_distribution_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and genre, with the genre's share of its source."""
    return P.genre_distribution_by_source(tagged(spark, data_dir))


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source string column, values equal to a null marker and NULL values."""
    return P.null_marker_counts(read_sources(spark, data_dir))


def duplicate_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyrics stored more than once, with copies per source and distinct genres."""
    return P.duplicate_lyrics(tagged(spark, data_dir), CORPUS_A, CORPUS_B, S)


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of always answering the most frequent training genre."""
    return P.majority_baseline(split(spark, data_dir))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points of each distinct request's text."""
    return C.distinct_results(deliveries(spark, data_dir).select(
        "request_id", char_count(F.col("lyrics")).cast("int").alias("n_chars")))


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 and exact maximum of request text lengths."""
    return P.text_length_quantiles(text_length(spark, data_dir))


# --- text features ------------------------------------------------------------------------

def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research-corpus lyrics lower-cased (Unicode, nothing else changed)."""
    a = read_table(spark, data_dir, CORPUS_A)
    return a.select("entry_id", lowercase(F.col("lyrics")).alias("lyrics"))


def _corpus_a_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and lyrics of the research corpus."""
    return read_table(spark, data_dir, CORPUS_A).select("entry_id", "lyrics")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each research-corpus lyric, with positions."""
    a = _corpus_a_text(spark, data_dir).filter(F.col("lyrics").isNotNull())
    return X.token_rows(X.with_tokens(a, S, kept=None), "entry_id", "words")


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens under the Unicode-aware word pattern (accents and other scripts kept)."""
    a = _corpus_a_text(spark, data_dir).filter(F.col("lyrics").isNotNull())
    tokens = X.with_tokens(a, S, pattern=UNICODE_GAP_PATTERN, kept=None)
    return X.token_rows(tokens, "entry_id", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens left after English stop words, with positions among the kept tokens."""
    a = _corpus_a_text(spark, data_dir).filter(F.col("lyrics").isNotNull())
    return X.token_rows(X.with_tokens(a, S), "entry_id", "filtered_words")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per research-corpus lyric: tokens, kept tokens and distinct kept tokens."""
    counts = X.token_counts(_corpus_a_text(spark, data_dir), "entry_id", S)
    return counts.select("entry_id", *[F.col(c).cast("int").alias(c)
                                       for c in ("n_tokens", "n_kept", "n_distinct_kept")])


def token_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests whose text keeps no token, scored as an all-zero input."""
    tokens = X.with_tokens(_accepted_deliveries(spark, data_dir).select("request_id", "lyrics"), S)
    return C.distinct_results(tokens.filter(F.size("filtered_words") == 0).select(
        "request_id", F.size("words").cast("int").alias("n_tokens"),
        char_count(F.col("lyrics")).cast("int").alias("n_chars")))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-token counts per research-corpus lyric and hashed bucket."""
    return X.hashed_tf_rows(_corpus_a_text(spark, data_dir), "entry_id", S)


def term_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms of the training rows with document frequency and occurrences."""
    return X.term_doc_freq(training_rows(spark, data_dir), S)


def top_terms_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent kept terms of each training genre."""
    return X.top_terms_per_label(training_rows(spark, data_dir), 10, S)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept terms of the usable rows against the feature width."""
    return X.vocabulary_estimate(C.usable_rows(corpus(spark, data_dir), S), S)


def _idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF weights fitted on the training rows as they are now."""
    return X.idf_table(spark, X.fit_idf(training_rows(spark, data_dir), S))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF weights per hashed bucket, fitted on the training rows."""
    return _idf(spark, data_dir)


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training terms per bucket, its document frequency and first term."""
    return X.bucket_collisions(training_rows(spark, data_dir), _idf(spark, data_dir), S)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research-corpus bucket counts weighted by the training IDF."""
    hashed = X.hashed_tf_rows(_corpus_a_text(spark, data_dir), "entry_id", S)
    return X.weighted_rows(hashed, _idf(spark, data_dir), S).select("entry_id", "bucket", "value")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF rows of every accepted distinct request: the model's input features."""
    texts = _accepted_deliveries(spark, data_dir).select("request_id", "lyrics")
    hashed = X.hashed_tf_rows(texts, "request_id", S, one_per_id=True).withColumnRenamed("count", "tf")
    weighted = X.weighted_rows(hashed, _idf(spark, data_dir), S, count_col="tf")
    return weighted.select("request_id", "bucket", "tf", "value")


def label_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training genres numbered by descending frequency, with their row counts."""
    return X.label_index_with_counts(spark, training_rows(spark, data_dir), S)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct genre value with its label index (k for unseen or missing)."""
    labels = list(X.fit_label_index(training_rows(spark, data_dir), S).labels)
    return X.label_encode(spark, corpus(spark, data_dir), labels, S)


# --- model --------------------------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile labels, split by key, fit the classifier, score the hold-out, save the model."""
    path = model_location(spark, data_dir)
    result = jobs.train_and_evaluate(spark, training_corpus(spark, data_dir), path, S)
    remember_model(spark, path, result.model)
    return result.report


def build_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged corpus and the model only where absent; reuse complete ones."""
    base = artefact_dir(spark, data_dir, "build")
    return jobs.build_if_missing(spark, read_sources(spark, data_dir), f"{base}/merged_corpus",
                                 f"{base}/model", S)


def classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setting of the fitted six-stage classifier."""
    return M.classifier_settings(spark, fitted_model(spark, data_dir, S))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node and leaf counts of each tree of the fitted forest."""
    return M.forest_summary(spark, fitted_model(spark, data_dir, S))


def forest_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the saved forest, for auditing scores by walking the trees."""
    trained_model(spark, data_dir, S)
    return M.forest_nodes(spark, model_location(spark, data_dir))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label list of the model after saving it (replacing an earlier save) and reloading it."""
    path = artefact_dir(spark, data_dir, "model_save")
    save_model(trained_model(spark, data_dir, S), path, overwrite=True)
    labels = M.model_labels(load_model(path))
    return spark.createDataFrame(list(enumerate(labels)), "label_index int, label string")


def model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-to-genre list of the saved model's label stage."""
    trained_model(spark, data_dir, S)
    model = load_model(model_location(spark, data_dir))
    return X.label_index_table(spark, M.model_labels(model))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the reloaded saved model."""
    trained_model(spark, data_dir, S)
    model = load_model(model_location(spark, data_dir))
    return M.accuracy(model, test_rows(spark, data_dir), S).select("test_rows", "accuracy")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows, correct predictions and their share."""
    return M.accuracy(trained_model(spark, data_dir, S), test_rows(spark, data_dir), S)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hold-out song with its true and predicted genre and the prediction's probability."""
    model = trained_model(spark, data_dir, S)
    labels = M.model_labels(model)
    scored = model.transform(test_rows(spark, data_dir).select(
        "artist_name", "track_name", "genre", "lyrics"))
    index = F.col("prediction").cast("int")
    return scored.select(
        "artist_name", "track_name", "genre",
        F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1).alias("predicted_genre"),
        F.element_at(vector_to_array("probability"), index + 1).alias("probability"))


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw votes, probabilities and predicted index of every accepted distinct request."""
    model = trained_model(spark, data_dir, S)
    scored = model.transform(_accepted_deliveries(spark, data_dir).select("request_id", "lyrics"))
    return C.distinct_results(scored.select("request_id", *M.score_arrays(scored)))


def holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows per true genre and predicted genre (a confusion matrix in long form)."""
    predictions = holdout_predictions(spark, data_dir)
    return predictions.groupBy("genre", "predicted_genre").agg(F.count(F.lit(1)).alias("rows"))


def holdout_accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows, correct predictions and accuracy per source corpus."""
    model = trained_model(spark, data_dir, S)
    test = C.keyed_split(tagged(spark, data_dir), S).filter(~F.col("is_train"))
    scored = model.transform(test.select("source", "genre", "lyrics"))
    hit = F.col("label") == F.col("prediction")
    return scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(hit).alias("correct_rows")).withColumn(
        "accuracy", F.col("correct_rows") / F.col("test_rows"))


# --- scoring and result shaping -----------------------------------------------------------

def classify_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request: error, or probabilities per genre and the top genre."""
    return classify(deliveries(spark, data_dir), trained_model(spark, data_dir, S), S,
                    one_per_request=True)


def json_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request, its result as one JSON object, written as JSON lines."""
    results = classify(deliveries(spark, data_dir), trained_model(spark, data_dir, S), S,
                       with_json=True, one_per_request=True).select("request_id", "json")
    path = artefact_dir(spark, data_dir, "json_results")
    write_json_lines(results, path)
    return read_json_lines(spark, path)


def predicted_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests won by each genre, with shares."""
    results = classify_batch(spark, data_dir).filter(F.col("error").isNull())
    counts = results.groupBy("top_label").agg(F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy()))


def _long_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored distinct request and training genre, its probability."""
    model = trained_model(spark, data_dir, S)
    labels = M.model_labels(model)
    scored = score_requests(deliveries(spark, data_dir), model, S).filter(F.col("error").isNull())
    return R.long_form(C.distinct_results(scored), "request_id", labels, "p")


def label_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored request and training genre, its probability (long form)."""
    return _long_probabilities(spark, data_dir)


def top_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request, the most probable genre and its probability."""
    return classify_batch(spark, data_dir).select("request_id", "top_label", "top_probability")


def ranked_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored request, all training genres ranked by probability."""
    model = trained_model(spark, data_dir, S)
    labels = M.model_labels(model)
    scored = score_requests(deliveries(spark, data_dir), model, S).filter(F.col("error").isNull())
    scored = C.distinct_results(scored.select("request_id", "p"))
    ranked = scored.select("request_id", R.ranked_pairs(labels, F.col("p")).alias("ranked"))
    return R.ranked_rows(ranked, "request_id", "ranked")


def percent_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored request and genre, a two-decimal percentage and a caption."""
    return R.percent_rows(_long_probabilities(spark, data_dir), "request_id")
