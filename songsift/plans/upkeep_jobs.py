"""Jobs that put a trained classifier to use on the corpus and tell when it needs retraining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songsift.operators import features as X
from songsift.operators import model as M
from songsift.operators import results as R
from songsift.plans import table_jobs as J
from songsift.plans.artefacts import fitted_model, model_location, trained_model
from songsift.plans.classify import classify
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings
from songsift.workspace import working_copy

S = DEFAULT_SETTINGS


def complete_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus with missing genres filled in by the classifier, marked as predicted."""
    return fill_missing_genres(J.corpus(spark, data_dir), trained_model(spark, data_dir, S))


def fill_missing_genres(songs: DataFrame, model, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``songs`` with the most probable genre where none is stored, and how probable it is.

    Only songs with lyrics but without a genre are scored. All others keep what is stored
    and have no probability.
    """
    label, text = F.col(settings.label_col), F.col(settings.text_col)
    lacking = label.isNull() & text.isNotNull()
    stored = songs.where(~lacking).withColumns({"predicted": F.lit(False), "probability": F.lit(None).cast("double")})
    labels = M.model_labels(model)
    scored = model.transform(songs.where(lacking).drop(settings.label_col)).withColumn(
        "ranked", R.ranked_pairs(labels, R.class_probabilities("probability", len(labels))))
    genre, probability = R.top_of(F.col("ranked"))
    # New names first: the scored frame has a vector called probability of its own.
    found = scored.withColumns({"found": genre, "sureness": probability})
    kept = [F.col("found").alias(c) if c == settings.label_col else F.col(c) for c in songs.columns]
    return stored.unionByName(found.select(
        *kept, F.lit(True).alias("predicted"), F.col("sureness").alias("probability")))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's requests are from the training rows, in words and in genres."""
    requests = J.accepted_requests(spark, data_dir)
    training = J.training_rows(spark, data_dir)
    scored = classify(J.deliveries(spark, data_dir), trained_model(spark, data_dir, S), S,
                      one_per_request=True, carry=("sent_at",)).where("error is null")
    return weekly_vocabulary(requests, training).join(weekly_genre_shift(scored, training), "week_start").select(
        "week_start", "requests", "token_free", "tokens", "unseen_share", "genre_shift")


def week_start(sent_at: str) -> Column:
    """The Monday, in UTC, of the week that a timestamp lies in."""
    day = F.floor(F.unix_seconds(F.col(sent_at).cast("timestamp")) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "week")


def weekly_vocabulary(requests: DataFrame, training: DataFrame,
                      settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per week: kept tokens, the share of them in no training row, and requests without any.

    Tokens are counted per week and term before they meet the training vocabulary, so the
    commonest terms are a row per week.
    """
    tokens = X.with_tokens(requests.select(week_start("sent_at").alias("week_start"), settings.text_col), settings)
    # A request without tokens is one row with a NULL term.
    counts = tokens.select("week_start", F.explode_outer("filtered_words").alias("term")).groupBy(
        "week_start", "term").agg(F.count("*").alias("n"))
    known = X.term_doc_freq(training, settings).select("term", F.lit(True).alias("known"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    word = F.col("term").isNotNull()
    weeks = counts.join(known, "term", "left").groupBy("week_start").agg(
        total(~word).alias("token_free"), total(word).alias("tokens"),
        total(word & F.col("known").isNull()).alias("unseen"))
    return weeks.withColumn("unseen_share", F.when(F.col("tokens") > 0, F.col("unseen") / F.col("tokens")))


def weekly_genre_shift(scored: DataFrame, training: DataFrame,
                       settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per week: requests, and how far their top genres are from the training mix (0 to 1)."""
    genres = training.groupBy(F.col(settings.label_col).alias("top_label")).agg(F.count("*").alias("rows"))
    mix = genres.select("top_label", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("trained"))
    # Written out: conditions of the joins below would otherwise move into the scoring and
    # repeat it for every genre.
    won = working_copy(scored.groupBy(week_start("sent_at").alias("week_start"), "top_label").agg(
        F.count("*").alias("won")), "weekly-genres")
    weeks = won.groupBy("week_start").agg(F.sum("won").alias("requests"))
    share = F.col("won") / F.col("requests")
    # Genres that win nothing in a week differ by their whole training share. These shares
    # add up to 1, less those of the genres that do win.
    differences = F.sum(F.abs(share - F.col("trained")) - F.col("trained"))
    return won.join(weeks, "week_start").join(mix, "top_label").groupBy("week_start", "requests").agg(
        F.greatest(F.lit(0.0), (1 + differences) / 2).alias("genre_shift"))


def term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashed bucket: its commonest training term, and how much the forest relies on it."""
    forest = M.forest_of(fitted_model(spark, data_dir, S))
    nodes = M.forest_nodes(spark, model_location(spark, data_dir))
    splits = nodes.where("feature is not null").groupBy(F.col("feature").alias("bucket")).agg(
        F.count("*").alias("splits"))
    # One number per bucket, whatever the size of the corpus.
    weights = forest.featureImportances
    importance = spark.createDataFrame(
        [(int(i), float(w)) for i, w in zip(weights.indices, weights.values)], "bucket int, importance double")
    return main_terms(J.training_rows(spark, data_dir)).join(splits, "bucket", "left").join(
        importance, "bucket", "left").select(
        "bucket", "main_term", F.coalesce("splits", F.lit(0)).alias("splits"),
        F.coalesce("importance", F.lit(0.0)).alias("importance"))


def main_terms(training: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per bucket that holds a training term, the one in most rows, or the first of several."""
    terms = X.term_doc_freq(training, settings).withColumn("one", F.array("term"))
    return X.hashing_tf("one", "v", settings).transform(terms).groupBy(
        F.unwrap_udt("v")["indices"][0].alias("bucket")).agg(
        F.min(F.struct(-F.col("doc_freq"), F.col("term").alias("term")))["term"].alias("main_term"))
