"""Confidence curves, explanations and suspect labels against plain versions on made-up songs."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from songsift.functions.text import hashing_tf
from songsift.operators import label_review, model
from songsift.operators.calibration import fit_confidence, with_confidence
from songsift.operators.explanations import explain_requests
from songsift.operators.label_review import out_of_fold_scores, suspect_labels
from songsift.operators.model import fit_classifier, model_labels, saved_forest_nodes
from songsift.plans.classify import classify
from songsift.plans.review_jobs import identified_songs
from songsift.settings import DEFAULT_SETTINGS
from songsift.sources.models import save_model

# Few buckets, so that words share them.
SMALL = replace(DEFAULT_SETTINGS, num_trees=12, max_depth=4, num_features=40)
WORDS = {"rock": "riot amp steel thunder smoke".split(), "soul": "lover church sister lord darling".split(),
         "jazz": "sax midnight cellar brass swing".split()}
COMMON = "river moon street rain window summer letter".split()


def made_up_songs(n=90, seed=5):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[genre] + COMMON, k=draw.randint(3, 14))), genre)
            for i, genre in enumerate(draw.choices(list(WORDS), [5, 3, 2], k=n))]


def plain_curve(points):
    """Least-squares rising curve by its max-min formula."""
    xs = sorted({x for x, _ in points})
    ys = [[y for x, y in points if x == at] for at in xs]

    def mean(a, b):
        part = [y for group in ys[a:b + 1] for y in group]
        return sum(part) / len(part)

    last = len(xs)
    return xs, [max(min(mean(a, b) for b in range(i, last)) for a in range(i + 1)) for i in range(last)]


def test_confidence_is_the_best_rising_curve(spark):
    draw = random.Random(3)
    points = [(round(x, 2), draw.random() < x) for x in (draw.random() for _ in range(150))]
    predictions = spark.createDataFrame(
        [("soul" if y else None, "soul", x) for x, y in points], "genre string, predicted_genre string, probability double")
    curve = fit_confidence(predictions)
    asked = [0.0, 1.0, *(x + 0.003 for x, _ in points), *(x for x, _ in points)]
    results = spark.createDataFrame([(x,) for x in [*asked, None]], "top_probability double")
    got = {r[0]: r[1] for r in with_confidence(results, curve).collect()}
    assert got.pop(None) is None
    xs, ys = plain_curve(points)
    assert got == pytest.approx({x: float(np.interp(x, xs, ys)) for x in asked}, abs=1e-9)
    assert sum(got[x] for x, _ in points) / len(points) == pytest.approx(sum(y for _, y in points) / len(points))


def test_no_predictions_give_no_confidence(spark):
    empty = spark.createDataFrame([], "genre string, predicted_genre string, probability double")
    curve = fit_confidence(empty)
    results = spark.createDataFrame([(0.5,)], "top_probability double")
    assert curve is None and with_confidence(results, curve).first()["confidence"] is None


def plain_explanation(nodes, label, features, words, bucket_of):
    """Walks one request through every tree."""
    base, credit = 0.0, defaultdict(float)
    for tree in nodes.values():
        node = tree[0]

        def share(n):
            return n["impurityStats"][label] / sum(n["impurityStats"])

        base += share(node) / len(nodes)
        while node["leftChild"] >= 0:
            bucket = node["split"]["featureIndex"]
            left = features[bucket] <= node["split"]["leftCategoriesOrThreshold"][0]
            child = tree[node["leftChild"] if left else node["rightChild"]]
            credit[bucket] += (share(child) - share(node)) / len(nodes)
            node = child
    named = {}
    for word, _ in sorted(Counter(words).items(), key=lambda x: (-x[1], x[0])):
        if bucket_of(word) in credit:
            named.setdefault(bucket_of(word), word)
    return base, {w: credit[b] for b, w in named.items()}, sum(c for b, c in credit.items() if b not in named)


def test_explanations_follow_the_trees(spark, scratch):
    model = fit_classifier(spark, spark.createDataFrame(made_up_songs(), "id int, lyrics string, genre string"), SMALL)
    path = os.path.join(scratch, "model")
    save_model(model, path)
    texts = [t for _, t, _ in made_up_songs(40, seed=8)] + [None, "", "the and", "...", "RIOT riot Moon", "riot riot moon"]
    rows = [(i, t) for i, t in enumerate(texts)]
    requests = spark.createDataFrame(rows + rows[::3], "request_id long, lyrics string")  # with replays
    got = {r["request_id"]: r for r in explain_requests(requests, model, path, SMALL).collect()}
    assert explain_requests(requests, model, path, SMALL).count() == len(got) == len(texts) - 2

    nodes = defaultdict(dict)
    for r in saved_forest_nodes(spark, path).collect():
        nodes[r["treeID"]][r["nodeData"]["id"]] = r["nodeData"]
    bucket_of = hashing_tf("a", "b", SMALL).indexOf
    tops = {r["request_id"]: r for r in classify(requests, model, SMALL, one_per_request=True).collect()}
    for r in model.transform(requests.where("lyrics != ''").distinct()).collect():
        found, top = got[r["request_id"]], tops[r["request_id"]]
        assert tuple(found[1:3]) == (top["top_label"], top["top_probability"])
        base, words, absent = plain_explanation(
            nodes, model_labels(model).index(found["top_label"]), r["features"].toArray(), r["filtered_words"], bucket_of)
        assert (found["base"], found["absent"]) == pytest.approx((base, absent), abs=1e-12)
        assert found["words"] == pytest.approx(words, abs=1e-12)
        assert found["base"] + found["absent"] + sum(found["words"].values()) == pytest.approx(found["top_probability"])
    assert got[len(texts) - 1][1:] == got[len(texts) - 2][1:]
    assert got[40 + 2]["words"] == {}
    assert explain_requests(requests.limit(0), model, path, SMALL).count() == 0


def test_labels_without_other_texts_arent_judged(spark):
    schema = "id int, lyrics string, genre string"
    rows = suspect_labels(spark.createDataFrame([(1, "a b", "x"), (2, "a b", "y")], schema), ("id",), SMALL).collect()
    assert [tuple(r)[2:] for r in rows] == [(None, None, False)] * 2
    assert suspect_labels(spark.createDataFrame([], schema), ("id",), SMALL).count() == 0
    # A genre that only one text has is unknown to the model that scores it.
    lone = [*made_up_songs(30), (99, "polka polka", "polka")]
    scores = {r["id"]: r for r in out_of_fold_scores(spark.createDataFrame(lone, schema), ("id",), SMALL).collect()}
    assert scores[99]["probabilities"]["polka"] == 0 and scores[99]["likely"] in WORDS


def test_songs_are_usable_and_submitted_once(spark):
    a = spark.createDataFrame([(1, "x", "la", "t", "2001", "pop"), (2, "x", "la", "t", "2001", None)],
                              "entry_id long, artist_name string, lyrics string, track_name string, release_date string, "
                              "genre string")
    b = spark.createDataFrame([(1, "la", "pop"), (1, "la", "pop"), (2, "la", "N/A"), (3, "", "pop"), (4, "la", "pop")],
                              "submission_id long, lyrics string, genre string")
    songs = identified_songs({"lyric_corpus_a": a, "lyric_corpus_b": b})
    assert sorted((r["source"], r["song_id"]) for r in songs.collect()) == [
        ("lyric_corpus_a", 1), ("lyric_corpus_b", 1), ("lyric_corpus_b", 4)]


def test_many_songs_are_reviewed_with_one_forest_at_a_time(spark, monkeypatch):
    songs = spark.createDataFrame(made_up_songs(), "id long, lyrics string, genre string")
    pools, pool = [], label_review.ThreadPool
    monkeypatch.setattr(label_review, "ThreadPool", lambda n: pools.append(n) or pool(n))
    few = out_of_fold_scores(songs, ("id",), SMALL).orderBy("id").collect()
    monkeypatch.setattr(model, "SIDE_BY_SIDE_BYTES", 4 * 40 * 90)
    many = out_of_fold_scores(songs, ("id",), SMALL).orderBy("id").collect()
    assert pools == [3, 1] and [r["id"] for r in few] == [r["id"] for r in many]
    assert [r["likely"] for r in few] == [r["likely"] for r in many]
