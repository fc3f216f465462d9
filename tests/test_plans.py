"""Plan shapes that matter at scale, and results on skewed input."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from songsift.operators import features as X
from songsift.operators import profile as P
from songsift.plans import table_jobs as J
from songsift.settings import DEFAULT_SETTINGS as S


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = ["classify_batch", "feature_table", "term_doc_freq", "top_terms_per_genre",
        "duplicate_lyrics", "tfidf", "label_probabilities", "ranked_labels", "forest_score",
        "holdout_predictions", "token_counts", "hashed_tf"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_any_plan(spark, sf_small, name):
    plan = plan_of(getattr(J, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_request_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(J.classify_batch(spark, sf_small))
    assert "ReadSchema: struct<request_id:bigint,lyrics:string>" in plan


def test_aggregations_combine_before_shuffling(spark, sf_small):
    for name, key in (("term_doc_freq", "term"), ("duplicate_lyrics", "lyrics_md5"),
                      ("label_distribution", "genre")):
        plan = plan_of(getattr(J, name)(spark, sf_small))
        tree = plan.split("\n\n")[0]
        lines = tree.splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
        assert any("HashAggregate" in line for line in lines[exchange + 1:]), name
        assert f"hashpartitioning({key}" in plan, name


def test_weights_are_broadcast_and_top_terms_limited_early(spark, sf_small):
    assert "BroadcastHashJoin" in plan_of(J.tfidf(spark, sf_small))
    top = plan_of(J.top_terms_per_genre(spark, sf_small)).split("\n\n")[0]
    assert top.count("WindowGroupLimit") == 2


def test_request_dedup_shuffles_results_not_texts(spark, sf_small):
    plan = plan_of(J.classify_batch(spark, sf_small))
    dedup = [block for block in plan.split("\n\n")
             if "Exchange" in block and "hashpartitioning(request_id" in block]
    assert len(dedup) == 1
    assert "lyrics" not in dedup[0].split("Arguments")[0]


def test_hot_text_and_label_are_counted_exactly(spark):
    # Made-up corpus: one text and one label hold over a third of all rows.
    hot = [("pop", "love love tonight")] * 400
    rest = [(g, f"song {i} about {g}") for i, g in enumerate(["rock", "jazz", "blues"] * 200)]
    df = spark.createDataFrame(hot + rest, "genre string, lyrics string").repartition(7)
    tagged = df.withColumn("source", F.lit("a"))
    dup = P.duplicate_lyrics(tagged, "a", "b", S).collect()
    assert len(dup) == 1 and dup[0]["copies"] == 400 and dup[0]["distinct_genres"] == 1
    terms = {r["term"]: (r["doc_freq"], r["occurrences"]) for r in X.term_doc_freq(df, S).collect()}
    assert terms["love"] == (400, 800) and terms["tonight"] == (400, 400)
    assert terms["song"] == (600, 600)
    dist = {r["genre"]: r["rows"] for r in P.label_distribution(df).collect()}
    assert dist == {"pop": 400, "rock": 200, "jazz": 200, "blues": 200}
    top = X.top_terms_per_label(df, 1, S).filter("genre = 'pop'").first()
    assert (top["term"], top["occurrences"], top["doc_freq"]) == ("love", 800, 400)
