"""Jobs follow the tables as they are now, and fail or report where inputs are wrong."""

import os

import pytest

from songsift.plans import table_jobs as J
from songsift.sources.tables import read_sources


def _copy(spark, source, target, keep=lambda name, df: df):
    for name, df in {**read_sources(spark, source), "classify_requests": spark.read.parquet(
            f"{source}/classify_requests.parquet")}.items():
        keep(name, df).write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_fits_see_changed_tables(spark, sf_small, scratch):
    folder = _copy(spark, sf_small, scratch)
    J.train_and_evaluate(spark, folder)
    before = J.idf_fit(spark, folder).first()["num_docs"]
    _copy(spark, sf_small, scratch, lambda name, df: df.limit(20))
    rows = J.training_rows(spark, folder).count()
    assert rows < before and J.idf_fit(spark, folder).first()["num_docs"] == rows
    settings = {r["setting"]: r["value"] for r in J.classifier_fit(spark, folder).collect()}
    assert settings["num_docs"] == str(rows)


def test_missing_columns_are_named_with_their_source(spark, sf_small, scratch):
    folder = _copy(spark, sf_small, scratch, lambda name, df: df.drop("genre", "track_name")
                   if name == "lyric_corpus_b" else df)
    with pytest.raises(Exception, match="(?s)lyric_corpus_b.*") as error:
        J.require_columns(spark, folder)
    assert "genre" in str(error.value) and "track_name" in str(error.value)


def test_rejects_table_holds_each_rejected_request_once(spark, sf_small, scratch):
    checks = J.reject_empty_text(spark, sf_small).collect()
    rejects = spark.read.parquet(J.rejects_location(spark, sf_small))
    assert rejects.columns == ["request_id", "sent_at", "received_at", "channel", "lyrics"]
    assert sorted(r["request_id"] for r in rejects.collect()) == sorted(
        r["request_id"] for r in checks if not r["accepted"])


def test_no_plan_deals_texts_out_by_turns(spark, sf_small):
    for job in (J.text_length, J.row_counts, J.duplicate_lyrics):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "RoundRobin" not in plan


def test_dates_stay_text_in_inferred_csv(spark, scratch):
    from songsift.sources.csv import read_csv_inferred, write_csv

    path = os.path.join(scratch, "dates")
    write_csv(spark.createDataFrame([("2019-05-01",), ("2020-01-31",)], "released string"), path)
    assert read_csv_inferred(spark, path).dtypes == [("released", "string")]
