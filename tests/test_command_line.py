"""The command-line entry runs the jobs on a data folder."""

import glob
import json
import os

from songsift.__main__ import main


def test_build_then_classify(spark, sf_small, scratch):
    merged, model, out = (os.path.join(scratch, n) for n in ("merged", "model", "results"))
    assert main(["build", "--data", sf_small, "--merged", merged, "--model", model]) == 0
    assert os.path.exists(os.path.join(merged, "_SUCCESS"))
    assert main(["classify", "--data", sf_small, "--model", model, "--out", out]) == 0
    lines = [json.loads(line) for f in glob.glob(os.path.join(out, "part-*")) for line in open(f)]
    ids = [line["request_id"] for line in lines]
    assert len(ids) == len(set(ids)) == spark.read.parquet(
        f"{sf_small}/classify_requests.parquet").select("request_id").distinct().count()
    assert all(("error" in line["result"]) or abs(sum(line["result"].values()) - 1) < 1e-9
               for line in lines)


def test_stream_once(spark, sf_small, scratch):
    merged, model = os.path.join(scratch, "merged"), os.path.join(scratch, "model")
    assert main(["build", "--data", sf_small, "--merged", merged, "--model", model]) == 0
    landing = os.path.join(scratch, "landing")
    spark.read.parquet(f"{sf_small}/classify_requests.parquet").write.parquet(landing)
    sink = os.path.join(scratch, "sink")
    assert main(["stream", "--landing", landing, "--model", model, "--sink", sink,
                 "--checkpoint", os.path.join(scratch, "ckpt"), "--once"]) == 0
    # Labels differing only in case ("Country", "country") need the declared schema.
    from songsift.streaming.requests import read_classify_sink
    assert read_classify_sink(spark, sink).count() == spark.read.parquet(landing).select(
        "request_id").distinct().count()


def test_train_from_csv_sources_with_settings(spark, sf_small, scratch):
    from songsift.operators.model import forest_of
    from songsift.sources.csv import write_csv
    from songsift.sources.models import load_model
    from songsift.sources.tables import read_sources

    paths = []
    for name, table in read_sources(spark, sf_small).items():
        paths.append(os.path.join(scratch, name))
        write_csv(table, paths[-1])
    merged, model = os.path.join(scratch, "merged"), os.path.join(scratch, "model")
    assert main(["merge", "--csv", *paths, "--out", merged]) == 0
    assert main(["train", "--csv", *paths, "--model", model, "--num-trees", "5",
                 "--forest-sample-fraction", "0.5"]) == 0
    assert forest_of(load_model(model)).getNumTrees == 5
