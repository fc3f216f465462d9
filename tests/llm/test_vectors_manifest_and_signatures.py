"""Clustering, manifest and SuperMinHash against plain versions, on small rows made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from songsift.llm import clustering, manifest, minhash
from songsift.llm.key_filter import likely_rows
from tests.llm import brute_force
from tests.llm.test_corpus_operators import made_up_documents


def made_up_vectors():
    random.seed(4)
    centres = [[random.uniform(-1, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [x + random.gauss(0, 0.3) for x in centres[i % 4]]) for i in range(300)]
    rows += [(i, [0.25] * 5) for i in range(300, 330)] + [(2**53 + 1, [0.5] * 5)]  # ties, and an id too long for a float
    return rows + [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]),
                   (404, [math.nan] * 5), (405, [math.inf] * 5), (406, [1e300] * 5)]


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 0), (500, 2)])
def test_clusters(spark, k, rounds):
    rows = spark.createDataFrame(made_up_vectors(), "id long, v array<double>").withColumn("cluster", F.lit("x"))
    found = clustering.cluster_vectors(clustering.whole_vectors(rows.repartition(3), "id", "v", 1024, 5), 5, k, rounds)
    usable = [r for r in made_up_vectors() if r[0] != 406]  # too large to be squared in 64 bits
    expected, centroids = brute_force.clusters(usable, k, rounds, width=5)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in found.vectors.collect()}
    assert got == expected and found.centroids == centroids
    assert found.sizes == [sum(c == n for c, _ in got.values()) for n in range(len(centroids))]
    assert found.inertia == [sum(d for c, d in got.values() if c == n) for n in range(len(centroids))]


def test_clusters_of_rows_without_ids_of_copies_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, [1, 2]), (2**53 + 1, [1, 2]), (5, [9, 9]), (5, [9, 9])], "id long, v array<long>")
    found = clustering.cluster_vectors(rows, 2, k=3)
    assert sorted((str(r["id"]), r["distance"]) for r in found.vectors.collect()) == [
        ("5", 0), ("5", 0), (str(2**53 + 1), 0), ("None", 0)]
    # Both copies of one vector are first centroids; the second of them gets nothing.
    assert sorted(found.sizes) == [0, 2, 2] and found.inertia == [0, 0, 0]
    nothing = clustering.cluster_vectors(rows.where("false"), 2)
    assert nothing.vectors.columns == ["id", "cluster", "distance"] and nothing.vectors.count() == 0


def test_bounds_spare_most_comparisons_of_separate_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (40, 32))
    vectors = (centroids[rng.integers(0, 40, 2000)] + rng.integers(-300, 300, (2000, 32))).astype(np.int64)
    axes = np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1][:, :8]
    leading, residual = clustering.split_off(vectors, axes)
    cluster, distance, measured = clustering.nearest(vectors, leading, residual, centroids, axes)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert measured < 3 * len(vectors)


def manifest_rows():
    rows = [(i, "b", f"text {i}") for i in range(100)] + [(i, "a", None) for i in range(200, 209)]
    return rows + [(300, None, ""), (301, "é", "lone"), (302, "", "empty name"), (303, "a b", "né"), (304, "a b", "-")]


@pytest.mark.parametrize("height", [1, 2, 4])
def test_manifest(spark, height):
    rows = spark.createDataFrame(manifest_rows(), "doc_id long, lang string, text string").withColumn(
        "tree", F.lit("clash")).repartition(5)
    leaves = rows.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text")))
    proven = manifest.prove_leaves(leaves, "lang", "doc_id", carry=("tree", "text"), height=height)
    found = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], list(zip(r["before"], r["after"])))
             for r in proven.collect()}
    assert found == brute_force.manifest([(i, g, (i, g, t)) for i, g, t in manifest_rows()])
    folded = proven.select(manifest.folded("leaf").alias("a"), "root", manifest.siblings().alias("s"), "before", "after")
    assert all(r["a"] == r["root"] and r["s"] == "".join(map("".join, zip(r["before"], r["after"])))
               for r in folded.collect())


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.createDataFrame(manifest_rows(), "doc_id long, lang string, text string")
    fields = F.col("doc_id"), F.col("lang")
    changed = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    leaves = rows.select("*", manifest.leaf(*fields, F.col("text")).alias("leaf"), manifest.leaf(*fields, changed).alias("now"))
    proven = manifest.prove_leaves(leaves, "lang", "doc_id", carry=("now",))
    assert [r["doc_id"] for r in proven.where(manifest.folded("now") != F.col("root")).collect()] == [7]


def test_manifest_of_one_row_of_none_and_of_copies(spark):
    rows = spark.createDataFrame([(1, "a", "x")] * 20 + [(None, "a", "y")], "doc_id long, lang string, leaf string")
    assert manifest.prove_leaves(rows.where("false"), "lang", "doc_id").count() == 0
    one = manifest.prove_leaves(rows.where("doc_id is null"), "lang", "doc_id").first()
    assert (one["leaf"], one["subroot"], one["root"], one["before"]) == ("y", "y", "y", [])
    digests = rows.withColumn("leaf", F.sha2("leaf", 256))
    copies = manifest.prove_leaves(digests, "lang", "doc_id")
    assert copies.count() == 21 and copies.where(manifest.folded("leaf") != F.col("root")).count() == 0


def test_every_node_has_a_place_of_its_own_and_halves_lie_together():
    for levels in range(1, 6):
        places = np.concatenate(manifest.layout(levels))
        assert sorted(places) == list(range(len(places)))
    # The upper two of four levels come first, then each subtree of two levels.
    assert sorted(np.concatenate(manifest.layout(4)[:2])) == list(range(9))
    depth_2, depth_3 = manifest.layout(4)[2:]
    assert all(list(depth_3[8 * i:8 * i + 8]) == [p + 1 + j for j in range(8)] for i, p in enumerate(depth_2))


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(2)
    errors = []
    for n, shared in ((3000, 2400), (400, 300), (60, 30), (9, 6)):
        for _ in range(30):
            pool = rng.integers(0, 1 << 63, 2 * n - shared).astype(np.uint64)
            a, b = (minhash.super_min_hash(s) for s in (pool[:n], pool[n - shared:]))
            errors.append((a == b).mean() - shared / (2 * n - shared))
    size = minhash.BANDS * minhash.ROWS
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 1.1 * math.sqrt(0.25 / size)
    # Parts of a large set and its order don't matter.
    large = rng.integers(0, 1 << 63, 40_000).astype(np.uint64)
    assert (minhash.super_min_hash(large) == minhash.super_min_hash(large[::-1])).all()


def test_a_signature_place_holds_the_lowest_rank_of_plain_shuffles():
    """The same draws, dealt out element by element."""
    shingles, size = np.random.default_rng(3).integers(0, 1 << 63, 12).astype(np.uint64), 40
    expected = [2**64 - 1] * size
    for shingle in shingles:
        order, state = list(range(size)), np.array([shingle])
        for rank in range(size):
            state = state + minhash._STEP
            bits = minhash._random(state)
            other = rank + ((int(bits[0]) >> 32) * (size - rank) >> 32)
            order[rank], order[other] = order[other], order[rank]
            value = rank << 48 | int(minhash._random(bits)[0]) >> 16
            expected[order[rank]] = min(expected[order[rank]], value)
    assert minhash.super_min_hash(shingles, size).tolist() == expected


@pytest.mark.parametrize("task_shingles", [minhash.TASK_SHINGLES, 2000])
def test_min_hash_groups(spark, monkeypatch, task_shingles):
    documents = spark.createDataFrame(made_up_documents(), "doc_id long, text string").withColumn("key", F.lit(1))
    monkeypatch.setattr(minhash, "TASK_SHINGLES", task_shingles)
    found = minhash.group_near_duplicates(documents, similarity=(85, 100)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == \
        brute_force.components(made_up_documents(), 5, 85, 100)


def test_a_group_too_large_for_a_task_keeps_all_its_links(spark, monkeypatch):
    # Copies of one text with a few words changed, and a chain that leads away from it step by step.
    random.seed(8)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(60):
        words = list(base)
        words[random.randrange(200)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    for i in range(60, 75):
        base = base[2:] + [f"new{i}", f"more{i}"]
        rows.append((i, " ".join(base)))
    monkeypatch.setattr(minhash, "TASK_SHINGLES", 1500)
    docs = spark.createDataFrame(rows + [(None, rows[0][1]), (None, None)], "doc_id long, text string")
    found = minhash.group_near_duplicates(docs).collect()
    expected = brute_force.components(rows, 5, 4, 5)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == expected
    assert sorted((r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is None) == \
        [(0, None), expected[0]]
    assert minhash.group_near_duplicates(docs.where("false")).count() == 0


def test_likely_rows_lose_none_that_is_wanted(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit(1).alias("slot"))
    left = likely_rows(rows, "k", rows.where("k % 100 = 7 or k is null").select("k"))
    assert left.columns == ["k", "slot"]
    assert left.where("k % 100 = 7 or k is null").count() == 201 and left.count() < 250
