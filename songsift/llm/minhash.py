"""Near-duplicate documents through SuperMinHash signatures, confirmed on their whole shingle sets.

1. Each shingle ranks the places of a signature in a random order of its own, and a place keeps
   the best rank it gets, with a random fraction to tell equal ranks apart. As a shingle gives
   each rank only once, places depend on each other and signatures vary less than with
   independent hashes. Ranks are dealt out from the best on, until every place has one.
2. Signatures are cut into bands. Documents that share a band are candidates.
3. Candidates are compared shingle by shingle, and union-find joins those that are similar.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.llm.components import connected_components
from songsift.llm.key_filter import likely_rows
from songsift.llm.near_duplicates import shingle_set, word_hashes
from songsift.llm.saved import saved
from songsift.llm.text_columns import per_value

#: At a similarity of 0.8, a pair shares no band once in 10,000 times, at 0.85 once in 4 million.
BANDS, ROWS = 32, 6
#: Shingles that rank all places at a time; more are taken in parts.
PART = 1 << 14
#: Shingles that one task holds for comparison.
TASK_SHINGLES = 4_000_000

_STEP, _MIX_A, _MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

SKETCH = T.StructType([T.StructField("n", T.LongType()), T.StructField("set", T.LongType()),
                       T.StructField("bands", T.ArrayType(T.LongType()))])
CONTENTS = T.StructType([T.StructField("set", T.LongType()), T.StructField("shingles", T.BinaryType())])


def _random(state: np.ndarray) -> np.ndarray:
    """Well mixed bits of 64-bit states."""
    z = (state ^ (state >> np.uint64(30))) * _MIX_A
    z = (z ^ (z >> np.uint64(27))) * _MIX_B
    return z ^ (z >> np.uint64(31))


def super_min_hash(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of a set of 64-bit hashes: ``size`` values, equal in two sets as often as
    the share of elements they have in common."""
    signature = np.full(size, _EMPTY)
    for at in range(0, len(shingles), PART):
        _rank(shingles[at:at + PART], signature)
    return signature


def _rank(shingles: np.ndarray, signature: np.ndarray) -> None:
    """Lower ``signature`` to the ranks that these shingles give its places."""
    size, rows = len(signature), np.arange(len(shingles))
    order = None  # each shingle's order of the places, shuffled as far as ranks are dealt out
    state = shingles.copy()
    for rank in range(size):
        # The rank stands in the top bits, so no later rank can beat one that was given before.
        if (signature >> np.uint64(48)).max() < rank:
            return
        state += _STEP
        bits = _random(state)
        other = rank + ((bits >> np.uint64(32)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place = other
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint16), (len(shingles), 1))
                order[rows, first], order[:, 0] = 0, first
            place = order[rows, other].astype(np.int64)
            order[rows, other] = order[:, rank]
        first = other
        fraction = _random(bits) >> np.uint64(16)
        np.minimum.at(signature, place, (np.uint64(rank) << np.uint64(48)) | fraction)


def band_keys(signature: np.ndarray) -> list[int]:
    """One 64-bit key for each band of a signature."""
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed) - (1 << 63)
            for seed, band in enumerate(signature.reshape(BANDS, ROWS))]


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked if intersection / union of their sets of word shingles is at least
    ``similarity``, a fraction of whole numbers, and if their signatures share a band, which
    similar ones all but always do. Returns ``key``, ``n_shingles`` and ``component_id``, the
    smallest key that links lead to. A document without words or text is linked with nothing.
    Rows with equal keys and texts give equal rows; a document without a key has the group of
    its partners, or none.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sketch(value: str | None) -> dict:
        shingles = shingle_set(word_hashes(value), words)[0]
        return {"n": len(shingles), "set": _name(shingles),
                "bands": band_keys(super_min_hash(shingles)) if len(shingles) else []}

    sketched = saved(texts.select("key", per_value(lambda: sketch, SKETCH)(F.col("text")).alias("s")).select(
        "key", "s.*"), "min-hash-sketches")
    # Copies become one row first, so that a text copied everywhere weighs no more than any.
    sets = sketched.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("bands").alias("bands"),
                                                      F.min("key").alias("key"))
    buckets = saved(_buckets(sets), "min-hash-buckets")
    groups = connected_components(_candidates(sets, buckets)).select(
        F.col("node").alias("set"), F.col("root").alias("group"))
    members = saved(sets.join(groups, "set"), "min-hash-groups")
    members = saved(members.drop("key").join(_contents(texts, members.select("key"), words), "set"), "min-hash-members")
    linked = connected_components(_links(members, buckets, *similarity)).select(F.col("node").alias("set"), "root")
    own = sketched.select("key", "n", "set").join(linked, "set", "left").withColumn("root", F.coalesce("root", "set"))
    # Written out, so that Spark can split the join where one group holds many documents.
    least = saved(own.where("n > 0").groupBy("root").agg(F.min("key").alias("least")), "min-hash-least")
    return own.withColumn("root", F.when(F.col("n") > 0, F.col("root"))).join(least, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def _name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _buckets(sets: DataFrame) -> DataFrame:
    """Bands that several sets share, with how many do and the first of them."""
    return sets.select("set", F.explode("bands").alias("band")).groupBy("band").agg(
        F.count("*").alias("sets"), F.min("set").alias("head")).where("sets > 1")


def _candidates(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Edges that connect all sets that share a band."""
    return sets.select("set", F.explode("bands").alias("band")).join(buckets.select("band", "head"), "band").where(
        "set != head").select("head", "set").distinct()


def _contents(texts: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``set`` and ``shingles`` of the texts with these keys, and of a few others."""
    def contents(value: str | None) -> dict:
        shingles = shingle_set(word_hashes(value), words)[0]
        return {"set": _name(shingles), "shingles": shingles.tobytes()}

    # Written out, because Spark would otherwise cut up texts before it drops the unlikely ones.
    likely = saved(likely_rows(texts, "key", keys), "min-hash-texts")
    # Rows with one key may hold different texts; the set tells which one is meant.
    return likely.select(per_value(lambda: contents, CONTENTS)(F.col("text")).alias("s")).select("s.*").dropDuplicates(
        ["set"])


def _links(members: DataFrame, buckets: DataFrame, over: int, under: int) -> DataFrame:
    """Links that connect all similar sets of each group.

    Most groups are compared in one task. In a larger one, all sets are first compared with a
    single leader. Those similar to it are connected through it and needn't meet each other;
    parts of them only meet parts of the rest. So the work follows the size of a group of copies.
    """
    limit = F.lit(TASK_SHINGLES)
    sizes = members.groupBy("group").agg(F.sum("n").alias("total")).withColumn("parts", F.ceil(F.col("total") / limit))
    large = saved(members.join(sizes.where("parts > 1").drop("total"), "group"), "min-hash-large-groups")
    leaders = buckets.join(large.select("group", F.col("set").alias("head")), "head").groupBy("group").agg(
        F.max_by("head", F.struct("sets", "head")).alias("leader"))
    led = large.join(leaders.withColumnRenamed("leader", "set"), ["group", "set"]).select(
        "group", F.col("set").alias("leader"), F.col("shingles").alias("model"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def similar(pair: dict) -> bool:
        a, b = (np.frombuffer(pair[side], np.uint64) for side in ("shingles", "model"))
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return under * overlap >= over * (len(a) + len(b) - overlap)

    compared = saved(large.withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts"))).join(
        led, ["group", "part"]).withColumn("led", per_value(lambda: similar, T.BooleanType())(
            F.struct("shingles", "model"))).drop("model", "part", "parts"), "min-hash-led-groups")
    rest = compared.groupBy("group").agg(*[
        F.ceil(F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)) / limit).alias(name)
        for side, name in ((F.col("led"), "near"), (~F.col("led"), "far"))]).where("far > 0")
    # Parts of the rest are numbered from 0, parts of the leader's from there on.
    part = F.when(F.col("led"), F.col("far") + F.pmod(F.xxhash64("set"), F.greatest("near", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("set"), F.col("far")))
    others = F.when(F.col("led"), F.col("far")).otherwise(F.col("far") + F.col("near"))
    met = compared.join(rest, "group").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    fields = ["group", "set", "bands", "shingles", "led"]
    met = met.select(F.concat_ws("/", "group", F.least("part", "other"), F.greatest("part", "other")).alias("task"), *fields)
    small = sizes.where("parts = 1")
    tasks = max(8, math.ceil(4 * (small.agg(F.sum("total")).first()[0] or 0) / TASK_SHINGLES))
    whole = members.join(small.select("group"), "group").withColumn("led", F.lit(False)).select(
        F.pmod(F.xxhash64("group"), F.lit(tasks)).cast("string").alias("task"), *fields)

    def link(rows: pa.Table) -> pa.Table:
        pairs = []
        groups = rows["group"].to_numpy()
        for group in np.unique(groups):
            own = rows.take(np.flatnonzero(groups == group))
            bands = np.array(own["bands"].to_pylist(), np.int64)
            shingles = [np.frombuffer(s, np.uint64) for s in own["shingles"].to_pylist()]
            pairs += similar_pairs(own["set"].to_numpy(), bands, shingles, own["led"].to_numpy(), over, under)
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    found = whole.unionByName(met).groupBy("task").applyInArrow(link, "a long, b long")
    return found.union(compared.where("led and set != leader").select("leader", "set"))


def similar_pairs(names: np.ndarray, bands: np.ndarray, sets: list[np.ndarray], joined: np.ndarray,
                  over: int, under: int) -> list[tuple[int, int]]:
    """Pairs that connect all similar sets that share a band; those ``joined`` are connected already.

    A union-find of the sets spares comparisons within what is connected.
    """
    sizes = np.array(list(map(len, sets)))
    parent = np.arange(len(sets))  # kept flat: each set points straight at its root
    if joined.any():
        parent[joined] = np.flatnonzero(joined)[0]
    # The set that shares most bands tends to be what the others were copied from.
    common = np.zeros(len(sets), np.int64)
    for column in bands.T:
        _, place, counts = np.unique(column, return_inverse=True, return_counts=True)
        common += counts[place]
    pairs = []
    for i in np.argsort(-common, kind="stable"):
        near = np.flatnonzero((parent != parent[i]) & (under * np.minimum(sizes, sizes[i]) >=
                                                       over * np.maximum(sizes, sizes[i])))
        near = near[(bands[near] == bands[i]).any(1)]
        for at in range(0, len(near), 1024):
            some = near[at:at + 1024]
            together = np.concatenate([sets[j] for j in some])
            place = np.minimum(np.searchsorted(sets[i], together), sizes[i] - 1)
            overlap = np.add.reduceat((sets[i][place] == together).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for j in some[under * overlap >= over * (sizes[i] + sizes[some] - overlap)]:
                if parent[j] != parent[i]:
                    pairs.append((int(names[i]), int(names[j])))
                    parent[parent == parent[j]] = parent[i]
    return pairs
