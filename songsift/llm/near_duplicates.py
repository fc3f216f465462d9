"""Documents whose sets of word shingles overlap almost entirely, joined exactly.

1. Two sets this similar share one of their rarest shingles, those with the rarest words.
   Documents that share one are a group of candidates. Groups don't grow together where
   they overlap, or chains of shared passages would soon tie the whole corpus together.
2. In a group, shingles are hashed into a few dozen bins. The counts per bin make a
   document a point, and the points are packed into an R-tree. The smaller of two counts,
   summed over the bins, bounds the overlap of two documents or of two tree nodes.
3. Pairs that pass the bound are compared shingle by shingle.

Documents with equal sets stand in for each other throughout.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from songsift.llm.components import connected_components
from songsift.llm.key_filter import likely_rows
from songsift.llm.saved import saved
from songsift.llm.text_columns import per_value

#: Counters for how common words are, and the pieces they are added up in.
COUNTERS, PIECES = 1 << 22, 64
BINS = 64
#: Points in a leaf of the R-tree, and nodes below each other node.
FAN = 32
#: Points and shingles that one task holds for comparison.
TASK_POINTS = 10_000
TASK_SHINGLES = 1_000_000
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 64
#: Bytes hashed at a time, so that a text of any length needs little memory.
_SLICE = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))

SIGNATURE = T.StructType([T.StructField("n", T.LongType()), T.StructField("set", T.LongType()),
                          T.StructField("point", T.BinaryType()),
                          T.StructField("rare", T.ArrayType(T.LongType()))])
CONTENTS = T.StructType([T.StructField("set", T.LongType()), T.StructField("shingles", T.BinaryType())])


def _letters() -> np.ndarray:
    """A random number for each byte; upper-case letters have those of lower-case ones."""
    numbers = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
    numbers[65:91] = numbers[97:123]
    return numbers


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 1, 2, ... ``n``, modulo 2**64."""
    return np.multiply.accumulate(np.full(n, base, np.uint64))


_LETTERS, _IS_SPACE = _letters(), bytes(i in b" \t\n\r\x0b\x0c" for i in range(256))
_UP, _DOWN = _powers(_BASE, 2 * _SLICE), _powers(pow(_BASE, -1, 1 << 64), 2 * _SLICE)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, which ASCII white space separates; A-Z count as lower case."""
    data, at, parts = (text or "").encode(), 0, []
    while len(data) - at > _SLICE and (gap := _SPACE.search(data, at + _SLICE)):
        parts.append(_hashes_of_slice(data[at:gap.start()]))
        at = gap.end()
    parts.append(_hashes_of_slice(data[at:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _hashes_of_slice(data: bytes) -> np.ndarray:
    """All words' polynomials in ``_BASE`` at once, as differences of running sums."""
    n, up, down = len(data), _UP, _DOWN
    if n >= len(up):  # around a word of extraordinary length
        up, down = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)
    gaps = np.flatnonzero(np.frombuffer(data.translate(_IS_SPACE), np.bool_))
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [n]))
    word = ends > starts
    starts, ends = starts[word], ends[word]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS.take(np.frombuffer(data, np.uint8), mode="clip") * up[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[1]
    # Polynomials modulo a power of two can tell words apart up to a certain length only.
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].lower())
    return hashes


def shingle_set(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of a text's shingles, and where each begins.

    A text with fewer words is one shingle, and a text without words has none.
    """
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
        mixed *= _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    # Equal shingles have equal words, so any of the places where one begins will do. That
    # spares a stable sort, which takes several times as long.
    order = np.argsort(mixed)
    mixed = mixed[order]
    first = np.concatenate(([True], mixed[1:] != mixed[:-1]))
    return mixed[first], order[first]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def point(shingles: np.ndarray) -> np.ndarray:
    """How many of the shingles fall into each bin."""
    bins = (shingles * _MIX[2] >> np.uint64(64 - int(math.log2(BINS)))).astype(np.int64)
    return np.bincount(bins, minlength=BINS).astype(np.int32)


def _rarest_word(counts: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """For the shingles that begin at ``starts``, the lowest count among their words."""
    width = min(words, len(counts))
    places = len(counts) - width + 1
    least = counts[:places]
    for i in range(1, width):
        least = np.minimum(least, counts[i:places + i])
    return least[starts]


def word_counters(texts: DataFrame) -> np.ndarray:
    """How many texts hold a word, in a table of fixed size; words that share a place add up."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                total[_counter(word_hashes(text))] += np.uint32(1)  # repeated places count once
        yield pd.DataFrame({"piece": range(PIECES), "counts": [
            zlib.compress(part.tobytes(), 1) for part in np.split(total, PIECES)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.uint32).astype(np.uint64)
                    for c in group["counts"])
        return pd.DataFrame({"piece": group["piece"].iloc[:1], "counts": [
            np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32).tobytes()]})

    kind = "piece int, counts binary"
    rows = texts.select("text").mapInPandas(count, kind).groupBy("piece").applyInPandas(add, kind)
    counters = np.zeros((PIECES, COUNTERS // PIECES), np.uint32)
    for piece, counts in rows.collect():  # PIECES rows, COUNTERS numbers in all
        counters[piece] = np.frombuffer(counts, np.uint32)
    return counters.ravel()


def link_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         words: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Documents are linked if intersection / union of their shingle sets is at least
    ``similarity``, given as a fraction of whole numbers. Returns ``key``, ``n_shingles``
    and ``component_id``, the smallest key that links lead to. No link is lost: only
    pairs that can't be similar enough are passed over. A document without words or text
    is linked with nothing. Rows with equal keys give equal rows; a document without a
    key has the component of its partners, or none.
    """
    spark, (over, under) = documents.sparkSession, similarity
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(word_counters(texts))

    def signature(value: str | None) -> dict:
        hashes = word_hashes(value)
        shingles, starts = shingle_set(hashes, words)
        n, rare = len(shingles), shingles[:0]
        if n:
            # Sets that similar differ in so few shingles that one of these is in both.
            first = n - -(-over * n // under) + 1
            commonness = _rarest_word(shared.value[_counter(hashes)], starts, words)
            order = np.lexsort((shingles, commonness))[:first]
            # A word in no other text can't be in a shared shingle.
            rare = shingles[order[commonness[order] > 1]]
        return {"n": n, "set": xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63),
                "point": point(shingles).tobytes(), "rare": rare.view(np.int64).tolist()}

    signed = saved(texts.select("key", per_value(lambda: signature, SIGNATURE)(F.col("text")).alias("s")
                                ).select("key", "s.*"), "shingle-signatures")
    sets = signed.groupBy("set").agg(F.min("key").alias("key"), F.first("n").alias("n"),
                                     F.first("point").alias("point"))
    sharing = sets.select("set", "point").join(_share_rare_shingles(signed, over, under), "set")
    # Sharing a passage is enough to get this far. The bounds leave the real candidates.
    near = connected_components(_within_bounds(saved(sharing, "sharing-sets"), over, under))
    members = saved(sets.join(near.select(F.col("node").alias("set"), F.col("root").alias("group")), "set"),
                    "candidate-groups")
    links = _compare(texts, members, words, over, under)
    linked = connected_components(links).select(F.col("node").alias("set"), "root")
    own = signed.select("key", "n", "set").join(linked, "set", "left").withColumn(
        "root", F.coalesce("root", "set"))
    # One row per component, counted before the shuffle, however many documents it has.
    least = own.where("n > 0").groupBy("root").agg(F.min("key").alias("least"))
    return own.withColumn("root", F.when(F.col("n") > 0, F.col("root"))).join(
        least, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def _share_rare_shingles(signed: DataFrame, over: int, under: int) -> DataFrame:
    """Each ``set`` in every ``group`` that shares a rare shingle and has sizes that can be similar.

    Of groups with the same sets, one is returned.
    """
    # Copies first become one row, so that a text copied everywhere weighs no more than any.
    unique = signed.where("n > 0").groupBy("set").agg(F.first("n").cast("int").alias("n"),
                                                      F.first("rare").alias("rare"))
    rare = unique.select(F.explode("rare").alias("shingle"), "n", "set")
    by_size = Window.partitionBy("shingle").orderBy("n", "set")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    # Where the size jumps too far, no set before is similar to any set after.
    runs = rare.withColumns({
        "first": smaller.isNull() | (smaller * under < F.col("n") * over),
        "last": larger.isNull() | (F.col("n") * under < larger * over)}).withColumn(
        "head", F.last(F.when(F.col("first"), F.col("set")), True).over(
            by_size.rowsBetween(Window.unboundedPreceding, 0)))
    shared = saved(runs.where("not (first and last)").select("shingle", "head", "set"), "shared-shingles")
    # Similar sets share many shingles. Two digests tell which of these have the same sets.
    digests = [F.bit_xor(F.xxhash64(F.lit(i), "set")).alias(f"digest{i}") for i in range(2)]
    groups = shared.groupBy("shingle", "head").agg(*digests).groupBy("head", "digest0", "digest1").agg(
        F.min("shingle").alias("shingle"))
    return shared.join(groups, ["shingle", "head"]).select(
        F.xxhash64("shingle", "head").alias("group"), "set")


def _dealt(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``members`` with a ``task``, such that every pair of a group meets in one.

    A task gets as many groups as fit ``limit``. A larger group is cut into parts, and a
    task gets two of them.
    """
    sizes = members.groupBy("group").agg(F.sum(weight).alias("total")).withColumn(
        "parts", F.ceil(F.col("total") / limit))
    whole = sizes.where("parts = 1").agg(F.sum("total")).first()[0] or 0
    tasks = max(8, math.ceil(4 * whole / limit))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = members.join(sizes, "group").withColumn("part", part).withColumn("other", other)
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks)).cast("string")).otherwise(
        F.concat_ws("/", F.lit("group"), "group", F.least("part", "other"), F.greatest("part", "other")))
    return placed.select(*members.columns, task.alias("task"))


def _within_bounds(members: DataFrame, over: int, under: int) -> DataFrame:
    """Links that connect all sets of a group whose points allow enough overlap."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group", ignore_index=True)
        size = rows.groupby("group")["set"].transform("size")
        # Most groups are a single pair. These are compared all at once.
        couples = rows[size == 2]
        points = np.frombuffer(b"".join(couples["point"]), np.int32).reshape(-1, 2, BINS)
        near = over * points.sum((1, 2)) <= (over + under) * points.min(1).sum(1)
        pairs = couples["set"].to_numpy().reshape(-1, 2)[near].tolist()
        for _, group in rows[size > 2].groupby("group"):
            points = np.stack([np.frombuffer(p, np.int32) for p in group["point"]])
            pairs += linked_pairs(group["set"].to_numpy(), points, over, under)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return _dealt(members, F.lit(1), TASK_POINTS).select("task", "group", "set", "point").groupBy(
        "task").applyInPandas(link, "a long, b long")


def _compare(texts: DataFrame, members: DataFrame, words: int, over: int, under: int) -> DataFrame:
    """Links that connect all similar sets of each candidate group."""
    def contents(value: str | None) -> dict:
        shingles = shingle_set(word_hashes(value), words)[0].tobytes()
        return {"set": xxhash.xxh3_64_intdigest(shingles) - (1 << 63), "shingles": shingles}

    # Rows with one key may hold different texts; the set tells which one is meant. Written
    # out first, because Spark would otherwise compute the sets before dropping other texts.
    likely = saved(likely_rows(texts, "key", members.select("key")), "candidate-texts")
    sets = saved(likely.select(per_value(lambda: contents, CONTENTS)(F.col("text")).alias("s")).select("s.*"),
                 "shingle-sets").dropDuplicates(["set"])
    placed = _dealt(members.select("group", "set", "n"), F.col("n"), TASK_SHINGLES)
    rows = placed.join(sets, "set").select("task", "group", "set", "shingles")

    def link(task_rows: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        for _, group in task_rows.groupby("group"):
            shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            pairs += linked_pairs(group["set"].to_numpy(), np.stack(list(map(point, shingles))),
                                  over, under, shingles)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(link, "a long, b long")


def _packed(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """An R-tree of ``points``: what each leaf holds, and the levels of nodes from the leaves up.

    A leaf is a row of places in ``points``, padded with -1. A level has the highest counts
    and the least size below each node. Node ``i`` stands above the nodes from ``FAN * i`` on.
    """
    by_place = np.lexsort((*points.T[:4], sizes))
    leaves = np.pad(by_place, (0, -len(by_place) % FAN), constant_values=-1).reshape(-1, FAN)
    tops, least, levels = points[by_place], sizes[by_place], []
    while not levels or len(tops) > FAN:
        first = np.arange(0, len(tops), FAN)
        tops, least = np.maximum.reduceat(tops, first), np.minimum.reduceat(least, first)
        levels.append((tops, least))
    return leaves, levels


def _leaves_near(levels: list[tuple[np.ndarray, np.ndarray]], point: np.ndarray, size: int,
                 over: int, under: int) -> np.ndarray:
    """The leaves that may hold a set similar to the one at ``point``, found from the top down."""
    nodes = np.arange(len(levels[-1][1]))
    for at in reversed(range(len(levels))):
        tops, least = (values[nodes] for values in levels[at])
        # overlap / (size + size - overlap) >= over / under
        nodes = nodes[over * (size + least) <= (over + under) * np.minimum(tops, point).sum(1)]
        if at:
            nodes = (FAN * nodes[:, None] + np.arange(FAN)).ravel()
            nodes = nodes[nodes < len(levels[at - 1][1])]
    return nodes


def linked_pairs(names: np.ndarray, points: np.ndarray, over: int, under: int,
                 sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets; at most one fewer than sets.

    Without ``sets``, pairs are similar if their points allow it.
    """
    sizes, order = points.sum(1), np.arange(len(points))
    if sets is not None:
        # The set made of the commonest shingles tends to be what the others were copied from.
        _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        typical = np.add.reduceat(counts[inverse], np.cumsum(sizes) - sizes) / sizes
        order = np.argsort(-typical, kind="stable")
    leaves, levels = _packed(points, sizes)
    parent = np.arange(len(points))  # kept flat: each set points straight at its component
    pairs = []
    for i in order:
        near = leaves[_leaves_near(levels, points[i], sizes[i], over, under)].ravel()
        near = near[near >= 0]
        near = near[parent[near] != parent[i]]
        bound = np.minimum(points[near], points[i]).sum(1)
        near = near[over * (sizes[i] + sizes[near]) <= (over + under) * bound]
        for at in range(0, len(near), 1024):
            some = near[at:at + 1024]
            if sets is not None:
                joined = np.concatenate([sets[j] for j in some])
                place = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
                starts = np.cumsum(sizes[some]) - sizes[some]
                overlap = np.add.reduceat((sets[i][place] == joined).astype(np.int64), starts)
                some = some[over * (sizes[i] + sizes[some]) <= (over + under) * overlap]
            for j in some:
                if parent[i] != parent[j]:
                    pairs.append((names[i], names[j]))
                    parent[parent == parent[j]] = parent[i]
    return pairs
