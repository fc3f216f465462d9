"""Lines repeated across documents, found through sharded minimal perfect hashes.

The hashes of repeated lines are dealt into shards. Each shard packs its lines into a
minimal perfect hash and, at the places it assigns, arrays of fingerprints, document
counts and keepers. The documents' lines then look themselves up in the arrays of their
shard. A line in a third of all documents is one entry, and its lookups are spread.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value

EDGES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Repeated lines in a shard, and over how many tasks a shard's lookups are spread.
SHARD_LINES = 1 << 16
SPREAD = 8


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys + np.uint64((level * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    On each level the keys that have a place to themselves take it, and the others go on
    to the next level. A key's number is how many places are taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(keys):
            places = _place(keys, len(self.levels), 2 * len(keys))
            taken = np.bincount(places.astype(np.int64), minlength=2 * len(keys)) == 1
            self.levels.append(taken)
            keys = keys[~taken[places]]

    def __getstate__(self):
        return [(len(level), np.packbits(level)) for level in self.levels]

    def __setstate__(self, levels):
        self.levels = [np.unpackbits(bits, count=n).astype(bool) for n, bits in levels]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A foreign key may get -1 or the number of another."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        before = 0
        for level, taken in enumerate(self.levels):
            places = _place(keys[open_], level, len(taken))
            ranks = np.cumsum(taken) - 1 + before
            hit = taken[places]
            found[open_[hit]] = ranks[places[hit]]
            open_, before = open_[~hit], before + int(taken.sum())
        return found


def line_keys(text: Column, min_chars: int) -> Column:
    """The place, 64-bit hash and fingerprint of each line that is long enough to count.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    def key(line: Column, at: Column) -> Column:
        bare = F.btrim(line, F.lit(EDGES))
        folded = F.translate(bare, UPPER, LOWER)
        return F.when(F.char_length(bare) >= min_chars, F.struct(
            at.alias("at"), F.xxhash64(folded).alias("hash"), F.hash(folded).alias("print")))

    return F.filter(F.transform(F.split(text, "\n"), key), lambda x: x.isNotNull())


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in several documents from all but the document with the largest key.

    A line counts if it has ``min_chars`` characters without white space at its ends, and
    is dropped if at least ``min_documents`` documents hold it. The result has the columns
    of ``documents``, with the remaining lines as text, and ``n_lines`` (before dropping)
    and ``n_dropped``, which replace input columns of these names. NULL and empty texts
    are one empty line. Rows with equal keys are one document. A document without a key
    never keeps a line that others hold, unless none of them has a key.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("row_key", F.xxhash64("key")).withColumn("text_hash", F.xxhash64("text"))
    lines = rows.select("key", "row_key", "text_hash", F.explode(
        line_keys(F.col("text"), min_chars)).alias("l")).select("key", "row_key", "text_hash", "l.*")
    repeated = (lines.select("hash", "print", "key").distinct()
                .groupBy("hash", "print").agg(F.count("*").alias("documents"),
                                              F.xxhash64(F.max("key")).alias("keeper"))
                .where("documents > 1")).persist()
    shards = max(1, math.ceil(repeated.count() / SHARD_LINES))
    dropped = _look_up(lines.drop("key"), repeated, shards, min_documents).groupBy("row_key", "text_hash").agg(
        F.collect_set("at").alias("places"))  # repeated rows ask for the same places
    joined = rows.join(dropped, ["row_key", "text_hash"], "left")
    keep = per_value(lambda: _remaining, T.StringType())
    others = [F.col("row").getField(c).alias(c) for c in documents.columns
              if c not in (text, "n_lines", "n_dropped")]
    result = joined.select(
        *others, keep(F.struct("text", "places")).alias(text),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
    order = [c for c in documents.columns if c in result.columns and c not in ("n_lines", "n_dropped")]
    return result.select(*[F.col(f"`{c}`") for c in order], "n_lines", "n_dropped")


def _remaining(value: dict) -> str:
    if not value["places"]:
        return value["text"]
    gone = set(value["places"])
    return "\n".join(x for i, x in enumerate(value["text"].split("\n")) if i not in gone)


def _look_up(lines: DataFrame, repeated: DataFrame, shards: int, min_documents: int) -> DataFrame:
    """The lines to drop, as (row_key, text_hash, at): those whose count is high enough."""
    shard = F.pmod("hash", F.lit(shards))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("hash")  # two lines with one 64-bit hash: keep the first
        keys = group["hash"].to_numpy(np.int64).view(np.uint64)
        index = PerfectHash(keys)
        order = np.argsort(index.numbers(keys))
        arrays = (index, group["print"].to_numpy(np.int32)[order],
                  group["documents"].to_numpy(np.int64)[order], group["keeper"].to_numpy(np.int64)[order])
        return pd.DataFrame({"shard": [int(group["shard"].iloc[0])], "index": [pickle.dumps(arrays)]})

    indexes = repeated.withColumn("shard", shard).groupBy("shard").applyInPandas(
        pack, "shard long, index binary")
    numbers = {"row_key": "long", "text_hash": "long", "at": "int", "hash": "long", "print": "int"}
    sent = indexes.select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"), "index",
        *[F.lit(0).cast(kind).alias(c) for c, kind in numbers.items()])
    asked = lines.select(
        shard.alias("shard"), F.pmod("text_hash", F.lit(SPREAD)).alias("part"),
        F.lit(None).cast("binary").alias("index"), *numbers)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, arrays = None, None
        for batch in batches:
            for group, rows in batch.groupby(["shard", "part"], sort=False):
                packed = rows["index"].dropna()
                if group != place:
                    place, arrays = group, None
                if len(packed):
                    arrays = pickle.loads(packed.iloc[0])
                    rows = rows[rows["index"].isna()]
                if arrays is None or not len(rows):
                    continue
                index, prints, counts, keepers = arrays
                at = index.numbers(rows["hash"].to_numpy().view(np.uint64))
                known = (at >= 0) & (prints[at] == rows["print"].to_numpy()) & (counts[at] >= min_documents)
                yield rows.loc[known & (keepers[at] != rows["row_key"].to_numpy()),
                               ["row_key", "text_hash", "at"]]

    # Each shard's arrays come first and stay in memory while its lines pass by.
    dealt = sent.unionByName(asked).repartition("shard", "part").sortWithinPartitions(
        "shard", "part", F.col("index").isNull())
    return dealt.mapInPandas(probe, "row_key long, text_hash long, at int")
