"""Exact nearest neighbours by inner product, with blocks of vectors ruled out by bounds.

Vectors are dealt into shards. A shard orders its vectors by similarity and cuts them into
blocks that know the largest and smallest value of every dimension. For each query, these
values bound the score of a whole block. Blocks are scored from the highest bound down,
until no bound reaches the query's k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD, QUERIES, BLOCK = 8192, 1024, 128


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are NULL, empty or hold NULL or non-finite components are left out, and
    so are rows without a key.
    """
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(wide, lambda x: F.floor(x * scale)).alias("v"))


def _packed(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """The vectors in about as many groups as needed for ``rows`` each, one packed row a group.

    Repeated rows meet in one group, which holds them once.
    """
    groups = max(1, math.ceil(vectors.count() / rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(bytes=[np.asarray(v, np.int64).tobytes() for v in group["v"]])
        group = group.drop_duplicates(["id", "bytes"]).sort_values(["id", "bytes"])
        return pd.DataFrame({"width": group["width"].iloc[:1], name: group[name].iloc[:1],
                             f"{name}_ids": [group["id"].to_numpy(np.int64).tobytes()],
                             f"{name}_data": [b"".join(group["bytes"])]})

    dealt = vectors.withColumn("width", F.size("v")).withColumn(
        name, F.pmod(F.xxhash64("id"), F.lit(groups)))
    return dealt.groupBy("width", name).applyInPandas(
        pack, f"width int, {name} long, {name}_ids binary, {name}_data binary"), groups


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product, ties to the smaller id.

    Both tables come from ``integer_vectors``. A vector is no candidate for a query with
    its own id or with another number of components. Returns query_id, rank (from 1),
    vec_id and score. A query with fewer candidates gets them all.

    Repeated rows of either table count once. Different vectors with one id are queries and
    candidates of their own: each such query returns its own ranks from 1.
    """
    shards, n = _packed(vectors, SHARD, "shard")
    asked, _ = _packed(queries, QUERIES, "block")
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    pairs = sent.join(shards, ["width", "shard"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = (np.frombuffer(x, np.int64) for x in (row.shard_ids, row.block_ids))
                data, asked_for = (np.frombuffer(x, np.int64).reshape(-1, row.width)
                                   for x in (row.shard_data, row.block_data))
                found = pd.DataFrame(search_shard(ids, data, query_ids, asked_for, k),
                                     columns=["number", "vec_id", "score"], dtype="int64")
                yield found.assign(query_id=query_ids[found["number"]], width=row.width)

    best = pairs.mapInPandas(search, "query_id long, width int, number long, vec_id long, score long")
    # All queries with one id and width are in one block, where their numbers differ.
    order = Window.partitionBy("query_id", "width", "number").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_shard(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The best ``k`` of a shard for each query, as (place in ``queries``, vector id, score)."""
    # Vectors near the same pivot come to lie together, which keeps block bounds tight.
    pivots = data[::max(1, len(data) // 64)]
    nearest = (data.astype(float) @ pivots.T.astype(float)).argmax(1)
    order = np.lexsort((ids, nearest))
    ids, data = ids[order], data[order]
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = (f.reduceat(data, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    found = []
    for number, (query_id, query, bound) in enumerate(zip(query_ids, queries, bounds)):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            # A block that can only tie may still hold a smaller id.
            if len(best) == k and bound[block] < best[-1]:
                break
            part = slice(starts[block], starts[block] + BLOCK)
            others = ids[part] != query_id
            best_ids = np.concatenate([best_ids, ids[part][others]])
            best = np.concatenate([best, (data[part] @ query)[others]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += zip([number] * len(best), best_ids, best)
    return found
