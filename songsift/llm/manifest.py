"""A Merkle manifest: one digest for a whole dataset, and proof for each row that it is in there.

Rows of a group are the leaves of a tree in which up to eight neighbours share a parent. The
groups' roots are the leaves of one more tree. Trees are cut into aligned subtrees of a few
levels, each built in one task, whose roots are the leaves of the next round. So a tree may
have any number of leaves, and a group may hold nearly all of them.

A subtree is stored as one array in van Emde Boas order: its upper half of levels comes first,
then each subtree below, all laid out in the same way. Nodes that a walk from leaf to root
needs lie close together at every scale, whatever the size of a cache line or disk page.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from songsift.llm.saved import saved

FAN = 8
#: Levels below a subtree's root: 4,096 leaves, and about 300 kB of digests.
HEIGHT = 4
_DIGEST = 64  # bytes of a hexadecimal SHA-256

_SUBTREES = "tree string, at long, digest string, total long, leaves int, nodes binary"


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field's length in bytes and text, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@lru_cache
def layout(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a complete tree are stored: for each depth, the places from left to right."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    first, size = sum(map(len, upper)), sum(map(len, lower))
    starts = first + size * np.arange(FAN ** len(upper))
    return upper + tuple((starts[:, None] + places).ravel() for places in lower)


def build_subtree(digests: np.ndarray, levels: int) -> np.ndarray:
    """A tree over up to ``FAN ** (levels - 1)`` digests, in the order of :func:`layout`."""
    places = layout(levels)
    nodes = np.zeros(sum(map(len, places)), f"S{_DIGEST}")
    nodes[places[-1][:len(digests)]] = digests
    n = len(digests)
    for depth in range(levels - 1, 0, -1):
        children = nodes[places[depth][:n]].tobytes()
        n = -(-n // FAN)
        nodes[places[depth - 1][:n]] = [
            sha256(children[i:i + FAN * _DIGEST]).hexdigest() for i in range(0, len(children), FAN * _DIGEST)]
    return nodes


def sibling_runs(nodes: np.ndarray, n: int, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the leaves up: what stands before and after each node among its siblings."""
    runs = []
    for places in layout(levels)[:0:-1]:
        text = nodes[places[:n]].tobytes().decode()
        at = np.arange(n)
        starts = at // FAN * FAN
        ends = np.minimum(starts + FAN, n)
        runs.append(tuple(np.array([text[a * _DIGEST:b * _DIGEST] for a, b in zip(low, high)], object)
                          for low, high in ((starts, at), (at + 1, ends))))
        n = -(-n // FAN)
    return runs


def _levels(leaves: int, total: int, height: int) -> int:
    """Levels of a subtree: as many as its leaves need at the top of a tree, all of them below."""
    if total > 1:
        return height + 1
    levels = 1
    while FAN ** (levels - 1) < leaves:
        levels += 1
    return levels


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree``, from 0, and its ``total`` of rows.

    Sorting deals each tree out over as many tasks as it fills. Rows are counted per task and
    tree, and these few counts tell where each stretch begins.
    """
    placed = saved(rows.orderBy("tree", *order).withColumn("nth", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("nth", 33).alias("task")
    stretches = placed.groupBy("tree", task).agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                 F.sum("n").over(tree).alias("total"))
    return placed.withColumn("task", task).join(stretches, ["tree", "task"]).withColumn(
        "at", F.col("nth") + F.col("shift")).drop("nth", "shift", "task")


def _grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """All subtrees over ``leaves`` (tree, at, total, digest), a table for each round.

    ``total`` is 1 where a subtree's root is that of the whole tree.
    """
    size = FAN ** height

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        total = -(-rows["total"][0].as_py() // size)
        digests = rows.sort_by("at")["digest"].to_numpy().astype(f"S{_DIGEST}")
        nodes = build_subtree(digests, _levels(len(digests), total, height))
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "digest": [nodes[0].decode()],
                         "total": [total], "leaves": pa.array([len(digests)], pa.int32()),
                         "nodes": [nodes.tobytes()]})

    rounds = []
    while True:
        block = F.floor(F.col("at") / size).alias("block")
        rounds.append(saved(leaves.select("tree", "at", "total", "digest").groupBy("tree", block).applyInArrow(
            grow, _SUBTREES), "manifest-subtrees"))
        leaves = rounds[-1].where("total > 1")
        if leaves.isEmpty():
            return rounds


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every whole tree."""
    found = [r.where("total = 1").select("tree", "digest") for r in rounds]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _proven(leaves: DataFrame, rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``leaves`` with ``before`` and ``after``: their siblings, level by level, up to what is ``above``.

    ``above`` has tree, before and after for the roots of whole trees.
    """
    size = FAN ** height
    steps = ["before", "after"]

    def attach(members: pa.Table, subtree: pa.Table) -> pa.Table:
        if not len(members):
            return members.append_column("before", pa.array([], pa.list_(pa.string()))).append_column(
                "after", pa.array([], pa.list_(pa.string())))
        row = subtree.to_pylist()[0]
        nodes = np.frombuffer(row["nodes"], f"S{_DIGEST}")
        runs = sibling_runs(nodes, row["leaves"], _levels(row["leaves"], row["total"], height))
        own = members["at"].to_numpy() % size
        for side, name in enumerate(steps):
            levels = [run[side][own // FAN ** depth] for depth, run in enumerate(runs)]
            found = [[*texts, *row[name]] for texts in zip(*levels)] if levels else [row[name]] * len(own)
            members = members.append_column(name, pa.array(found, pa.list_(pa.string())))
        return members

    paths = None
    for i in range(len(rounds) - 1, -1, -1):
        known = rounds[i].where("total = 1").join(above, "tree")
        if paths is not None:
            known = known.unionByName(rounds[i].where("total > 1").join(paths, ["tree", "at"]))
        # Below the first round, the members are subtrees, of which only the place is needed.
        members = leaves if i == 0 else rounds[i - 1].where("total > 1").select("tree", "at")
        schema = StructType(members.schema.fields + above.select(steps).schema.fields)
        paths = members.groupBy("tree", F.floor(F.col("at") / size).alias("block")).cogroup(
            known.groupBy("tree", "at")).applyInArrow(attach, schema)
    return paths


def prove_leaves(rows: DataFrame, group: str, order: str, carry: tuple[str, ...] = (), digest: str = "leaf",
                 height: int = HEIGHT) -> DataFrame:
    """The manifest of ``rows``, as a proof for each of them.

    Rows with one ``group`` are a tree, in ascending ``order``; the trees' roots are ordered by
    ``group`` as text. NULL comes first in both. Rows that are equal in both go by digest.
    Returns ``order``, ``carry`` and ``digest`` as given, and

    - ``subroot`` and ``root``: the digests of the row's group and of all rows,
    - ``before`` and ``after``: for each level from the row up to the root, the digests on either
      side of it among its siblings, joined. :func:`folded` computes the root from them.

    A group of one row has that row's digest, and so has a dataset of one group. No rows give none.
    """
    kept = {f"c{i}": c for i, c in enumerate((order, *carry))}  # so that no name can clash
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(digest).alias("digest"),
                               *[F.col(c).alias(name) for name, c in kept.items()]), "manifest-leaves")
    leaves = saved(_numbered(leaves, ["c0", "digest"]), "manifest-leaves")
    rounds = _grown(leaves, height)
    subroots = _roots(rounds).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = _numbered(subroots, ["name"])
    upper = _grown(subroots, height)
    root = _roots(upper).first()
    nothing = F.array().cast("array<string>")
    top = _roots(upper).select("tree", nothing.alias("before"), nothing.alias("after"))
    above = saved(_proven(subroots, upper, top, height), "manifest-groups").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "before", "after")
    proven = _proven(leaves, rounds, above.drop("subroot"), height)
    return proven.join(above.select("tree", "subroot"), "tree").select(
        *[F.col(name).alias(c) for name, c in kept.items()], F.col("digest").alias(digest), "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "before", "after")


def folded(digest: str, before: str = "before", after: str = "after") -> Column:
    """The root that a digest leads to, given the siblings on its way up."""
    return F.aggregate(F.arrays_zip(before, after), F.col(digest),
                       lambda own, level: F.sha2(F.concat(level[before], own, level[after]), 256))


def siblings(before: str = "before", after: str = "after") -> Column:
    """All siblings of a proof as one text, level by level from left to right."""
    return F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "")
