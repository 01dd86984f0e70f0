"""Merkle manifest of a table, and the check of returned rows against it by multiproofs.

Every row is a leaf. The leaves of one group, in key order, form a tree whose
nodes hash runs of 16 children; the group roots, in group order, form a tree of
the same shape over them, whose top is the root that a publisher signs.

The check does not fetch a proof per row. Rows stay in sorted segments. Each
segment works out the least set of nodes that its own rows can't derive (the
edges of its runs, level by level), fetches those nodes in one join, derives
all shared interior nodes once, and expands each row's proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.text import bounded_broadcast, staged
from barvault.operators.ranking import with_positions

ARITY, ARITY_BITS = 16, 4
TOP = -1  # The tree over the group roots; group trees are numbered from 0.
SEGMENT_BITS = 15  # Rows of one sorted slice checked together: at most 32,768.

CHECKED = "row_key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 over the values, each written as its UTF-8 byte count, a colon and its text; NULL as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: row_key, leaf, received, tree, position, width, segment. ``nodes``: every node of every tree."""
    leaves: DataFrame
    nodes: DataFrame


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: runs of 16 siblings hashed together. Finished trees (one node) give nothing."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("idx", "hash"))), lambda s: s["hash"]), "")
    return (nodes.where("width > 1").groupBy("tree", "level", F.shiftright("idx", ARITY_BITS).alias("parent"), "width")
            .agg(F.sha2(joined, 256).alias("hash"))
            .select("tree", (F.col("level") + 1).alias("level"), F.col("parent").alias("idx"),
                    (F.shiftright(F.col("width") - 1, ARITY_BITS) + 1).alias("width"), "hash"))


def _grow(level: DataFrame, widest: int) -> list[DataFrame]:
    """All levels of a forest, each written once; ``widest`` is its largest number of leaves."""
    levels = [level]
    while widest > 1:
        levels.append(staged(_parents(levels[-1]), "tree-level"))
        widest = (widest - 1) // ARITY + 1
    return levels


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_manifest(rows: DataFrame, fields: list[str], group: str, key: str, received: dict[str, str] | None = None) -> Manifest:
    """Hash every row of a table into one tree per ``group`` value, and the groups into one root.

    ``fields`` are hashed in that order. Leaves of a group ascend by ``key`` (NULL
    first, then by leaf, so repeated rows take neighbouring places); groups ascend
    bytewise, NULL first. ``received`` maps a field to the column that holds its
    value as it came back from elsewhere, for ``verify``. Other columns are ignored.
    """
    back = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = rows.select(F.col(key).alias("row_key"), F.col(group).cast("string").alias("tree_key"),
                         leaf_hash([F.col(f) for f in fields]).alias("leaf"), leaf_hash(back).alias("received"))
    # Only a leaf that came back changed is carried twice.
    leaves = leaves.withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received")))
    placed = with_positions(leaves, [F.col("row_key").asc_nulls_first(), F.col("leaf").asc()], ["tree_key"])
    trees = with_positions(placed.groupBy("tree_key").agg(F.count(F.lit(1)).alias("width")),
                           [F.col("tree_key").asc_nulls_first()], position="tree", row_id="__tree_row")
    trees = bounded_broadcast(trees.select(F.col("tree_key").alias("of_tree"), "tree", "width"))
    leaves = staged(placed.join(trees, F.col("tree_key").eqNullSafe(F.col("of_tree"))).select(
        "row_key", "leaf", "received", "tree", "position", "width", F.shiftright("row_id", SEGMENT_BITS).alias("segment")), "leaves")
    first = leaves.select("tree", F.lit(0).alias("level"), F.col("position").alias("idx"), "width", F.col("leaf").alias("hash"))
    sizes = leaves.agg(F.max("width"), F.max("tree")).first()
    forest = _union(_grow(first, sizes[0] or 0))
    n_trees = 0 if sizes[1] is None else sizes[1] + 1
    subroots = staged(forest.where("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("idx"),
        F.lit(n_trees).cast("long").alias("width"), "hash"), "subroots")
    return Manifest(leaves, forest.unionByName(_union(_grow(subroots, n_trees))))


def missing_nodes(first: int, last: int, width: int) -> list[tuple[int, int]]:
    """The least set of (level, index) to fetch so that leaves ``first`` to ``last`` give their tree's root.

    Nodes that the known ones derive are never fetched. Consecutive leaves derive
    consecutive nodes on every level, so only siblings at the two edges are absent.
    """
    missing, level = [], 0
    while width > 1:
        parents = range(first // ARITY, last // ARITY + 1)
        for p in {parents[0], parents[-1]}:
            missing += [(level, i) for i in range(p * ARITY, min(p * ARITY + ARITY, width)) if not first <= i <= last]
        first, last, width, level = parents[0], parents[-1], (width - 1) // ARITY + 1, level + 1
    return missing


def _wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coordinates to fetch for each segment's runs."""
    for runs in batches:
        out = [(r.segment, r.tree, level, i) for r in runs.itertuples(index=False) for level, i in missing_nodes(r.first, r.last, r.width)]
        yield pd.DataFrame(out, columns=["segment", "tree", "level", "idx"])


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class _Branch:
    """The part of one tree above a run of consecutive nodes: derived once, asked per leaf."""

    def __init__(self, first: int, hashes: list[str], width: int, fetched: dict[tuple[int, int], str]):
        self.runs: list[dict[int, str]] = []  # Per level: parent index to its children's joined hashes.
        known, level = dict(enumerate(hashes, first)), 0
        while width > 1:
            joined = {p: "".join(known.get(i) or fetched[level, i] for i in range(p * ARITY, min(p * ARITY + ARITY, width)))
                      for p in dict.fromkeys(i // ARITY for i in known)}
            self.runs.append(joined)
            known, width, level = {p: _hash(j) for p, j in joined.items()}, (width - 1) // ARITY + 1, level + 1
        self.top = known
        self._above: dict[tuple[int, int], str] = {}

    def siblings(self, idx: int, level: int = 0) -> str:
        """Sibling hashes of a node and of all nodes over it, bottom up."""
        if level == len(self.runs):
            return ""
        if (level, idx) not in self._above:
            run, at = self.runs[level][idx // ARITY], 64 * (idx % ARITY)
            text = run[:at] + run[at + 64:] + self.siblings(idx // ARITY, level + 1)
            if level == 0:
                return text
            self._above[level, idx] = text
        return self._above[level, idx]

    def fold(self, idx: int, value: str) -> str:
        """The top hash when the leaf at ``idx`` holds ``value`` and its siblings stay."""
        for runs in self.runs:
            run, at = runs[idx // ARITY], 64 * (idx % ARITY)
            idx, value = idx // ARITY, _hash(run[:at] + value + run[at + 64:])
        return value


def _check_segment(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    root = nodes.loc[nodes["level"] == -1, "hash"].iloc[0]
    fetched: dict[int, dict[tuple[int, int], str]] = {}
    for n in nodes[nodes["level"] >= 0].itertuples(index=False):
        fetched.setdefault(n.tree, {})[n.level, n.idx] = n.hash
    leaves = leaves.sort_values(["tree", "position"])
    branches = {}
    for tree, run in leaves.groupby("tree", sort=True):
        branches[tree] = _Branch(int(run["position"].iloc[0]), run["leaf"].tolist(), int(run["width"].iloc[0]), fetched.get(tree, {}))
    subroots = {tree: next(iter(b.top.values())) for tree, b in branches.items()}
    top = _Branch(min(branches), list(subroots.values()), int(leaves["n_trees"].iloc[0]), fetched.get(TOP, {}))
    derived = next(iter(top.top.values()))
    above = {tree: top.siblings(tree) for tree in branches}
    out = []
    for r in leaves.itertuples(index=False):
        branch = branches[r.tree]
        folded = derived if r.received is None else top.fold(r.tree, branch.fold(r.position, r.received))
        out.append((r.row_key, r.leaf, subroots[r.tree], root, _hash(branch.siblings(r.position) + above[r.tree]), folded, folded == root))
    return pd.DataFrame(out, columns=["row_key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify(manifest: Manifest, key: str) -> DataFrame:
    """Fold every received row up to a root and compare it with the manifest's.

    One row per leaf, repeated rows included: the key, its leaf, group root and
    root, the hash of its whole inclusion proof (siblings from the leaf up), the
    root that the received row leads to, and whether that is the manifest's root.
    An empty table gives no rows.
    """
    leaves, nodes = manifest.leaves, manifest.nodes
    top = nodes.where(f"tree = {TOP} and width = 1").select("hash")
    n_trees = leaves.select((F.max("tree") + 1).alias("n")).scalar()
    by_segment = leaves.groupBy("segment")
    runs = (leaves.groupBy("segment", "tree", "width").agg(F.min("position").alias("first"), F.max("position").alias("last"))
            .unionByName(by_segment.agg(F.min("tree").alias("first"), F.max("tree").alias("last"))
                         .select("segment", F.lit(TOP).cast("long").alias("tree"), n_trees.alias("width"), "first", "last")))
    wanted = runs.mapInPandas(_wanted, "segment long, tree long, level int, idx long")
    fetched = wanted.join(nodes.drop("width"), ["tree", "level", "idx"]).select("segment", "tree", "level", "idx", "hash")
    # Each segment also gets the published root, marked by level -1.
    roots = leaves.select("segment").distinct().select(
        "segment", F.lit(TOP).cast("long").alias("tree"), F.lit(-1).alias("level"), F.lit(0).cast("long").alias("idx"), top.scalar().alias("hash"))
    # Keys pass through pandas as text, which keeps NULL and large whole numbers as they are.
    texts = leaves.withColumn("row_key", F.col("row_key").cast("string")).withColumn("n_trees", n_trees)
    checked = texts.groupBy("segment").cogroup(fetched.unionByName(roots).groupBy("segment")).applyInPandas(_check_segment, CHECKED)
    return checked.withColumn("row_key", F.col("row_key").cast(leaves.schema["row_key"].dataType)).withColumnRenamed("row_key", key)
