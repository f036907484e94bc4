"""A Merkle tree over the rows of a dataset, with a proof for each row.

Nodes are appended to a tree from left to right.  Every ``ARITY`` nodes close a
subtree, whose digest is appended one level higher.  A row's witness is the chain
of subtrees above it.  It is partial while they are open, and each sibling that
arrives later completes it further.

Appends are distributed: a tree is cut into aligned blocks, each task appends one
block at a time, and the blocks' roots are appended to the levels above in the same way.
The trees of all groups end in one tree, so a single digest stands for the dataset.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflows.llm.places import with_places
from tradeflows.runtime import stage_table

ARITY = 16
# A block spans this many levels, 4,096 nodes.
BLOCK_LEVELS = 3

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PROOF_TYPE = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def row_digest(*columns: str) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each with its length in bytes so that no two rows read alike.

    A null is written as ``-``, any other value as its UTF-8 length, a colon and the value.
    """
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Subtree:
    """A run of up to ``ARITY`` sibling nodes and, once it is closed, its place in the run above."""

    __slots__ = ("nodes", "above", "place")

    def __init__(self):
        self.nodes: list[str] = []
        self.above: Subtree | None = None
        self.place = 0


class Appender:
    """Appends nodes to a tree; ``leaves`` holds each one's witness, a place in an open or closed subtree."""

    def __init__(self):
        self.open: list[Subtree] = [Subtree()]
        self.leaves: list[tuple[Subtree, int]] = []

    def append(self, node: str) -> None:
        self.leaves.append((self.open[0], len(self.open[0].nodes)))
        self._add(0, node)

    def _add(self, level: int, node: str) -> None:
        run = self.open[level]
        run.nodes.append(node)
        if len(run.nodes) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run = self.open[level]
        if level + 1 == len(self.open):
            self.open.append(Subtree())
        run.above, run.place = self.open[level + 1], len(self.open[level + 1].nodes)
        self.open[level] = Subtree()
        self._add(level + 1, _digest("".join(run.nodes)))

    def finish(self, levels: int) -> str:
        """Close all subtrees below ``levels`` and return the root there."""
        for level in range(levels):
            if self.open[level].nodes:
                self._close(level)
        return self.open[levels].nodes[0]

    def proofs(self, levels: int) -> tuple[list[str], list[str]]:
        """Digests to the left and to the right of each leaf's path, level by level, ``levels`` for each leaf."""
        left, right = [], []
        texts: dict[int, str] = {}
        for run, place in self.leaves:
            for _ in range(levels):
                text = texts.get(id(run))
                if text is None:
                    text = texts[id(run)] = "".join(run.nodes)
                left.append(text[:64 * place])
                right.append(text[64 * place + 64:])
                run, place = run.above, run.place
        return left, right


def _append_block(nodes: pa.Table) -> tuple[pa.Table, Appender, str, int]:
    nodes = nodes.sort_by("place")
    tree = Appender()
    for node in nodes.column("node").to_pylist():
        tree.append(node)
    levels = BLOCK_LEVELS
    if nodes.column("place")[0].as_py() == 0:
        # A first block that is not full is the whole tree, which ends where one node remains.
        levels = next(level for level in range(BLOCK_LEVELS + 1) if ARITY ** level >= len(tree.leaves))
    return nodes, tree, tree.finish(levels), levels


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    _, _, root, _ = _append_block(nodes)
    return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "place": [key[1].as_py()], "node": [root]})


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node of a block with its own witness, extended by that of the block's root."""
    nodes, tree, _, levels = _append_block(nodes)
    upper = above.column("proof")[0].as_py()
    left, right = tree.proofs(levels)
    height, count = levels + len(upper), nodes.num_rows
    if upper:
        lefts, rights = [step["left"] for step in upper], [step["right"] for step in upper]
        left = [text for k in range(count) for text in (*left[k * levels:(k + 1) * levels], *lefts)]
        right = [text for k in range(count) for text in (*right[k * levels:(k + 1) * levels], *rights)]
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(_STEP))
    offsets = pa.array(range(0, height * count + 1, height) if height else [0] * (count + 1), pa.int32())
    out = nodes.select([name for name in nodes.column_names if name not in ("tree", "place")])
    for name in ("subroot", "root"):
        value = above.column(name)[0].as_py()
        out = out.append_column(name, pa.array([value] * count, pa.string()))
    return out.append_column("proof", pa.ListArray.from_arrays(offsets, steps))


def _prove(nodes: DataFrame, top) -> DataFrame:
    """``nodes`` (``tree, place, node`` and more) with ``subroot``, ``root`` and ``proof``.

    ``top`` takes the table of the trees' last nodes and gives their roots and proofs.
    """
    block = F.expr(f"place div {ARITY ** BLOCK_LEVELS}").alias("block")
    roots = stage_table(nodes.select("tree", "place", "node").groupBy("tree", block)
                        .applyInArrow(_block_root, "tree string, place long, node string"), "merkle-blocks")
    above = top(roots) if roots.where("place > 0").isEmpty() else _prove_blocks(roots, top)
    schema = T.StructType([field for field in nodes.schema.fields if field.name not in ("tree", "place")])
    schema.add("subroot", T.StringType()).add("root", T.StringType()).add("proof", PROOF_TYPE)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place")).applyInArrow(_extend, schema)


def _prove_blocks(roots: DataFrame, top) -> DataFrame:
    named = roots.select("*", F.col("tree").alias("tree_name"), F.col("place").alias("block_place"))
    return _prove(named, top).select(
        F.col("tree_name").alias("tree"), F.col("block_place").alias("place"), "subroot", "root", "proof")


def _last_roots(roots: DataFrame) -> DataFrame:
    return roots.select("tree", "place", F.col("node").alias("subroot"), F.col("node").alias("root"),
                        F.array().cast(PROOF_TYPE).alias("proof"))


def _join_trees(subroots: DataFrame) -> DataFrame:
    """Roots and proofs of the trees' last nodes in one tree over them all, by the order of their names."""
    placed = with_places(subroots.select(F.col("tree").alias("tree_name"), "node"), [], ["tree_name"])
    proved = _prove(placed.withColumn("tree", F.lit("")), _last_roots)
    return proved.select(F.col("tree_name").alias("tree"), F.lit(0).cast("long").alias("place"),
                         F.col("node").alias("subroot"), "root", "proof")


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of all rows) and ``proof``.

    ``leaf`` names the column with each row's digest.  The leaves of one ``group`` form
    a tree in the order of ``order``, nulls first and equal values by their digest; the groups' roots form the
    last tree in the order of the groups, the null group first.  ``proof`` holds, for
    each level from the leaf upwards, the siblings' digests to the left and to the
    right of the path, joined as text (see ``fold_proof``).  A row that is alone in the dataset has an
    empty proof and is its own root; an empty input gives no rows.
    """
    inner = {name: f"_column{k}" for k, name in enumerate(rows.columns)}
    # A mark before each name keeps the null group apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(inner[group]).cast("string")), F.lit(""))
    named = rows.toDF(*inner.values()).withColumn("tree", tree)
    placed = with_places(named, ["tree"], [inner[order], inner[leaf]])
    proved = _prove(placed.withColumn("node", F.col(inner[leaf])), _join_trees)
    return proved.select(*[F.col(new).alias(old) for old, new in inner.items()], "subroot", "root", "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; it equals ``root`` if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
