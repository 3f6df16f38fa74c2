"""Merkle manifest of a dataset: one root digest that vouches for every record.

The records of a group, in order, are the leaves of a tree in which every ``FAN_OUT``
consecutive nodes get a common parent; the groups' roots are the leaves of a last tree.  Of
each tree only every third level is stored.  What lies between is computed anew from the
stored nodes below whenever a proof asks for it, one aligned subtree at a time, and forgotten
afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored

FAN_OUT = 8
#: Levels from one stored level to the next, and the nodes below one stored node.
STORED_EVERY = 3
SUBTREE = FAN_OUT ** STORED_EVERY

_STEPS = "array<struct<left:string,right:string>>"
_PLACE_BITS = 33


def record_digest(*fields: Column) -> Column:
    """Digest of a record: every field as its length in bytes, a colon and its text, or ``-`` for
    null, so that no two records are written alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings of its path."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All sibling digests of a path as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _climb(nodes: list[str], total: int) -> list[list[str]]:
    """The levels of an aligned subtree up to its top; ``total`` nodes has the whole tree beside
    ``nodes``, and a node without neighbours is the root."""
    levels = [nodes]
    while total > 1 and len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([_parent(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
        total = -(-total // FAN_OUT)
    return levels


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, from 0, and its ``total`` of rows.

    Sorted ranges are stored with each row's place; what earlier ranges hold of a tree is
    added from one row for each range and tree.
    """
    order = ["tree", *order]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("range", F.shiftright("place", _PLACE_BITS))
    ranges = placed.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (placed.join(ranges, ["tree", "range"])
            .withColumn("position", F.col("place") - F.col("shift")).drop("place", "range", "shift"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("position") / SUBTREE))


def _tops(table: pa.Table) -> pa.Table:
    """The stored node above one subtree."""
    table = table.sort_by("position")
    total = table["total"][0].as_py()
    top = _climb(table["node"].to_pylist(), total)[-1][0]
    return pa.table({"tree": table["tree"][:1], "position": table["subtree"][:1], "total": [-(-total // SUBTREE)], "node": [top]})


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over ``leaves``; the last one has one node for each tree."""
    levels = [stored(leaves, "manifest-leaves")]
    most = levels[0].agg(F.max("total")).first()[0] or 1
    while most > 1:
        below = _subtrees(levels[-1].select("tree", "position", "total", "node"))
        above = below.groupBy("tree", "subtree").applyInArrow(_tops, "tree string, position long, total long, node string")
        levels.append(stored(above, "manifest-level"))
        most = -(-most // SUBTREE)
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with the siblings on their way to the root as ``steps``.

    ``above`` has the ``steps`` over the root of each ``tree``; its other columns are handed down.
    """
    handed = [c for c in above.columns if c not in ("tree", "position", "steps")]
    handed_schema = "".join(f", {c} string" for c in handed)
    for nodes in reversed(levels[:-1] or levels):
        nodes = _subtrees(nodes)

        def extend(below: pa.Table, above: pa.Table) -> pa.Table:
            below = below.sort_by("position")
            subtree = _climb(below["node"].to_pylist(), below["total"][0].as_py())[:-1]
            rest = above["steps"][0].as_py()
            left, right = [], []
            for at in range(below.num_rows):
                for level in subtree:
                    run = at - at % FAN_OUT
                    left.append("".join(level[run:at]))
                    right.append("".join(level[at + 1:run + FAN_OUT]))
                    at //= FAN_OUT
                left += [step["left"] for step in rest]
                right += [step["right"] for step in rest]
            ends = pa.array([i * (len(subtree) + len(rest)) for i in range(below.num_rows + 1)], pa.int32())
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            out = below.drop_columns(["subtree"]).append_column("steps", pa.ListArray.from_arrays(ends, steps))
            for name in handed:
                out = out.append_column(name, pa.array([above[name][0].as_py()] * below.num_rows, pa.string()))
            return out

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "subtree")
        paths = above.withColumnRenamed("position", "subtree")
        found = (nodes.groupBy("tree", "subtree").cogroup(paths.groupBy("tree", "subtree"))
                 .applyInArrow(extend, f"{schema}, steps {_STEPS}{handed_schema}"))
        above = found.select("tree", "position", "steps", *handed)
    return found


@dataclass
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest that vouches for the whole dataset; None if it is empty."""
        row = self.top[-1].select("node").first()
        return row and row[0]

    def proofs(self) -> DataFrame:
        """Every record's kept columns with its ``leaf``, the ``steps`` of its path (the sibling
        digests to the left and right on each level), its group's ``subroot`` and the ``root``.
        ``fold(leaf, steps)`` gives the root if, and only if, the leaf is the one recorded."""
        root = self.top[-1].select("tree", "position", F.array().cast(_STEPS).alias("steps"), F.col("node").alias("root"))
        subroots = _with_paths(self.top, root).select(
            F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "steps", F.col("node").alias("subroot"), "root")
        return _with_paths(self.groups, subroots).withColumnRenamed("node", "leaf").drop("tree", "position", "total")


def build_manifest(records: DataFrame, leaf: Column, order: str, group: str, keep: dict[str, Column] | None = None) -> Manifest:
    """Manifest of ``records`` with one tree for each value of ``group`` (null is a group of its own
    and comes first) over the digests ``leaf`` in ascending ``order``; equal places are ordered by digest.

    ``keep`` names columns that stay beside each leaf and come back with its proof.  Records are read
    once.  Repeated rows are leaves of their own, and an empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    kept = [value.alias(name) for name, value in (keep or {}).items()]
    leaves = stored(records.select(tree, F.col(order).alias("order_key"), leaf.alias("node"), *kept), "manifest-records")
    groups = _grow(_numbered(leaves, ["order_key", "node"]).drop("order_key"))
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    return Manifest(groups, _grow(_numbered(roots, ["group"])))
