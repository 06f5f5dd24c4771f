"""A hash tree over all documents, and proof for each of whether its text still belongs to it.

Every document is a leaf, and the leaves of each source form a tree in which up
to three neighbours share a parent; the roots of the sources form another one
on top.  Trees are cut into aligned blocks of 3^7 nodes.  A task builds the
lower levels of a block, the blocks' roots are the nodes of the next round, and
so on until each tree has one root, so no task sees more than a block.

The tree is persistent: a document received with another text starts a version
that shares every untouched node and copies only the ancestors of its leaf,
first within its block and then along the path above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import share_library
from orderlens.session import reliable_checkpoint

#: Nodes below one parent, and levels built in one task.
ARITY, LEVELS = 3, 7
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Up to so many sizes of trees go to every executor.
BROADCAST_TREES = 100_000
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts, in lower-case hex digits."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(text: Column) -> Column:
    """Hash of a document's fields with this text: each as its length in bytes, a colon and its value, or '-' for null."""
    fields = [text if f == "text" else F.col(f).cast("string") for f in LEAF_FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]).cast("binary"), 256)


def block_paths(nodes: Sequence[str], levels: int | None) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each node's path to it: per level the joined siblings left and right of it.

    Without ``levels`` the tree ends at a single node; otherwise it has exactly that many levels.
    """
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    level, span = list(nodes), 1
    while len(level) > 1 if levels is None else levels > 0:
        runs = [level[i : i + ARITY] for i in range(0, len(level), ARITY)]
        for i, path in enumerate(paths):
            run, at = divmod(i // span, ARITY)
            path.append(("".join(runs[run][:at]), "".join(runs[run][at + 1 :])))
        level, span = [digest(*run) for run in runs], span * ARITY
        levels = None if levels is None else levels - 1
    return level[0], paths


def copied_path(node: str, path: Sequence[tuple[str, str]]) -> str:
    """The root of the version in which a leaf is ``node``: only its ancestors are made anew."""
    for left, right in path:
        node = digest(left, node, right)
    return node


def _block(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Lower levels of one block: every node's path, the block's root and the root of the node's own version."""
    rows = rows.sort_values("position")
    alone = rows["size"].iloc[0] <= ARITY**levels
    root, paths = block_paths(rows.node.tolist(), None if alone else levels)
    versions = [root if changed is None else copied_path(changed, path) for changed, path in zip(rows.changed, paths, strict=True)]
    return rows.assign(path=[[{"left": a, "right": b} for a, b in p] for p in paths], top=root, version=versions)


def _placed(nodes: DataFrame) -> DataFrame:
    """Replace ``sort_key`` by each node's position in its tree and the size of the tree.

    Nodes are sorted over all tasks; a tree's part in a task starts after its parts in earlier tasks.
    """
    order = ["tree", "sort_key", "node"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("sort_key")
    ranged = reliable_checkpoint(ranged.withColumn("part", F.spark_partition_id()))
    ranged = ranged.withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    parts = ranged.groupBy("part", "tree").agg(F.count("*").alias("held"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = reliable_checkpoint(parts.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size")))
    parts = F.broadcast(parts) if parts.count() <= BROADCAST_TREES else parts
    return ranged.join(parts, ["part", "tree"]).withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def hash_trees(placed: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build one tree per value of ``tree``, that many levels of a block at a time.

    The nodes have tree, position and size (of the tree), node and changed
    (another hash received for the node, or null).  In place of position and size
    come path, the tree's root and version, the root that results from the changed node.
    """
    kept, full = [c for c in placed.columns if c not in ("position", "size")], ARITY**levels
    placed = placed.withColumn("block", F.floor(F.col("position") / full))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema.fields)
    built = placed.groupBy("tree", "block").applyInPandas(lambda rows: _block(rows, levels), f"{schema}, path {PATH}, top string, version string")
    built = reliable_checkpoint(built)
    blocks = built.where((F.col("position") % full == 0) & (F.col("size") > full))
    if blocks.isEmpty():
        return built.select(*kept, "path", F.col("top").alias("root"), "version")
    upper = hash_trees(
        blocks.select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / full).alias("size"), F.col("block").alias("block_of"),
            F.col("top").alias("node"), F.lit(None).cast("string").alias("changed"),
        ),
        levels,
    ).select("tree", F.col("block_of").alias("block"), F.col("path").alias("above"), "root")
    joined = built.join(upper, ["tree", "block"], "left")
    above = F.coalesce("above", F.array().cast(PATH))
    return joined.select(
        *kept, F.concat("path", above).alias("path"), F.coalesce("root", "top").alias("root"), folded(F.col("version"), above).alias("version")
    )


def folded(node: Column, path: Column) -> Column:
    """Follow a path upwards from a node, making its ancestors anew."""
    return F.aggregate(path, node, lambda below, at: F.sha2(F.concat(at["left"], below, at["right"]).cast("binary"), 256))


def verify_documents(docs: DataFrame, received: Column, levels: int = LEVELS) -> DataFrame:
    """The hash tree of all documents, and whether each text as ``received`` still leads to its root.

    Returns doc_id, leaf, subroot (of the document's source), root, proof_sha256
    (hash of all siblings on the way up), folded_root and verified, one row per
    row of ``docs``.  A null source is a source of its own and comes first; null
    fields are part of the hash.  Repeated rows and rows that share an id are
    leaves of their own, in the order of their hashes.  An empty table gives no row.
    """
    share_library(docs.sparkSession)
    # The text sorts as its UTF-8 bytes; the prefix keeps an empty source apart from a missing one.
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(
        F.col("doc_id").alias("sort_key"),
        F.col("doc_id").cast("string").alias("id"),  # passes through the workers as text, which keeps null and large ones
        tree.alias("tree"),
        leaf_hash(F.col("text")).alias("node"),
        leaf_hash(received).alias("changed"),
    )
    leaves = reliable_checkpoint(leaves.withColumn("changed", F.when(F.col("changed") != F.col("node"), F.col("changed"))))
    documents = reliable_checkpoint(hash_trees(_placed(leaves), levels).withColumnRenamed("root", "subroot"))
    sources = documents.select("tree", "subroot").distinct().select(
        F.lit("").alias("tree"), F.col("tree").alias("sort_key"), F.col("tree").alias("source"), F.col("subroot").alias("node"),
        F.lit(None).cast("string").alias("changed"),
    )
    top = hash_trees(_placed(sources), levels).select(F.col("source").alias("tree"), F.col("path").alias("above"), "root")
    siblings = F.transform(F.concat("path", "above"), lambda at: F.concat(at["left"], at["right"]))
    return documents.join(top, "tree").select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("version"), F.col("above")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
