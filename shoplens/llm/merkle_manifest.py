"""A manifest of a dataset as a tree of hashes, and the proof of each document against its root.

Every document is a leaf. Within a source, leaves stand in the order of their ids, and every three
consecutive nodes (fewer at the end) are hashed into their parent until one is left. The sources'
roots, in the order of the sources, make the root of the dataset in the same way. Whoever holds that
root can check a single document with the hashes beside its path, without any other document.

1. Leaves are numbered within their sources by a range shuffle; texts don't move, their hashes do.
2. Up to ``LEVELS`` levels are built within chunks of consecutive leaves: on each, lag and lead at
   fixed offsets give the siblings, masked by the node's slot and the length of the level, and the
   first child's row hashes the parent. The chunks' roots are the leaves of the next tier.
   So no task holds a whole source, however large.

Defined results: a NULL value differs from an empty one; a NULL source is the first of all sources;
NULL ids come first in theirs; rows of equal ids are ordered by their hashes; repeated rows are leaves
of their own; an empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import with_row_index
from shoplens.session import ensure_checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes with a common parent.
ARITY = 3
# Levels built in one tier, within chunks of ARITY ** LEVELS nodes.
LEVELS = 6


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash of a document's values: each its byte count, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _tier(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``path`` and ``top``, the hash after ``levels`` levels or at the tree's root."""
    size = ARITY ** levels
    chunk = Window.partitionBy("tree", "chunk").orderBy("number")
    whole = chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("chunk", F.expr(f"number div {size}")).withColumn("_at", F.expr(f"number % {size}"))
    rows = rows.withColumn("_rows", F.least(F.lit(size), F.col("n") - F.col("chunk") * size)).withColumn("top", F.col("hash"))
    path = []
    for level in range(levels):
        # All rows below a node carry its hash, so its siblings' stand at fixed offsets. Only the last
        # node can have fewer rows below it; beyond the end, its hash stands in the last row.
        width = ARITY ** level
        node, slot = f"(_at div {width})", f"(_at div {width}) % {ARITY}"
        last = f"((_rows - 1) div {width})"
        grows = F.expr(f"n > {width}")
        left = [F.when(F.expr(f"{slot} >= {d}"), F.lag("top", d * width).over(chunk)) for d in range(ARITY - 1, 0, -1)]
        right = [F.when(F.expr(f"{slot} < {ARITY - d} and {node} + {d} <= {last}"),
                        F.coalesce(F.lead("top", d * width).over(chunk), F.last("top").over(whole)))
                 for d in range(1, ARITY)]
        rows = rows.withColumn(f"_p{level}", F.when(grows, F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        beside = F.col(f"_p{level}")
        parent = F.when(F.expr(f"_at % {width * ARITY} = 0"),
                        F.sha2(F.concat(beside["left"], F.col("top"), beside["right"]), 256))
        rows = rows.withColumn("_parent", parent).withColumn(
            "top", F.when(grows, F.last("_parent", ignorenulls=True).over(so_far)).otherwise(F.col("top")))
        path.append(f"_p{level}")
    return rows.withColumn("path", F.array_compact(F.array(*path))).drop("_parent", "_rows", *path)


def tree_paths(nodes: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """Add ``path``, the hashes beside each node's way up, and ``root`` of its tree.

    ``nodes``: ``tree``, ``number`` (from 0), ``n`` (nodes of the tree) and ``hash``, and further
    columns, which are kept. ``largest`` is the size of the largest tree.
    """
    size = ARITY ** levels
    tier = _tier(nodes, levels)
    if largest <= size:
        return tier.withColumn("root", F.col("top")).drop("chunk", "_at", "top")
    tops = tier.where("_at = 0").select(
        "tree", F.col("chunk").alias("number"), F.expr(f"(n + {size - 1}) div {size}").alias("n"), F.col("top").alias("hash"))
    upper = tree_paths(tops, ceil(largest / size), levels).select(
        "tree", F.col("number").alias("chunk"), F.col("path").alias("_above"), "root")
    return tier.join(upper, ["tree", "chunk"]).withColumn(
        "path", F.concat("path", "_above")).drop("_above", "chunk", "_at", "top")


def dataset_manifest(docs: DataFrame, received: Mapping[str, Column] | None = None,
                     fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
                     levels: int = LEVELS) -> DataFrame:
    """Per document its id, ``leaf``, ``subroot`` (of its source), ``root``, ``path`` (the hashes to
    the ``left`` and ``right`` on each level) and ``proof_sha256``, the hash of all in the path.

    ``received`` gives fields as they arrived elsewhere; then ``folded_root`` is the root that
    follows from these and the path, and ``verified`` tells whether it is the dataset's.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    arrived = {f: F.col(f) for f in fields} | dict(received or {})
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), leaf_hash([F.col(f) for f in fields]).alias("hash"),
        *([leaf_hash([arrived[f] for f in fields]).alias("arrived")] if received else [])).checkpoint()
    order = [F.col(c).asc_nulls_first() for c in ("source", "id", "hash")]
    numbered = with_row_index(leaves, order, "position", start=0)
    # A source is known by the position of its first leaf.
    sources = numbered.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("n")).checkpoint()
    largest = sources.agg(F.max("n")).first()[0] or 0
    nodes = numbered.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    nodes = nodes.withColumn("number", F.col("position") - F.col("tree")).drop("_source", "source", "position")
    inner = tree_paths(nodes, largest, levels).withColumnRenamed("root", "subroot")

    subroots = inner.where("number = 0").select(F.col("tree").alias("of"), F.col("subroot").alias("hash"))
    subroots = with_row_index(subroots, ["of"], "number", start=0, total_col="n").withColumn("tree", F.lit(0))
    outer = tree_paths(subroots, sources.count(), levels).select(
        F.col("of").alias("tree"), F.col("path").alias("_above"), "root")
    rows = inner.join(outer, "tree").withColumn("path", F.concat("path", "_above"))
    beside = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    result = rows.select(F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "path",
                         F.sha2(beside, 256).alias("proof_sha256"),
                         *([folded(F.col("arrived"), F.col("path")).alias("folded_root")] if received else []))
    return result.withColumn("verified", F.col("folded_root") == F.col("root")) if received else result
