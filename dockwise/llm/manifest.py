"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

The records of each group, in order of their ids, are the leaves of a tree in
which every three nodes in a row have one parent. The groups' roots are the
leaves of one more such tree, whose root stands for the whole dataset.

Trees are built in aligned blocks of 729 nodes. A block keeps each of its levels
as one text of hex digests, so parents are digests of 192 characters in a row,
and a node's siblings are the characters beside it. The roots of the blocks are
the nodes of the next round. A task therefore holds one block, however large a
group is, and four rounds reach from 280 billion records to one root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.common import stored
from dockwise.operators.positions import ordered_positions

FAN_IN = 3
HEIGHT = 6
BLOCK = FAN_IN ** HEIGHT
HEX = 64  # characters of a digest
PATH = "array<struct<before:string,after:string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of a record's values.

    Each value counts as its length in UTF-8 bytes, a colon and its text, or as a
    hyphen where it is null, so no two different records give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text))
                             for text in texts]), 256)


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     id_col: str = "doc_id", group_col: str = "source",
                     carried: dict[str, Column] | None = None) -> DataFrame:
    """The digest and the proof of every row of ``docs``.

    ``columns`` are the values that a digest covers. Rows are ordered by
    ``id_col``, groups by ``group_col``, both with null first; rows that repeat an
    id are ordered by their digests. An empty table gives no rows. Columns not
    named are not read, whatever they are called.

    Returns ``doc_id``, ``source``, the columns in ``carried`` and

    * ``leaf``, ``subroot`` and ``root``: digests of the row, its group and all groups,
    * ``path``: what stands before and after the row's node among its siblings, from
      the leaf up to the root (see ``folded``).
    """
    kept = {"doc_id": docs[f"`{id_col}`"], "source": docs[f"`{group_col}`"], **(carried or {})}
    leaves = stored(docs.select(record_digest([docs[f"`{c}`"] for c in columns]).alias("node"),
                                F.struct(*[value.alias(name) for name, value in kept.items()]).alias("kept")), "leaves")
    # Equal rows are spread by their place in the table, which doesn't change the tree.
    placed = ordered_positions(leaves.withColumn("row", F.monotonically_increasing_id()),
                               ["kept.source", "kept.doc_id", "node", "row"], "place")
    groups = (placed.groupBy(F.col("kept.source").alias("source"))
              .agg(F.min("place").alias("group"), F.count(F.lit(1)).alias("n")))
    most = groups.agg(F.max("n")).first()[0] or 0
    nodes = (placed.join(groups, F.col("kept.source").eqNullSafe(F.col("source")))
             .select("group", "n", (F.col("place") - F.col("group")).alias("place"), "node", "kept"))
    return (_with_paths(nodes, most, grouped=True)
            .select("kept.*", F.col("node").alias("leaf"), "subroot", "root", "path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all siblings on a path, from the leaf's up to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _with_paths(nodes: DataFrame, most: int, grouped: bool) -> DataFrame:
    """Add each node's ``path`` to the ``root``, and with ``grouped`` the ``subroot`` of its group.

    ``nodes`` have a ``node``, any ``kept`` and a ``place`` from 0 among the ``n``
    nodes of their ``group``; ``most`` is the largest ``n``.
    """
    blocks = stored(nodes.groupBy("group", "n", F.floor(F.col("place") / BLOCK).alias("block"))
                    .agg(F.array_sort(F.collect_list(F.struct("place", "node", "kept"))).alias("nodes"))
                    .withColumn("levels", _levels(F.col("nodes.node"), F.col("n") <= BLOCK)), "tree")
    roots = blocks.select("group", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                          F.element_at("levels", -1).cast("string").alias("node"),
                          F.struct("group", "block").alias("kept"))
    if most > BLOCK:
        above = _with_paths(roots, -(-most // BLOCK), grouped)
    elif grouped:
        count = roots.count()
        subroots = ordered_positions(roots.drop("place"), ["group"], "place")
        above = _with_paths(subroots.withColumns({"group": F.lit(0).cast("long"), "n": F.lit(count).cast("long")}),
                            count, grouped=False).withColumn("subroot", F.col("node"))
    else:
        above = roots.select("kept", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    found = ["subroot", "root"] if grouped else ["root"]
    above = above.select("kept.*", F.col("path").alias("above"), *found)
    rows = F.transform("nodes", lambda own, i: F.struct(
        own["node"].alias("node"), own["kept"].alias("kept"),
        F.concat(_siblings(F.col("levels"), i), F.col("above")).alias("path")))
    return blocks.join(above, ["group", "block"]).select(F.inline(rows), *found)


def _levels(nodes: Column, alone: Column) -> Column:
    """A block's levels, each as its digests in a row, from ``nodes`` up to the block's root.

    A block that is its whole group ends at the first single node; any other is as
    high as a full one, so that its root stands level with those beside it.
    """
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN_IN * HEX)).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda run: F.sha2(_cut(level, run * FAN_IN, F.lit(FAN_IN)), 256)), "")

    def higher(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(alone & (F.length(top) == HEX), levels).otherwise(
            F.concat(levels, F.array(parents(top).cast("binary"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(F.array_join(nodes, "").cast("binary")), higher)


def _siblings(levels: Column, place: Column) -> Column:
    """What stands before and after the node at ``place``, and after that its parents, within their runs."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN_IN), height)).cast("int")
        before = at % FAN_IN
        return F.struct(_cut(level, at - before, before).cast("string").alias("before"),
                        _cut(level, at + 1, FAN_IN - 1 - before).cast("string").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _cut(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level from the one at ``first`` on, as far as there are any."""
    return F.substring(level, first * HEX + 1, count * HEX)
