"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.common import stored

# Links that one task joins up before any are shuffled.
TASK_LINKS = 1_000_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b", task_links: int = TASK_LINKS) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    Tasks first join up the links they hold, about ``task_links`` each, as a
    partial aggregate does. What several tasks found is then merged by large-star
    and small-star steps, which turn each component into a star around its
    smallest node in a number of rounds that grows with the logarithm of its
    size. A node with very many links is never gathered in one task: its smallest
    neighbour comes from a partial aggregate, and the join back can be split by
    the optimizer. Fewer rounds also mean fewer plans and tasks for the driver to
    keep track of.

    Returns ``node`` and ``root``, one row per node that has a link to another
    node. Null ends and links of a node to itself are ignored.
    """
    given = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v"), "links")
    tasks = given.count() // task_links + 1
    kind = given.schema["u"].dataType.simpleString()
    joined = given.coalesce(tasks).mapInArrow(_local_stars, f"u {kind}, v {kind}")
    current = stored(joined if tasks == 1 else joined.distinct(), "links")
    while tasks > 1 and not _all_stars(current):
        current = stored(_small_star(_large_star(current)), "links")
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node of a task's links to the smallest node that these reach."""
    parts = [(batch.column(0), batch.column(1)) for batch in batches if len(batch)]
    if not parts:
        return
    kind = parts[0][0].type
    ends = [pa.chunked_array(side).to_numpy() for side in zip(*parts)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    u, v = at[:len(ends[0])], at[len(ends[0]):]
    root = np.arange(len(nodes))
    while len(u):
        least = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], least)
        np.minimum.at(root, root[v], least)
        while (flat := root[root]).tobytes() != root.tobytes():
            root = flat
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved], kind), pa.array(nodes[root[moved]], kind)], ["u", "v"])


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either the end of one link or a centre.

    Links run from larger to smaller nodes, so such a centre is the smallest
    node of its component, and another round would change nothing.
    """
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre"))
    centres = links.select(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("centre"))
    nodes = ends.union(centres).groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return nodes.where("links + centre > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
