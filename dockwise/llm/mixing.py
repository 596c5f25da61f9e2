"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of about equal size. Over one period of slots, a
source with a share of the slots gets a release slot and a deadline for each of
its blocks, spaced as its share asks (Pfair windows). Running the released block
with the earliest deadline in each slot keeps every source less than one block
from its target at every slot. The schedule repeats, so one period, computed in
a single small row, places all blocks of all periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.common import not_null

BLOCK_CHARS = 1_000_000
PERIOD = 1000


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                block_chars: int = BLOCK_CHARS, period: int = PERIOD, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Add ``slot``, ``source_block`` and ``target_weight`` to every document.

    Reading the corpus by slot gives each source its weight. ``weights`` names
    weights of sources; others weigh as much as the smallest one named. Without
    it, a source weighs its size in characters to the power ``smoothing``, which
    lifts small sources. Weights are rounded to shares of about ``period`` slots,
    at least one each.

    No document is dropped or repeated: a source that runs out leaves its slots
    empty and the others keep their proportions. Null is a source of its own,
    null texts count as empty, and rows that repeat an id share a block. Columns
    already named like the three new ones are replaced. The table that is
    broadcast has one row per source and ``period`` numbers in all.
    """
    row = docs.select(F.struct("*").alias("doc"), docs[f"`{source_col}`"].cast("string").alias("source"),
                      F.xxhash64(docs[f"`{id_col}`"]).alias("dice"),
                      F.length(not_null(docs[f"`{text_col}`"])).alias("chars"))
    sizes = row.groupBy("source").agg(F.sum("chars").alias("chars"))
    plan = source_plan(sizes, weights, smoothing, block_chars, period).withColumnRenamed("source", "planned")
    block = F.pmod(F.col("dice"), F.col("blocks"))
    turn = F.floor(F.col("source_block") / F.col("share"))
    within = F.element_at("slots", (F.col("source_block") % F.col("share") + 1).cast("int"))
    placed = (row.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned")))
              .withColumn("source_block", block)
              .withColumn("slot", turn * F.col("period") + within))
    new = ["slot", "source_block", "target_weight"]
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in new]
    return placed.select(*kept, *new)


def source_plan(sizes: DataFrame, weights: dict[str, float] | None, smoothing: float, block_chars: int,
                period: int) -> DataFrame:
    """One row per source: its blocks, its share of the period and its slots there."""
    weight: Column = F.pow(F.greatest(F.col("chars"), F.lit(1)), F.lit(smoothing))
    if weights:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.element_at(named, F.coalesce("source", F.lit(""))), F.lit(min(weights.values())))
    one = (sizes.withColumn("weight", weight.cast("double"))
           .withColumn("blocks", F.greatest(F.ceil(F.col("chars") / block_chars), F.lit(1)))
           .agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "weight"))).alias("s"),
                F.sum("weight").alias("total"))
           .withColumn("shares", F.transform("s", lambda x: F.greatest(
               F.round(x["weight"] / F.col("total") * period), F.lit(1)).cast("int")))
           .withColumn("period", F.aggregate("shares", F.lit(0), lambda a, x: a + x))
           .where(F.size("s") > 0)
           .withColumn("order", earliest_deadline_first(F.col("shares"), F.col("period"))))
    return (one.select("period", "shares", "order", F.posexplode("s").alias("i", "x"))
            .select("x.source", "x.blocks", "period", F.element_at("shares", F.col("i") + 1).alias("share"),
                    F.filter(F.sequence(F.lit(0), F.col("period") - 1),
                             lambda t: F.element_at("order", t + 1) == F.col("i")).alias("slots"))
            .withColumn("target_weight", F.col("share") / F.col("period")))


def earliest_deadline_first(shares: Column, period: Column) -> Column:
    """The index of the source that runs in each slot of a period.

    Block ``k`` (from 0) of a source with share ``s`` is released at slot
    ``floor(k * period / s)`` and due by ``ceil((k + 1) * period / s)``.
    """
    start = F.struct(F.array().cast("array<int>").alias("order"),
                     F.transform(shares, lambda _: F.lit(0)).alias("done"))

    def run(state: Column, slot: Column) -> Column:
        waiting = F.zip_with(shares, state["done"], lambda s, k: F.struct(
            F.ceil((k + 1) * period / s).alias("due"), F.floor(k * period / s).alias("release")))
        ready = F.filter(F.transform(waiting, lambda x, i: F.struct(x["due"], i.alias("i"), x["release"])),
                         lambda x: x["release"] <= slot)
        chosen = F.array_min(ready)["i"]
        return F.struct(F.concat(state["order"], F.array(chosen)).alias("order"),
                        F.transform(state["done"], lambda k, i: k + (i == chosen).cast("int")).alias("done"))

    return F.aggregate(F.sequence(F.lit(0), period - 1), start, run, lambda state: state["order"])
