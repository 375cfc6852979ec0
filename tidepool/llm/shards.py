"""Placement of documents on shards by a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards. A row
descends from the top: at each level every child draws a number from a hash of
the row's key and the child's name, scaled by the child's weight, and the
smallest draw wins. A child's chance equals its share of the weight among its
siblings, and its draw does not depend on the siblings. So when the weight of
a subtree changes, rows move only into it or out of it.

A tree grows by whole new regions: the added shard is a region of its own, and
every other weight stays as it was. Rows therefore move to the new shard only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in this many blocks, each sorted by itself.
SLOT_BLOCKS = 4096


@dataclass(frozen=True)
class Node:
    """A region, a rack or (without children) a shard."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def build_tree(regions: int = 3, racks: int = 2, shards_per_rack: int = 4,
               added: int = 0) -> tuple[Node, ...]:
    """The regions of an even tree, plus ``added`` single-shard regions."""
    tree, number = [], 0
    for r in range(regions):
        rack_nodes = []
        for k in range(racks):
            leaves = tuple(Node(f"{r}.{k}.{s}", 1.0, shard=number + s)
                           for s in range(shards_per_rack))
            number += shards_per_rack
            rack_nodes.append(Node(f"{r}.{k}", float(shards_per_rack), leaves))
        tree.append(Node(f"{r}", float(racks * shards_per_rack), tuple(rack_nodes)))
    for extra in range(added):
        name = f"added{extra}"
        leaf = Node(f"{name}.0.0", 1.0, shard=number + extra)
        tree.append(Node(name, 1.0, (Node(f"{name}.0", 1.0, (leaf,)),)))
    return tuple(tree)


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(node.weight)


def shard_of(key: Column, tree: tuple[Node, ...]) -> Column:
    """The shard that ``key`` descends to. Null keys count as one key."""
    live = [n for n in tree if n.weight > 0]
    if not live:
        raise ValueError("a level of the tree has no weight")
    if len(live) == 1:
        return _below(key, live[0])
    draws = [_draw(key, n) for n in live]
    least = F.least(*draws)
    choice = F.when(draws[0] == least, _below(key, live[0]))
    for node, draw in zip(live[1:], draws[1:], strict=True):
        choice = choice.when(draw == least, _below(key, node))
    return choice


def _below(key: Column, node: Node) -> Column:
    return F.lit(node.shard) if node.shard is not None else shard_of(key, node.children)


def assign_shards(df: DataFrame, key: str, tree: tuple[Node, ...],
                  column: str = "shard") -> DataFrame:
    """``df`` with the shard of each row; a column of that name is replaced.

    Rows with equal keys share a shard, and rows without a key form one key.
    An empty table gives an empty table.
    """
    return df.withColumn(column, shard_of(F.col(key), tree))


def number_slots(df: DataFrame, order: list[str], shard: str = "shard",
                 column: str = "slot", blocks: int = SLOT_BLOCKS) -> DataFrame:
    """``df`` with each row's place in its shard: 0, 1, 2 and so on, no gaps.

    The rows of a shard are spread over ``blocks`` by a hash of the ``order``
    columns; each block is sorted by itself and starts where the blocks before
    it end. No task sorts a whole shard. Rows equal in all ``order`` columns
    get neighbouring places in any order. The table of block sizes has at most
    ``shards * blocks`` rows, so it is broadcast.
    """
    spread = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (spread.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
              .select(F.col(shard).alias("_shard"), F.col("_block").alias("_of"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(shard, "_block").orderBy(*order)
    return (spread.withColumn(column, F.row_number().over(within) - 1)
            .join(F.broadcast(starts),
                  (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_of")))
            .withColumn(column, (F.col("_start") + F.col(column)).cast("long"))
            .drop("_block", "_shard", "_of", "_start"))
