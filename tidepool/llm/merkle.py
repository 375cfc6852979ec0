"""A Merkle tree over the rows of a table, with proofs that resume kept hash states.

Each row is a leaf. The leaves of one group (a language, say) form a tree: every
eight neighbours become the SHA-256 of their digests, level by level, until one
is left. The groups' top digests form one more tree in the same way, whose top
is the root of the dataset.

A parent keeps a copy of its hash state before each child. To see what the root
would be with another leaf, each parent on the way up resumes the state before
the changed child and takes in only the replacement and its right siblings.

Spark cuts each tree into blocks of a fixed number of neighbouring leaves. A task
handles one block, so no task holds a whole tree. Digests are hex text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import number_in_order, stage

CHILD_BITS = 3  # eight children a parent
CHILDREN = 1 << CHILD_BITS
# Levels in one task's block: 4,096 leaves.
BLOCK_LEVELS = 4

NODES = "tree string, place long, total long, digest string"
STEPS = "array<struct<left: binary, right: binary>>"
PATHS = f"tree string, place long, outer int, steps {STEPS}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(fields: list[Column]) -> Column:
    """The SHA-256 of a row's fields. Each is ``-`` if null, else its number of
    UTF-8 bytes, ``:`` and the value as text, so no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]).cast("binary"), 256)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    return F.translate(text, UPPER, LOWER)


class Slot:
    """A child's place under its parent: the hash state before it and the
    digests beside it."""

    def __init__(self, before, left: bytes, right: bytes) -> None:
        self.before, self.left, self.right = before, left, right

    def fold(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.before.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


class Parent:
    """A node over up to eight children, with a state kept before each."""

    def __init__(self, children: list[bytes]) -> None:
        joined, state, self.slots = b"".join(children), sha256(), []
        for n, child in enumerate(children):
            self.slots.append(Slot(state.copy(), joined[:64 * n], joined[64 * (n + 1):]))
            state.update(child)
        self.digest = state.hexdigest().encode()


def height(nodes: int) -> int:
    """Levels above so many nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def grow(digests: list[bytes], levels: int) -> list[list[Parent]]:
    """The parents above some neighbouring nodes, level by level."""
    grown = []
    for _ in range(levels):
        grown.append([Parent(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [p.digest for p in grown[-1]]
    return grown


def way_up(grown: list[list[Parent]], place: int) -> Iterator[Slot]:
    """The places of a node and of its parents in their block."""
    for parents in grown:
        yield parents[place >> CHILD_BITS].slots[place % CHILDREN]
        place >>= CHILD_BITS


def in_order(table: pa.Table, levels: int) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    """A block's nodes by place, their digests and the parents above them."""
    table = table.sort_by("place")
    digests = [d.encode() for d in table.column("digest").to_pylist()]
    total = table.column("total")[0].as_py()
    return table, digests, grow(digests, min(levels, height(total)))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("_block", F.shiftright("place", CHILD_BITS * levels))


def _close(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each block."""
    def top(key: tuple, block: pa.Table) -> pa.Table:
        _, digests, grown = in_order(block, levels)
        total = -(-block.column("total")[0].as_py() // CHILDREN ** levels)
        digest = grown[-1][0].digest if grown else digests[0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "total": pa.array([total], pa.int64()), "digest": [digest.decode()]})

    narrow = _blocks(nodes.select("tree", "place", "total", "digest"), levels)
    return stage(narrow.groupBy("tree", "_block").applyInArrow(top, NODES))


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of the blocks of
    those and so on, until each tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(_close(rounds[-1], levels))
    return rounds


def _slots(steps: list[dict]) -> list[Slot]:
    return [Slot(sha256(s["left"]), s["left"], s["right"]) for s in steps]


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each node's siblings on the way to the root, given those of its block."""
    def extend(key: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, _, grown = in_order(block, levels)
        upper, outer = over.column("steps")[0].as_py(), over.column("outer")[0].as_py()
        steps = [[{"left": s.left, "right": s.right} for s in way_up(grown, n)] + upper
                 for n in range(block.num_rows)]
        step = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
        return pa.table({"tree": block.column("tree"), "place": block.column("place"),
                         "outer": pa.array([outer] * len(steps), pa.int32()),
                         "steps": pa.array(steps, step)})

    return (_blocks(nodes.select("tree", "place", "total", "digest"), levels).groupBy("tree", "_block")
            .cogroup(above.groupBy("tree", "place")).applyInArrow(extend, PATHS))


def _down(rounds: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The paths of the blocks of the first round, from those of the trees."""
    for nodes in reversed(rounds[1:-1]):
        top = _paths(nodes, top, levels)
    return top


def prove(leaves: DataFrame, key: str, group: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The place of every leaf in the tree of the dataset, and what a changed
    leaf makes of its root.

    ``leaves`` has the columns ``key`` and ``group``, ``leaf`` (hex digest) and
    ``changed``, the digest of the row as found now; null stands for an
    unchanged row. A group's leaves ascend by key, then digest; null keys and the
    null group come first. Returns per leaf: the key, ``leaf``, its group's
    ``subroot``, the ``root``, ``proof_sha256`` (the hash of all siblings on the
    way up, left to right, level by level) and ``folded_root``, which equals
    ``root`` exactly if the leaf is unchanged. Repeated rows are leaves of their
    own, other columns are ignored, and an empty table has no leaves.
    """
    named = leaves.select(F.col(key).alias("key"), F.coalesce("changed", "leaf").alias("changed"),
                          F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          F.col("leaf").alias("digest"))
    numbered = number_in_order(named, "tree", ["key", "digest"])
    rounds = _rounds(numbered, levels)

    tops = number_in_order(rounds[-1].select(F.col("tree").alias("name"), "digest", F.lit("").alias("tree")),
                           "tree", ["name"])
    outer = _rounds(tops, levels)
    start = outer[-1].select("tree", "place", F.lit(0).alias("outer"), F.array().cast(STEPS).alias("steps"))
    # With one group its top digest is the root itself.
    of_tops = _paths(tops, _down(outer, start, levels), levels) if len(outer) > 1 else start
    ways = (tops.select("name", F.col("place").alias("_at")).join(of_tops, F.col("_at") == F.col("place"))
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                    F.size("steps").alias("outer"), "steps"))
    above = stage(_down(rounds, stage(ways), levels))

    kind = leaves.schema[key].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

    def fold(_: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, digests, grown = in_order(block, levels)
        upper, outer_steps = _slots(over.column("steps")[0].as_py()), over.column("outer")[0].as_py()
        digest = grown[-1][0].digest if grown else digests[0]
        passed = [digest]
        for slot in upper:
            passed.append(slot.fold(passed[-1]))
        proofs, folded = [], []
        for n, now in enumerate(block.column("changed").to_pylist()):
            now, proof = now.encode(), sha256()
            for slot in [*way_up(grown, n), *upper]:
                proof.update(slot.left + slot.right)
                now = slot.fold(now)
            proofs.append(proof.hexdigest())
            folded.append(now.decode())
        same = lambda value: pa.array([value.decode()] * len(folded))
        return pa.table({"key": block.column("key"), "leaf": block.column("digest"),
                         "subroot": same(passed[len(upper) - outer_steps]), "root": same(passed[-1]),
                         "proof_sha256": proofs, "folded_root": folded})

    return (_blocks(numbered, levels).groupBy("tree", "_block")
            .cogroup(above.groupBy("tree", "place")).applyInArrow(fold, schema)
            .withColumnRenamed("key", key))
