"""The trie of conversation prefixes: what conversations have in common from their start.

A node stands for a distinct sequence of first turns, the root for the empty one. Storing
or computing each node once instead of once for each conversation saves the tokens that
``saved_tokens`` estimates in characters.

Every turn gets an id of ``WIDTH`` bytes, the length of its text and a digest of role and
text, and a conversation's key is the ids of its turns in order, most significant byte
first. Keys are dealt to tasks by ranges, and each task puts its keys into adaptive radix
trees of at most ``TREE_KEYS`` keys. Only depths that end a turn make nodes. A node that lies on the
path of a tree's first or last key may go on in a neighbouring tree, all others are
complete. So no more than two paths a tree are merged between tasks, however many
conversations share a beginning, and equal keys may lie in many trees.

Turns are ordered by number, null first, then by their ids. A null role or text is empty.
A conversation that is there without turns ends at the root. Rows without a ``conv_id``
are left out; without any other, there is no node, not even the root. A conversation's key
must fit into a row, which holds a hundred million turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.radix_tree import RadixTree
from quarry.llm.turns import ordered_sha256
from quarry.workspace import work_root

#: Bytes of a turn's id: four for the length of its text, the others for the digest.
WIDTH = 16
#: Keys in one tree, and their bytes; a longer key has a tree of its own.
TREE_KEYS = 20_000
TREE_BYTES = 32 << 20

_PART = (
    "tree long, edge binary, branch int, parent_edge binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, tokens long, ends string"
)
_COLUMNS = [field.split()[0] for field in _PART.split(", ")]


def keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``; ``conversations`` may name more ids, which have no turns."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    name = F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.substring(digest, 1, 2 * WIDTH - 8))
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", name.alias("id")).alias("said"))
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("said")), lambda said: said["id"])
    return named.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


class Found:
    """A node of the trie as far as one tree knows it."""

    __slots__ = ("above", "depth", "tokens", "values", "branch", "low", "members", "children", "leaves", "saved")

    def __init__(self, above: Found | None, tokens: int, branch: int | None):
        self.above, self.tokens, self.branch = above, tokens, branch
        self.depth = 0 if above is None else above.depth + 1
        self.values: list[int] = []
        self.low, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0


def turn_nodes(tree: RadixTree, first: bytes, last: bytes) -> list[Found]:
    """The nodes of a tree at depths that end a turn, parents before children.

    ``branch`` tells nodes on the path of the smallest key (1), the greatest key (2) or
    both (0) from all others (None).
    """
    root = Found(None, 0, 0)
    root.values = tree.root.values
    found = [root]
    # A node, the bytes since the last end of a turn, the length of its key, the turn's node.
    stack = [(tree.root, b"", 0, root, True, True)]
    while stack:
        node, rest, length, above, on_first, on_last = stack.pop()
        for byte, child in node.items():
            # Both keys are in the tree, so a path is either all on a key's way or leaves it here.
            begins = on_first and first[length : length + 1] == bytes([byte])
            ends = on_last and last[length : length + 1] == bytes([byte])
            branch = 0 if begins and ends else 1 if begins else 2 if ends else None
            held, at = rest + bytes([byte]) + child.path, above
            whole = len(held) - len(held) % WIDTH
            for start in range(0, whole, WIDTH):
                at = Found(at, int.from_bytes(held[start : start + 4]), branch)
                found.append(at)
            if whole == len(held):
                at.values = child.values
            stack.append((child, held[whole:], length + 1 + len(child.path), at, begins, ends))
    return found


def add_up(found: list[Found]) -> None:
    """Members and the sums over each subtree; edges only sum up what is complete below them."""
    for node in reversed(found):
        node.members += len(node.values)
        node.low = min(node.values[:1] + ([] if node.low is None else [node.low]))
        if node.branch is None:
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * node.tokens
        above = node.above
        if above is not None:
            above.members += node.members
            above.low = node.low if above.low is None else min(above.low, node.low)
            if node.branch is None:
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved


def prefix_names(key: bytes) -> list[bytes]:
    """A digest of every turn-aligned prefix of a key, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    names = [running.digest()]
    for start in range(0, len(key), WIDTH):
        running.update(key[start : start + WIDTH])
        names.append(running.digest())
    return names


def tree_rows(number: int, members: list[tuple[bytes, int]]) -> Iterator[tuple]:
    """Rows of ``_PART`` for conversations in the order of their keys."""
    tree = RadixTree()
    for key, conv_id in members:
        tree.put(key, conv_id)
    first, last = members[0][0], members[-1][0]
    found = turn_nodes(tree, first, last)
    add_up(found)
    names = [prefix_names(first), prefix_names(first), prefix_names(last)]

    def edge(node: Found | None) -> bytes | None:
        return None if node is None or node.branch is None else names[node.branch][node.depth]

    for node in found:
        ends = ",".join(map(str, node.values))
        if node.branch is None:
            ends = hashlib.sha256(ends.encode()).hexdigest()
        complete = node.above is not None and node.above.branch is None
        yield (
            number, edge(node), node.branch, edge(node.above), node.low, node.depth,
            node.above.low if complete else None, node.members, node.children, node.leaves, node.saved, node.tokens, ends,
        )


def _plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trees of sorted keys, one after another."""
    from pyspark import TaskContext

    number, members, size = TaskContext.get().partitionId() << 32, [], 0

    def rows() -> Iterator[pd.DataFrame]:
        made = tree_rows(number, members)
        while some := list(islice(made, 10_000)):
            frame = pd.DataFrame(some, columns=_COLUMNS)
            yield frame.astype({"branch": "Int32", "parent_conv_id": "Int64"})

    for batch in batches:
        for conv_id, key in zip(batch["conv_id"].tolist(), batch["key"]):
            if members and (len(members) == TREE_KEYS or size + len(key) > TREE_BYTES):
                yield from rows()
                number, members, size = number + 1, [], 0
            members.append((bytes(key), conv_id))
            size += len(key)
    if members:
        yield from rows()


def _merged_edges(edges: DataFrame) -> DataFrame:
    """One row for each node that several trees may know, with the sums of all of them."""
    own = edges.groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_edge").alias("parent_edge"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("closed"), F.sum("n_leaves").alias("leaves"),
        (F.sum("saved_tokens") + (F.sum("n_convs") - 1) * F.first("tokens")).alias("saved"), F.min("tree").alias("tree"),
    )
    below = own.where("parent_edge is not null").groupBy(F.col("parent_edge").alias("edge")).agg(F.count("*").alias("open"))
    own = own.join(below, "edge", "left").withColumn("n_children", F.col("closed") + F.coalesce("open", F.lit(0)))
    own = own.withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves"))).checkpoint()

    # Each node counts once, in the first tree that knows it. There it adds to all nodes above it.
    placed = edges.select("edge", "tree", "branch", "depth").join(
        own.select("edge", "tree", "leaves", "saved"), ["edge", "tree"], "left"
    )
    deeper = F.col("depth").desc()
    tree = Window.partitionBy("tree").orderBy(deeper).rangeBetween(Window.unboundedPreceding, 0)
    path = Window.partitionBy("tree", "branch").orderBy(deeper).rangeBetween(Window.unboundedPreceding, 0)

    def under(value: str):
        return F.when(F.col("branch") == 0, F.sum(value).over(tree)).otherwise(F.sum(value).over(path))

    sums = placed.select("edge", under("leaves").alias("n_leaves"), under("saved").alias("saved_tokens"))
    sums = sums.groupBy("edge").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = ordered_sha256(edges.where("ends != ''"), "edge", "tree", "ends", ",")
    above = own.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"))
    return (
        own.drop("leaves", "saved").join(sums, "edge").join(ends, "edge", "left").join(above, "parent_edge", "left")
        .withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
    )


def nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the node's turns and, with
    ``depth``, names the node; ``parent_conv_id`` and ``depth - 1`` name its parent.
    ``n_convs`` counts the conversations that start with it, ``n_leaves`` the childless
    nodes of its subtree, and ``ends_sha256`` digests the ids of those that end here.
    """
    work_root(turns.sparkSession)
    ranged = keys(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = ranged.mapInPandas(_plant, _PART).checkpoint()
    edges = _merged_edges(parts.where("edge is not null")).checkpoint()
    result = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ]
    closed = parts.where("edge is null").withColumnRenamed("ends", "ends_sha256")
    inner = closed.where("parent_edge is null").select(result)
    above = edges.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent"))
    outer = closed.where("parent_edge is not null").join(above, "parent_edge").withColumn("parent_conv_id", F.col("parent"))
    return inner.union(outer.select(result)).union(edges.select(result))
