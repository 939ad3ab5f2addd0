"""Cut a table into shards of equal bytes with a k-d tree over metadata.

The tree starts with all documents. Each node is split along the metadata dimension in
which its documents spread widest, at the median weighted by bytes, until every leaf
holds about the target bytes. Documents of a shard are therefore alike, in length for
example, and shards are of equal size.

Medians are exact to a small tolerance and distributed: each step sums bytes in bins
over all documents, for all nodes of a level at once, and only the bins travel. Ties on
a dimension are ordered by a checksum of the text, so equal texts share a shard; only a
group of copies that is itself too large for that is cut, by a hash of the document id.

Null metadata counts as 0. An empty table yields no rows. A table with fewer documents
than shards leaves shards empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bring_back, set_aside
from quarry.llm.numbering import number_within
from quarry.workspace import work_root

#: A median may miss by this share of a shard's bytes before equal texts are parted.
TOLERANCE = 0.005

_BINS = 1 << 16  # bins of all nodes of a level together
_HASHES = 1 << 32
_TOP = (1 << 63) - 1


def byte_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus 1; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_metadata(text: Column) -> list[Column]:
    """Length in bytes, bytes beyond one a character, and line ends."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return [
        size,
        size - F.coalesce(F.length(text), F.lit(0)),
        F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)),
    ]


@dataclass
class Node:
    """A node that holds ``shards`` shards from number ``first``; split nodes have children."""

    first: int
    shards: int
    axis: int = 0
    key: int = 0
    identity: int = 0
    children: tuple[Node, Node] | None = None


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.expr(f"array({', '.join(f'{v}L' for v in values)})"), (at + 1).cast("int"))


def _leaf(node: Node, number: dict[int, int]) -> Column:
    """The number of the leaf that a row falls into, or -1 for a leaf not in ``number``."""
    if node.children is None:
        return F.lit(number.get(node.first, -1))
    key = F.col(f"_k{node.axis}")
    left = (key < node.key) | ((key == node.key) & (F.col("_identity") < node.identity))
    return F.when(left, _leaf(node.children[0], number)).otherwise(_leaf(node.children[1], number))


def _medians(points: DataFrame, at: Column, value: Column, low: list[int], high: list[int],
             goal: list[float], slack: float) -> list[tuple[int, float, float]]:
    """For each node, the value that has nearest to ``goal`` bytes below it.

    Also returns the bytes below that value's bin and in it. The bin that holds the
    median is divided again until it is light enough or holds one value.
    """
    low, high = list(low), list(high)
    n = len(low)
    below, held = [0.0] * n, [0.0] * n
    open_nodes = set(range(n))
    bins = max(16, _BINS // n)
    while open_nodes:
        step = [max(1, -(-(h - lo + 1) // bins)) for lo, h in zip(low, high)]
        inside = (at >= 0) & (value >= _pick(low, at)) & (value <= _pick(high, at))
        counted = (
            points.where(inside)
            .groupBy(at.alias("at"), F.call_function("div", value - _pick(low, at), _pick(step, at)).alias("bin"))
            .agg(F.sum("_bytes").alias("bytes")).collect()
        )
        sums: dict[int, dict[int, int]] = {i: {} for i in range(n)}
        for r in counted:
            sums[r["at"]][r["bin"]] = r["bytes"]
        for i in sorted(open_nodes):
            for b, weight in sorted(sums[i].items()):
                if below[i] + weight >= goal[i]:
                    break
                below[i] += weight
            low[i] += b * step[i]
            high[i] = min(high[i], low[i] + step[i] - 1)
            held[i] = weight
            if step[i] == 1 or weight <= slack:
                open_nodes.discard(i)
    # The bin goes to the side that comes nearer to the goal.
    return [
        (high[i] + 1 if below[i] + held[i] - goal[i] < goal[i] - below[i] else low[i], below[i], held[i])
        for i in range(n)
    ]


def plan(points: DataFrame, axes: int, shards: int) -> Node:
    """Grow the tree over rows of ``_k0``.. (sort keys), ``_identity`` and ``_bytes``."""
    root = Node(0, shards)
    leaves = [root] if shards > 1 else []
    total = points.agg(F.sum("_bytes")).first()[0]
    if not total:
        return root
    slack = TOLERANCE * total / shards
    spread: list[float] = []
    while leaves:
        at = _leaf(root, {leaf.first: i for i, leaf in enumerate(leaves)})
        ends = [f(F.col(f"_k{k}")).alias(f"{name}{k}") for k in range(axes) for name, f in (("low", F.min), ("high", F.max))]
        stats = {r["at"]: r for r in points.groupBy(at.alias("at")).agg(F.sum("_bytes").alias("bytes"), *ends).collect()}
        leaves = [(leaf, stats[i]) for i, leaf in enumerate(leaves) if i in stats]
        if not leaves:
            break
        spread = spread or [max(1.0, leaves[0][1][f"high{k}"] - leaves[0][1][f"low{k}"]) for k in range(axes)]
        for leaf, s in leaves:
            leaf.axis = max(range(axes), key=lambda k: (s[f"high{k}"] - s[f"low{k}"]) / spread[k])
        nodes = [leaf for leaf, _ in leaves]
        at = _leaf(root, {leaf.first: i for i, leaf in enumerate(nodes)})
        key = F.element_at(F.array(*[F.col(f"_k{k}") for k in range(axes)]), (_pick([x.axis for x in nodes], at) + 1).cast("int"))
        goal = [s["bytes"] * (leaf.shards // 2) / leaf.shards for leaf, s in leaves]
        found = _medians(
            points, at, key, [s[f"low{x.axis}"] for x, s in leaves], [s[f"high{x.axis}"] for x, s in leaves], goal, slack
        )
        for leaf, (value, _, _) in zip(nodes, found):
            leaf.key = value
        cut = [i for i, (_, _, held) in enumerate(found) if held > slack]
        if cut:
            # One value is too heavy to stay whole: part its rows by document id.
            tie = [nodes[i].key - (goal[i] - found[i][1] > found[i][1] + found[i][2] - goal[i]) for i in cut]
            tied = points.withColumns({"_at": _leaf(root, {nodes[i].first: j for j, i in enumerate(cut)}), "_key": key})
            tied = tied.where((F.col("_at") >= 0) & (F.col("_key") == _pick(tie, F.col("_at"))))
            parted = _medians(
                tied, F.col("_at"), F.col("_identity"), [0] * len(cut), [_HASHES - 1] * len(cut),
                [goal[i] - found[i][1] for i in cut], slack,
            )
            for i, value, (identity, _, _) in zip(cut, tie, parted):
                nodes[i].key, nodes[i].identity = value, identity
        leaves = []
        for leaf in nodes:
            half = leaf.shards // 2
            leaf.children = (Node(leaf.first, half), Node(leaf.first + half, leaf.shards - half))
            leaves += [x for x in leaf.children if x.shards > 1]
    return root


def with_shard(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
               metadata: list[Column] | None = None) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, gapless from 0 within a shard.

    Give the number of shards, or the bytes that a shard should hold. ``metadata`` are
    the dimensions of the tree, whole numbers from 0; by default what the text shows. The
    table's own columns of these two names come back as ``shard_before`` and ``slot_before``.
    """
    work_root(docs.sparkSession)
    metadata = metadata or text_metadata(F.col("text"))
    checksum = F.coalesce(F.crc32("text"), F.lit(0))
    identity = F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES))
    keys = {
        f"_k{k}": F.least(F.greatest(F.coalesce(m, F.lit(0)).cast("long"), F.lit(0)), F.lit((1 << 30) - 1)) * _HASHES + checksum
        for k, m in enumerate(metadata)
    }
    used = ("doc_id", "text")
    own = {**keys, "_identity": identity, "_bytes": byte_size(F.col("text"))}
    keyed = docs.select(*set_aside(docs, used), *[value.alias(name) for name, value in own.items()])
    # A few numbers a document, read once for each step of the tree.
    points = keyed.select(*keys, "_identity", "_bytes").checkpoint()
    if shards is None:
        total = points.agg(F.sum("_bytes")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    tree = plan(points, len(metadata), shards)
    numbers = {first: first for first in range(shards)}
    placed = keyed.withColumn("shard", _leaf(tree, numbers).cast("int")).drop(*keys, "_bytes")
    parts = F.pmod(F.col("_identity"), F.lit(256))
    numbered = number_within(placed, "shard", parts, [F.col("_identity"), F.col("doc_id")], "slot")
    return numbered.select(*bring_back(docs, used, ("shard", "slot")), "shard", "slot")
