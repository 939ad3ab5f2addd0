"""Connected components of a similarity graph whose links are only looked for in buckets.

Comparing all pairs of a bucket would cost the square of its size, and a passage that a
third of all documents share makes a bucket of that size. Components need fewer pairs:
within each bucket, every member is first compared with one centre. Members that are now
in the centre's component need no further comparison; the others try other centres. What
is still apart after a few rounds is left to a search of the caller's own that misses no
link, or compared pair by pair, but only across components. So every pair that shares a
bucket is either compared or already connected.

Between rounds a cheap label is enough: two members with one label are connected, though
connected members may have two. Components proper are worked out once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds that compare members with one centre a bucket, before the rest is compared in full.
CENTRE_ROUNDS = 5
#: The same before a search of the caller's own.
ROUNDS_BEFORE_SEARCH = 2
#: The rest is compared sooner if it has no more pairs than this for each member of a bucket.
PAIRS_PER_MEMBER = 3


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for the ends of ``links`` (a, b).

    Alternates between linking every node's larger neighbours to its smallest neighbour,
    and its smaller neighbours likewise, until each component is a star. Neighbours are
    never gathered in one row.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )


def shared_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for the ends of ``links``: some node that the id is connected to."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other")
    nearest = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")).checkpoint()
    further = nearest.toDF("component", "next")
    return nearest.join(further, "component").select("id", F.col("next").alias("component"))


def connect(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    search: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Components of the links that ``confirm`` finds among pairs that share a bucket.

    ``members`` has ``key`` and ``id``. ``confirm`` gets distinct pairs (a, b), a < b, and
    returns those that are linked. ``search`` gets members (``id``, ``label``) whose buckets
    are not all connected, and returns at least the linked pairs (a, b) of different labels
    among them. Returns ``id`` and ``component`` for linked ids, or
    None if there is no link.
    """
    crowded = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = members.join(crowded, "key", "left_semi").withColumn("label", F.col("id")).checkpoint()
    links = tested = labels = None
    rounds = ROUNDS_BEFORE_SEARCH if search else CENTRE_ROUNDS
    for turn in range(rounds + 1):
        if labels is not None:
            renamed = shared.select("key", "id").join(labels, "id", "left")
            shared = renamed.select("key", "id", F.coalesce("component", "id").alias("label"))
        alike = shared.groupBy("key", "label").agg(F.count(F.lit(1)).cast("double").alias("n"))
        apart = alike.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("joined"))
        apart = apart.where("n * n > joined").checkpoint()
        members_left, pairs_left = apart.agg(F.sum("n"), F.sum((F.col("n") ** 2 - F.col("joined")) / 2)).first()
        if not pairs_left:
            break
        if labels is not None:
            # Buckets whose members are all connected need no further look.
            shared = shared.join(apart, "key", "left_semi").checkpoint()
        now = shared
        last = turn == rounds or (search is None and pairs_left <= PAIRS_PER_MEMBER * members_left)
        if last and search:
            pairs = search(now.select("id", "label").distinct())
        elif last:
            left = now.toDF("key", "a", "label_a")
            right = now.toDF("key", "b", "label_b")
            pairs = left.join(right, "key").where("a < b and label_a != label_b").select("a", "b")
        else:
            draw = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
            centres = now.groupBy("key").agg(F.min_by(F.struct("id", "label"), draw).alias("centre"))
            other = now.join(centres, "key").where("label != centre.label")
            pairs = other.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        tested = pairs if tested is None else tested.union(pairs)
        found = confirm(pairs).checkpoint()
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            # The search wants to know all that is connected, or it would try those pairs again.
            label = components if search and turn + 1 == rounds else shared_labels
            labels = None if last else label(links).checkpoint()
        if last:
            break
    return None if links is None else components(links)
