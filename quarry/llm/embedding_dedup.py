"""Near-duplicate embedding vectors by cross-polytope hashing.

A vector is turned by three rounds of random signs and a fast Hadamard transform; the
axis it then lies nearest to, with its sign, is its hash. Several hashes make a bucket, more
of them for more vectors, so that buckets stay small as a table grows. Each vector also
visits the buckets of its second nearest axes (multiprobe), in several tables. Pairs that
share a bucket are checked by cosine in double precision, through a search for connected
components that needs no pair of a crowded bucket twice.

All links of a vector lie inside its component, so links are then counted there exactly,
by blocks of cosine products; no pair leaves a task. Equal vectors are found first and go
through all this as one, with their number.

A vector that is null, zero, or holds a null or non-finite value links with nothing, nor
does one without an id. Vectors of different lengths never link. A row that is there twice
counts as two equal vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.linking import connect
from quarry.workspace import work_root

THRESHOLD = 0.95
#: Buckets there are in a table for each vector, at least.
BUCKETS_PER_VECTOR = 10
#: Chance that a pair at the threshold shares a bucket of one table, for each hash after the first.
KEPT_PER_HASH = 0.81
#: Share of such pairs that may meet in no table.
MISSED = 0.0005
#: Vectors compared with as many others at a time when links are counted.
BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows


def plan(vectors: int, size: int) -> tuple[int, int]:
    """Hashes in a bucket and number of tables for so many vectors of a size."""
    axes = 2 << max(1, (size - 1).bit_length())
    hashes = max(2, math.ceil(math.log(max(vectors, 1) * BUCKETS_PER_VECTOR, axes)))
    return hashes, math.ceil(math.log(MISSED, 1 - KEPT_PER_HASH ** (hashes - 1)))


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """For each vector, its bucket in each table and those where one hash is the second nearest axis."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width), np.float32)
    padded[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng(5)
    keys = []
    for table in range(tables):
        axes = []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice(np.array([-1, 1], np.float32), width)) / np.sqrt(width)
            nearest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = np.take_along_axis(turned, nearest, axis=1)
            order = np.argsort(-np.abs(value), axis=1)
            axes.append(np.take_along_axis(nearest * 2 + (value < 0), order, axis=1).astype(np.uint64))
        for second in range(-1, hashes):
            key = np.full(n, size * 1024 + table, np.uint64)
            for i, axis in enumerate(axes):
                # Long keys wrap around; a clash only costs a comparison.
                key = key * np.uint64(0x9E3779B97F4A7C15) + axis[:, int(i == second)]
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _vector(values) -> np.ndarray | None:
    """The vector in double precision, or None if it can have no cosine."""
    if values is None or not len(values):
        return None
    out = np.asarray(values, np.float64)
    if not np.isfinite(out).all() or not out.any():
        return None
    # Scaled by a power of two, which is exact, so that no norm overflows or vanishes.
    return np.ldexp(out, -np.frexp(np.abs(out).max())[1])


def _hash(batches: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["vector"] = [_vector(v) for v in batch["vector"]]
        usable = batch[batch["vector"].notna()]
        for size, rows in usable.groupby(usable["vector"].map(len)):
            keys = [np.unique(k) for k in bucket_keys(np.stack(rows["vector"].tolist()), *plan(count, size))]
            yield rows.assign(vector=[v.tobytes() for v in rows["vector"]], keys=keys)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a @ b.T) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)[None, :])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def with_components(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vectors`` (vec_id, embedding)."""
    work_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    # Equal vectors have equal marks; without an id there is none.
    marks = [F.size("embedding"), F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    named = [F.when(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull(), m).alias(f"mark{i}") for i, m in enumerate(marks)]
    marks = ["mark0", "mark1", "mark2"]
    marked = vectors.select("vec_id", "embedding", *named)
    distinct = marked.where("mark0 > 0").groupBy(*marks).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")
    )
    count = vectors.count()
    hashed = distinct.mapInPandas(
        lambda batches: _hash(batches, count),
        "mark0 int, mark1 long, mark2 long, id long, copies long, vector binary, keys array<long>",
    ).checkpoint()

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.stack([np.frombuffer(v) for v in s]) if len(s) else np.zeros((0, 1)) for s in (a, b))
        return pd.Series((x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)) >= threshold)

    def confirm(pairs: DataFrame) -> DataFrame:
        a, b = (hashed.select(F.col("id").alias(s), F.col("vector").alias(f"of_{s}")) for s in "ab")
        return pairs.join(a, "a").join(b, "b").where(linked("of_a", "of_b")).select("a", "b")

    found = connect(hashed.select("id", F.explode("keys").alias("key")), confirm)
    if found is None:
        found = hashed.select("id", F.col("id").alias("component")).limit(0)

    def count_links(group: pd.DataFrame) -> pd.DataFrame:
        blocks = [g for _, g in group.groupby("block")]
        one, two = blocks[0], blocks[-1]
        near = _cosines(_matrix(one["vector"]), _matrix(two["vector"])) >= threshold
        if len(blocks) == 1 and one["low"].iloc[0] != one["high"].iloc[0]:
            near[:] = False  # the other block is empty
        if one["low"].iloc[0] == one["high"].iloc[0]:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": one["id"], "links": near @ two["copies"].to_numpy()})
        return pd.DataFrame({
            "id": np.concatenate([one["id"], two["id"]]),
            "links": np.concatenate([near @ two["copies"].to_numpy(), one["copies"].to_numpy() @ near]),
        })

    # A large component is cut into blocks; each pair of blocks is a task's work of its own.
    sizes = found.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = found.join(sizes, "component").join(hashed.select("id", "copies", "vector"), "id")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "copies", "vector",
    )
    links = dealt.groupBy("component", "low", "high").applyInPandas(count_links, "id long, links long")
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    each = hashed.select(*marks, "id", "copies").join(found, "id", "left").join(links, "id", "left").select(
        *marks, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return marked.select("vec_id", *marks).join(each, marks, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
