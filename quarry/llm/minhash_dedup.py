"""Near-duplicate texts by HyperMinHash sketches, confirmed on full word-shingle sets.

A text's set holds its distinct runs of five words, with A-Z in lower case and words cut
at ASCII white space; a shorter text is one run. Two texts are near-duplicates when their
sets share at least 85 of every 100 members of both.

* Texts with equal sets are one class; only the class goes on, so exact copies cost
  nothing however many there are.
* The sketch deals hashes to buckets and keeps of each bucket's smallest hash the number
  of leading zeros and ten mantissa bits: two bytes a bucket. Empty buckets borrow from
  others when bands are formed, so short texts meet too.
* Bands of registers that agree name candidates. Their similarity is estimated from the
  share of equal registers, corrected for registers that agree by chance; only pairs that
  could reach the threshold are confirmed on their full sets.
* Where a large group shares a band but does not hang together, texts are compared if they
  share one of their rarest members, which finds all links without trying all pairs.

Texts that are null, empty or blank have an empty set and are near-duplicates of nothing.
Sets are compared as 64-bit hashes of their members. Ties go to the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.linking import connect
from quarry.workspace import work_root

SHINGLE_WORDS = 5
#: Members shared, of 100 that either set has.
SHARED_OF_100 = 85
#: Of texts that share 85 of 100 members, 0.9998 meet in a band; of those that share 80, 0.98; 60, 0.15.
BUCKETS = 512
BAND = 11
MANTISSA = 10

_EMPTY = np.uint16(0xFFFF)
_TAIL = 55  # hash bits below the nine that choose a bucket
_random = np.random.default_rng(11)
_BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_BANDS = _random.integers(1, 2**63, BAND, np.uint64) | np.uint64(1)
_BORROW = np.stack([_random.permutation(BUCKETS) for _ in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word runs."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    written = ~_SPACE[raw]
    starts = np.flatnonzero(written & ~np.concatenate(([False], written[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = raw[written]
    first = (np.cumsum(written) - 1)[starts]
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    words = _mix(np.add.reduceat(_BYTES[letters] * powers[place], first) + lengths.astype(np.uint64))
    run = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - run + 1, np.uint64(run))
    for i in range(run):
        total += words[i : len(words) - run + 1 + i] * _PLACES[i]
    return np.unique(_mix(total))


def registers(members: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of each bucket's smallest hash; members are sorted."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(_TAIL)
    at = np.searchsorted(members, edges)
    out = np.full(BUCKETS, _EMPTY)
    has = at < np.append(at[1:], len(members))
    low = (members[at[has]] & np.uint64((1 << _TAIL) - 1)) | np.uint64(1)
    fraction, exponent = np.frexp(low.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.uint16)
    out[has] = np.minimum(_TAIL - np.minimum(exponent, _TAIL), 62).astype(np.uint16) << np.uint16(MANTISSA) | mantissa
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers, after empty buckets have borrowed."""
    filled = sketch.copy()
    for order in _BORROW:
        gaps = np.flatnonzero(filled == _EMPTY)
        if not len(gaps):
            break
        filled[gaps] = sketch[order[gaps]]
    filled[filled == _EMPTY] = sketch[sketch != _EMPTY].min()
    bands = filled[: BUCKETS // BAND * BAND].reshape(-1, BAND).astype(np.uint64)
    return _mix((bands * _BANDS).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64) * _BASE)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            members = shingle_set(text)
            # Order does not matter to a sum, so equal sets get equal marks.
            marks = [int((_mix(members ^ np.uint64(s)).sum(dtype=np.uint64)).view(np.int64)) for s in (1, 2)]
            keys = band_keys(registers(members)).view(np.int64) if len(members) else None
            rows.append((doc_id, len(members), *marks, keys))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark1", "mark2", "keys"])


def could_reach(a: pd.Series, b: pd.Series, threshold: float) -> pd.Series:
    """Whether sketches allow the threshold, five standard errors given."""
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
    used = np.maximum(((x != _EMPTY) | (y != _EMPTY)).sum(axis=1), 1)
    equal = ((x == y) & (x != _EMPTY)).sum(axis=1) / used
    chance = 2.0 ** -(MANTISSA + 1)  # that different hashes leave the same register
    estimate = (equal - chance) / (1 - chance)
    return pd.Series(estimate >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / used))


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"], "sketch": [registers(s).tobytes() for s in sets], "members": [s.tobytes() for s in sets]
        })


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, label, members in zip(batch["id"], batch["label"], batch["members"]):
            found = np.frombuffer(members, np.int64)
            yield pd.DataFrame({"id": doc_id, "label": label, "size": len(found), "member": found})


def rare_member_pairs(sets: DataFrame, shared_of_100: int) -> DataFrame:
    """Pairs (a, b) of different labels that may reach the threshold, none missed.

    ``sets`` has ``id``, ``label`` and ``members``. With members in one order, rarest first,
    two sets that are similar enough share one of the first few: as many as a set may lack,
    and one. What texts of a large group have in common is frequent and comes last.
    """
    members = sets.mapInPandas(_explode, "id long, label long, size long, member long")
    counts = members.groupBy("member").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("id").orderBy("n", "member")
    ranked = members.join(counts, "member").withColumn("place", F.row_number().over(rarest))
    first = ranked.where(f"place <= size - (size * {shared_of_100} + 99) div 100 + 1 and n > 1").checkpoint()
    sides = []
    for side in "ab":
        left = (F.col("size") - F.col("place") + 1).alias(f"left_{side}")
        sides.append(first.select("member", left, *[F.col(c).alias(f"{c}_{side}") for c in ("id", "label", "size")]))
    # From their first common member on, both must have enough members left to share.
    similar = f"least(left_a, left_b) * {100 + shared_of_100} >= (size_a + size_b) * {shared_of_100}"
    pairs = sides[0].join(sides[1], "member").where("id_a < id_b and label_a != label_b").where(similar)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def with_components(docs: DataFrame, shared_of_100: int = SHARED_OF_100) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (doc_id, text)."""
    work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = docs.mapInPandas(
        _sketch, "doc_id long, n_shingles long, mark1 long, mark2 long, keys array<long>"
    ).checkpoint()
    marks = ["n_shingles", "mark1", "mark2"]
    classes = sketched.where("n_shingles > 0").groupBy(*marks).agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys")
    ).checkpoint()

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return could_reach(a, b, shared_of_100 / 100)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= shared_of_100 * (len(x) + len(y) - both))
        return pd.Series(out)

    sides = lambda pairs, table, value: (
        pairs.join(table.select(F.col("id").alias("a"), F.col(value).alias("of_a")), "a")
        .join(table.select(F.col("id").alias("b"), F.col(value).alias("of_b")), "b")
    )

    sets: list[DataFrame] = []

    def confirm(pairs: DataFrame) -> DataFrame:
        if not sets:
            # The first pairs hold every id that shares a bucket, so texts are read once.
            ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            texts = docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi")
            sets.append(texts.mapInPandas(_members, "id long, sketch binary, members binary").checkpoint())
        close = sides(pairs, sets[0], "sketch").where(near("of_a", "of_b")).select("a", "b")
        return sides(close, sets[0], "members").where(linked("of_a", "of_b")).select("a", "b").distinct()

    def search(rest: DataFrame) -> DataFrame:
        return rare_member_pairs(rest.join(sets[0].select("id", "members"), "id"), shared_of_100)

    found = connect(classes.select("id", F.explode("keys").alias("key")), confirm, search)
    own = classes.select(*marks, "id")
    if found is None:
        named = own.withColumn("component_id", F.col("id"))
    else:
        named = own.join(found, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return sketched.select("doc_id", *marks).join(named.select(*marks, "component_id"), marks, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
