"""Remove passages that stand earlier in the corpus, byte for byte.

Every byte covered by a string of 100 bytes that also starts earlier is removed. Such
strings are found by sorting suffixes to that depth, in blocks that fit in memory:

* The smallest hash among the 24-byte grams of a string is its anchor. Equal strings
  have equal anchors at equal places, so only anchors that occur twice or more matter;
  texts are searched for those first, and all else is left alone.
* Around each such anchor, the bytes that its strings cover go to the anchor's block.
* In a block, all places are counted from the anchor. Every eighth place belongs to the
  cover sample, whose 64-byte substrings are ranked in advance by doubling. One bucket of
  suffixes, those that start equally far before their anchor, is sorted at a time: the
  first and last eight bytes are compared directly, the long stretch between by the ranks
  of the two sample places that span it.

Strings never cross texts, and are judged on the texts as given. Order is by document id,
then by place. A null text is empty; texts under 100 bytes lose nothing. Ids should be
unique; a row that is there twice is one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 24
_BEFORE = LENGTH - GRAM  # how far before its anchor a string may start
_WIDTH = _BEFORE + GRAM + _BEFORE
_STEP = 8
#: Strings around anchors that one sort takes at most, unless one anchor has more.
BLOCK_ROWS = 60_000

_random = np.random.default_rng(3)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_FACTORS = _random.integers(1, 2**63, 5, np.uint64) | np.uint64(1)
_FIELDS = ["anchor", "doc_id", "place", "first", "count", "around"]


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first start and number of its strings."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    h = [_BYTES[np.frombuffer(raw, np.uint8)]]
    for i in range(4):  # 2, 4, 8 and 16 bytes
        h.append(h[-1][: -(1 << i)] * _FACTORS[i] + h[-1][1 << i :])
    grams = h[4][: len(raw) - GRAM + 1] * _FACTORS[4] + h[3][16 : 16 + len(raw) - GRAM + 1]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # Hash above, place below: the smallest is the leftmost of the smallest hashes.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    for i in range(6):
        least = np.minimum(least[: -(1 << i)], least[1 << i :]) if len(least) > 1 << i else least
    rest = _BEFORE + 1 - 64
    least = np.minimum(least[: len(least) - rest], least[rest:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return grams[place[first]].view(np.int64), place[first], first, np.diff(np.append(first, len(place)))


def _anchor_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(anchors(_bytes_of(t))[0], return_counts=True) for t in batch["text"]]
        if found:
            yield pd.DataFrame({
                "anchor": np.concatenate([a for a, _ in found]),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(a) for a, _ in found]),
                "n": np.concatenate([n for _, n in found]),
            })


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What stands around repeated anchors. Equal surroundings of a batch are sent once:
    all but the earliest are known to repeat, and go without their bytes."""
    for batch in batches:
        rows, earliest = [], {}
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["anchors"]):
            if wanted is None:
                continue
            raw = _bytes_of(text)
            hashes, places, firsts, counts = anchors(raw)
            for i in np.flatnonzero(np.isin(hashes, wanted)).tolist():
                first, count, place = int(firsts[i]), int(counts[i]), int(places[i])
                around = raw[first : first + count - 1 + LENGTH]
                key = (around, place - first)
                earliest[key] = min(earliest.get(key, (doc_id, place)), (doc_id, place))
                rows.append((int(hashes[i]), doc_id, place, first, count, around))
        out = [r if earliest[r[5], r[2] - r[3]] == (r[1], r[2]) else (*r[:5], None) for r in rows]
        yield pd.DataFrame(out, columns=_FIELDS)


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


def repeated_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs (doc_id, start, count) of starts whose string also starts earlier.

    ``rows`` holds all surroundings of some anchors.
    """
    places, firsts, counts = (rows[c].to_numpy(np.int64) for c in ("place", "first", "count"))
    m, sizes = len(rows), counts - 1 + LENGTH
    left = _BEFORE - (places - firsts)
    grid = np.zeros((m, _WIDTH + _STEP), np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid[np.repeat(np.arange(m), sizes), np.repeat(left, sizes) + within] = np.frombuffer(b"".join(rows["around"]), np.uint8)
    eight = lambda at: np.ascontiguousarray(grid[:, at : at + _STEP]).view(">u8")[:, 0].astype(np.uint64)
    ranks = _ranks(np.stack([eight(at) for at in range(0, _WIDTH, _STEP)], axis=1)).astype(np.int64)
    for i in range(3):  # substrings of 16, 32 and 64 bytes at every sample place
        ranks = _ranks(ranks[:, : -(1 << i)] * (ranks.max() + 1) + ranks[:, 1 << i :]).astype(np.int64)
    order = np.lexsort((places, rows["doc_id"]))
    moved = np.diff(places[order], prepend=-1).astype(bool) | np.diff(rows["doc_id"].to_numpy()[order], prepend=-1).astype(bool)
    age = np.empty(m, np.int64)
    age[order] = np.cumsum(moved)
    repeated = np.zeros((m, _BEFORE + 3), np.int8)  # a column of zeros on either side
    for start in range(_BEFORE + 1):
        own = np.flatnonzero((left <= start) & (start < left + counts))
        if len(own) < 2:
            continue
        head, tail = eight(start)[own], eight(start + LENGTH - _STEP)[own]
        span = ranks[own, -(-start // _STEP)] * (ranks.max() + 1) + ranks[own, (start + LENGTH - 64) // _STEP]
        by = np.lexsort((age[own], tail, head, span))
        new = np.ones(len(own), bool)
        new[1:] = (np.diff(span[by]) != 0) | (head[by][1:] != head[by][:-1]) | (tail[by][1:] != tail[by][:-1])
        oldest = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
        repeated[own[by], start + 1] = age[own][by] != age[own][by][oldest]
    edges = np.diff(repeated, axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    return pd.DataFrame({
        "doc_id": rows["doc_id"].to_numpy()[row], "start": places[row] - _BEFORE + begin, "count": end - begin,
    })


def _sort_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by anchor; a block ends between two anchors."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        known = batch[batch["around"].isna()]
        yield known[["doc_id", "first", "count"]].rename(columns={"first": "start"})
        held.append(batch[batch["around"].notna()])
        if sum(map(len, held)) >= BLOCK_ROWS:
            rows = pd.concat(held, ignore_index=True)
            done = rows["anchor"] != rows["anchor"].iloc[-1]
            held = [rows[~done]]
            if done.any():
                yield repeated_starts(rows[done])
    rows = pd.concat(held, ignore_index=True) if held else []
    if len(rows):
        yield repeated_starts(rows)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            raw = _bytes_of(text)
            spans: list[list[int]] = []
            for start, count in sorted((r["start"], r["count"]) for r in (() if runs is None else runs)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + count - 1 + LENGTH)
                else:
                    spans.append([start, start + count - 1 + LENGTH])
            ends = [0, *(x for span in spans for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
            out.append((doc_id, len(raw), len(raw) - len(kept), len(spans), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of each text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInPandas(_anchor_counts, "anchor long, doc_id long, n long")
    repeated = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    wanted = found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    around = docs.join(wanted, "doc_id", "left").mapInPandas(
        _surroundings, "anchor long, doc_id long, place long, first long, count long, around binary"
    )
    # Rows without bytes are decided already; they go anywhere, not to their anchor's task.
    elsewhere = F.when(F.col("around").isNull(), F.xxhash64("doc_id", "place"))
    runs = (
        around.repartition("anchor", elsewhere).sortWithinPartitions("anchor")
        .mapInPandas(_sort_blocks, "doc_id long, start long, count long")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    )
    return docs.join(runs, "doc_id", "left").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
