"""Mix sources to target weights by systematic sampling.

Each source has a target number of words. Dividing it by the words the source has gives
the copies expected of each of its documents. Walking along the source's documents,
shortest first, the expected copies add up; one random offset is added, and a document
is emitted once for each whole number that the running sum crosses. So a source emits
within one document of what it should, every document gets its expected copies rounded
down or up, and because lengths rise along the walk, words come out in proportion too.

Documents without words (null or blank) belong to their source and may be emitted, at
no cost in words. A null source is a source of its own. Repeated rows count each. The
offset is a hash of the source and a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bring_back, set_aside
from quarry.llm.numbering import number_within

#: No source is asked for more than this many times its own words.
MOST_COPIES = 3.0

_SPREAD = 16  # parts that rows of one length band are spread over


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """1, 2, 3, 1, 2, 3, ... over the sources in order."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share all words by weight; what a source cannot take goes to the others by weight."""
    given = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > MOST_COPIES * sizes[i]]
        for i in full or free:
            given[i] = MOST_COPIES * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(given[i] for i in full)
        free = [i for i in free if i not in full]
    return given


def with_copies(
    docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cyclic_weights, seed: int = 1
) -> DataFrame:
    """Add ``_size``, ``_source_size``, ``_target`` and ``_copies`` to each document.

    ``weigh`` gets the sources sorted by code point, null last, and returns their
    weights. One row for each source reaches the driver.
    """
    sized = docs.withColumns({
        "_size": word_count(F.col("text")),
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~")),
        "_identity": F.xxhash64("doc_id", "text"),
    })
    found = sized.groupBy("_source").agg(F.sum("_size").alias("n")).collect()
    found.sort(key=lambda r: r["_source"])
    names = [None if r["_source"] == "~" else r["_source"][1:] for r in found]
    sizes = [r["n"] for r in found]
    plan = [
        (r["_source"], r["n"], t, t / r["n"] if r["n"] else 0.0)
        for r, t in zip(found, targets(sizes, weigh(names)))
    ]
    rates = docs.sparkSession.createDataFrame(plan, "_source string, _source_size long, _target double, _rate double")
    # Length bands a few percent wide, in rising order; a hash spreads the rows of a band.
    band = F.floor(F.log2(F.col("_size") + 1) * 16).cast("long")
    part = band * _SPREAD + F.pmod("_identity", F.lit(_SPREAD))
    placed = number_within(sized, "_source", part, [F.col("_size"), F.col("_identity")], "_place")
    offset = (F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1_000_003)) + 0.5) / 1_000_003
    crossed = F.floor(offset + F.col("_rate") * (F.col("_place") + 1)) - F.floor(offset + F.col("_rate") * F.col("_place"))
    return placed.join(rates, "_source").withColumn("_copies", crossed).drop("_source", "_rate", "_place", "_identity")


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cyclic_weights, seed: int = 1) -> DataFrame:
    """The mixture itself: every document as often as it is emitted, with its own columns."""
    used = ("doc_id", "text", "source")
    counted = with_copies(docs.select(set_aside(docs, used)), weigh, seed).where("_copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(bring_back(docs, used))
