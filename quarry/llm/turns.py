"""Turns of conversations in order, and digests of text that is spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordinal import with_ordinal


def in_order(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``place``, which numbers all rows conversation by conversation.

    Turns are ordered by number, null first, then by role and text; a null role or text is
    empty. Rows are dealt by ranges of this order, so no task sorts a whole conversation
    however long it is. Rows without a ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return with_ordinal(turns, order, "place")


def ordered_sha256(pieces: DataFrame, key: str, order: str, piece: str, between: str) -> DataFrame:
    """``key`` and ``sha256``, the hex digest of its pieces in ``order`` with ``between`` between them.

    A digest needs its text from first to last, so one task reads all pieces of a key, but it
    reads them as a sorted stream and holds one batch at a time.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = running = None
        for batch in batches:
            done = []
            for value, text in zip(batch[key].tolist(), batch[piece]):
                if running is None or value != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = value, hashlib.sha256()
                else:
                    running.update(between.encode())
                running.update(text.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=[key, "sha256"])

    ordered = pieces.select(key, order, piece).repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInPandas(digest, f"{key} {pieces.schema[key].dataType.simpleString()}, sha256 string")
