"""Keep a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> list[Column]:
    """All columns of ``docs``; those that are not ``used`` get names that clash with nothing."""
    return [F.col(f"`{c}`").alias(c if c in used else f"given_{i}") for i, c in enumerate(docs.columns)]


def bring_back(docs: DataFrame, used: tuple[str, ...], added: tuple[str, ...] = ()) -> list[Column]:
    """The columns that ``set_aside`` renamed, as ``docs`` calls them.

    A column with the name of one that is ``added`` gets ``_before`` behind its name.
    """
    return [
        F.col(c if c in used else f"given_{i}").alias(f"{c}_before" if c in added else c) for i, c in enumerate(docs.columns)
    ]
