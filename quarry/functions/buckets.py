"""Labelled intervals over a numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    c: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "left",
    include_lowest: bool = False,
) -> Column:
    """Label ``c`` by the interval of ``edges`` it falls in; NULL outside every interval.

    ``closed='left'`` gives intervals [e0, e1), [e1, e2), ...; ``closed='right'``
    gives (e0, e1], (e1, e2], ... and ``include_lowest`` closes the first interval
    on the left as well. Infinite edges stand for open ends, but only finite
    values are labelled. NULL and NaN give NULL.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("bucketize needs one more edge than labels")
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    v = c.cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    expr = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        if closed == "left":
            cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        else:
            low_ok = (v >= F.lit(lo)) if (include_lowest and i == 0) else (v > F.lit(lo))
            cond = low_ok & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(finite, expr)
