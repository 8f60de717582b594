"""Exact money sums and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import MONEY


def exact_sum(col, zero_if_empty: bool = False) -> Column:
    """Exact sum of a dollar column as ``decimal(18,2)``; NULLs are skipped.

    Each value is rounded to cents before adding, so the total does not depend
    on the order in which partitions are combined.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(MONEY)).cast(MONEY)
    return F.coalesce(total, F.lit(0).cast(MONEY)) if zero_if_empty else total


def share(part, whole) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.when(w != 0, p.cast("double") / w.cast("double"))
