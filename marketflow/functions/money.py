"""Money columns: text amounts become decimal(16,2); sums widen to (20,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(20,2)"


def money(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def money_sum(col) -> Column:
    """Sum of a money column as decimal(20,2); null when there is nothing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)
