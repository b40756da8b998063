"""Helpers for costly expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(expr: Column) -> Column:
    """``expr`` marked non-deterministic (its value is unchanged).

    Catalyst neither duplicates such an expression into several consumers nor
    pushes filters that use it below the projection computing it, so an
    expensive per-row value (a JSON parse) is computed once.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
