"""Ordered reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_tail(log: DataFrame, filters: Column | None = None, n: int | None = None,
             order_col: str = "id") -> DataFrame:
    """Log rows matching ``filters``, newest first, optionally only the ``n`` newest.

    With a limit Spark plans a ``TakeOrderedAndProject``: each task keeps its own top n and
    only those reach the final merge.
    """
    out = log if filters is None else log.where(filters)
    out = out.orderBy(F.col(order_col).desc())
    return out.limit(n) if n is not None else out
