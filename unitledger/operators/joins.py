"""Size-checked broadcast joins.

Spark estimates the size of a join as the product of its inputs when
cost-based statistics are absent, so a dimension assembled from a few joins of
small tables looks huge and would be planned as a sort-merge join, shuffling
the whole ledger. A dimension whose row count is bounded by a known table is
broadcast explicitly, but only after that bound is checked; beyond the limit
the plain join (and Spark's own choice of algorithm) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every executor (a few hundred MB at most).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_bounded(dim: DataFrame, bound: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when ``bound`` (a table with at least as many rows) is small.

    ``bound`` is typically the source dimension table itself, whose row count
    caps the rows of anything built from it by unique-key lookups.
    """
    rows = bound.count()
    return F.broadcast(dim) if rows <= max_rows else dim
