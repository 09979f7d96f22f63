"""Enrichment joins with checked keys and a checked broadcast.

Dimensions are keyed by (period, group) and their size is bounded by the number of
groups, not by the unit table. A dimension is broadcast only after its row count is
measured below ``max_broadcast_rows``; beyond that the join is left to a shuffle
join, which adaptive execution can still turn into a broadcast or split when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


class DuplicateKeyError(ValueError):
    """A dimension has more than one row for a join key, which would multiply units."""


def key_profile(dim: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(row count, largest number of rows sharing one key) in a single small job."""
    row = (dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                F.coalesce(F.max("_n"), F.lit(0)).alias("max_per_key"))
           .first())
    return int(row["rows"]), int(row["max_per_key"])


def checked_dimension(dim: DataFrame, keys: Sequence[str], name: str = "dimension",
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                      require_unique: bool = True) -> DataFrame:
    """Validate a dimension's keys and mark it for broadcast when provably small."""
    rows, max_per_key = key_profile(dim, keys)
    if require_unique and max_per_key > 1:
        raise DuplicateKeyError(
            f"{name}: join key ({', '.join(keys)}) repeats up to {max_per_key} times")
    return F.broadcast(dim) if rows <= max_broadcast_rows else dim


def left_enrich(units: DataFrame, dim: DataFrame, keys: Sequence[str], name: str = "dimension",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join that never drops or duplicates a unit (NULL keys never match)."""
    return units.join(checked_dimension(dim, keys, name, max_broadcast_rows), list(keys), "left")
