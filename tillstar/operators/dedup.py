"""First record per key, in arrival order.

The loaders keep the first valid record of every key (a customer id, a
product id, an order id).  ``first_per_key`` does this with a grouped
``min`` over a struct that leads with the ordering column.  Unlike a
``row_number`` window, the aggregate is combined on the map side, so a key
that holds a large share of all rows is reduced to one row per task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by``.

    ``order_by`` must be unique within a key (for example an arrival number);
    rows equal in it are treated as copies.  Rows whose key contains NULL are
    grouped like any other value, so callers filter them first if needed.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_first.{order_by}").alias(order_by), *[F.col(f"_first.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact copies that share ``key`` (for example a replayed line).

    The feeds promise that rows equal in ``key`` are copies, so any survivor
    is the same row.  The aggregate combines on the map side.
    """
    return df.dropDuplicates([key])
