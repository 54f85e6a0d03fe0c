"""Join helpers: lookups where a null key is a level of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.session import checked_broadcast


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_right: bool = True,
    right_rows: int | None = None,
) -> DataFrame:
    """Join on ``keys`` with ``<=>`` so a null key matches a null key.

    The right side's key columns are dropped; its other columns are added.
    With ``broadcast_right`` the right side is broadcast when its checked row
    count allows it (it should then be a small, materialised lookup table);
    otherwise Spark shuffles both sides on the keys. ``right_rows`` is a
    known upper bound on the right side's rows, which spares the count.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = checked_broadcast(renamed, known_rows=right_rows)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
