"""Parameter grids, such as the shrinkage values of the lambda sweep."""

from __future__ import annotations

# The tuning grid of the shrinkage parameter: 0 to 50,000 in steps of 250,
# both ends included (201 values).
LAMBDA_START, LAMBDA_STOP, LAMBDA_STEP = 0, 50_000, 250


def lambda_values(start: int = LAMBDA_START, stop: int = LAMBDA_STOP, step: int = LAMBDA_STEP) -> list[float]:
    """The grid from ``start`` to ``stop`` inclusive, as a short list of
    parameters for plans that carry it as a key column."""
    return [float(v) for v in range(start, stop + 1, step)]
