"""Early stopping with patience."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class EarlyStoppingResult(NamedTuple):
    """Early stopping outcome. Rounds are 1-based, and `is_final` is True only if patience was exhausted."""

    best_round: int
    last_round: int
    is_final: bool


def check_early_stopping(
    losses: Iterable[float | None], patience: int, min_improvement: float = 0.0
) -> EarlyStoppingResult:
    """Consume per-round losses lazily, stopping after `patience` consecutive rounds without improvement.

    The first round sets the baseline. A later round improves if it lowers the best loss by more than
    the fraction `min_improvement`. A loss of None is never an improvement.
    """
    best_loss, best_round, current_round = None, 1, 0
    for current_round, loss in enumerate(losses, start=1):
        if (
            current_round == 1
            or loss is not None
            and (
                best_loss is None or loss < best_loss - min_improvement * abs(best_loss)
            )
        ):
            best_loss, best_round = loss, current_round
        elif current_round - best_round >= patience:
            return EarlyStoppingResult(best_round, current_round, True)
    return EarlyStoppingResult(best_round, current_round, False)
