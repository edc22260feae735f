"""SQL expressions for transforming and blending predicted click probabilities."""

from __future__ import annotations

from clickframe.functions.sql import literal

SCORE_EPSILON = 1e-6
DEFAULT_PROBABILITY = 0.5


def clip_probability(p: str, epsilon: float = SCORE_EPSILON) -> str:
    """Clip a probability to [epsilon, 1 - epsilon], replacing null and NaN with `DEFAULT_PROBABILITY`."""
    filled = f"coalesce(nanvl({p}, NULL), {literal(DEFAULT_PROBABILITY)})"
    return f"least(greatest({filled}, {literal(epsilon)}), {literal(1 - epsilon)})"


def logit(score: str) -> str:
    return f"ln({score} / (1 - {score}))"


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def log_loss(score: str, is_positive: str) -> str:
    """Compute the per-row log loss: the negative log probability of the true label."""
    return f"(-ln(IF({is_positive}, {score}, 1 - {score})))"


def apply_temperature(p: str, temperature: str) -> str:
    """Apply temperature scaling, preserving nulls. Temperatures above 1 soften `p`; those below 1 sharpen it."""
    return f"IF({p} IS NULL, NULL, {sigmoid(f'{logit(clip_probability(p))} / {temperature}')})"


def linear_blend(first: str, second: str, weight: str) -> str:
    """Compute the weighted average of two values, where `weight` applies to `first`."""
    return f"({weight} * {first} + (1 - {weight}) * {second})"


def logit_blend(first: str, second: str, weight: str) -> str:
    """Apply `linear_blend` in logit space, clipping between the two scores to guard against rounding error."""
    blend = sigmoid(linear_blend(logit(first), logit(second), weight))
    return f"least(greatest({blend}, least({first}, {second})), greatest({first}, {second}))"
