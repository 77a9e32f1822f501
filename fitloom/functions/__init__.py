"""Column expressions shared by the readers, scorers and metrics."""

from fitloom.functions.numeric import (
    NUMBER_PATTERN,
    balanced_sum,
    finite_or_zero,
    parse_finite,
    sigmoid,
    softplus,
)

__all__ = [
    "NUMBER_PATTERN",
    "balanced_sum",
    "finite_or_zero",
    "parse_finite",
    "sigmoid",
    "softplus",
]
