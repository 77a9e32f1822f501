"""A fitted linear model: named coefficients plus fit figures.

Scoring inlines the coefficients as literals, so applying a model is a
narrow projection inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.numeric import linear_margin, sigmoid


@dataclass
class LinearModel:
    """Weights by feature name, optional intercept and training diagnostics."""

    algorithm: str
    features: list[str]
    weights: list[float]
    intercept: float | None = None
    n_train: int = 0
    loss_history: list[float] = field(default_factory=list)
    std_errors: list[float] | None = None
    intercept_std_error: float | None = None
    r2_train: float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def n_variables(self) -> int:
        return len(self.features)

    def margin(self, columns: list[str] | None = None) -> Column:
        return linear_margin(columns or self.features, self.weights, self.intercept or 0.0)

    def probability(self, columns: list[str] | None = None) -> Column:
        return sigmoid(self.margin(columns))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per feature: position, name, estimate (and std_error when known)."""
        rows = []
        for p, (name, w) in enumerate(zip(self.features, self.weights)):
            se = self.std_errors[p] if self.std_errors else None
            rows.append((p, name, float(w), se))
        if self.intercept is not None:
            rows.append((len(self.features), "intercept", float(self.intercept), self.intercept_std_error))
        return spark.createDataFrame(rows, "position int, feature string, estimate double, std_error double")

    def history(self, spark: SparkSession) -> DataFrame:
        """Per-iteration objective: iteration (from 1) and loss."""
        rows = [(i + 1, float(v)) for i, v in enumerate(self.loss_history)]
        return spark.createDataFrame(rows, "iteration int, loss double")
