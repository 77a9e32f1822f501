"""Registered weight sets and scoring.

A weight set is model-sized (one weight per feature position plus an
optional intercept), so it is read once, checked for size, and inlined
into the scoring expression as literals.  Scoring is then a narrow
projection that runs inside generated code, with no join against the
weights table and no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import linear_margin, sigmoid
from fitloom.sources.mail import FEATURES
from fitloom.sources.tables import collect_bounded

# More rows than this in one weight set is not a model but data.
MAX_WEIGHT_ROWS = 100_000


@dataclass(frozen=True)
class WeightSet:
    """Coefficients by feature position, with an optional intercept."""

    set_id: int
    set_name: str
    algorithm: str
    weights: dict[int, float] = field(default_factory=dict)
    names: dict[int, str] = field(default_factory=dict)
    intercept: float | None = None

    @property
    def n_variables(self) -> int:
        """Number of weight rows in the set (the intercept is not counted)."""
        return len(self.weights)

    def dense(self, width: int = len(FEATURES)) -> list[float]:
        """Weights for positions 0..width-1; a missing position weighs 0."""
        return [float(self.weights.get(p, 0.0)) for p in range(width)]

    def margin(self, columns: Sequence[str] = FEATURES) -> Column:
        """w . x + b over named feature columns (null intercept counts 0)."""
        return linear_margin(columns, self.dense(len(columns)), self.intercept or 0.0)

    def probability(self, columns: Sequence[str] = FEATURES) -> Column:
        """sigma(w . x + b)."""
        return sigmoid(self.margin(columns))


def load_weight_sets(weight_sets: DataFrame, where: Column | None = None) -> list[WeightSet]:
    """Read registered weight sets (optionally filtered), checking their size."""
    src = weight_sets if where is None else weight_sets.where(where)
    rows = collect_bounded(
        src.select("set_id", "set_name", "algorithm", "position", "feature", "weight", "intercept"),
        MAX_WEIGHT_ROWS,
        "weight set selection",
    )
    sets: dict[int, dict] = {}
    for r in rows:
        s = sets.setdefault(
            r.set_id,
            {"set_name": r.set_name, "algorithm": r.algorithm, "weights": {}, "names": {}, "intercept": None},
        )
        s["weights"][int(r.position)] = float(r.weight)
        s["names"][int(r.position)] = r.feature
        if r.intercept is not None:
            s["intercept"] = float(r.intercept)
    return [
        WeightSet(set_id=k, set_name=v["set_name"], algorithm=v["algorithm"], weights=v["weights"],
                  names=v["names"], intercept=v["intercept"])
        for k, v in sorted(sets.items())
    ]


def load_weight_set(weight_sets: DataFrame, set_id: int) -> WeightSet:
    """One registered weight set by id."""
    found = load_weight_sets(weight_sets, F.col("set_id") == set_id)
    if not found:
        raise KeyError(f"no weight set with id {set_id}")
    return found[0]


def logistic_sets(weight_sets: DataFrame) -> list[WeightSet]:
    """Every registered set whose algorithm is a logistic one."""
    return load_weight_sets(weight_sets, F.col("algorithm").startswith("logit"))


def threshold_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, else 0 (NaN gives 0); null stays null."""
    return (
        F.when(probability.isNull(), F.lit(None).cast("int"))
        .when(~F.isnan(probability) & (probability > F.lit(threshold)), F.lit(1))
        .otherwise(F.lit(0))
    )


def score_messages(
    messages: DataFrame, ws: WeightSet, columns: Sequence[str] = FEATURES, keep: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """Probability (null when not scorable) for rows spread by ``feature_columns``."""
    prob = F.when(F.col("scored"), ws.probability(columns))
    return messages.select(*keep, prob.alias("probability"))


def score_with_sets(
    messages: DataFrame, sets: Sequence[WeightSet], columns: Sequence[str] = FEATURES, keep: Sequence[str] = ("msg_id",),
    once: str | None = None,
) -> DataFrame:
    """One row per message and set: the set's probability.

    All sets are evaluated in the same projection and exploded afterwards,
    so the messages are read once whatever the number of sets.  With ``once``, copies that agree
    in that column count once; they are dropped when only their scores are left.
    """
    per_set = F.array(
        *[
            F.struct(F.lit(ws.set_id).alias("set_id"), F.when(F.col("scored"), ws.probability(columns)).alias("probability"))
            for ws in sets
        ]
    )
    scored = messages.select(*keep, per_set.alias("all"))
    if once:
        scored = scored.dropDuplicates([once])
    return scored.select(*keep, F.explode("all").alias("s")).select(*keep, "s.set_id", "s.probability")
