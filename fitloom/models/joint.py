"""Many models trained side by side in the same passes over shared rows.

Cross-validation and backtests fit dozens of models to nearly the same rows.
Here the rows are cached once, with a label column per training set (null where
a row does not belong to the set), and every pass advances all models by a step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.models.blocks import FeatureBlocks, read_blocks
from fitloom.models.moments import Moments


class JointRows:
    """Cached rows of ``features`` with any number of ``labels``; use as a context manager."""

    def __init__(self, df: DataFrame, features: Sequence[str], labels: Sequence[str]):
        self.features, self.labels = list(features), list(labels)
        self.blocks = FeatureBlocks(df, [*features, *labels], label=labels[0])

    def __enter__(self) -> JointRows:
        return self

    def __exit__(self, *exc) -> None:
        self.blocks.release()

    def _sums(self, per_block, size: int) -> np.ndarray:
        """Sum of ``per_block(x, y)`` over all blocks: ``x`` features, ``y`` one column per label, NaN for none."""
        d = len(self.features)

        def partial(blocks):
            total = np.zeros(size)
            for block in blocks:
                rows = block.features()
                total += per_block(rows[:, :d], rows[:, d:])
            return 0, total

        return self.blocks.sums(partial)[1] if self.blocks.n_rows else np.zeros(size)

    def moments(self, labels: Sequence[str]) -> list[Moments]:
        """Moments of the rows that have each of the labels."""
        at, k = [self.labels.index(c) for c in labels], len(self.features) + 1

        def sums(x, y):
            out = np.zeros((len(at), k + 1))
            for i, c in enumerate(at):
                own = ~np.isnan(y[:, c])
                out[i] = [own.sum(), *x[own].sum(0), y[own, c].sum()]
            return out.ravel()

        total = self._sums(sums, len(at) * (k + 1)).reshape(len(at), k + 1)
        means = total[:, 1:] / np.maximum(total[:, :1], 1)

        def scatter(x, y):
            out = np.zeros((len(at), k, k))
            for i, c in enumerate(at):
                own = ~np.isnan(y[:, c])
                z = np.column_stack([x[own], y[own, c]]) - means[i]
                out[i] = z.T @ z
            return out.ravel()

        found = self._sums(scatter, len(at) * k * k).reshape(len(at), k, k)
        return [Moments(int(t[0]), m, s) for t, m, s in zip(total, means, found, strict=True)]

    def fit_logistic(self, models: Sequence[tuple[str, float]], max_iter: int = 200, tol: float = 1e-10,
                     start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Weights of each model, a pair of label column and penalty, and its number of rows.

        Weights minimise the summed logistic loss plus ``penalty / 2 * |w|^2``, without
        intercept, by Newton steps that are halved while they do not help.  ``start`` has
        weights to begin with, one row per model; good ones save passes.
        """
        d, m = len(self.features), len(models)
        at, penalty = [self.labels.index(c) for c, _ in models], np.array([p for _, p in models])

        def terms(weights: np.ndarray, live: list[int]):
            def per_block(x, y):
                out = np.zeros((m, d * d + d + 2))
                for c in {at[j] for j in live}:
                    own = ~np.isnan(y[:, c])
                    xs, ys = x[own], y[own, c]
                    for j in (j for j in live if at[j] == c):
                        margin = xs @ weights[j]
                        e = np.exp(-np.abs(margin))
                        p = np.where(margin >= 0, 1, e) / (1 + e)
                        scaled = xs * np.sqrt(p * (1 - p))[:, None]
                        out[j, : d * d] = (scaled.T @ scaled).ravel()  # of one matrix with itself: half the work
                        out[j, d * d : -2] = xs.T @ (p - ys)
                        out[j, -2:] = np.sum(np.maximum(margin, 0) + np.log1p(e) - ys * margin), len(ys)
                return out.ravel()

            total = self._sums(per_block, m * (d * d + d + 2)).reshape(m, -1)
            hessian = total[:, : d * d].reshape(m, d, d) + penalty[:, None, None] * np.eye(d)
            loss = total[:, -2] + penalty / 2 * (weights**2).sum(1)
            return loss, total[:, d * d : -2] + penalty[:, None] * weights, hessian, total[:, -1].astype(int)

        w, live = np.zeros((m, d)) if start is None else np.array(start, np.float64), list(range(m))
        loss, gradient, hessian, n = terms(w, live)
        w[n == 0] = 0
        live = [j for j in live if n[j]]
        step, size = np.zeros((m, d)), np.ones(m)
        for j in live:
            step[j] = np.linalg.lstsq(hessian[j], gradient[j], rcond=None)[0]
        for _ in range(max_iter):
            if not live:
                break
            tried = w - size[:, None] * step
            new_loss, gradient, hessian, _ = terms(tried, live)
            for j in list(live):
                if new_loss[j] > loss[j] + 1e-12 * abs(loss[j]) and size[j] > 1e-6:
                    size[j] /= 2
                    continue
                done = np.linalg.norm(tried[j] - w[j]) <= tol * max(np.linalg.norm(tried[j]), 1)
                w[j], loss[j], size[j] = tried[j], new_loss[j], 1
                step[j] = np.linalg.lstsq(hessian[j], gradient[j], rcond=None)[0]
                if done:
                    live.remove(j)
        return w, n

    def scores(self, models: Sequence[tuple[str, Sequence[float], float]]) -> DataFrame:
        """``model, score, label``: the margin of every row that has the model's label column, for each model.

        A model is a label column, weights and an intercept; ``model`` is its position.
        """
        d, width = len(self.features), self.blocks.width
        at, offset = [self.labels.index(c) for c, _, _ in models], [float(b) for _, _, b in models]
        weights = np.array([w for _, w, _ in models], np.float64).reshape(len(models), d)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches, width):
                rows = block.features()
                for j, c in enumerate(at):
                    own = rows[~np.isnan(rows[:, d + c])]
                    if len(own):
                        yield pa.RecordBatch.from_pydict({"model": np.full(len(own), j, np.int32), "score": own[:, :d] @ weights[j] + offset[j],
                                                          "label": own[:, d + c].copy()})

        return self.blocks.frame().mapInArrow(score, "model int, score double, label double")
