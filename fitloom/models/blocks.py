"""Training rows packed into cached float64 blocks for iterative passes.

An iterative trainer evaluates the loss and gradient at new weights up to
hundreds of times over the same rows.  Expressed as a fresh DataFrame
aggregate each time, every pass pays for analysis, optimisation and code
generation of a wide plan (about a second), whatever the data size.  Here
the rows are converted once: each Arrow batch of a partition becomes one
row-major block (rows x features) plus its labels, and the blocks are
persisted.  Features that are short decimal numbers are kept as whole numbers
of two bytes and their unit, without the zeros if there are many, and the few
values that this does not suit as they are; other features of few different values are kept as places in a table of the values.  Every pass hands all
blocks to Python, so their size counts.
All features come back exactly as they were.  The blocks are an RDD of byte strings, which Spark hands to Python as they are, one block
after another; rows of a cached table are converted in every pass, which takes longer than the arithmetic.  Every task decodes
a piece that fits the processor's cache at a time, runs two matrix-vector
products on it with NumPy and returns one partial sum for its partition.  The partials are added up in a tree whose root is
the driver: tasks combine them until at most ``FAN_IN`` are left, so what
the driver receives does not grow with the data.  Blocks persist in memory and on disk, and a lost executor's
blocks are rebuilt from their lineage (scan and projection).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.draws import key_numbers

#: Partial sums that one task, or the driver, adds up.
FAN_IN = 64

#: Stored bytes of a partition at most, or of one block if that is larger.
MOST_BYTES = 32 << 20

#: Features that are decoded at once: 512 KB, which stay in the cache while they are used.
PIECE = 1 << 16

#: Parts of 1 that features may be counted in.
UNITS = (1.0, 10.0, 100.0, 1000.0, 10000.0)

#: What a stored block consists of: number of rows, six parts of the features, labels and, if asked for, keys.
_STORED = "n long, zb binary, cb binary, ub binary, mb binary, xb binary, tb binary, yb binary"


def _encode(x: np.ndarray) -> tuple[bytes, bytes]:
    """Features as places in a table of their values, and that table; as they are, with no table, if that is shorter."""
    values, at = np.unique(np.ascontiguousarray(x).view(np.int64).ravel(), return_inverse=True)
    if len(values) > 1 << 16 or 4 * len(values) > 3 * x.size:
        return x.tobytes(), b""
    return at.astype(np.uint8 if len(values) <= 256 else np.uint16).tobytes(), values.tobytes()


def _count_units(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features as whole numbers of two bytes, how many of them make 1 in each column, and which features that does not give back.

    Columns for which those would be over a twentieth have 0 for the unit.
    """
    counts, units, missed = np.zeros(x.shape, np.int16), np.zeros(x.shape[1]), np.zeros(x.shape, bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for unit in UNITS:
            left = np.flatnonzero(units == 0)
            part = x[:, left]
            whole = np.rint(part * unit)
            # A negative zero would lose its sign.
            fits = (np.abs(whole) < 1 << 15) & (whole / unit == part) & ((whole != 0) | ~np.signbit(part))
            good = 20 * np.count_nonzero(~fits, axis=0) <= len(x)
            found = left[good]
            counts[:, found], units[found], missed[:, found] = np.where(fits, whole, 0)[:, good], unit, ~fits[:, good]
            if good.all():
                break
    return counts, units, missed


def _pack_features(x: np.ndarray) -> dict[str, list[bytes]]:
    """The columns of a stored block that hold its features."""
    counts, units, missed = _count_units(x)
    if 2 * np.count_nonzero(units) < len(units):
        counts, units, missed = counts[:, :0], np.zeros(len(units)), missed[:0]
    rest, table = _encode(x[:, units == 0]) if not units.all() else (b"", b"")
    there = counts != 0
    sparse = 8 * np.count_nonzero(there) < 7 * there.size  # a bit for each feature saves two bytes for each zero
    return {"zb": [np.packbits(there).tobytes() if sparse else b""], "cb": [(counts[there] if sparse else counts).tobytes()],
            "ub": [units.tobytes()], "mb": [np.flatnonzero(missed).tobytes() + (x[missed] if missed.size else x[:0]).tobytes()],
            "xb": [rest], "tb": [table]}


class Block:
    """Some rows: labels ``y``, and the features, which are decoded when asked for."""

    def __init__(self, n: int, width: int, there: pa.Buffer, counts: pa.Buffer, units: pa.Buffer, missed: pa.Buffer, rest: pa.Buffer,
                 table: pa.Buffer, labels: pa.Buffer, keys: pa.Buffer | None):
        self.table, self.y = np.frombuffer(table, np.float64), np.frombuffer(labels, np.float64)
        units = np.frombuffer(units, np.float64)
        self.there, self.stored = np.frombuffer(there, np.uint8), np.frombuffer(counts, np.int16)
        k = missed.size // 16
        self.missed, self.as_given = np.divmod(np.frombuffer(missed, np.int64, k), width), np.frombuffer(missed, np.float64)[k:]
        self.others, self.units = np.flatnonzero(units == 0), np.where(units == 0, 1.0, units)
        kind = np.float64 if not len(self.table) else np.uint8 if len(self.table) <= 256 else np.uint16
        self.codes = np.frombuffer(rest, kind).reshape(n, len(self.others))
        self.keys = None if keys is None else np.frombuffer(keys, f"S{keys.size // n}")

    @cached_property
    def counts(self) -> np.ndarray | None:
        """Whole numbers of all rows, if features are stored so."""
        counts, shape = self.stored, (len(self.y), len(self.units))
        if len(self.there):
            counts = np.zeros(shape[0] * shape[1], np.int16)
            counts[np.flatnonzero(np.unpackbits(self.there, count=len(counts)).view(bool))] = self.stored
        return counts.reshape(shape) if len(counts) else None

    def _others(self, rows: np.ndarray | slice) -> np.ndarray:
        """Features that are not stored as whole numbers."""
        codes = self.codes[rows]
        return self.table.take(codes) if len(self.table) else codes

    def features(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Features of all rows, or of those at the different places ``rows``."""
        if self.counts is None:
            return self._others(rows)
        x = self.counts[rows].astype(np.float64)
        x /= self.units
        if len(self.others):
            x[:, self.others] = self._others(rows)
        if len(self.as_given):
            place = np.full(len(self.y), -1)
            place[rows] = np.arange(len(x))
            at = place[self.missed[0]]
            x[at[at >= 0], self.missed[1][at >= 0]] = self.as_given[at >= 0]
        return x

    def pieces(self, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Features and labels of all rows, or of those at the places ``rows``, a few at a time."""
        width = len(self.units)
        step = max(8, PIECE // width // 8 * 8)  # the bits of eight rows fill whole bytes
        if rows is not None or not len(self.there):
            for start in range(0, len(self.y if rows is None else rows), step):
                some = slice(start, start + step) if rows is None else rows[start:start + step]
                yield self.features(some), self.y[some]
            return
        used = 0
        for start in range(0, len(self.y), step):
            some, y = slice(start, start + step), self.y[start:start + step]
            x = np.zeros(len(y) * width)
            at = np.flatnonzero(np.unpackbits(self.there[start * width // 8:], count=len(x)).view(bool))
            x[at] = self.stored[used:used + len(at)]
            used += len(at)
            x = x.reshape(len(y), width)
            x /= self.units
            if len(self.others):
                x[:, self.others] = self._others(some)
            if len(self.as_given):
                own = slice(*np.searchsorted(self.missed[0], (start, start + len(y))))
                x[self.missed[0][own] - start, self.missed[1][own]] = self.as_given[own]
            yield x, y


def _open(stored: Sequence, width: int) -> Block:
    n, *parts = stored
    *features, labels, keys = map(pa.py_buffer, parts) if len(parts) > 7 else (*map(pa.py_buffer, parts), None)
    return Block(n, width, *features, labels, keys)


def read_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    """The blocks of a partition of :meth:`FeatureBlocks.frame`, for functions that ``mapInArrow`` runs."""
    for batch in batches:
        for i in range(batch.num_rows):
            n, *parts = (column[i] for column in batch.columns)
            yield _open((n.as_py(), *(part.as_buffer() for part in parts)), width)


def _add_partials(partials: RDD, partitions: int) -> tuple[int, np.ndarray]:
    """Row count and elementwise sum of at most one partial per partition."""

    def add(some: Iterable[tuple[int, np.ndarray]]) -> list[tuple[int, np.ndarray]]:
        n, total = 0, None
        for rows, sums in some:
            n, total = n + rows, sums if total is None else total + sums
        return [] if total is None else [(n, total)]

    while partitions > FAN_IN:
        partitions = -(-partitions // FAN_IN)
        partials = partials.repartition(partitions).mapPartitions(add)
    found = partials.collect()
    return sum(n for n, _ in found), np.sum([sums for _, sums in found], axis=0)


def _loss_and_gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: float) -> np.ndarray:
    """Summed logistic gradient of some rows, and last their summed loss."""
    m = x @ w + b
    e = np.exp(-np.abs(m))
    loss = float(np.sum(np.maximum(m, 0.0) + np.log1p(e) - y * m))
    return np.append(x.T @ (np.where(m >= 0, 1.0, e) / (1.0 + e) - y), loss)


class FeatureBlocks:
    """Cached blocks of ``features`` and ``label`` from a DataFrame.

    With ``array``, the features are the elements of that column, in order;
    thousands of columns would take long to plan.  Each array must have an element per feature.
    With ``key``, rows also keep the text of that column (never null), which mini-batches are drawn by.

    Use as a context manager, or call :meth:`release`, to unpersist.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], label: str = "label", min_partitions: int | None = None,
                 partition_bytes: int = 8 << 20, key: str | None = None, array: str | None = None):
        self.features = list(features)
        self.width = len(self.features)
        spark = df.sparkSession
        whole = array is not None
        cols = ([F.col(array).cast("array<double>").alias("x")] if whole
                else [F.col(f"`{c}`").cast("double").alias(f"x{j}") for j, c in enumerate(self.features)])
        keyed = key is not None
        keys = [F.col(key).cast("string").alias("k")] if keyed else []
        src = df.select(*cols, F.col(label).cast("double").alias("y"), *keys)
        want = min_partitions or spark.sparkContext.defaultParallelism
        if src.rdd.getNumPartitions() < want:
            # Spread small inputs over the cores once; large inputs keep their scan partitions.
            src = src.repartition(want)
        width = self.width
        xcols = [f"x{j}" for j in range(width)]
        # About 4 MB of features per block: small enough for any executor heap,
        # large enough for efficient BLAS calls and for values to recur.
        rows_per_block = max(1, (4 << 20) // (8 * width))

        def pack(batches):
            for pdf in batches:
                step = -(-len(pdf) // max(1, -(-len(pdf) // rows_per_block)))  # blocks of equal size
                for start in range(0, len(pdf), max(1, step)):
                    part = pdf.iloc[start:start + step]
                    x = np.stack(part["x"]).astype(np.float64) if whole else np.ascontiguousarray(part[xcols].to_numpy(dtype=np.float64))
                    if x.shape[1] != width:
                        raise ValueError(f"{width} features expected, not {x.shape[1]}")
                    y = part["y"].to_numpy(dtype=np.float64)
                    block = {"n": [len(y)]} | _pack_features(x) | {"yb": [y.tobytes()]}
                    yield pd.DataFrame(block | ({"kb": [np.array([k.encode() for k in part["k"]]).tobytes()]} if keyed else {}))

        self._schema = _STORED + (", kb binary" if keyed else "")
        self._spark = spark

        def stored_rows(packed: DataFrame) -> RDD:
            return packed.rdd.map(lambda row: (row[0], *map(bytes, row[1:]))).persist(StorageLevel.MEMORY_AND_DISK)

        blocks = self.blocks = stored_rows(src.mapInPandas(pack, self._schema))
        sizes = blocks.mapPartitions(lambda some: [np.sum([(b[0], sum(map(len, b[1:]))) for b in some] or [(0, 0)], axis=0)])
        self.n_rows, stored = map(int, sizes.treeReduce(np.add))
        # Every pass pays a fixed cost per task, so keep at least ``partition_bytes``
        # of features per partition: fewer tasks for small training sets.  Coalescing
        # the cached blocks needs no shuffle.  Large sets are dealt out evenly.
        have = blocks.getNumPartitions()
        few, many = max(1, -(-self.n_rows * 8 * (width + 1) // partition_bytes)), -(-stored // MOST_BYTES)
        if few < have or many > have:
            # Tables are dealt out row by row, RDDs in batches and so unevenly.
            self.blocks = (stored_rows(self.frame().repartition(2 * many)) if many > have
                           else blocks.coalesce(max(few, many)).map(tuple).persist(StorageLevel.MEMORY_AND_DISK))
            self.blocks.count()
            blocks.unpersist()
        self.partitions = self.blocks.getNumPartitions()

    def frame(self) -> DataFrame:
        """The stored blocks as a table, a row for each, to be opened by :func:`read_blocks`."""
        return self._spark.createDataFrame(self.blocks, self._schema)

    def sums(self, partial: Callable[[Iterator[Block]], tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
        """Number of rows and sums over all partitions; ``partial`` gives those of one partition's blocks."""
        width = self.width

        def run(stored):
            with np.errstate(over="ignore", invalid="ignore"):
                return [partial(_open(block, width) for block in stored)]

        return _add_partials(self.blocks.mapPartitions(run), self.partitions)

    def total(self, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all blocks of ``of(features, labels)``, a vector."""
        width = self.width

        def run(stored):
            n, sums = 0, 0.0
            for block in (_open(b, width) for b in stored):
                sums = sums + of(block.features(), block.y)
                n += len(block.y)
            return [(n, sums)] if n else []

        return _add_partials(self.blocks.mapPartitions(run), self.partitions)[1]

    def loss_and_gradient(self, weights: Sequence[float], intercept: float = 0.0) -> tuple[int, float, np.ndarray]:
        """Summed logistic loss and gradient at ``weights`` over all rows."""
        w, b = np.asarray(weights, dtype=np.float64), float(intercept)

        def partial(blocks):
            n, total = 0, np.zeros(len(w) + 1)
            for block in blocks:
                for x, y in block.pieces():
                    total += _loss_and_gradient(x, y, w, b)
                n += len(block.y)
            return n, total

        n, sums = self.sums(partial)
        return n, float(sums[-1]), sums[:-1]

    def sampled_gradient(self, weights: Sequence[float], draw: str, percent: float) -> tuple[int, float, np.ndarray]:
        """Size, summed loss and gradient of a repeatable sample of the rows.

        A row belongs to it if ``int(first 8 hex digits of md5(draw + key), 16) mod 100 < percent``.
        """
        w, prefix = np.asarray(weights, dtype=np.float64), draw.encode()

        def partial(blocks):
            n, total = 0, np.zeros(len(w) + 1)
            for block in blocks:
                own = np.flatnonzero(key_numbers(prefix, block.keys) % 100 < percent)
                for x, y in block.pieces(own):
                    total += _loss_and_gradient(x, y, w, 0.0)
                n += len(own)
            return n, total

        n, sums = self.sums(partial)
        return n, float(sums[-1]), sums[:-1]

    def newton_terms(self, weights: Sequence[float]) -> tuple[int, float, np.ndarray, np.ndarray]:
        """Loss, gradient and Hessian ``X' diag(p (1 - p)) X`` at ``weights``.

        Each partition returns a d x d partial; the driver receives at most
        ``FAN_IN`` of them, whatever the number of partitions.
        """
        w = np.asarray(weights, dtype=np.float64)
        width = self.width

        def partial(blocks):
            n = 0
            loss = 0.0
            grad = np.zeros(width)
            hess = np.zeros((width, width))
            for x, y in (piece for block in blocks for piece in block.pieces()):
                m = x @ w
                e = np.exp(-np.abs(m))
                p = np.where(m >= 0, 1.0 / (1.0 + e), e / (1.0 + e))
                loss += float(np.sum(np.maximum(m, 0.0) + np.log1p(e) - y * m))
                grad += x.T @ (p - y)
                scaled = x * np.sqrt(p * (1.0 - p))[:, None]
                hess += scaled.T @ scaled  # of one matrix with itself: half the work
                n += len(y)
            return n, np.concatenate([hess.ravel(), grad, [loss]])

        n, sums = self.sums(partial)
        return n, float(sums[-1]), sums[-1 - width:-1], sums[:-1 - width].reshape(width, width)

    def release(self) -> None:
        self.blocks.unpersist()

    def __enter__(self) -> FeatureBlocks:
        return self

    def __exit__(self, *exc) -> None:
        self.release()
