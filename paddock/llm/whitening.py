"""Whiten vectors: their leading principal components, each scaled to variance one.

Vectors are first put on a grid of whole numbers, so that counts, sums and
distances are exact. Each distinct vector counts once. Tasks send sums only:
per dimension, then of the products of centred entries.

The eigenvectors of the covariance are found one by one. The factors LDL' of
the covariance less a shift have as many positive pivots as it has eigenvalues
above the shift (Sylvester's law of inertia), so halving an interval isolates
the eigenvalue with a given number. Rayleigh quotient iteration then closes in
on it cubically; its result counts only inside the isolated interval, so no
eigenvalue is skipped or taken twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import stored

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Eigenvalues below this share of the total variance are rounding errors.
LEAST_SHARE = 1e-13
MAX_DIMENSIONS = 2048
BLOCK_ROWS = 4096
ADDERS = 16
_PIVOT_RATIO = (1 + 17**0.5) / 8  # keeps the growth of entries smallest (Bunch and Parlett)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the positive pivots of its LDL' factors."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        i = int(size.diagonal().argmax())
        largest = size[i, i]
        np.fill_diagonal(size, 0)
        p, q = divmod(int(size.argmax()), len(rest))
        if largest == 0 and size[p, q] == 0:
            break
        # A pivot is one entry, or a block of two rows that has one eigenvalue of each sign.
        pivot = [i] if largest >= _PIVOT_RATIO * size[p, q] else [p, q]
        positive += 1 if len(pivot) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _rayleigh(matrix: np.ndarray, shift: float, earlier: np.ndarray, scale: float,
              seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to ``earlier`` ones."""
    x = np.random.default_rng(seed).normal(size=len(matrix))
    value, fixed = shift, 2  # the first steps keep the shift, to settle on the nearest eigenvalue
    for _ in range(50):
        try:
            y = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(matrix - (value + 4 * np.finfo(float).eps * scale) * np.eye(len(matrix)), x)
        for _ in range(2):
            y -= earlier @ (earlier.T @ y)
        x = y / np.linalg.norm(y)
        quotient = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - quotient * x) <= 1e-15 * len(matrix) * scale:
            return quotient, x
        fixed -= 1
        value = value if fixed > 0 else quotient
    return quotient, x


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. Of equal
    eigenvalues, any vectors at right angles to each other are given. A
    vector's largest entry is positive.
    """
    scale = float(np.trace(matrix))
    counts = {scale * 1.001: 0}  # no eigenvalue exceeds the trace
    values, vectors = [], np.empty((len(matrix), 0))
    floor = LEAST_SHARE * scale * len(matrix)
    if scale > 0:
        counts[floor] = count_above(matrix, floor)
    for number in range(1, min(most, counts.get(floor, 0)) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            tied = high - low <= 64 * np.finfo(float).eps * scale
            if tied or counts[low] == number and counts[high] == number - 1:
                value, vector = _rayleigh(matrix, middle, vectors, scale, number)
                if tied or low <= value <= high:
                    break
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, with their vectors as a table of whole numbers."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(i, BLOCK_ROWS)
            yield part, part["x"].flatten().to_numpy().reshape(part.num_rows, -1)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of the arrays of all rows."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + batch["total"].flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
    if np.ndim(total):
        yield _row(total)


def _row(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum over all vectors of the ``size`` numbers that ``of`` gives for a table of them.

    Each task sends one array; these are added by a few tasks, and theirs by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for _, x in _blocks(batches):
            total += of(x).ravel()
        yield _row(total)

    schema = f"total array<{'long' if kind is np.int64 else 'double'}>"
    sums = vectors.mapInArrow(run, schema).repartition(ADDERS).mapInArrow(_add, schema)
    found = sums.repartition(1).mapInArrow(_add, schema).toArrow()["total"].combine_chunks()
    return found.flatten().to_numpy() if len(found) else np.zeros(size, kind)


def _whiten_batches(n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray, explained: np.ndarray,
                    error: float):
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            apart = n * x - sums
            deviation = np.square(apart).sum(axis=1)
            fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63
            white = (apart / n) @ vectors / np.sqrt(values)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=~fits[rows]), pa.array(white.ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector on up to ``most`` leading components; a row for each of both.

    ``embedding`` entries become whole numbers, 64 to a unit. Rows whose
    vector is null or empty or holds a null or a non-finite entry are left
    out, and so are those whose length isn't the most common one (of equally
    common ones, the greatest). The fit takes each distinct vector once: ``n``
    of them. ``deviation`` is the squared distance from their mean times n
    squared, null where it exceeds 64 bits; ``explained`` the component's
    share of the variance; ``identity_error`` how far the covariance of the
    whitened vectors is from the identity at most. Repeated rows are all
    returned, other columns ignored. There are fewer components where the
    vectors vary in fewer directions, and no rows where they don't vary.
    """
    entry = lambda c: c.cast("double")
    rows = (vectors.where(F.expr("size(embedding) > 0"))
            .where(F.forall("embedding", lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False))))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(entry(c) * STEPS_PER_UNIT) + OFFSET).alias("x")))
    distinct = stored(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d, n = lengths or (1, 0)
    if d > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {d} dimensions; the covariance is solved in one place for up to {MAX_DIMENSIONS}")
    rows, distinct = (t.where(F.size("x") == d) for t in (rows, distinct))

    sums = _summed(distinct, lambda x: x.sum(axis=0), d, np.int64)
    centred = lambda x: (n * x - sums) / n
    covariance = _summed(distinct, lambda x: centred(x).T @ centred(x), d * d, np.float64).reshape(d, d) / max(n, 1)
    values, components = leading_components((covariance + covariance.T) / 2, most)
    k = len(values)
    scaled = components / np.sqrt(values)
    white = lambda x: centred(x) @ scaled
    error = 0.0
    if k:
        product = _summed(distinct, lambda x: white(x).T @ white(x), k * k, np.float64).reshape(k, k) / n
        error = float(np.abs(product - np.eye(k)).max())
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    return rows.mapInArrow(_whiten_batches(n, sums, values, components, explained, error), (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"))
