"""Whitening embeddings with a covariance found from squares alone.

The variance of a sum of two dimensions is their variances plus twice their
covariance.  So one aggregate of squares, for every dimension and every pair's
sum, yields the whole covariance matrix.  Vectors hold whole numbers and are
centred before squaring, hence all sums are exact, however far the values lie
from zero; only the finished matrix is rounded to doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.vectors import matrix
from stagehand.session import materialise

COMPONENTS = 32
# Components with less of the greatest variance than this are rounding noise of the eigenvalues.
LEAST_SHARE = 1e-12
LONG = 2**63


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """Values whose squares can be summed ``terms`` times without overflow: as they are, or as unbounded integers."""
    most = max(abs(int(values.max())), abs(int(values.min()))) if values.size else 0
    return values if most * most * terms < LONG else values.astype(object)


def _totals(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, object]:
    """The sum over all rows of what ``partial`` makes of a matrix of ``x``, by position.

    Each task adds up its own batches first.  Only one number per position
    reaches the driver.
    """
    number, arrow = (Decimal, pa.decimal128(38, 0)) if kind == "decimal(38,0)" else (float, pa.float64())

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([number(v) for v in total.tolist()], arrow)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["place", "value"])

    parts = rows.select("x").mapInArrow(add, f"place int, value {kind}")
    return {r.place: r.value for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}


def covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance (divisor n) of ``n`` rows of ``x`` with the given sums, each entry rounded once."""
    d = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]  # the whole number next to each mean
    left = [s - n * c for s, c in zip(sums, centre, strict=True)]

    def squares(x: np.ndarray) -> np.ndarray:
        y = _exact(x - np.array(centre), 4 * len(x))
        pairs = [y[:, i : i + 1] + y[:, i + 1 :] for i in range(d - 1)]
        return np.concatenate([(p * p).sum(axis=0) for p in (y, *pairs)]).astype(object)

    found = _totals(rows, squares, "decimal(38,0)")
    # n * n times a variance: what the centre is off the mean is taken out exactly.
    own = [n * int(found[i]) - left[i] ** 2 for i in range(d)]
    v, place = np.zeros((d, d)), d
    for i in range(d):
        v[i, i] = own[i] / n**2
        for j in range(i + 1, d):
            both = n * int(found[place]) - (left[i] + left[j]) ** 2
            v[i, j] = v[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            place += 1
    return v


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects ``rows(vec_id, x)`` on their principal components, each scaled to variance 1.

    ``x`` holds whole numbers, as made by ``integer_vectors``.  Returns one row
    per vector and component: vec_id, component (from 1, by falling variance),
    n (vectors in the fit), deviation (the exact sum over dimensions of
    (n * x - sum of x) ** 2; NULL beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    covariance of ``whitened`` is from the identity, at most).

    Components without variance are left out, so equal vectors and an empty
    table give no rows.  Repeated rows count each time.  Rows with a NULL ``x``
    are ignored, and so are vectors of another length than most have.  Other
    columns are dropped.
    """
    rows = rows.select("vec_id", "x").where("size(x) > 0")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    d, n = lengths
    rows = rows.where(F.size("x") == d)
    found = _totals(rows, lambda x: x.astype(object).sum(axis=0), "decimal(38,0)")
    sums = [int(found[i]) for i in range(d)]
    v = covariance(rows, n, sums)
    e, axes = np.linalg.eigh(v)
    e, axes = e[::-1], axes[:, ::-1]
    kept = int(min(components, (e > LEAST_SHARE * e[0]).sum())) if e[0] > 0 else 0
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    scaled, shares = axes[:, :kept] / np.sqrt(e[:kept]), e[:kept] / np.trace(v)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            if not len(x):
                continue
            near = [s // n for s in sums]  # n * x - sum, without large products
            off = _exact(x - np.array(near), n * n * d) * n - np.array([s - n * c for s, c in zip(sums, near, strict=True)])
            deviation = (_exact(off, d) ** 2).sum(axis=1).tolist()
            whitened = (off.astype(float) / n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([s if s < LONG else None for s in deviation], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * kept, whitened.ravel()),
                ],
                ["vec_id", "deviation", "x"],
            )

    table = materialise(rows.mapInArrow(project, f"vec_id {kind}, deviation bigint, x array<double>"), "whitened")

    def products(w: np.ndarray) -> np.ndarray:
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    totals = _totals(table, products, "double")
    flat = np.array([totals[i] for i in range(len(totals))]) / n
    mean, second = flat[:kept], flat[kept:].reshape(kept, kept)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(kept)).max())
    return table.select("vec_id", "deviation", F.posexplode("x").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares.tolist()), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
