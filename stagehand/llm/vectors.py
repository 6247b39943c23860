"""Turning embeddings into vectors of whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, scale: int, offset: int = 0, vector: str = "embedding") -> DataFrame:
    """The columns of ``rows`` but for ``vector``, and ``x``: every component as floor(scale * component) + offset.

    Rows without a vector, with an empty one, or with a component that is NULL,
    not finite or beyond 62 bits once scaled are left out.  Components are
    rounded down as doubles.
    """
    c = F.col(vector)
    # NaN counts as greater than any number.
    whole = F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < 2.0**62, F.lit(False)))
    x = F.transform(c, lambda v: F.floor(v.cast("double") * scale).cast("bigint") + offset)
    # Only whole vectors are transformed, wherever the planner puts the filter.
    kept = rows.select(*(k for k in rows.columns if k not in (vector, "x")), F.when((F.size(c) > 0) & whole, x).alias("x"))
    return kept.where("x is not null")


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), flat.dtype)
