"""Positions and running values along an order, without sending a group to one task.

A window partitioned by a few keys (or by none) puts every row of a key in
one task, however large the key is.  These helpers range-partition the rows
on (group keys, order keys) instead, so each task holds a contiguous slice of
the order of bounded size.  Each slice is numbered locally, and a small table
with one row per (group, slice) supplies what earlier slices contribute.

The order must be total within a group (add tie-breaking columns) for the
result to be deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.session import materialise


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sliced(df: DataFrame, group_cols: list[str], order: list[Column], slices: int | None) -> DataFrame:
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + order
    # Written out once: a second evaluation could draw other slice boundaries.
    return materialise(df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()), "slices")


def _join_slices(rows: DataFrame, per_slice: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join per-(group, slice) values back, treating NULL group keys as equal."""
    renamed = per_slice.select(
        *[F.col(g).alias(f"_sg{i}") for i, g in enumerate(group_cols)],
        F.col("_slice").alias("_ss"),
        *[c for c in per_slice.columns if c not in group_cols and c != "_slice"],
    )
    conds = [F.col(g).eqNullSafe(F.col(f"_sg{i}")) for i, g in enumerate(group_cols)]
    conds.append(F.col("_slice") == F.col("_ss"))
    joined = rows.join(renamed, reduce(lambda a, b: a & b, conds), "inner")
    return joined.drop(*[f"_sg{i}" for i in range(len(group_cols))], "_ss")


def positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    name: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its group in ``order``.

    Equivalent to ``row_number()`` over ``partitionBy(group_cols).orderBy(order)``.
    """
    order = [_as_col(o) for o in order]
    s = _sliced(df, group_cols, order, slices)
    local = F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order))
    s = s.withColumn("_local", local)
    counts = s.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    out = _join_slices(s, offsets, group_cols)
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint")).drop(
        "_local", "_off", "_slice"
    )


def max_before(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    value: str,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Adds ``name``: the largest ``value`` among earlier rows of the group in ``order``.

    NULL when no earlier row has a value.  Equivalent to ``max(value)`` over
    ``partitionBy(group_cols).orderBy(order)`` with frame (unbounded, -1).
    """
    order = [_as_col(o) for o in order]
    s = _sliced(df, group_cols, order, slices)
    local_w = (
        Window.partitionBy(*group_cols, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    s = s.withColumn("_local", F.max(value).over(local_w))
    maxima = s.groupBy(*group_cols, "_slice").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = maxima.select(*group_cols, "_slice", F.max("_m").over(before).alias("_earlier"))
    out = _join_slices(s, earlier, group_cols)
    return out.withColumn(name, F.greatest("_local", "_earlier")).drop("_local", "_earlier", "_slice")


def neighbour(
    df: DataFrame,
    group_cols: list[str],
    order: list[str],
    value: Column,
    name: str,
    following: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Adds ``name``: ``value`` of the row before (or ``following``) in the group, in rising ``order``.

    ``value`` must be a struct, so that it is never NULL; ``name`` is NULL where
    there is no such row.  Each slice hands its outermost row on to its
    neighbour, so a group of any size is compared without gathering it.
    """
    s = _sliced(df, group_cols, [F.col(o) for o in order], slices)
    shift, outermost = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    inside = shift(value).over(Window.partitionBy(*group_cols, "_slice").orderBy(*order))
    # Slices run on through all groups, so only the outermost row of the slice
    # beside can be a neighbour from outside: one row per slice is passed on.
    edge = F.struct(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], value.alias("_value"))
    edges = s.groupBy("_slice").agg(outermost(edge, F.struct(*group_cols, *order)).alias("_edge"))
    across = edges.select("_slice", shift("_edge").over(Window.orderBy("_slice")).alias("_across"))
    same = [F.col(g).eqNullSafe(F.col(f"_across._g{i}")) for i, g in enumerate(group_cols)]
    outside = F.when(reduce(lambda a, b: a & b, same, F.lit(True)), F.col("_across._value"))
    out = s.withColumn("_inside", inside).join(F.broadcast(across), "_slice")
    return out.withColumn(name, F.coalesce("_inside", outside)).drop("_inside", "_across", "_slice")
