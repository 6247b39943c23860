"""Uniform per-department audit samples without gathering a department in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.sources.tables import read_table

# Each department is split into this many independent slices for the first
# selection round, so a department holding a large share of the rows is
# spread over many tasks.
SLICES = 64


def audit_sample_per_department(
    hires: DataFrame, per_department: int = 20, seed: int = 17
) -> DataFrame:
    """min(k, n) rows of every non-NULL department, each row equally likely.

    Every row gets a pseudo-random key from a seeded hash of its row number,
    so the key is independent of the row's values and stable when a task is
    retried.  The rows with the k smallest keys form a uniform sample without
    replacement.  They are found in two rounds over a narrow projection: the
    k smallest per (department, slice), then the k smallest per department
    among those survivors (at most k x slices rows).  The chosen row numbers
    are then joined back to copy the rows unchanged.
    """
    keyed = hires.where(F.col("department_id").isNotNull()).select(
        "department_id",
        "load_row_number",
        F.xxhash64(F.lit(seed), F.col("load_row_number")).alias("_key"),
    )
    keyed = keyed.withColumn("_slice", F.pmod(F.hash(F.col("load_row_number")), F.lit(SLICES)))
    w1 = Window.partitionBy("department_id", "_slice").orderBy("_key", "load_row_number")
    first = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= per_department)
    w2 = Window.partitionBy("department_id").orderBy("_key", "load_row_number")
    chosen = (
        first.withColumn("_r", F.row_number().over(w2))
        .where(F.col("_r") <= per_department)
        .select(F.col("load_row_number").alias("_chosen"))
    )
    return hires.join(chosen, F.col("load_row_number") == F.col("_chosen"), "left_semi")


def run_audit_sample_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return audit_sample_per_department(read_table(spark, folder, "hired_employees"))
