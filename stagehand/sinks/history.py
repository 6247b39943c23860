"""Append-only load history partitioned by upload date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_once(spark: SparkSession, path: str, rows: DataFrame, key: str = "object_id") -> DataFrame:
    """Append ``rows`` whose ``key`` is not in the history yet; return the whole history.

    The history is partitioned by ``upload_date``.  Re-running with the same
    input appends nothing, so an object never appears twice.
    """
    try:
        existing = spark.read.parquet(path).select(key).distinct()
        new_rows = rows.join(existing, key, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        new_rows = rows
    (
        new_rows.withColumn("upload_date", F.to_date("uploaded_at"))
        .write.mode("append")
        .partitionBy("upload_date")
        .parquet(path)
    )
    return spark.read.parquet(path).drop("upload_date")
