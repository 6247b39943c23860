"""Publishing a validated snapshot into an external relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_replace(
    snapshot: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> DataFrame:
    """Replace ``table`` with ``snapshot`` and return the rows read back.

    The snapshot should come from a committed version (see ``SnapshotStore``),
    so only validated data is published.  ``truncate`` keeps the table's
    definition, constraints and grants.  Errors propagate to the caller; they
    are never swallowed.
    """
    (
        snapshot.repartition(num_partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )
    spark: SparkSession = snapshot.sparkSession
    return spark.read.jdbc(url, table, properties=properties)
