"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall-clock semantics and adaptive execution
# (runtime broadcast of small join sides, skew splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Deletes the shuffle files of a statement when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors for intermediate data.

    ``spark.checkpoint.dir`` names it on a cluster.  Where that is unset, a
    sub-folder of the warehouse, which executors share as well, takes its place.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return value or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs that publish tables, archive listings, manifests or streaming state
    write there.  The folder is new for every call, so nothing from an earlier
    run is touched.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/stagehand/{job}/{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a write to ``path`` ran to its end; a stopped one leaves no marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it back.

    Used where a small intermediate result feeds several branches of a plan,
    so it is computed once, and where a retried task should not recompute a
    long lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint()


def materialise(df: DataFrame, job: str, tidy: bool = False) -> DataFrame:
    """Write ``df`` as a table in a fresh shared folder and read it back.

    Like ``cut_lineage``, for wide or large intermediates: readers scan only
    the columns they need, and a join on the result may split skewed keys,
    because the new table carries no partitioning of its own.  With ``tidy``,
    Spark deletes the shuffle files of the write at its end, so that a job of
    many steps takes the disk of its largest step only.
    """
    path = work_root(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true" if tidy else before)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._materialised_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` wrote, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table._materialised_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
