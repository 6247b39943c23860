"""Every version of each employee's record, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.ordering import neighbour
from stagehand.plans.landing import passing_hire_rows
from stagehand.session import work_root
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import read_table

VALUES = ("employee_name", "hire_datetime", "department_id", "job_id")


def employee_history(rows: DataFrame) -> DataFrame:
    """Periods of validity from the rows of all hire files.

    ``rows`` has the typed hire columns, object_id, record_number and
    uploaded_at.  A file states, for each id in it, the values of that id's last
    record; of files uploaded at the same time, only the one with the greatest
    object_id counts.  A version begins with the first statement and with each
    that differs from the one before, and ends where the next begins.  Rows
    without an id are ignored.
    """
    said = rows.where(F.col("id").isNotNull()).groupBy("id", "uploaded_at")
    said = said.agg(F.max_by(F.struct("object_id", *VALUES), F.struct("object_id", "record_number")).alias("_said"))
    said = said.select("id", "uploaded_at", "_said.*")
    values = F.struct(*VALUES)
    compared = neighbour(said, ["id"], ["uploaded_at"], values, "_before")
    versions = compared.where(~F.col("_before").eqNullSafe(values)).drop("_before")
    begins = F.struct(F.col("uploaded_at").alias("at"))
    return neighbour(versions, ["id"], ["uploaded_at"], begins, "_next", following=True).select(
        "id",
        F.col("uploaded_at").alias("valid_from"),
        F.col("_next.at").alias("valid_to"),
        *VALUES,
        F.col("object_id").alias("source_object_id"),
    )


def run_employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history over all hire files that load, and return it."""
    listing, lines = read_table(spark, folder, "landed_objects"), read_table(spark, folder, "landed_lines")
    rows = passing_hire_rows(listing, lines).join(listing.select("object_id", "uploaded_at"), "object_id")
    store = SnapshotStore(spark, f"{work_root(spark, 'employee_history')}/tables")
    store.publish("employee_history", employee_history(rows), batch_id=0)
    return store.read("employee_history")
