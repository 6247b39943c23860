"""The quarterly hires report over every hire file so far, brought up to date as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.calendar import in_year
from stagehand.plans.landing import passing_hire_rows
from stagehand.plans.reports import DEFAULT_YEAR, QUARTERS, quarterly_report
from stagehand.session import work_root
from stagehand.sinks.curated import CuratedTable, snapshot_updates
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import read_stage, read_table, table_path
from stagehand.streaming.jobs import LISTING_SCHEMA, read_stream

COUNTS, REPORT = "quarter_counts", "hires_by_quarter"


def count_changes(changes: DataFrame, year: int) -> DataFrame:
    """What changed rows do to the counts: an old row takes its hire away, a new one adds it."""
    sides = F.array(F.struct(F.lit(-1).alias("n"), F.col("old").alias("row")), F.struct(F.lit(1).alias("n"), F.col("new").alias("row")))
    hires = changes.select(F.explode(sides).alias("s")).select("s.n", "s.row.*").where(in_year("hire_datetime", year))
    counts = [F.sum(F.when(F.quarter("hire_datetime") == q, F.col("n")).otherwise(0)).alias(f"q{q}") for q in QUARTERS]
    return hires.groupBy("department_id", "job_id").agg(*counts)


def update_report(
    table: CuratedTable, store: SnapshotStore, updates: DataFrame, departments: DataFrame, jobs: DataFrame, batch_id: int, year: int = DEFAULT_YEAR
) -> None:
    """Merge updates into the curated table, and carry only what they change over to the report.

    Each step leaves a mark when it is done, so a repeated batch counts nothing twice.
    """
    changed = count_changes(table.merge(updates, batch_id), year)
    if not store.committed_batch(COUNTS, batch_id):
        known = store.read(COUNTS) if store.current_path(COUNTS) else changed.limit(0)
        sums = [F.sum(f"q{q}").cast("bigint").alias(f"q{q}") for q in QUARTERS]
        counts = known.unionByName(changed).groupBy("department_id", "job_id").agg(*sums)
        store.publish(COUNTS, counts.where(" or ".join(f"q{q} <> 0" for q in QUARTERS)), batch_id)
    store.publish(REPORT, quarterly_report(store.read(COUNTS), departments, jobs, ordered=False), batch_id)


def stream_curated_report(
    stream: DataFrame, lines: DataFrame, hires: DataFrame, departments: DataFrame, jobs: DataFrame, work: str, year: int = DEFAULT_YEAR
) -> SnapshotStore:
    """Merge every hire file of a stream of listed objects that loads cleanly, starting from the table ``hires``.

    Neither the order of files nor the cut into micro-batches changes the final
    report, and a restart with the same ``work`` goes on where the last run ended.
    """
    spark = lines.sparkSession
    table, store = CuratedTable(spark, f"{work}/curated"), SnapshotStore(spark, f"{work}/tables")
    update_report(table, store, snapshot_updates(hires), departments, jobs, 0, year)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            low, high = batch.agg(F.min("object_id"), F.max("object_id")).first()
            landed = lines.where(F.col("object_id").between(low, high))  # reaches the scan, unlike a join
            rows = passing_hire_rows(batch, landed).join(batch.select("object_id", "uploaded_at"), "object_id")
            rows = rows.withColumnsRenamed({"object_id": "source_object_id", "record_number": "source_record"})
            update_report(table, store, rows, departments, jobs, batch_id + 1, year)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return store


def run_stream_curated_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_stage(spark, folder)
    stream = read_stream(spark, table_path(folder, "landed_objects"), LISTING_SCHEMA, files_per_batch=None)
    work = work_root(spark, "stream_curated_report")
    lines = read_table(spark, folder, "landed_lines")
    return stream_curated_report(stream, lines, tables["hired_employees"], tables["departments"], tables["jobs"], work).read(REPORT)
