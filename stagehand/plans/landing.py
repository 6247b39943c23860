"""Entry points for the landing-bucket jobs, each taking (spark, folder of tables).

The folder holds ``arrivals`` (notifications as delivered), ``landed_objects``
(the bucket listing), ``landed_lines`` (object content) and the current stage
tables.  Jobs that publish or archive write under a fresh folder beneath the
cluster's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.calendar import DEFAULT_CLOCK
from stagehand.functions.routing import DEFAULT_FEEDS, feed_for, route_key
from stagehand.operators import csv as C
from stagehand.operators import events as E
from stagehand.operators.content import (
    block_facts,
    daily_load_volume,
    landed_file_fingerprints,
    object_utf8_check,
    object_verdicts,
    parsed_records,
    routed_objects,
    typed_records,
)
from stagehand.operators.dedupe import employee_latest_record
from stagehand.operators.inference import infer_file_columns
from stagehand.operators.multiline import load_multiline_files
from stagehand.operators.salvage import salvage_failed_files
from stagehand.plans import ingest as I
from stagehand.plans.reports import hires_by_quarter
from stagehand.session import configure_session, work_root
from stagehand.sinks.curated import CuratedTable, snapshot_updates
from stagehand.sinks.history import append_once
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import read_table, table_path

HIRE_OUTPUT = (
    "id",
    "employee_name",
    "hire_datetime",
    "department_id",
    "job_id",
    "load_file_name",
    "load_timestamp",
    "load_row_number",
)


def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure_session(spark)
    return (
        read_table(spark, folder, "arrivals"),
        read_table(spark, folder, "landed_objects"),
        read_table(spark, folder, "landed_lines"),
    )


# Notifications ---------------------------------------------------------------


def run_event_validation(spark: SparkSession, folder: str) -> DataFrame:
    return E.event_validation(read_table(spark, folder, "arrivals"))


def run_event_records(spark: SparkSession, folder: str) -> DataFrame:
    return E.event_records(read_table(spark, folder, "arrivals"))


def run_route_files(spark: SparkSession, folder: str) -> DataFrame:
    return E.route_files(E.event_records(read_table(spark, folder, "arrivals")))


def run_unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    return E.unrouted_files(read_table(spark, folder, "landed_objects"))


def run_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return E.duplicate_deliveries(read_table(spark, folder, "arrivals"))


def run_landed_backlog(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, listing, _ = _landing(spark, folder)
    return E.landed_backlog(arrivals, listing)


def run_arrival_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return E.arrival_latency_by_day(read_table(spark, folder, "arrivals"))


def run_approx_arrival_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_arrival_latency_quantiles(read_table(spark, folder, "arrivals"))


# Content and CSV ----------------------------------------------------------------


def run_object_utf8_check(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return object_utf8_check(listing, lines)


def run_landed_file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return landed_file_fingerprints(listing, lines)


def run_daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return daily_load_volume(listing, lines)


def run_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.csv_records(listing, lines)


def run_csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.csv_header_scan(listing, lines)


def run_csv_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.csv_missing_values(listing, lines)


def run_csv_typing(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.csv_typing(listing, lines)


def run_load_multiline_files(spark: SparkSession, folder: str) -> DataFrame:
    """Hire files read with line breaks allowed inside quotes."""
    _, listing, lines = _landing(spark, folder)
    return load_multiline_files(listing, lines, feed_for("hired_employees"))


def run_infer_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header, names and types of every landed file."""
    _, listing, lines = _landing(spark, folder)
    return infer_file_columns(listing, lines)


def run_utc_normalize(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.utc_normalize(listing, lines)


def run_file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    return C.file_load_audit(listing, lines)


def run_quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    _, listing, lines = _landing(spark, folder)
    work = work_root(spark, "quarantine")
    return C.quarantine_bad_files(listing, lines, quarantine_path=f"{work}/quarantine")


def run_salvage_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all failed files, rescued or with the reason why not."""
    _, listing, lines = _landing(spark, folder)
    return salvage_failed_files(listing, lines, work_root(spark, "salvage_failed_files"))


# Archive, status and winners --------------------------------------------------------


def run_archive_keys(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    arrivals, listing, _ = _landing(spark, folder)
    return I.archive_keys(arrivals, listing, clock).select(
        "event_id", "record_pos", "object_id", "bucket", "target_table", "archive_name", "archive_key"
    )


def run_archive_move(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Record the manifest, apply the moves to the listing, and return the listing afterwards."""
    arrivals, listing, _ = _landing(spark, folder)
    run = I.LoadRun(spark, work_root(spark, "archive_move"), folder)
    movable, _ = I._record_manifest(run, I.archive_keys(arrivals, listing, clock), clock, 0)
    if not run.exists("moves", 0):
        movable.select("object_id", "bucket", "archive_key").write.mode("overwrite").parquet(run.path("moves", 0))
    moved = spark.read.parquet(run.path("moves", 0))
    after = I.archive_move(listing, moved)
    after.write.mode("overwrite").parquet(run.path("listing"))
    return spark.read.parquet(run.path("listing"))


def run_load_status(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    run = ingested(spark, folder, "load_status", clock)
    return run.status().drop("batch")


def run_latest_file_wins(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    arrivals, listing, lines = _landing(spark, folder)
    return I.latest_file_wins(arrivals, listing, lines, clock)


def run_load_lineage(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    arrivals, listing, lines = _landing(spark, folder)
    return I.load_lineage(arrivals, listing, lines, clock)


def run_out_of_order_loads(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    arrivals, listing, _ = _landing(spark, folder)
    run = ingested(spark, folder, "out_of_order_loads", clock)
    return I.out_of_order_loads(run.status(), arrivals, listing)


def run_failed_file_superseded(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Failed files of a load whose key was later uploaded again and loaded."""
    _, listing, _ = _landing(spark, folder)
    run = ingested(spark, folder, "failed_file_superseded", clock)
    return I.superseded_failures(run.status(), listing)


def run_archive_reconcile(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """After a load, the objects whose archive moves disagree with the bucket listing."""
    _, listing, _ = _landing(spark, folder)
    run = ingested(spark, folder, "archive_reconcile", clock)
    return I.archive_reconcile(listing, run.moved_objects())


def run_stage_table_freshness(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """After a load, how far each stage table trails the newest file routed to it."""
    arrivals, _, _ = _landing(spark, folder)
    run = ingested(spark, folder, "stage_table_freshness", clock)
    return I.table_freshness(run.status(), arrivals)


# Loads ----------------------------------------------------------------------------


def ingested(spark: SparkSession, folder: str, job: str, clock: dt.datetime) -> I.LoadRun:
    arrivals, listing, lines = _landing(spark, folder)
    run = I.LoadRun(spark, work_root(spark, job), folder)
    I.ingest_batch(run, arrivals, listing, lines, clock, batch_id=0)
    return run


def run_ingest_landed_files(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load all notified files; return hired_employees as published."""
    run = ingested(spark, folder, "ingest_landed_files", clock)
    return run.table("hired_employees").select(*HIRE_OUTPUT)


def run_ingest_to_report(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load all notified files, then the 2021 quarterly report over the published tables."""
    run = ingested(spark, folder, "ingest_to_report", clock)
    return hires_by_quarter(run.table("hired_employees"), run.table("departments"), run.table("jobs"), 2021)


def run_drain_stage_prefix(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load everything waiting under the landing prefix; return hired_employees afterwards."""
    _, listing, lines = _landing(spark, folder)
    run = I.LoadRun(spark, work_root(spark, "drain_stage_prefix"), folder)
    I.drain_batch(run, listing, lines, clock, batch_id=0)
    return run.table("hired_employees").select(*HIRE_OUTPUT)


def replace_table(
    spark: SparkSession,
    store: SnapshotStore,
    listing: DataFrame,
    lines: DataFrame,
    object_id: int,
    clock: dt.datetime = DEFAULT_CLOCK,
    table: str = "hired_employees",
    batch_id: int = 0,
) -> DataFrame:
    """Replace ``table`` with one object's rows when it passes; otherwise keep the table.

    The new version is written before the table is switched to it.
    """
    obj = listing.where(F.col("object_id") == object_id)
    name, routed_table, _ = route_key(F.col("object_key"))
    chosen = obj.select("object_id", F.lit(table).alias("target_table"))
    lines = lines.where(F.col("object_id") == object_id)
    verdict = object_verdicts(listing, lines, DEFAULT_FEEDS, chosen).collect()
    if verdict and verdict[0]["passed"]:
        file_name = obj.select(name.alias("n")).collect()[0]["n"]
        stamp = clock.strftime("%Y%m%d-%H%M%S")
        archive_name = f"{file_name.rsplit('.', 1)[0]}_{stamp}.csv"
        rows = I.snapshot_rows(
            listing, lines, object_id, table, archive_name, F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
        )
        store.publish(table, rows, batch_id)
    return store.read(table)


def run_replace_table(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Replace hired_employees with the newest passing hire file (by upload time)."""
    _, listing, lines = _landing(spark, folder)
    chosen = routed_objects(listing).where(F.col("target_table") == "hired_employees")
    verdicts = object_verdicts(listing, lines, DEFAULT_FEEDS, chosen).where(F.col("passed"))
    newest = (
        verdicts.join(listing.select("object_id", "uploaded_at"), "object_id")
        .orderBy(F.desc("uploaded_at"), F.desc("object_id"))
        .select("object_id")
        .limit(1)
        .collect()
    )
    work = work_root(spark, "replace_table")
    store = SnapshotStore(spark, f"{work}/tables", {"hired_employees": table_path(folder, "hired_employees")})
    if not newest:
        return store.read("hired_employees").select(*HIRE_OUTPUT)
    return replace_table(spark, store, listing, lines, newest[0]["object_id"], clock).select(*HIRE_OUTPUT)


# Curated layer and history ------------------------------------------------------------


def passing_hire_rows(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed rows of every hire file that loads.

    Files are judged first, so only the lines of those that load are numbered and typed.
    """
    chosen = routed_objects(listing).where(F.col("target_table") == "hired_employees")
    facts = block_facts(lines.join(chosen.select("object_id"), "object_id", "left_semi"))
    passing = object_verdicts(listing, lines, DEFAULT_FEEDS, chosen, facts).where(F.col("passed"))
    return typed_records(parsed_records(listing, lines, DEFAULT_FEEDS, passing, facts), feed_for("hired_employees"))


def curated_hires_upsert(hires: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per employee: the loaded snapshot's latest row, overridden by newer landed rows.

    Updates are ordered by (uploaded_at, object_id, record_number); the last
    update of an id wins.  Deterministic, so re-running changes nothing.
    """
    target = employee_latest_record(hires).select(
        "id",
        "employee_name",
        "hire_datetime",
        "department_id",
        "job_id",
        F.lit("stage").alias("source"),
        F.lit(None).cast("bigint").alias("source_object_id"),
        F.col("load_row_number").alias("source_record"),
    )
    rows = passing_hire_rows(listing, lines).where(F.col("id").isNotNull())
    rows = rows.join(listing.select("object_id", "uploaded_at"), "object_id")
    cols = ["id", "employee_name", "hire_datetime", "department_id", "job_id", "object_id", "record_number"]
    last = rows.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("uploaded_at", "object_id", "record_number")).alias("_u")
    ).select(
        F.col("_u.id").alias("id"),
        F.col("_u.employee_name").alias("employee_name"),
        F.col("_u.hire_datetime").alias("hire_datetime"),
        F.col("_u.department_id").alias("department_id"),
        F.col("_u.job_id").alias("job_id"),
        F.lit("landed").alias("source"),
        F.col("_u.object_id").alias("source_object_id"),
        F.col("_u.record_number").alias("source_record"),
    )
    return target.join(last.select("id"), "id", "left_anti").unionByName(last)


def run_curated_hires_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed hire files into a curated table that starts from the loaded snapshot."""
    _, listing, lines = _landing(spark, folder)
    table = CuratedTable(spark, work_root(spark, "curated_hires"))
    table.merge(snapshot_updates(read_table(spark, folder, "hired_employees")), 0)
    rows = passing_hire_rows(listing, lines).join(listing.select("object_id", "uploaded_at"), "object_id")
    table.merge(rows.withColumnsRenamed({"object_id": "source_object_id", "record_number": "source_record"}), 1)
    source = F.when(F.col("source_object_id").isNull(), F.lit("stage")).otherwise(F.lit("landed")).alias("source")
    columns = ("id", "employee_name", "hire_datetime", "department_id", "job_id", source, "source_object_id", "source_record")
    return table.read().select(*columns)


def run_load_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every passing hire file to the history once; return the history."""
    _, listing, lines = _landing(spark, folder)
    rows = passing_hire_rows(listing, lines).join(
        listing.select("object_id", "object_key", "uploaded_at"), "object_id"
    )
    rows = rows.select(
        "object_id", "object_key", "uploaded_at", "record_number",
        "id", "employee_name", "hire_datetime", "department_id", "job_id",
    )
    path = f"{work_root(spark, 'load_history')}/history"
    return append_once(spark, path, rows)


def dimension_snapshot_diff(jobs: DataFrame, candidate: DataFrame) -> DataFrame:
    """Ids added, removed or renamed if the candidate (id, name) rows replaced the jobs table."""
    old = jobs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_set("job_name")).alias("old_names")
    )
    new = candidate.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_set("job_name")).alias("new_names")
    )
    both = old.join(new, "id", "full")
    change = (
        F.when(F.col("old_names").isNull(), F.lit("added"))
        .when(F.col("new_names").isNull(), F.lit("removed"))
        .when(F.col("old_names") != F.col("new_names"), F.lit("renamed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "id",
        change.alias("change"),
        F.coalesce("old_names", F.array().cast("array<string>")).alias("old_names"),
        F.coalesce("new_names", F.array().cast("array<string>")).alias("new_names"),
    )


def run_dimension_snapshot_diff(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Compare the jobs table with the jobs file that would win the next load."""
    arrivals, listing, lines = _landing(spark, folder)
    win = I.latest_file_wins(arrivals, listing, lines, clock).where(F.col("target_table") == "jobs")
    ids = win.select("object_id").collect()
    jobs = read_table(spark, folder, "jobs")
    if not ids:
        cand = spark.createDataFrame([], "id bigint, job_name string")
    else:
        chosen = spark.createDataFrame([(ids[0]["object_id"], "jobs")], "object_id bigint, target_table string")
        recs = parsed_records(listing, lines.where(F.col("object_id") == ids[0]["object_id"]), DEFAULT_FEEDS, chosen)
        cand = typed_records(recs, feed_for("jobs")).select("id", "job_name")
    return dimension_snapshot_diff(jobs, cand)
