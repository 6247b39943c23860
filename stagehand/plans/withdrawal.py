"""Taking back the load of files that turned out to be bad."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.calendar import DEFAULT_CLOCK, clock_literal
from stagehand.functions.routing import DEFAULT_FEEDS, Feed
from stagehand.plans.ingest import LoadRun, snapshot_rows
from stagehand.plans.landing import HIRE_OUTPUT, ingested
from stagehand.sources.tables import read_table

WITHDRAWN_PREFIX = "withdrawn/"
_WITHDRAWN = "object_id bigint, archive_key string, withdrawn_key string"


def current_files(run: LoadRun) -> DataFrame:
    """Per table, the file that it should hold: the last one loaded and not withdrawn, in delivery order."""
    withdrawn = run.read_all("withdrawn", _WITHDRAWN)
    loaded = run.status().where("outcome = 'loaded'").select("event_id", "record_pos")
    files = run.spark.read.parquet(run.path("manifests")).join(loaded, ["event_id", "record_pos"], "left_semi")
    left = files.join(withdrawn.select("object_id"), "object_id", "left_anti")
    last = F.max_by(F.struct("object_id", "archive_name", "clock"), F.struct("received_at", "event_id", "record_pos"))
    return left.groupBy("target_table").agg(last.alias("file")).select("target_table", "file.*")


def withdraw_files(
    run: LoadRun, listing: DataFrame, lines: DataFrame, objects: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> None:
    """Withdraw the files ``objects(object_id)`` that ``run`` has loaded.

    They are set aside under their withdrawn keys and recorded.  Each table that
    held one of them gets the file before it that was never withdrawn, read from
    the archive and with the lineage of its own load, or else the rows from
    before the first load.  The record is written first and the tables follow
    from it alone.  So a stopped call can be repeated, and it makes no difference
    whether files are withdrawn together or one by one.
    """
    archived = run.spark.read.parquet(run.path("manifests")).select("object_id", "archive_key")
    new = archived.join(objects.select("object_id"), "object_id", "left_semi")
    new = new.join(run.read_all("withdrawn", _WITHDRAWN).select("object_id"), "object_id", "left_anti")
    new.withColumn("withdrawn_key", F.concat(F.lit(WITHDRAWN_PREFIX), "archive_key")).write.mode("append").parquet(run.path("withdrawn"))

    wanted = {r["target_table"]: r for r in current_files(run).collect()}  # one row per feed
    for feed in feeds:
        commits = run.store.commits(feed.table)
        last = commits.agg(F.max("batch_id")).first()[0]
        if last is None:
            continue
        held = run.table(feed.table).select("load_file_name").first()
        if (file := wanted.get(feed.table)) is not None:
            if held is None or held["load_file_name"] != file["archive_name"]:
                clock = clock_literal(file["clock"])
                rows = snapshot_rows(listing, lines, file["object_id"], feed.table, file["archive_name"], clock, feeds)
                run.store.publish(feed.table, rows, last + 1)
        elif feed.table in run.store.seeds:
            run.store.publish(feed.table, run.spark.read.parquet(run.store.seeds[feed.table]), last + 1)


def run_withdraw_files(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load all notified files, withdraw the one that hired_employees holds then, and return that table."""
    run = ingested(spark, folder, "withdraw_files", clock)
    bad = current_files(run).where("target_table = 'hired_employees'")
    withdraw_files(run, read_table(spark, folder, "landed_objects"), read_table(spark, folder, "landed_lines"), bad)
    return run.table("hired_employees").select(*HIRE_OUTPUT)
