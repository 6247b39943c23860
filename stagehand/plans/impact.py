"""What every load changed against the snapshot that it replaced."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.calendar import DEFAULT_CLOCK
from stagehand.functions.routing import DEFAULT_FEEDS, Feed
from stagehand.operators.content import parsed_records, typed_records
from stagehand.plans.ingest import LoadRun
from stagehand.plans.landing import ingested
from stagehand.session import materialise
from stagehand.sources.tables import read_stage, read_table


def load_impact(
    run: LoadRun, tables: dict[str, DataFrame], listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> DataFrame:
    """One row per loaded file: rows before and after, and ids added, removed, changed and left the same.

    ``tables`` are the stage tables from before the run.  An id stands for its
    last row in a snapshot.  Loads of a table are numbered in delivery order, and
    each id's appearances are read once in that order: an id that skips a load
    was removed there, one that comes anew was added.  So the cost does not grow
    with the number of loads times the size of the tables.
    """
    loaded = run.status().where("outcome = 'loaded'").select("event_id", "record_pos")
    files = run.spark.read.parquet(run.path("manifests")).join(loaded, ["event_id", "record_pos"], "left_semi")
    delivery = Window.partitionBy("target_table").orderBy("received_at", "event_id", "record_pos")  # one row per file
    files = files.select("event_id", "record_pos", "target_table", "object_id", F.row_number().over(delivery).alias("load"), F.lag("object_id").over(delivery).alias("replaced_object_id"))
    files = materialise(files, "loads")

    records = parsed_records(listing, lines, feeds, files)
    snapshots = []
    for feed in feeds:
        values = F.array(*(F.col(name).cast("string") for name, _ in feed.columns)).alias("state")
        rows = typed_records(records, feed).join(files.select("object_id", "load"), "object_id")
        # Of a row without a number nobody can say that it is an id's last one, so its values count for nothing.
        known = F.when(F.col("load_row_number").isNotNull(), values).alias("state")
        before = tables[feed.table].select("id", F.lit(0).alias("load"), F.col("load_row_number").alias("row"), known)
        snapshots.append(rows.select("id", "load", F.col("record_number").alias("row"), values).unionByName(before).withColumn("target_table", F.lit(feed.table)))

    # Rows without an id are only counted, so they are dealt out and need not meet in one task.
    rows = reduce(DataFrame.unionByName, snapshots).withColumn("part", F.when(F.col("id").isNull(), F.xxhash64("load", "row")))
    seen = Window.partitionBy("target_table", "id", "part").orderBy("load", "row")
    rows = rows.withColumn("next", F.lead("load").over(seen))
    last = F.col("id").isNotNull() & F.coalesce(F.col("next") > F.col("load"), F.lit(True))
    rows = rows.withColumn("last", F.when(last, F.struct("load", "state")))
    rows = rows.withColumn("prior", F.last("last", ignorenulls=True).over(seen.rowsBetween(Window.unboundedPreceding, -1)))
    stayed = F.coalesce(F.col("prior.load") == F.col("load") - 1, F.lit(False))
    kind = F.when(~stayed, "added").when(F.col("prior.state") == F.col("state"), "same").otherwise("changed")
    rows = rows.select("target_table", "load", F.when(F.col("last").isNotNull(), kind).alias("kind"), F.coalesce(F.col("next") == F.col("load") + 1, F.lit(False)).alias("stays"))
    counts = rows.groupBy("target_table", "load").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("kind").isNotNull() & ~F.col("stays")).alias("leaving"),
        *(F.count_if(F.col("kind") == k).alias(f"ids_{k}") for k in ("added", "changed", "same")),
    )
    counts = materialise(counts, "load-counts")
    # What a snapshot's successor lacks was removed by the successor's load.
    before = counts.select("target_table", (F.col("load") + 1).alias("load"), F.col("rows").alias("rows_before"), F.col("leaving").alias("ids_removed"))
    out = files.join(before, ["target_table", "load"], "left").join(counts, ["target_table", "load"], "left")
    numbers = {"rows_before": "rows_before", "rows_after": "rows", **{f"ids_{k}": f"ids_{k}" for k in ("added", "removed", "changed", "same")}}
    return out.select(
        "event_id", "record_pos", "target_table", "object_id", "replaced_object_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in numbers.items())
    )


def run_load_impact(spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load all notified files and say what each load changed."""
    run = ingested(spark, folder, "load_impact", clock)
    return load_impact(run, read_stage(spark, folder), read_table(spark, folder, "landed_objects"), read_table(spark, folder, "landed_lines"))
