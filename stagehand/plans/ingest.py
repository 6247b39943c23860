"""Loading landed files into the stage tables, in batch or per micro-batch.

A batch is: validate and flatten notifications, route each record by its
file name, pick the movable records (routed, naming an existing object, the
first record to name it), archive them under timestamped keys, check every
moved file against its feed's rules, and let the last passing file per table
replace that table.  Files fail independently.  Every step is a DataFrame
plan; only the per-table winners (one row per feed) reach the driver.

Durable state lives under a work folder:

- ``manifests/batch=N``: the movable records and the batch clock, written
  before anything moves, and reused when the batch is replayed;
- ``moves/batch=N``: the objects archived by the batch;
- ``tables/<table>``: versioned snapshots (see ``SnapshotStore``);
- ``status/batch=N`` and ``skipped/batch=N``: per-record outcomes;
- ``outcomes/batch=N``: one JSON status document per notification.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.calendar import DEFAULT_CLOCK, clock_literal
from stagehand.functions.routing import DEFAULT_FEEDS, LINEAGE_COLUMNS, Feed, feed_for, route_key
from stagehand.operators.content import object_verdicts, parsed_records, typed_records
from stagehand.operators.events import event_records, event_validation
from stagehand.operators.ordering import max_before, positions
from stagehand.session import cut_lineage, is_complete
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import STAGE_TABLES, read_table, table_path

log = logging.getLogger(__name__)

LINEAGE = ("load_file_name", "load_timestamp", "load_row_number")


def _stamp(clock: F.Column) -> F.Column:
    return F.date_format(clock, "yyyyMMdd-HHmmss")


def _stem(file_name: F.Column) -> F.Column:
    """The file name up to its last '.'."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def _with_archive_names(movable: DataFrame, clock: F.Column, order: list[F.Column], taken: DataFrame) -> DataFrame:
    """Adds archive_name and archive_key; repeated keys in one bucket get _k suffixes.

    ``taken`` holds the keys in use (bucket, archive_key).  Numbers go on from
    the greatest one there, so a batch that has another one's clock overwrites
    none of its files.
    """
    stem = F.concat(_stem(F.col("file_name")), F.lit("_"), _stamp(clock))
    base = F.concat(F.col("target_table"), F.lit("/"), stem)
    # Many versions of one key in a batch share a base name; they are numbered
    # across range slices rather than in one window task.
    numbered = positions(movable.withColumn("_base", base), ["bucket", "_base"], order, "_nth")
    number = F.regexp_extract("archive_key", r"-\d{6}_(\d+)\.csv\z", 1)
    used = taken.where(F.col("archive_key").rlike(r"-\d{6}(_\d+)?\.csv\z")).select(
        "bucket",
        F.regexp_replace("archive_key", r"(-\d{6})(_\d+)?\.csv\z", "$1").alias("_base"),
        F.coalesce(F.nullif(number, F.lit("")).try_cast("bigint"), F.lit(1)).alias("_used"),
    )
    used = used.groupBy("bucket", "_base").agg(F.max("_used").alias("_used"))
    k = F.col("_nth") + F.coalesce("_used", F.lit(0))
    suffix = F.when(k == 1, F.lit("")).otherwise(F.concat(F.lit("_"), k.cast("string")))
    return (
        numbered.join(used, ["bucket", "_base"], "left")
        .withColumn("archive_name", F.concat(stem, suffix, F.lit(".csv")))
        .withColumn("archive_key", F.concat(F.col("target_table"), F.lit("/"), F.col("archive_name")))
        .drop("_base", "_nth", "_used")
    )


def _keys_in_use(listing: DataFrame, moves: DataFrame | None = None) -> DataFrame:
    """Keys that objects have now or were archived under."""
    listed = listing.select("bucket", F.col("object_key").alias("archive_key"))
    return listed if moves is None else listed.unionByName(moves.select("bucket", "archive_key"))


def notified_records(arrivals: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Every notification record with its route (file_name, target_table, reason)."""
    named = F.col("bucket").isNotNull() & F.col("object_key").isNotNull()
    routes = zip(("file_name", "target_table", "reason"), route_key(F.col("object_key"), feeds), strict=True)
    return event_records(arrivals).select("*", *(F.when(named, value).alias(name) for name, value in routes))


def _named_objects(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records joined to the listed object they name (bucket, decoded key, sequencer)."""
    objs = listing.select(
        "object_id",
        F.col("bucket").alias("_lb"),
        F.col("object_key").alias("_lk"),
        F.col("sequencer").alias("_ls"),
        "uploaded_at",
    )
    cond = (
        (F.col("bucket") == F.col("_lb"))
        & (F.col("object_key") == F.col("_lk"))
        & (F.col("sequencer") == F.col("_ls"))
    )
    return records.join(objs, cond, "left").drop("_lb", "_lk", "_ls")


def archive_keys(
    arrivals: DataFrame,
    listing: DataFrame,
    clock: dt.datetime = DEFAULT_CLOCK,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
    already_moved: DataFrame | None = None,
) -> DataFrame:
    """Movable records with their archive name and key, from one batch clock.

    A record is movable when it routes, names an existing object that no
    earlier record (or earlier batch, ``already_moved``) named, and is the
    first record in delivery order to name it.
    """
    named = _named_objects(notified_records(arrivals, feeds), listing).where(
        F.col("target_table").isNotNull() & F.col("object_id").isNotNull()
    )
    if already_moved is not None:
        named = named.join(already_moved.select("object_id"), "object_id", "left_anti")
    order = [F.col("received_at"), F.col("event_id"), F.col("record_pos")]
    first = F.row_number().over(Window.partitionBy("object_id").orderBy(*order))
    movable = named.withColumn("_nth", first).where(F.col("_nth") == 1).drop("_nth")
    taken = _keys_in_use(listing, already_moved)
    return _with_archive_names(movable, clock_literal(clock), order, taken).select(
        "event_id",
        "record_pos",
        "received_at",
        "object_id",
        "bucket",
        "object_key",
        "target_table",
        "file_name",
        "archive_name",
        "archive_key",
    )


def archive_move(listing: DataFrame, moves: DataFrame) -> DataFrame:
    """The bucket listing after the moves: each object's final key and whether it moved."""
    m = moves.select("object_id", F.col("archive_key").alias("_to"))
    return listing.join(m, "object_id", "left").select(
        "object_id",
        "bucket",
        F.coalesce("_to", "object_key").alias("final_key"),
        F.col("_to").isNotNull().alias("moved"),
    )


def archive_reconcile(listing: DataFrame, moves: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Objects whose archive moves disagree with the bucket listing, one row per issue.

    ``issue`` is ``never_moved`` (a routed object under the landing prefix
    that no move names), ``moved_more_than_once``, ``not_listed`` (a move
    naming no listed object) or ``shared_archive_key`` (one archive key given
    to more than one object, so the later copy overwrote the earlier).  Moves
    are reduced per archive key and per object with map-side combined
    aggregates before they meet the listing, so an object or key named by
    many moves arrives as one row.
    """
    _, table, _ = route_key(F.col("object_key"), feeds)
    listed = listing.select(
        F.col("object_id").alias("_lo"), F.col("bucket").alias("_lb"), "object_key", table.alias("target_table")
    )
    key_use = moves.groupBy("bucket", "archive_key").agg(F.count_distinct("object_id").alias("_owners"))
    per_object = (
        moves.join(key_use, ["bucket", "archive_key"])
        .groupBy("object_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("times_moved"),
            F.first("bucket", ignorenulls=True).alias("_mb"),
            F.min("archive_key").alias("archive_key"),
            F.max((F.col("_owners") > 1).cast("int")).alias("_shared"),
        )
    )
    both = listed.join(per_object, F.col("_lo") == F.col("object_id"), "full_outer")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_lo").isNull(), F.lit("not_listed")),
            F.when(F.col("target_table").isNotNull() & F.col("object_id").isNull(), F.lit("never_moved")),
            F.when(F.col("times_moved") > 1, F.lit("moved_more_than_once")),
            F.when(F.col("_shared") == 1, F.lit("shared_archive_key")),
        )
    )
    return both.select(
        F.coalesce("_lo", "object_id").alias("object_id"),
        F.coalesce("_lb", "_mb").alias("bucket"),
        "object_key",
        "target_table",
        F.coalesce("times_moved", F.lit(0).cast("bigint")).alias("times_moved"),
        "archive_key",
        F.explode(issues).alias("issue"),
    )


def _verdicts_for(movable: DataFrame, listing: DataFrame, lines: DataFrame, feeds) -> DataFrame:
    """Whether each movable file loads; only the range of the listing that holds them is read."""
    objects = movable.select("object_id", "target_table").distinct()
    low, high = objects.agg(F.min("object_id"), F.max("object_id")).first()
    lines = lines.where(F.col("object_id").between(low, high))
    return object_verdicts(listing, lines, feeds, objects).select("object_id", "passed", "reason")


def load_status(
    arrivals: DataFrame,
    listing: DataFrame,
    movable: DataFrame,
    verdicts: DataFrame,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
) -> DataFrame:
    """What happened to every notification record, and each delivery's status code."""
    recs = _named_objects(notified_records(arrivals, feeds), listing)
    mv = movable.select("event_id", "record_pos", F.lit(True).alias("_movable"), F.col("object_id").alias("_mo"))
    v = verdicts.select(F.col("object_id").alias("_vo"), "passed")
    r = recs.join(mv, ["event_id", "record_pos"], "left").join(v, F.col("_mo") == F.col("_vo"), "left")
    outcome = (
        F.when(F.col("bucket").isNull() | F.col("object_key").isNull(), F.lit("invalid_record"))
        .when(F.col("reason") == "outside_prefix", F.lit("skipped_outside_prefix"))
        .when(F.col("reason") == "no_feed", F.lit("skipped_no_feed"))
        .when(F.col("_movable").isNull(), F.lit("missing"))
        .when(~F.col("passed"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    rows = r.select("event_id", "record_pos", "target_table", "object_id", outcome.alias("outcome"))
    bad = rows.groupBy("event_id").agg(
        F.max(F.col("outcome").isin("missing", "failed").cast("int")).alias("_bad")
    )
    val = event_validation(arrivals).select("event_id", "status_code", "record_count")
    with_rows = rows.join(val, "event_id")
    empty = val.where(F.coalesce(F.col("record_count"), F.lit(0)) == 0).select(
        "event_id",
        F.lit(None).cast("int").alias("record_pos"),
        F.lit(None).cast("string").alias("target_table"),
        F.lit(None).cast("bigint").alias("object_id"),
        F.lit(None).cast("string").alias("outcome"),
        "status_code",
    )
    allrows = with_rows.select(
        "event_id", "record_pos", "target_table", "object_id", "outcome", "status_code"
    ).unionByName(empty)
    status = (
        F.when(F.col("status_code") == 400, F.lit(400))
        .when((F.col("status_code") == 500) | (F.coalesce(F.col("_bad"), F.lit(0)) == 1), F.lit(500))
        .otherwise(F.lit(200))
    )
    return allrows.join(bad, "event_id", "left").select(
        "event_id",
        "record_pos",
        "target_table",
        "object_id",
        "outcome",
        status.cast("int").alias("event_status"),
    )


def event_outcomes(status: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One JSON outcome per notification: its status code and each file's fate.

    ``outcome_json`` looks like
    ``{"statusCode":500,"body":{"failed":["stage/jobs_b.csv"],"loaded":["stage/jobs_a.csv"]}}``:
    decoded object keys grouped by outcome, in record order.  Events without
    records get an empty body.  A notification carries a handful of records,
    so each event's lists stay small.
    """
    keys = event_records(arrivals).select("event_id", "record_pos", "object_key")
    files = (
        status.where(F.col("outcome").isNotNull())
        .join(keys, ["event_id", "record_pos"], "left")
        .groupBy("event_id", "outcome")
        .agg(F.array_sort(F.collect_list(F.struct("record_pos", F.coalesce("object_key", F.lit(""))))).alias("_f"))
        .select("event_id", "outcome", F.transform("_f", lambda f: f.getField("col2")).alias("_keys"))
    )
    bodies = files.groupBy("event_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("outcome", "_keys")))).alias("_body")
    )
    events = status.groupBy("event_id").agg(F.max("event_status").alias("event_status"))
    doc = F.struct(
        F.col("event_status").alias("statusCode"),
        F.coalesce(F.col("_body"), F.create_map().cast("map<string,array<string>>")).alias("body"),
    )
    return events.join(bodies, "event_id", "left").select("event_id", F.to_json(doc).alias("outcome_json"))


def winners(movable: DataFrame, verdicts: DataFrame, order: list[str]) -> DataFrame:
    """Per target table, the last passing movable file in ``order``."""
    passing = movable.join(verdicts.where(F.col("passed")).select("object_id"), "object_id", "left_semi")
    cols = [c for c in movable.columns]
    return (
        passing.groupBy("target_table")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"))
        .select("_w.*")
    )


def latest_file_wins(
    arrivals: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    clock: dt.datetime = DEFAULT_CLOCK,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
) -> DataFrame:
    """The file each table would be replaced with: its last cleanly loading notified file."""
    movable = cut_lineage(archive_keys(arrivals, listing, clock, feeds))
    verdicts = _verdicts_for(movable, listing, lines, feeds)
    return winners(movable, verdicts, ["received_at", "event_id", "record_pos"]).select(
        "target_table", "event_id", "record_pos", "object_id", "object_key"
    )


def load_lineage(
    arrivals: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    clock: dt.datetime = DEFAULT_CLOCK,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
) -> DataFrame:
    """Lineage columns of every record of every passing movable file."""
    movable = cut_lineage(archive_keys(arrivals, listing, clock, feeds))
    verdicts = _verdicts_for(movable, listing, lines, feeds)
    passing = movable.join(verdicts.where(F.col("passed")).select("object_id"), "object_id", "left_semi")
    recs = parsed_records(listing, lines, feeds, passing.select("object_id", "target_table"))
    return recs.join(passing.select("object_id", "archive_name"), "object_id").select(
        "object_id",
        "target_table",
        F.col("archive_name").alias("load_file_name"),
        clock_literal(clock).alias("load_timestamp"),
        F.col("record_number").alias("load_row_number"),
    )


def out_of_order_loads(status: DataFrame, arrivals: DataFrame, listing: DataFrame) -> DataFrame:
    """Loaded records whose object was uploaded before one already loaded into the same table."""
    loaded = status.where(F.col("outcome") == "loaded").join(
        arrivals.select("event_id", "received_at"), "event_id"
    ).join(listing.select("object_id", "uploaded_at"), "object_id")
    # One table can hold most loads, so the running maximum is computed over
    # range slices of the delivery order instead of one window per table.
    order = ["received_at", "event_id", "record_pos"]
    return (
        max_before(loaded, ["target_table"], order, "uploaded_at", "newer_uploaded_at")
        .where(F.col("uploaded_at") < F.col("newer_uploaded_at"))
        .select("event_id", "record_pos", "target_table", "object_id", "uploaded_at", "newer_uploaded_at")
    )


def superseded_failures(status: DataFrame, listing: DataFrame) -> DataFrame:
    """Failed files whose bucket and key were later uploaded again and loaded.

    A failed record is superseded when a version of the same bucket and key
    with a greater sequencer loaded cleanly; such files can be cleared from a
    quarantine list.  Loaded versions are reduced to the newest one per key
    first (a map-side combined aggregate), so a key uploaded many times meets
    its failures as one row.  ``superseded_by`` is that newest loaded version.
    """
    versions = listing.select("object_id", "bucket", "object_key", "sequencer")
    failed = status.where(F.col("outcome") == "failed").join(versions, "object_id")
    newest_loaded = (
        status.where(F.col("outcome") == "loaded")
        .select("object_id")
        .join(versions, "object_id")
        .groupBy("bucket", "object_key")
        .agg(F.max_by(F.struct("sequencer", "object_id"), "sequencer").alias("_n"))
    )
    return (
        failed.join(newest_loaded, ["bucket", "object_key"])
        .where(F.col("_n.sequencer") > F.col("sequencer"))
        .select(
            "event_id",
            "record_pos",
            "target_table",
            "object_id",
            "bucket",
            "object_key",
            "sequencer",
            F.col("_n.object_id").alias("superseded_by"),
            F.col("_n.sequencer").alias("superseded_by_sequencer"),
        )
    )


def table_freshness(status: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per stage table, how far its current snapshot trails the newest file routed to it.

    The current snapshot comes from the last loaded record in delivery order
    (received_at, event_id, record_pos).  ``lag_seconds`` is the time between
    its delivery and the newest delivery routed to the table, and the counts
    say how many routed records arrived after it and how many of those failed
    or named a missing object.  A table that never loaded has NULL load
    columns and counts every routed record.  Every step is an aggregate per
    table combined map-side, so a table receiving most files is never
    gathered in one task.
    """
    routed = status.where(F.col("target_table").isNotNull()).join(
        arrivals.select("event_id", "received_at"), "event_id"
    )
    order = F.struct("received_at", "event_id", "record_pos")
    last_load = (
        routed.where(F.col("outcome") == "loaded")
        .groupBy("target_table")
        .agg(F.max(order).alias("_last"))
    )
    after = F.col("_last").isNull() | (order > F.col("_last"))
    bad = F.col("outcome").isin("failed", "missing")
    per_table = (
        routed.join(last_load, "target_table", "left")
        .groupBy("target_table")
        .agg(
            F.max("_last").alias("_last"),
            F.max("received_at").alias("newest_notified_at"),
            F.count(F.when(after, F.lit(1))).cast("bigint").alias("records_since_load"),
            F.count(F.when(after & bad, F.lit(1))).cast("bigint").alias("failed_since_load"),
        )
    )
    last_at = F.col("_last.received_at")
    return per_table.select(
        "target_table",
        last_at.alias("last_loaded_at"),
        F.col("_last.event_id").alias("last_loaded_event_id"),
        "newest_notified_at",
        ((F.unix_micros(F.col("newest_notified_at").cast("timestamp")) - F.unix_micros(last_at.cast("timestamp")))
         / F.lit(1_000_000.0)).alias("lag_seconds"),
        "records_since_load",
        "failed_since_load",
    )


def snapshot_rows(
    listing: DataFrame,
    lines: DataFrame,
    object_id: int,
    table: str,
    archive_name: str,
    clock: F.Column,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
) -> DataFrame:
    """The typed rows of one file with lineage, in the stage table's column order."""
    spark = listing.sparkSession
    feed = feed_for(table, feeds)
    chosen = spark.createDataFrame([(object_id, table)], "object_id bigint, target_table string")
    one_file_lines = lines.where(F.col("object_id") == object_id)
    typed = typed_records(parsed_records(listing, one_file_lines, feeds, chosen), feed)
    return typed.select(
        *[name for name, _ in feed.columns],
        F.lit(archive_name).alias("load_file_name"),
        clock.alias("load_timestamp"),
        F.col("record_number").alias("load_row_number"),
    )


# ---------------------------------------------------------------------------
# Durable batch runs.


class LoadRun:
    """Paths and store of one ingestion run rooted at ``work``."""

    def __init__(self, spark: SparkSession, work: str, stage_folder: str):
        self.spark = spark
        self.work = work.rstrip("/")
        seeds = {t: table_path(stage_folder, t) for t in STAGE_TABLES}
        self.store = SnapshotStore(spark, f"{self.work}/tables", seeds)

    def path(self, kind: str, batch_id: int | None = None) -> str:
        base = f"{self.work}/{kind}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def exists(self, kind: str, batch_id: int) -> bool:
        """True if the batch has written ``kind`` to its end; what a stopped run left half done is written again."""
        return is_complete(self.spark, self.path(kind, batch_id))

    def read_all(self, kind: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(kind))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def moved_objects(self, but_batch: int = -1) -> DataFrame:
        """All moves but those of one batch, so that a repeated batch finds what it found the first time."""
        moves = self.read_all("moves", "object_id bigint, bucket string, archive_key string, batch int")
        return moves.where(F.col("batch") != but_batch)

    def status(self) -> DataFrame:
        return self.read_all(
            "status",
            "event_id bigint, record_pos int, target_table string, object_id bigint, outcome string, event_status int",
        )

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def feed_table(self, feed: Feed) -> DataFrame:
        """The feed's table; empty, with its declared columns, as long as no file has loaded."""
        if self.store.current_path(feed.table):
            return self.table(feed.table)
        kinds = {"timestamp": "timestamp_ntz"}
        columns = [f"{name} {kinds.get(kind, kind)}" for name, kind in (*feed.columns, *LINEAGE_COLUMNS)]
        return self.spark.createDataFrame([], ", ".join(columns))


def _record_manifest(run: LoadRun, movable: DataFrame, clock: dt.datetime, batch_id: int) -> tuple[DataFrame, F.Column]:
    """Write the batch's movable records and clock once; replays reuse what was written."""
    if not run.exists("manifests", batch_id):
        movable.withColumn("clock", clock_literal(clock)).write.mode("overwrite").parquet(
            run.path("manifests", batch_id)
        )
    manifest = run.spark.read.parquet(run.path("manifests", batch_id))
    saved = manifest.select("clock").limit(1).collect()
    clock_value = saved[0]["clock"] if saved else clock
    return manifest.drop("clock"), clock_literal(clock_value)


def _publish_winners(
    run: LoadRun,
    listing: DataFrame,
    lines: DataFrame,
    movable: DataFrame,
    verdicts: DataFrame,
    order: list[str],
    clock: F.Column,
    batch_id: int,
    feeds: tuple[Feed, ...],
) -> None:
    for w in winners(movable, verdicts, order).select("target_table", "object_id", "archive_name").collect():
        rows = snapshot_rows(listing, lines, w["object_id"], w["target_table"], w["archive_name"], clock, feeds)
        run.store.publish(w["target_table"], rows, batch_id)
        log.info("published %s from object %s as %s", w["target_table"], w["object_id"], w["archive_name"])


def ingest_batch(
    run: LoadRun,
    arrivals: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    clock: dt.datetime = DEFAULT_CLOCK,
    batch_id: int = 0,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
) -> None:
    """Load one batch of notifications; safe to replay with the same ``batch_id``."""
    already = run.moved_objects(batch_id)
    movable, clock_col = _record_manifest(
        run, archive_keys(arrivals, listing, clock, feeds, already), clock, batch_id
    )
    # Archive: copy-then-delete is recorded as the batch's moves; never twice.
    if not run.exists("moves", batch_id):
        movable.select("object_id", "bucket", "archive_key").write.mode("overwrite").parquet(
            run.path("moves", batch_id)
        )
    if not run.exists("verdicts", batch_id):
        _verdicts_for(movable, listing, lines, feeds).write.mode("overwrite").parquet(run.path("verdicts", batch_id))
    verdicts = run.spark.read.parquet(run.path("verdicts", batch_id))
    _publish_winners(
        run, listing, lines, movable, verdicts, ["received_at", "event_id", "record_pos"], clock_col, batch_id, feeds
    )
    load_status(arrivals, listing, movable, verdicts, feeds).write.mode("overwrite").parquet(run.path("status", batch_id))
    status = run.spark.read.parquet(run.path("status", batch_id))
    event_outcomes(status, arrivals).write.mode("overwrite").json(
        run.path("outcomes", batch_id)
    )
    skipped = status.where(F.col("outcome").startswith("skipped") | (F.col("outcome") == "invalid_record"))
    skipped.write.mode("overwrite").json(run.path("skipped", batch_id))
    for row in skipped.groupBy("outcome").count().collect():
        log.info("batch %s: %s records %s", batch_id, row["count"], row["outcome"])


def drain_batch(
    run: LoadRun,
    listing: DataFrame,
    lines: DataFrame,
    clock: dt.datetime = DEFAULT_CLOCK,
    batch_id: int = 0,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
    archive: Callable[[DataFrame], None] | None = None,
) -> None:
    """Load every routed object of ``listing`` that was not archived before, in upload order.

    ``archive`` moves the objects of the manifest to their archive keys, where
    they are files.  It is called again after a stop, so it must be able to go on.
    """
    name, table, _ = route_key(F.col("object_key"), feeds)
    cand = listing.select(
        "object_id", "bucket", "object_key", "sequencer", "uploaded_at",
        name.alias("file_name"), table.alias("target_table"),
    ).where(F.col("target_table").isNotNull())
    earlier = run.moved_objects(batch_id)
    cand = cand.join(earlier.select("object_id"), "object_id", "left_anti")
    order = [F.col("uploaded_at"), F.col("sequencer"), F.col("object_id")]
    movable = _with_archive_names(cand, clock_literal(clock), order, _keys_in_use(listing, earlier))
    movable, clock_col = _record_manifest(run, movable, clock, batch_id)
    if not run.exists("moves", batch_id):
        if archive is not None:
            archive(movable)
        movable.select("object_id", "bucket", "archive_key").write.mode("overwrite").parquet(
            run.path("moves", batch_id)
        )
    if not run.exists("verdicts", batch_id):
        _verdicts_for(movable, listing, lines, feeds).write.mode("overwrite").parquet(run.path("verdicts", batch_id))
    verdicts = run.spark.read.parquet(run.path("verdicts", batch_id))
    _publish_winners(
        run, listing, lines, movable, verdicts, ["uploaded_at", "sequencer", "object_id"], clock_col, batch_id, feeds
    )
    status = movable.join(verdicts, "object_id", "left").select(
        "object_id",
        "target_table",
        "archive_key",
        F.when(F.col("passed"), F.lit("loaded")).otherwise(F.lit("failed")).alias("outcome"),
        "reason",
    )
    status.write.mode("overwrite").parquet(run.path("status", batch_id))
