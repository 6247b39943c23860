"""Erasing people from the hire table and from every hire file that is kept.

An erasure writes the hire table without their rows and new content for the
files that name them.  Other files are not touched.  One commit switches to all
of it, so a run that stops before leaves the table and every file as they were.
The versions from before the switch stay in place for readers that still use
them; delete them, and the original files, when the retention period allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.csvfields import ends_inside_quotes, first_field, integer_value, raw_fields
from stagehand.functions.routing import DEFAULT_FEEDS, Feed
from stagehand.operators.content import BOM, lines_after, routed_objects
from stagehand.session import materialise, release
from stagehand.sinks.snapshots import SnapshotStore

HIRES = "hired_employees"
# Objects with new content, that content, and what each erasure removed.
REWRITTEN, CONTENT, LOG = "rewritten_objects", "rewritten_lines", "erased"
_PLACE = ["object_id", "line_pos"]


def _all_batches(store: SnapshotStore, table: str) -> DataFrame | None:
    """What every committed erasure wrote to ``table``, with its number as ``erasure``."""
    paths = [r["path"] for r in store.commits(table).select("path").distinct().collect()]  # one per erasure
    return store.spark.read.parquet(*paths) if paths else None


def current_lines(store: SnapshotStore, lines: DataFrame) -> DataFrame:
    """The landed ``lines`` as they are after all erasures of ``store``."""
    rewritten = _all_batches(store, REWRITTEN)
    if rewritten is None:
        return lines.select(*_PLACE, "line")
    newest = rewritten.groupBy("object_id").agg(F.max("erasure").alias("erasure"))
    content = _all_batches(store, CONTENT).join(newest, ["object_id", "erasure"], "left_semi")
    return lines.join(newest, "object_id", "left_anti").select(*_PLACE, "line").unionByName(content.select(*_PLACE, "line"))


def lines_naming(listing: DataFrame, lines: DataFrame, ids: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Places of the lines in hire files that hold a record of ``ids(id)``.

    Each line is judged by its own first field, also in files that cannot be
    loaded.  If such a line ends inside a quoted field, the rest of the record is
    on the next line, which is named too.  A byte order mark is passed over on
    every line, so erasing the lines before it changes nothing for a line.
    """
    files = routed_objects(listing, feeds).where(F.col("target_table") == HIRES)
    mark = F.substring("line", 1, 3) == F.unhex(F.lit(BOM))
    text = F.when(mark, F.expr("substring(line, 4)")).otherwise(F.col("line")).cast("string")
    text = F.regexp_replace(text, r"\r\z", "")
    read = lines.join(files, "object_id", "left_semi").select(*_PLACE, "line", integer_value(first_field(text)).alias("id"))
    named = read.join(ids.select("id"), "id", "left_semi").select(*_PLACE, ends_inside_quotes(raw_fields(text)).alias("open"))
    named = materialise(named, "named-lines")
    return named.select(*_PLACE).unionByName(lines_after(lines, named.where("open"))).distinct()


def erase_employees(
    store: SnapshotStore, listing: DataFrame, lines: DataFrame, ids: DataFrame, batch_id: int, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> DataFrame:
    """Erase the employees ``ids(id)`` and return the log: source, object_id and position of all that went.

    ``store`` holds the hire table and, from the first erasure on, the new
    content of files; read that with ``current_lines``.  The log names rows by
    their place only.  An erasure that is repeated under its own ``batch_id``
    returns its log again; under a new one it finds nothing left to erase.
    """
    if not store.committed_batch(LOG, batch_id):
        hires, lines = store.read(HIRES), current_lines(store, lines)
        rows = hires.join(ids.select("id"), "id", "left_semi").select(F.lit("stage").alias("source"), F.lit(None).cast("bigint").alias("object_id"), F.col("load_row_number").alias("position"))
        named = lines_naming(listing, lines, ids, feeds).select(F.lit("landed").alias("source"), "object_id", F.col("line_pos").alias("position"))
        log = materialise(rows.distinct().unionByName(named), "erased")
        gone = log.where("source = 'landed'").select("object_id", F.col("position").alias("line_pos"))
        erasure = F.lit(batch_id).cast("bigint").alias("erasure")
        objects = gone.select("object_id").distinct()
        left = lines.join(objects, "object_id", "left_semi").join(gone, _PLACE, "left_anti")
        store.publish_together(
            {
                HIRES: hires.join(ids.select("id"), "id", "left_anti").select(*hires.columns),
                REWRITTEN: objects.select("object_id", erasure),
                CONTENT: left.select(*_PLACE, "line", erasure),
                LOG: log,
            },
            batch_id,
        )
        release(log)
    return store.read_batch(LOG, batch_id)
