"""Rescuing the sound records of files that failed to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.csvfields import ends_inside_quotes, raw_fields, unquote_fields
from stagehand.functions.routing import DEFAULT_FEEDS, Feed
from stagehand.operators.content import BOM, lines_after, object_verdicts, record_checks, routed_objects, typed_values
from stagehand.session import materialise, release

# Columns of the common view of all feeds; every feed has one column of text, its name.
SALVAGED = {"id": "bigint", "name": "string", "hire_datetime": "timestamp_ntz", "department_id": "bigint", "job_id": "bigint"}


def _judged_lines(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    """Each line of the failed files, read from its own start, with the reason why it is no record (NULL: it is one)."""
    failed = object_verdicts(listing, lines, feeds, routed_objects(listing, feeds)).where("not passed").select("object_id", "target_table")
    failed = materialise(failed, "failed-files")
    chosen = lines.join(failed.select("object_id"), "object_id", "left_semi")
    first = chosen.groupBy("object_id").agg(F.min("line_pos").alias("_first"))
    mark = (F.col("line_pos") == F.col("_first")) & (F.substring("line", 1, 3) == F.unhex(F.lit(BOM)))
    text = F.when(mark, F.expr("substring(line, 4)")).otherwise(F.col("line"))
    text = F.when(F.substring(text, -1, 1) == F.unhex(F.lit("0D")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    read = chosen.join(failed.join(first, "object_id"), "object_id").withColumn("_t", text.cast("string")).withColumn("_raw", raw_fields("_t"))
    read = read.select(
        "object_id",
        "line_pos",
        "target_table",
        "line",
        (F.length(text) == 0).alias("blank"),
        F.is_valid_utf8("_t").alias("valid"),
        unquote_fields(F.col("_raw")).alias("fields"),
        F.size("_raw").alias("n_fields"),
        ends_inside_quotes(F.col("_raw")).alias("open"),
    )
    read = materialise(read, "failed-lines")
    continued = lines_after(read, read.where("open").select("object_id", "line_pos")).withColumn("_continued", F.lit(True))
    records = read.where("not blank").join(continued, ["object_id", "line_pos"], "left")
    checked = record_checks(records.withColumn("open_quote", F.col("open") | F.col("_continued").isNotNull()), feeds)
    reason = F.when(~F.col("valid"), F.lit("invalid_utf8")).otherwise(F.col("reason"))
    judged = materialise(checked.select("object_id", "line_pos", "target_table", "line", "fields", reason.alias("reason")), "judged-lines")
    release(failed, read)
    return judged


def _common(feed: Feed) -> list[Column]:
    """The feed's columns under the names of SALVAGED."""
    kinds = dict(feed.columns)
    text = next(name for name, kind in feed.columns if kind == "string")
    return [F.col(text if c == "name" else c).alias(c) if c in kinds or c == "name" else F.lit(None).cast(kind).alias(c) for c, kind in SALVAGED.items()]


def salvage_failed_files(listing: DataFrame, lines: DataFrame, work: str, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Every line of the files that failed to load, with its values if it is a sound record, else the reason.

    A line is judged alone, but a line after one that ends inside a quoted field
    belongs to that broken record.  Under ``work``, ``rescued/<table>`` gets the
    typed records of each feed with their places, and ``broken`` the other lines,
    byte for byte, to be corrected.  A file made of an object's rescued lines loads.
    """
    judged = _judged_lines(listing, lines, feeds)
    judged.where("reason is not null").select("object_id", "line_pos", "target_table", "reason", "line").write.parquet(f"{work}/broken")
    place = ["object_id", "line_pos", F.col("target_table"), F.lit(None).cast("string").alias("reason")]
    out = lines.sparkSession.read.parquet(f"{work}/broken").select(
        "object_id", "line_pos", "target_table", "reason", *(F.lit(None).cast(kind).alias(c) for c, kind in SALVAGED.items())
    )
    for feed in feeds:
        path = f"{work}/rescued/{feed.table}"
        sound = judged.where((F.col("target_table") == feed.table) & F.col("reason").isNull())
        sound.select("object_id", "line_pos", *typed_values(feed)).write.parquet(path)
        rescued = lines.sparkSession.read.parquet(path).withColumn("target_table", F.lit(feed.table))
        out = out.unionByName(rescued.select(*place, *_common(feed)))
    release(judged)
    return out
