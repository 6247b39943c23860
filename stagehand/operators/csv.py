"""CSV views of landed objects: records, bound fields, typed rows, audits, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.csvfields import missing_to_null
from stagehand.functions.routing import DEFAULT_FEEDS, Feed, feed_for
from stagehand.functions.timeparse import iso_to_utc
from stagehand.operators.content import (
    bound_values,
    content_lines,
    object_stats,
    object_verdicts,
    parsed_records,
    routed_objects,
    typed_records,
)
from stagehand.session import cut_lineage

HIRES = "hired_employees"


def clean_records(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Records of routed valid-UTF-8 objects with no line ending inside quotes."""
    recs = parsed_records(listing, lines, feeds)
    # An aggregate, not a filter, so the line split is not repeated by pushdown.
    broken = recs.groupBy("object_id").agg(F.bool_or("open_quote").alias("_open")).where(F.col("_open"))
    return recs.join(broken, "object_id", "left_anti")


def csv_records(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """object_id, record_number, fields: unquoted text fields of each record."""
    return clean_records(listing, lines, feeds).select("object_id", "record_number", "fields")


def csv_header_scan(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """As ``csv_records`` with each object's first record (a header) dropped and renumbered."""
    return (
        csv_records(listing, lines, feeds)
        .where(F.col("record_number") > 1)
        .select("object_id", (F.col("record_number") - 1).alias("record_number"), "fields")
    )


def csv_missing_values(
    listing: DataFrame, lines: DataFrame, table: str = HIRES, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> DataFrame:
    """Fields of one feed's objects bound to column names, NA tokens as NULL, short rows padded."""
    feed = feed_for(table, feeds)
    recs = clean_records(listing, lines, feeds).where(F.col("target_table") == table)
    return recs.select("object_id", "record_number", *bound_values(feed))


def csv_typing(
    listing: DataFrame, lines: DataFrame, table: str = HIRES, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> DataFrame:
    """Typed records of the feed's objects that pass every rule; failing objects give nothing."""
    feed = feed_for(table, feeds)
    chosen = routed_objects(listing, feeds).where(F.col("target_table") == table)
    verdicts = object_verdicts(listing, lines, feeds, chosen)
    recs = parsed_records(listing, lines, feeds, chosen)
    return typed_records(recs, feed, verdicts.where(F.col("passed")))


def utc_normalize(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Hire timestamp text, its UTC value, and whether it is a valid timestamp."""
    mv = csv_missing_values(listing, lines, HIRES, feeds)
    utc = iso_to_utc(F.col("hire_datetime"))
    return mv.select(
        "object_id",
        "record_number",
        F.col("hire_datetime").alias("hire_text"),
        utc.alias("hire_utc"),
        (F.col("hire_datetime").isNull() | utc.isNotNull()).alias("valid"),
    )


def file_load_audit(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Per routed, valid, quote-clean object: line, blank, record, ragged and NULL counts, and the verdict."""
    routed = routed_objects(listing, feeds)
    sel = lines.join(routed.select("object_id"), "object_id", "left_semi")
    stats = object_stats(sel)
    text = content_lines(sel, stats)
    line_counts = text.groupBy("object_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("blank")).cast("bigint").alias("n_blank"),
    )
    recs = parsed_records(listing, lines, feeds, routed)
    width = F.lit(None).cast("int")
    nulls = F.lit(None).cast("int")
    for feed in reversed(feeds):
        n = sum(
            F.when(missing_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1))).isNull(), 1).otherwise(0)
            for i in range(feed.width)
        )
        width = F.when(F.col("target_table") == feed.table, F.lit(feed.width)).otherwise(width)
        nulls = F.when(F.col("target_table") == feed.table, n).otherwise(nulls)
    per_obj = recs.groupBy("object_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_if(F.col("n_fields") < width).cast("bigint").alias("n_short"),
        F.count_if(F.col("n_fields") > width).cast("bigint").alias("n_surplus"),
        F.sum(nulls).cast("bigint").alias("n_null"),
        F.bool_or(F.col("open_quote")).alias("_open"),
    )
    verdicts = object_verdicts(listing, lines, feeds, routed).select("object_id", "passed")
    return (
        routed.join(stats.where(F.col("valid_utf8")).select("object_id"), "object_id", "left_semi")
        .join(line_counts, "object_id", "left")
        .join(per_obj, "object_id", "left")
        .where(~F.coalesce(F.col("_open"), F.lit(False)))
        .join(verdicts, "object_id", "left")
        .select(
            "object_id",
            "target_table",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
            F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
            F.coalesce("n_surplus", F.lit(0)).cast("bigint").alias("n_surplus"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
            "passed",
        )
    )


def quarantine_bad_files(
    listing: DataFrame,
    lines: DataFrame,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Routed objects that cannot load, with the first reason and the line where it starts.

    With ``quarantine_path``, the failing objects' lines are written there
    with their reason, partitioned by reason, for later inspection.
    """
    routed = routed_objects(listing, feeds)
    verdicts = object_verdicts(listing, lines, feeds, routed)
    bad = verdicts.where(~F.col("passed")).join(routed.select("object_id", "object_key"), "object_id").select(
        "object_id", "object_key", "target_table", "reason", "bad_line_pos"
    )
    if quarantine_path is not None:
        # One row per failing object: computed once, then used for both outputs.
        bad = cut_lineage(bad)
        (
            lines.join(bad.select("object_id", "object_key", "reason", "bad_line_pos"), "object_id")
            .write.mode("overwrite")
            .partitionBy("reason")
            .parquet(quarantine_path)
        )
    return bad
