"""CSV records whose quoted fields run over line ends.

Whether a line begins inside quotes depends on all lines before it.  But what a
line does to that state is simple: whatever it was, the line sets it, turns it
over or leaves it.  Such steps combine, so each block of lines is summed up on
its own, and a small table with one row per block hands the state on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.csvfields import ends_inside_quotes, raw_fields, unquote_fields
from stagehand.functions.routing import DEFAULT_FEEDS, Feed
from stagehand.operators.content import BOM, POSITIONS_PER_BLOCK, number_records, object_stats, record_checks, routed_objects, typed_records
from stagehand.session import materialise


def _scanned(rows: DataFrame, keys: list[str], order: str, sets: str, turns: str) -> DataFrame:
    """Adds what the earlier rows of a group do to the state: ``was_set`` (NULL: they leave it) and ``turned``."""
    w = Window.partitionBy(*keys).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_t", F.sum(turns).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_s", F.when(F.col(sets).isNotNull(), F.struct(F.col(sets).alias("to"), F.col("_t").alias("at"))))
    rows = rows.withColumn("_last", F.last("_s", ignorenulls=True).over(before)).withColumn("_b", F.coalesce(F.lag("_t").over(w), F.lit(0)))
    turned = (F.col("_b") - F.coalesce(F.col("_last.at"), F.lit(0))) % 2
    return rows.select(*(c for c in rows.columns if c not in ("_t", "_s", "_last", "_b")), F.col("_last.to").alias("was_set"), turned.alias("turned"), "_t", "_s")


def _state(start: Column) -> Column:
    """Whether a row begins inside quotes, if its group begins with ``start``."""
    return F.coalesce(F.col("was_set"), start) != (F.col("turned") == 1)


def multiline_records(lines: DataFrame, objects: DataFrame, block: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """Records of ``objects(object_id, target_table)``, where quoted fields may hold line breaks.

    A record ends at the first line end outside quotes.  What stands between
    quotes is kept unchanged, blank lines included; other blank lines are no
    records.  Objects that are not UTF-8 or end inside quotes have none.
    Columns are those of parsed records, and last_line_pos.
    """
    chosen = lines.join(objects.select("object_id"), "object_id", "left_semi")
    first = object_stats(chosen).where("valid_utf8").select("object_id", "first_pos")
    mark = (F.col("line_pos") == F.col("first_pos")) & (F.substring("line", 1, 3) == F.unhex(F.lit(BOM)))
    text = F.when(mark, F.expr("substring(line, 4)")).otherwise(F.col("line")).cast("string").alias("text")
    rows = chosen.join(first, "object_id").select("object_id", F.floor(F.col("line_pos") / block).alias("blk"), "line_pos", text)
    outside, inside = (ends_inside_quotes(raw_fields(t)) for t in (F.col("text"), F.concat(F.lit('"'), "text")))
    rows = rows.withColumn("_o", outside).withColumn("_i", inside)
    rows = rows.withColumn("sets", F.when(F.col("_o") == F.col("_i"), F.col("_o"))).withColumn("turns", (F.col("_o") & ~F.col("_i")).cast("int"))
    rows = _scanned(rows.drop("_o", "_i"), ["object_id", "blk"], "line_pos", "sets", "turns")
    rows = materialise(rows, "quoted-lines")

    last = F.max_by("_s", F.when(F.col("_s").isNotNull(), F.col("line_pos")))
    begun = [F.max(F.when(~_state(F.lit(s)), F.col("line_pos"))).alias(f"begun_{k}") for k, s in enumerate((False, True))]
    blocks = rows.groupBy("object_id", "blk").agg(last.alias("_l"), F.max("_t").alias("_n"), *begun)
    odd = (F.col("_n") - F.coalesce(F.col("_l.at"), F.lit(0))) % 2
    sets = F.when(F.col("_l").isNotNull(), F.col("_l.to") != (odd == 1))
    blocks = blocks.withColumn("sets", sets).withColumn("turns", F.when(F.col("_l").isNull(), odd).otherwise(0).cast("int"))
    blocks = _scanned(blocks.drop("_l", "_n"), ["object_id"], "blk", "sets", "turns").withColumn("opens", _state(F.lit(False)))
    ends = F.coalesce(F.col("sets"), F.col("opens") != (F.col("turns") == 1))
    begun = F.when(F.col("opens"), F.col("begun_1")).otherwise(F.col("begun_0"))
    w = Window.partitionBy("object_id").orderBy("blk")
    blocks = blocks.select(
        "object_id",
        "blk",
        "opens",
        F.max(begun).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.last(ends).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("unclosed"),
    )

    rows = rows.join(blocks.where("not unclosed"), ["object_id", "blk"])
    own = F.max(F.when(~_state(F.col("opens")), F.col("line_pos"))).over(Window.partitionBy("object_id", "blk").orderBy("line_pos"))
    parts = rows.select("object_id", "line_pos", "text", F.coalesce(own, "earlier").alias("start"))
    records = parts.groupBy("object_id", "start").agg(F.array_sort(F.collect_list(F.struct("line_pos", "text"))).alias("_p"), F.max("line_pos").alias("end"))
    whole = F.regexp_replace(F.array_join(F.transform("_p", lambda p: p["text"]), "\n"), r"\r\z", "")
    records = records.select("object_id", F.col("start").alias("line_pos"), F.struct(whole.alias("text"), "end").alias("text"))
    numbered = number_records(records.withColumn("blank", F.length("text.text") == 0), block)
    numbered = numbered.join(objects.select("object_id", "target_table"), "object_id").withColumn("_raw", raw_fields(F.col("text.text")))
    return numbered.select(
        "object_id",
        "target_table",
        "line_pos",
        "record_number",
        unquote_fields(F.col("_raw")).alias("fields"),
        F.size("_raw").alias("n_fields"),
        ends_inside_quotes(F.col("_raw")).alias("open_quote"),
        F.col("text.end").alias("last_line_pos"),
    )


def load_multiline_files(listing: DataFrame, lines: DataFrame, feed: Feed, feeds: tuple[Feed, ...] = DEFAULT_FEEDS, block: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """Typed records of the feed's objects, with the lines where each begins and ends; a bad value fails its file."""
    objects = routed_objects(listing, feeds).where(F.col("target_table") == feed.table)
    records = materialise(multiline_records(lines, objects, block), "multiline-records")
    failed = record_checks(records, feeds).groupBy("object_id").agg(F.count("reason").alias("bad")).where("bad > 0")
    good = records.join(failed, "object_id", "left_anti")
    places = good.select("object_id", "record_number", F.col("line_pos").alias("first_line_pos"), "last_line_pos")
    return typed_records(good, feed).join(places, ["object_id", "record_number"])
