"""Mixing sources to target weights along a curriculum that changes during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.llm.tables import SPACE, WORD, read_corpus
from stagehand.session import materialise

# Weights are dealt to the sources in order of their names.  The ramp says how
# a source's share moves: 1 grows from nothing to twice its mean, -1 the reverse.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
ROWS_PER_SLICE = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], ramps: tuple[float, ...], repeats: int) -> DataFrame:
    """Adds weight, ramp and target to one row per source (source, source_size).

    Targets share the total size by weight, none above ``repeats`` times its
    source's size.  A source is capped exactly when the share left for it, after
    those with a smaller size per weight took their caps, exceeds its cap.  In
    that order the capped sources come first, so one running sum finds them.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")),
            "ramp": F.element_at(F.array(*map(F.lit, ramps)), (place + 1).cast("int")),
        }
    ).withColumn("cap", F.col("source_size") * float(repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(onwards)).withColumn(
        "free", F.col("level") * F.col("weight") < F.col("cap")
    )
    level = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return table.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))).drop(
        "cap", "level", "free"
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    ramps: tuple[float, ...] = RAMPS,
    repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Places documents on the training axis so that sources meet their weights.

    ``docs`` has doc_id, source, size (words) and any other columns.  Returns
    these and source_size, target, pass (from 0), taken and position, with one
    row per document and pass over its source, range-sorted by position.
    Columns of ``docs`` with these names are replaced.

    A source's weight changes linearly in time t from 0 to 1 as
    ``1 + ramp * (2t - 1)``; its integral is the share of the target demanded
    by t.  Documents queue in an order drawn from their ids, pass after pass,
    until the target is met, and the middle of each one's place in the queue is
    inverted through that integral to give its position.  The last document is
    taken in part.  Documents of size 0 or
    NULL appear once and are taken as nothing.  Everything is a function of the rows, so
    reruns agree.  Sources are queued in slices of bounded size: one that holds
    most rows is spread over many tasks.
    """
    made = ("source_size", "target", "pass", "taken", "position")
    sized = materialise(docs.drop(*made).withColumn("size", F.coalesce("size", F.lit(0)).cast("bigint")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = materialise(source_targets(sources, weights, ramps, repeats), "mix-sources")

    # The upper bits of the draw choose the slice, so slices follow each other in the order of the draw.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    n_slices = F.ceil(F.col("_rows") / ROWS_PER_SLICE)
    queue = (
        sized.join(sources.select(F.col("source").alias("_s"), "source_size", "target", "_rows", F.col("ramp").alias("_ramp")), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_draw", draw)
        .withColumn("_slice", F.floor(F.shiftrightunsigned("_draw", 32) / F.lit(float(1 << 31)) * n_slices))
    )
    earlier = (Window.unboundedPreceding, -1)
    slices = materialise(
        queue.groupBy(F.col("_s").alias("_t"), F.col("_slice").alias("_u"))
        .agg(F.sum("size").alias("_n"))
        .withColumn("_ahead", F.coalesce(F.sum("_n").over(Window.partitionBy("_t").orderBy("_u").rowsBetween(*earlier)), F.lit(0)))
        .drop("_n"),
        "mix-slices",
    )
    inside = Window.partitionBy("_s", "_slice").orderBy("_draw", "doc_id", "size").rowsBetween(*earlier)
    placed = (
        queue.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(slices, F.col("_s").eqNullSafe(F.col("_t")) & (F.col("_slice") == F.col("_u")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("_begin", F.col("_ahead") + F.col("_inside") + F.col("pass") * F.col("source_size"))
        .withColumn("taken", F.greatest(F.lit(0), F.least("size", F.round("target").cast("bigint") - F.col("_begin"))))
        .where("taken > 0 or pass = 0")
    )
    share = F.least(F.lit(1.0), (F.col("_begin") + F.col("taken") / 2) / F.greatest(F.col("target"), F.lit(1.0)))
    steady = 1 - F.col("_ramp")
    root = F.sqrt(steady * steady + 4 * F.col("_ramp") * share)
    return (
        placed.withColumn("position", F.coalesce(2 * share / F.nullif(steady + root, F.lit(0.0)), F.lit(0.0)))
        .select(*sized.columns, *made)
        .repartitionByRange("position", "doc_id")
        .sortWithinPartitions("position", "doc_id", "pass")
    )


def cut_to_taken(mixed: DataFrame) -> DataFrame:
    """Shortens the text of documents taken in part to the words taken, and drops those not taken."""
    words = F.split("text", rf"(?<={SPACE})(?={WORD})")
    lead = F.when(F.col("text").rlike(rf"^{SPACE}"), 1).otherwise(0)
    part = F.array_join(F.slice(words, F.lit(1), (F.col("taken") + lead).cast("int")), "")
    return mixed.where("taken > 0 or size = 0").withColumn("text", F.when(F.col("taken") < F.col("size"), part).otherwise(F.col("text")))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, over all passes."""
    docs = read_corpus(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (
        mix_sources(docs)
        .groupBy("doc_id", "size", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), F.min("position").alias("first_position"))
    )
