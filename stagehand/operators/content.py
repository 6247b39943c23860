"""Landed object content: byte checks, record numbering, CSV records and typing.

An object's content is its ``landed_lines`` rows (object_id, line_pos, line)
in ascending ``line_pos`` order, joined by LF.  Everything here works line by
line on executors.  Per-object facts are map-side-combined aggregates, so an
object holding a large share of all lines never lands in one task, and
record numbers are assigned in bounded blocks of positions (see
``number_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.csvfields import (
    ends_inside_quotes,
    integer_ok,
    integer_value,
    missing_to_null,
    raw_fields,
    unquote_fields,
)
from stagehand.functions.routing import DEFAULT_FEEDS, SURPLUS_FIELDS, Feed, route_key
from stagehand.functions.timeparse import iso_to_utc
from stagehand.operators.ordering import neighbour
from stagehand.session import cut_lineage

BOM = "EFBBBF"
# Line positions per numbering block.  A block is numbered by one window task,
# so this bounds the rows any single task sorts, whatever the object size.
POSITIONS_PER_BLOCK = 1 << 18


def _valid_utf8(line: F.Column) -> F.Column:
    return F.is_valid_utf8(line.cast("string"))


def object_stats(lines: DataFrame) -> DataFrame:
    """Per object: line and byte counts, UTF-8 validity, BOM, first and first-bad positions."""
    valid = _valid_utf8(F.col("line"))
    return lines.groupBy("object_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        (F.sum(F.length("line")) + F.count(F.lit(1)) - 1).cast("bigint").alias("n_bytes"),
        F.bool_and(valid).alias("valid_utf8"),
        F.min_by(F.substring("line", 1, 3) == F.unhex(F.lit(BOM)), "line_pos").alias("has_bom"),
        F.min("line_pos").alias("first_pos"),
        F.min(F.when(~valid, F.col("line_pos"))).alias("first_bad_pos"),
    )


def object_utf8_check(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed object: line count, byte count, UTF-8 validity and BOM."""
    stats = object_stats(lines)
    return listing.select("object_id").join(stats, "object_id", "left").select(
        "object_id",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce("valid_utf8", F.lit(True)).alias("valid_utf8"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
    )


def routed_objects(listing: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Listed objects whose key, as listed, routes to a feed: object_id, object_key, target_table."""
    _, table, _ = route_key(F.col("object_key"), feeds)
    return listing.select("object_id", "object_key", table.alias("target_table")).where(
        F.col("target_table").isNotNull()
    )


def content_lines(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Lines of valid UTF-8 objects as text: BOM dropped from the first line, one CR dropped.

    Adds ``blank`` for lines that are empty after that.
    """
    first = stats.where(F.col("valid_utf8")).select("object_id", "first_pos")
    b = F.col("line")
    bom = F.unhex(F.lit(BOM))
    no_bom = F.when(
        (F.col("line_pos") == F.col("first_pos")) & (F.substring(b, 1, 3) == bom),
        F.expr("substring(line, 4)"),
    ).otherwise(b)
    t = lines.join(first, "object_id").withColumn("_b", no_bom)
    no_cr = F.when(
        F.substring("_b", -1, 1) == F.unhex(F.lit("0D")),
        F.expr("substring(_b, 1, length(_b) - 1)"),
    ).otherwise(F.col("_b"))
    return t.select(
        "object_id",
        "line_pos",
        no_cr.cast("string").alias("text"),
    ).withColumn("blank", F.length("text") == 0)


def lines_after(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Places (object_id, line_pos) of the lines right after ``chosen(object_id, line_pos)``, blank ones included."""
    places = lines.join(chosen.select("object_id").distinct(), "object_id", "left_semi").select("object_id", "line_pos").distinct()
    paired = neighbour(places, ["object_id"], ["line_pos"], F.struct("line_pos"), "_next", following=True)
    paired = paired.join(chosen, ["object_id", "line_pos"], "left_semi").where(F.col("_next").isNotNull())
    return paired.select("object_id", F.col("_next.line_pos").alias("line_pos"))


def number_records(text_lines: DataFrame, block: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """Number the non-blank lines of each object 1..n in line order.

    Lines are cut into blocks of ``block`` positions.  Each block is numbered
    by a window over (object, block), and the running count of earlier blocks
    of the same object (a window over one row per block) is added.  No task
    ever holds more than one block, so a hot object is spread over many tasks.
    """
    nb = text_lines.where(~F.col("blank")).withColumn(
        "_blk", F.floor(F.col("line_pos") / F.lit(block))
    )
    counts = nb.groupBy("object_id", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("object_id").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "object_id", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    local = F.row_number().over(Window.partitionBy("object_id", "_blk").orderBy("line_pos"))
    return (
        nb.withColumn("_local", local)
        .join(offsets, ["object_id", "_blk"])
        .select(
            "object_id",
            "line_pos",
            (F.col("_local") + F.col("_off")).cast("bigint").alias("record_number"),
            "text",
        )
    )


def block_facts(lines: DataFrame, block: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """One row per (object, block of ``block`` positions), from one aggregate pass over ``lines``.

    Columns: object_id, _blk, _valid (every line is UTF-8), _bad (first
    position of a line that is not), _first (struct of the block's first
    position and whether that line is only a BOM, maybe with a CR) and _n
    (lines that are not blank as stored: empty or a lone CR).  The table is
    small next to the lines and is checkpointed, as several steps read it.
    """
    line = F.col("line")
    bom = F.unhex(F.lit(BOM))
    cr = F.unhex(F.lit("0D"))
    valid = _valid_utf8(line)
    stored_blank = (F.length(line) == 0) | (line == cr)
    bom_only = (line == bom) | (line == F.concat(bom, cr))
    return cut_lineage(
        lines.withColumn("_blk", F.floor(F.col("line_pos") / F.lit(block))).groupBy("object_id", "_blk").agg(
            F.bool_and(valid).alias("_valid"),
            F.min(F.when(~valid, F.col("line_pos"))).alias("_bad"),
            F.min(F.struct(F.col("line_pos").alias("pos"), bom_only.alias("bom_only"))).alias("_first"),
            F.count(F.when(~stored_blank, F.lit(1))).alias("_n"),
        )
    )


def numbered_content(
    lines: DataFrame, block: int = POSITIONS_PER_BLOCK, facts: DataFrame | None = None, objects: DataFrame | None = None
) -> DataFrame:
    """``number_records(content_lines(lines, object_stats(lines)))`` in two passes over ``lines``.

    The first pass is ``block_facts``.  Rolling its rows up per object gives
    each object's validity and first line; an object whose first line is
    only a BOM (and maybe a CR) has one fewer record in that block.  The
    running count of earlier blocks comes from the same small table.  The
    second pass numbers each block's lines by a window over (object, block),
    so no task holds more than one block of a hot object.  ``facts``, when
    given, must be ``block_facts`` of the lines to number; lines of other
    objects are left out.  Other columns of ``objects(object_id, ...)`` come
    along in the small table, so lines are never joined by their object alone.
    Columns: object_id, line_pos, record_number, text, and those of ``objects``.
    """
    line = F.col("line")
    bom = F.unhex(F.lit(BOM))
    cr = F.unhex(F.lit("0D"))
    blk = F.floor(F.col("line_pos") / F.lit(block))
    facts = facts if facts is not None else block_facts(lines, block)
    good = (
        facts.groupBy("object_id")
        .agg(F.bool_and("_valid").alias("_ok"), F.min("_first").alias("_of"))
        .where(F.col("_ok"))
        .select("object_id", F.col("_of.pos").alias("first_pos"), F.col("_of.bom_only").alias("_drop"))
    )
    carried = [c for c in objects.columns if c != "object_id"] if objects is not None else []
    if carried:
        good = good.join(objects, "object_id")
    counts = facts.join(good, "object_id").select(
        "object_id",
        "_blk",
        "first_pos",
        *carried,
        (F.col("_n") - F.when(F.col("_drop") & (F.floor(F.col("first_pos") / F.lit(block)) == F.col("_blk")), 1)
         .otherwise(0)).alias("_n"),
    )
    before = Window.partitionBy("object_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "object_id", "_blk", "first_pos", *carried, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    no_bom = F.when(
        (F.col("line_pos") == F.col("first_pos")) & (F.substring(line, 1, 3) == bom),
        F.expr("substring(line, 4)"),
    ).otherwise(line)
    t = lines.withColumn("_blk", blk).join(offsets, ["object_id", "_blk"]).withColumn("_b", no_bom)
    no_cr = F.when(
        F.substring("_b", -1, 1) == cr,
        F.expr("substring(_b, 1, length(_b) - 1)"),
    ).otherwise(F.col("_b"))
    text = t.select("object_id", "_blk", "_off", "line_pos", *carried, no_cr.cast("string").alias("text")).where(
        F.length("text") > 0
    )
    local = F.row_number().over(Window.partitionBy("object_id", "_blk").orderBy("line_pos"))
    return text.select(
        "object_id",
        "line_pos",
        (local + F.col("_off")).cast("bigint").alias("record_number"),
        "text",
        *carried,
    )


def parsed_records(
    listing: DataFrame,
    lines: DataFrame,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
    objects: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """CSV records of routed, valid-UTF-8 objects.

    ``objects`` (object_id, target_table) chooses the objects and their feed;
    by default every listed object whose key routes.  Columns: object_id,
    target_table, line_pos, record_number, fields (unquoted text),
    n_fields, open_quote (the line ends inside a quoted field).  ``facts``,
    when given, must be ``block_facts`` of the chosen objects' lines.
    """
    chosen = objects if objects is not None else routed_objects(listing, feeds)
    chosen = chosen.select("object_id", "target_table")
    if facts is None:
        facts = block_facts(lines.join(chosen.select("object_id"), "object_id", "left_semi"))
    numbered = numbered_content(lines, facts=facts, objects=chosen)
    if headed := [feed.table for feed in feeds if feed.has_header]:
        # The first record of these feeds' files is a header; numbering starts behind it.
        header = F.col("target_table").isin(headed).cast("bigint")
        numbered = numbered.withColumn("record_number", F.col("record_number") - header).where("record_number > 0")
    return (
        numbered.withColumn("_raw", raw_fields(F.col("text")))
        .select(
            "object_id",
            "target_table",
            "line_pos",
            "record_number",
            unquote_fields(F.col("_raw")).alias("fields"),
            F.size("_raw").alias("n_fields"),
            ends_inside_quotes(F.col("_raw")).alias("open_quote"),
        )
    )


# Why a record does not conform, in the order the checks run.
RECORD_REASONS = ("unterminated_quote", "too_many_fields", "bad_integer", "bad_timestamp")


def _reason_for(feed: Feed) -> F.Column:
    """The first reason, in column order, that a record of ``feed`` with the values ``_v0``, ``_v1``, ... does not conform."""
    checks = [
        F.when(F.col("open_quote"), F.lit("unterminated_quote")),
        F.when(F.col("n_fields") > feed.width + SURPLUS_FIELDS, F.lit("too_many_fields")),
    ]
    for i, (_, kind) in enumerate(feed.columns):
        v = F.col(f"_v{i}")
        if kind == "bigint":
            checks.append(F.when(~integer_ok(v), F.lit("bad_integer")))
        elif kind == "timestamp":
            checks.append(F.when(v.isNotNull() & iso_to_utc(v).isNull(), F.lit("bad_timestamp")))
    return F.coalesce(*checks)


def bound_values(feed: Feed) -> list[F.Column]:
    """The feed's columns as text, bound by position, NA tokens as NULL, short rows padded."""
    return [
        missing_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1))).alias(name)
        for i, (name, _) in enumerate(feed.columns)
    ]


def typed_values(feed: Feed, values: list[F.Column] | None = None) -> list[F.Column]:
    """The feed's columns converted to their declared types (valid records only).

    ``values`` are the columns as text; by default they are taken from the fields.
    """
    out = []
    for (name, kind), v in zip(feed.columns, values or bound_values(feed), strict=True):
        if kind == "bigint":
            out.append(integer_value(v).alias(name))
        elif kind == "timestamp":
            out.append(iso_to_utc(v).alias(name))
        else:
            out.append(v.alias(name))
    return out


def record_checks(records: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Adds ``reason``: why a record fails its feed's rules, NULL when it conforms.

    Values are taken from the fields in a step of their own.  Written out in
    every rule of every feed, they make an expression too large to compile.
    """
    values = {f"_v{i}": missing_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1))) for i in range(max(len(feed.columns) for feed in feeds))}
    reason = F.lit(None).cast("string")
    for feed in reversed(feeds):
        reason = F.when(F.col("target_table") == feed.table, _reason_for(feed)).otherwise(reason)
    return records.withColumns(values).withColumn("reason", reason).drop(*values)


def object_verdicts(
    listing: DataFrame,
    lines: DataFrame,
    feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
    objects: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Per chosen object: whether it loads, and the first failure's reason and line.

    Columns: object_id, target_table, passed, reason, bad_line_pos.  Objects
    with invalid UTF-8 fail with 'invalid_utf8' at their first bad line;
    otherwise the first failing record in file order decides.  ``facts``,
    when given, must be ``block_facts`` of the chosen objects' lines.
    """
    chosen = objects if objects is not None else routed_objects(listing, feeds)
    chosen = chosen.select("object_id", "target_table")
    # One per-block aggregate serves both the UTF-8 verdict and record numbering.
    if facts is None:
        facts = block_facts(lines.join(chosen.select("object_id"), "object_id", "left_semi"))
    stats = facts.groupBy("object_id").agg(
        F.bool_and("_valid").alias("valid_utf8"), F.min("_bad").alias("first_bad_pos")
    )
    checked = record_checks(parsed_records(listing, lines, feeds, chosen, facts), feeds)
    # Aggregated over every record rather than filtered first: a filter on
    # ``reason`` would be pushed below the projections and re-parse each
    # line once per column it checks.  Reasons travel as small integer codes
    # so the aggregate stays a fixed-width hash aggregate.
    codes = F.array(*[F.lit(r) for r in RECORD_REASONS])
    bad_at = F.when(F.col("reason").isNotNull(), F.col("line_pos"))
    first_bad = checked.groupBy("object_id").agg(
        F.min(bad_at).alias("_pos"),
        F.min_by(F.array_position(codes, F.col("reason")), bad_at).alias("_code"),
    )
    out = chosen.join(stats.select("object_id", "valid_utf8", "first_bad_pos"), "object_id", "left")
    out = out.join(first_bad, "object_id", "left")
    invalid = F.col("valid_utf8").isNotNull() & ~F.col("valid_utf8")
    decoded = F.coalesce(*[F.when(F.col("_code") == i + 1, F.lit(r)) for i, r in enumerate(RECORD_REASONS)])
    reason = F.when(invalid, F.lit("invalid_utf8")).otherwise(decoded)
    bad_pos = F.when(invalid, F.col("first_bad_pos")).otherwise(F.col("_pos"))
    return out.select(
        "object_id",
        "target_table",
        reason.isNull().alias("passed"),
        reason.alias("reason"),
        bad_pos.alias("bad_line_pos"),
    )


def typed_records(
    records: DataFrame, feed: Feed, passing: DataFrame | None = None
) -> DataFrame:
    """Typed rows of ``feed``'s records; only objects in ``passing`` when given."""
    r = records.where(F.col("target_table") == feed.table)
    if passing is not None:
        r = r.join(passing.select("object_id"), "object_id", "left_semi")
    # Text values get a step of their own, as in ``record_checks``.
    texts = [value.alias(f"_v{i}") for i, value in enumerate(bound_values(feed))]
    values = [F.col(f"_v{i}") for i in range(len(texts))]
    return r.select("object_id", "record_number", *texts).select("object_id", "record_number", *typed_values(feed, values))


def _hash_sorted_lines(batches):
    """SHA-256 of each object's content from lines sorted by (object_id, line_pos).

    Objects arrive contiguously, possibly spread over several Arrow batches;
    the digest state is carried across batches, so memory stays bounded by
    one batch however large the object is.
    """
    import hashlib

    import pandas as pd

    current, digest, first = None, None, True
    for pdf in batches:
        ids = pdf["object_id"].to_numpy()
        lines = pdf["line"].to_list()
        out_ids, out_hex = [], []
        for oid, line in zip(ids, lines):
            if oid != current:
                if current is not None:
                    out_ids.append(current)
                    out_hex.append(digest.hexdigest())
                current, digest, first = oid, hashlib.sha256(), True
            if not first:
                digest.update(b"\n")
            digest.update(bytes(line))
            first = False
        if out_ids:
            yield pd.DataFrame({"object_id": out_ids, "content_sha256": out_hex})
    if current is not None:
        yield pd.DataFrame({"object_id": [current], "content_sha256": [digest.hexdigest()]})


def landed_file_fingerprints(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """SHA-256 of each object's content, and the smallest earlier object with the same bytes.

    A digest is inherently sequential over one object's bytes, so each object
    is hashed by one task, streaming its lines in order rather than
    materialising the content.  Objects are spread over tasks by hash.
    """
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = (
        lines.select("object_id", "line_pos", "line")
        .repartition(parts, "object_id")
        .sortWithinPartitions("object_id", "line_pos")
        .mapInPandas(_hash_sorted_lines, "object_id bigint, content_sha256 string")
    )
    empty_sha = F.sha2(F.lit(b"").cast("binary"), 256)
    per_object = listing.select("object_id").join(digests, "object_id", "left").select(
        "object_id", F.coalesce("content_sha256", empty_sha).alias("content_sha256")
    )
    # A map-side-combined minimum per digest, joined back: many objects with
    # the same content (empty files, say) never meet in one task.
    first = per_object.groupBy(F.col("content_sha256").alias("_sha")).agg(F.min("object_id").alias("_first"))
    return per_object.join(first, F.col("content_sha256") == F.col("_sha")).select(
        "object_id",
        "content_sha256",
        F.when(F.col("_first") < F.col("object_id"), F.col("_first")).alias("duplicate_of"),
    )


def daily_load_volume(listing: DataFrame, lines: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Objects, lines and bytes landed per UTC upload day and routed table."""
    _, table, _ = route_key(F.col("object_key"), feeds)
    stats = object_stats(lines).select("object_id", "n_lines", "n_bytes")
    return (
        listing.select("object_id", F.to_date("uploaded_at").alias("upload_date"), table.alias("target_table"))
        .join(stats, "object_id", "left")
        .groupBy("upload_date", "target_table")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_objects"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        )
    )
