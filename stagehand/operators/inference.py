"""Proposing header, names and types for files that no feed knows yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.csvfields import integer_value, missing_to_null
from stagehand.functions.timeparse import iso_to_utc
from stagehand.operators.content import parsed_records

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# From narrow to wide; any text is a string.
TYPES = ("bigint", "double", "timestamp")


def infer_file_columns(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed object and column: has_header, column_name, column_type, n_values, n_missing.

    A column has the first type, in the order bigint, double, timestamp, string,
    that all its values fit, and none if all are missing.  The first record is a
    header if it is all text and other records give some column another type.
    Files that are not UTF-8, or with a line that ends inside quotes, are left out.

    Whether all values fit a type combines across any parts of a file, so each
    task sums up its own lines and no file is gathered.
    """
    records = parsed_records(listing, lines, objects=listing.select("object_id", F.lit("").alias("target_table")))
    first = F.col("record_number") == 1
    cells = records.select("object_id", first.alias("first"), "open_quote", F.posexplode("fields").alias("pos", "text"))
    value = missing_to_null("text")
    fits = {"bigint": integer_value(value).isNotNull(), "double": value.rlike(DECIMAL_TEXT), "timestamp": iso_to_utc(value).isNotNull()}
    cells = cells.select("object_id", "first", "pos", "open_quote", value.alias("value"), *(F.when(value.isNotNull(), f).alias(t) for t, f in fits.items()))
    rest = ~F.col("first")
    columns = cells.groupBy("object_id", "pos").agg(
        F.bool_or("open_quote").alias("open"),
        F.count(F.when(rest, F.col("value"))).alias("n"),
        F.max(F.when(F.col("first"), F.col("value"))).alias("name"),
        F.count_if("first").alias("in_first"),
        F.count("*").alias("n_cells"),
        *(F.bool_and(F.when(rest, F.col(t))).alias(f"rest_{t}") for t in TYPES),
        *(F.bool_and(t).alias(f"all_{t}") for t in TYPES),
    )

    def kind(of: str, n: F.Column) -> F.Column:
        narrow = F.coalesce(*(F.when(F.col(f"{of}_{t}"), F.lit(t)) for t in TYPES), F.lit("string"))
        return F.when(n > 0, narrow)

    # The first record's own cell is text if it has a value that fits nothing narrower.
    own = cells.where("first").groupBy("object_id").agg(F.bool_and(F.col("value").isNotNull() & ~F.greatest(*TYPES)).alias("text_only"))
    whole = columns.withColumn("typed", kind("rest", F.col("n"))).groupBy("object_id").agg(
        F.bool_or("open").alias("open"),
        F.max("n_cells").alias("n_records"),  # every record has a first field
        F.coalesce(F.bool_or(F.col("typed") != "string"), F.lit(False)).alias("typed"),
    )
    whole = whole.join(own, "object_id").where("not open").select("object_id", "n_records", (F.col("text_only") & F.col("typed")).alias("has_header"))
    head = F.col("has_header")
    n_values = F.when(head, F.col("n")).otherwise(F.col("n") + F.col("name").isNotNull().cast("int"))
    return columns.join(whole, "object_id").select(
        "object_id",
        (F.col("pos") + 1).alias("column_pos"),
        "has_header",
        F.when(head, F.col("name")).alias("column_name"),
        F.when(head, kind("rest", F.col("n"))).otherwise(kind("all", n_values)).alias("column_type"),
        n_values.cast("bigint").alias("n_values"),
        (F.col("n_records") - head.cast("int") - n_values).cast("bigint").alias("n_missing"),
    )
