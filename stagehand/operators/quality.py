"""Data-quality operators for the stage tables' declared constraints.

The stage tables are declared with a primary key on ``id``, NOT NULL columns,
255-character text and 32-bit integers, but loading replaces the tables
without enforcing any of it.  These operators report violations as
DataFrames; nothing is removed or blocked.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.calendar import DEFAULT_CLOCK, clock_literal
from stagehand.sources.tables import STAGE_TABLES, read_stage

# The declared (DDL) constraints of the three stage tables.
REQUIRED_COLUMNS = {
    "departments": ("id", "department_name", "load_file_name", "load_row_number"),
    "jobs": ("id", "job_name", "load_file_name", "load_row_number"),
    "hired_employees": (
        "id",
        "employee_name",
        "hire_datetime",
        "department_id",
        "job_id",
        "load_file_name",
        "load_row_number",
    ),
}
TEXT_COLUMNS = {
    "departments": ("department_name", "load_file_name"),
    "jobs": ("job_name", "load_file_name"),
    "hired_employees": ("employee_name", "load_file_name"),
}
INT32_COLUMNS = {
    "departments": ("id", "load_row_number"),
    "jobs": ("id", "load_row_number"),
    "hired_employees": ("id", "department_id", "job_id", "load_row_number"),
}
MAX_TEXT_LENGTH = 255
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# Reference columns of the fact table and the dimension each points to.
REFERENCES = (("department_id", "departments"), ("job_id", "jobs"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flag_rows(df: DataFrame, table: str, flags: list[tuple[str, str, object]]) -> DataFrame:
    """One row per (row, column, rule) whose flag holds, in a single pass over ``df``."""
    structs = [
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in flags
    ]
    return (
        df.select("load_row_number", F.explode(F.array_compact(F.array(*structs))).alias("_v"))
        .select(
            F.lit(table).alias("table_name"),
            "load_row_number",
            F.col("_v.column_name").alias("column_name"),
            F.col("_v.rule").alias("rule"),
        )
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that are NULL or present more than once, with their row numbers ascending."""
    frames = []
    for name in STAGE_TABLES:
        t = tables[name]
        # Count first (a fixed-width hash aggregate), then gather row numbers
        # only for the violating ids instead of building a list for every id.
        bad = (
            t.groupBy("id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("id").isNull() | (F.col("_n") > 1))
            .select(F.col("id").alias("_bad_id"))
        )
        grouped = (
            t.join(bad, t["id"].eqNullSafe(F.col("_bad_id")), "left_semi")
            .groupBy("id")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.array_sort(F.collect_list("load_row_number")).alias("row_numbers"),
            )
        )
        frames.append(grouped.select(F.lit(name).alias("table_name"), "id", "n_rows", "row_numbers"))
    return _union(frames)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and required column holding NULL."""
    frames = []
    for name in STAGE_TABLES:
        flags = [(c, "required_null", F.col(c).isNull()) for c in REQUIRED_COLUMNS[name]]
        frames.append(_flag_rows(tables[name], name, flags).drop("rule"))
    return _union(frames)


def domain_flags(name: str) -> list[tuple[str, str, object]]:
    flags = [(c, "max_length", F.length(c) > MAX_TEXT_LENGTH) for c in TEXT_COLUMNS[name]]
    flags += [
        (c, "int32_range", (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX))
        for c in INT32_COLUMNS[name]
    ]
    return flags


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Text over 255 code points and integers outside the 32-bit range, per row and column."""
    return _union([_flag_rows(tables[n], n, domain_flags(n)) for n in STAGE_TABLES])


def orphan_references(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hire rows whose non-NULL department_id or job_id matches no dimension id."""
    dims = {"departments": departments, "jobs": jobs}
    frames = []
    for column, dim in REFERENCES:
        known = dims[dim].where(F.col("id").isNotNull()).select(F.col("id").alias("_k")).distinct()
        frames.append(
            hires.where(F.col(column).isNotNull())
            .join(known, F.col(column) == F.col("_k"), "left_anti")
            .select("load_row_number", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        )
    return _union(frames)


def stage_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating-row counts per table and rule, for rules with at least one violation."""
    frames = []
    for name in STAGE_TABLES:
        df = tables[name]
        dup_ids = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("n"))
            .select(F.lit("pk_duplicate").alias("rule"), "n")
        )
        required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[name]])
        too_long = reduce(lambda a, b: a | b, [F.length(c) > MAX_TEXT_LENGTH for c in TEXT_COLUMNS[name]])
        out_of_range = reduce(
            lambda a, b: a | b,
            [(F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX) for c in INT32_COLUMNS[name]],
        )
        counts = df.agg(
            F.count_if(F.col("id").isNull()).alias("pk_null"),
            F.count_if(F.coalesce(required, F.lit(False))).alias("required_null"),
            F.count_if(F.coalesce(too_long, F.lit(False))).alias("max_length"),
            F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("int32_range"),
        )
        rules = ["pk_null", "required_null", "max_length", "int32_range"]
        per_rule = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in rules])
            ).alias("_r")
        ).select("_r.rule", "_r.n")
        frames.append(per_rule.unionByName(dup_ids).select(F.lit(name).alias("table_name"), "rule", "n"))
    orphans = orphan_references(tables["hired_employees"], tables["departments"], tables["jobs"])
    frames.append(
        orphans.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit("hired_employees").alias("table_name"),
            F.concat(F.lit("orphan_"), F.regexp_replace("column_name", "_id$", "")).alias("rule"),
            "n",
        )
    )
    return (
        _union(frames)
        .where(F.col("n") > 0)
        .select("table_name", "rule", F.col("n").cast("bigint").alias("n_rows"))
    )


def snapshot_lineage_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether each stage table holds one loaded file numbered 1..n without gaps or repeats."""
    frames = []
    for name in STAGE_TABLES:
        stats = tables[name].agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("load_file_name").cast("bigint").alias("n_files"),
            F.count_distinct("load_timestamp").cast("bigint").alias("n_load_times"),
            F.min("load_row_number").alias("min_row"),
            F.max("load_row_number").alias("max_row"),
            F.count("load_row_number").alias("_numbered"),
            F.count_distinct("load_row_number").alias("_distinct_rows"),
        )
        consistent = (F.col("n_rows") == 0) | (
            (F.col("n_files") == 1)
            & (F.col("n_load_times") == 1)
            & (F.col("_numbered") == F.col("n_rows"))
            & (F.col("_distinct_rows") == F.col("n_rows"))
            & (F.col("min_row") == 1)
            & (F.col("max_row") == F.col("n_rows"))
        )
        frames.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_files",
                "n_load_times",
                "min_row",
                "max_row",
                consistent.alias("consistent"),
            )
        )
    return _union(frames)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count, exact distinct count and text lengths of every stage column.

    Distinct values are counted by unpivoting to (column, value) pairs that are
    deduplicated map-side before the shuffle, so a column with one repeated
    value costs almost nothing and no column needs its own pass.
    """
    frames = []
    for name in STAGE_TABLES:
        df = tables[name]
        fields = df.schema.fields
        n_rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
        simple = df.agg(
            *[F.count_if(F.col(f.name).isNull()).alias(f"null_{f.name}") for f in fields],
            *[
                F.min(F.length(f.name)).alias(f"minlen_{f.name}")
                for f in fields
                if f.dataType.typeName() == "string"
            ],
            *[
                F.max(F.length(f.name)).alias(f"maxlen_{f.name}")
                for f in fields
                if f.dataType.typeName() == "string"
            ],
        )
        per_column = simple.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f"null_{f.name}").cast("bigint").alias("n_null"),
                            (
                                F.col(f"minlen_{f.name}")
                                if f.dataType.typeName() == "string"
                                else F.lit(None)
                            ).cast("int").alias("min_length"),
                            (
                                F.col(f"maxlen_{f.name}")
                                if f.dataType.typeName() == "string"
                                else F.lit(None)
                            ).cast("int").alias("max_length"),
                        )
                        for f in fields
                    ]
                )
            ).alias("_c")
        ).select("_c.*")
        # Values keep their exact text: binary-collated strings, and other types
        # rendered losslessly as text for the (column, value) pairs.
        pairs = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f.name).cast("string").alias("value"),
                        )
                        for f in fields
                    ]
                )
            ).alias("_p")
        ).select("_p.column_name", "_p.value")
        distinct = (
            pairs.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        )
        frames.append(
            per_column.join(distinct, "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                n_rows.cast("bigint").alias("n_rows"),
                "n_null",
                F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                "min_length",
                "max_length",
            )
        )
    return _union(frames)


def duplicate_dimension_names(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension names that coincide after trimming outer white space and lower-casing."""
    frames = []
    for table, df, column in (
        ("departments", departments, "department_name"),
        ("jobs", jobs, "job_name"),
    ):
        normalized = F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))
        frames.append(
            df.where(F.col(column).isNotNull())
            .groupBy(normalized.alias("normalized_name"))
            .agg(
                F.array_sort(F.collect_set("id")).alias("ids"),
                F.array_sort(F.collect_set(column)).alias("names"),
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            )
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table).alias("table_name"), "normalized_name", "ids", "names", "n_rows")
        )
    return _union(frames)


def apply_defaults(rows: DataFrame, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Fill ``load_timestamp`` for rows inserted without it, as the column default does.

    A missing column is added with the clock; a column that is present is left
    as it is, explicit NULLs included.
    """
    if "load_timestamp" in rows.columns:
        return rows
    return rows.withColumn("load_timestamp", clock_literal(clock))


def run_check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(read_stage(spark, folder))


def run_check_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_required(read_stage(spark, folder))


def run_check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return check_domains(read_stage(spark, folder))


def run_stage_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return stage_quality_report(read_stage(spark, folder))


def run_snapshot_lineage_check(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_lineage_check(read_stage(spark, folder))


def run_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_stage(spark, folder))


def run_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return orphan_references(t["hired_employees"], t["departments"], t["jobs"])


def run_duplicate_dimension_names(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return duplicate_dimension_names(t["departments"], t["jobs"])
