"""Trend reports over hire rows: per-period counts, ranks, shares and forecasts.

Each report first reduces the fact table with a partially aggregated group-by
(map-side combine absorbs a hot department), and only then applies windows,
whose partitions hold one row per period or per job, never per hire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.sources.tables import read_stage, read_table


def _dated() -> F.Column:
    return F.col("hire_datetime").isNotNull()


def hires_by_month_department(hires: DataFrame) -> DataFrame:
    """Hires per UTC calendar month and department id (NULL ids form one group)."""
    return (
        hires.where(_dated())
        .groupBy(F.trunc(F.to_date("hire_datetime"), "month").alias("month"), "department_id")
        .agg(F.count("id").cast("bigint").alias("n_hires"))
    )


def _yearly(hires: DataFrame, dept_required: bool = False) -> DataFrame:
    h = hires.where(_dated())
    if dept_required:
        h = h.where(F.col("department_id").isNotNull())
    return h.groupBy("department_id", F.year("hire_datetime").cast("int").alias("year")).agg(
        F.count("id").cast("bigint").alias("n_hires")
    )


def department_year_over_year(hires: DataFrame) -> DataFrame:
    """Yearly hires per department id with the previous year's count and the change."""
    w = Window.partitionBy("department_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_n = F.lag("n_hires").over(w)
    out = _yearly(hires).select(
        "department_id",
        "year",
        "n_hires",
        F.when(prev_year == F.col("year") - 1, prev_n).otherwise(F.lit(0)).cast("bigint").alias("prev_count"),
    )
    return out.withColumn("change", (F.col("n_hires") - F.col("prev_count")).cast("bigint"))


def department_hiring_rank(hires: DataFrame) -> DataFrame:
    """Departments ranked by hires within each year; ties share a rank, the next skips."""
    w = Window.partitionBy("year").orderBy(F.desc("n_hires"))
    return _yearly(hires, dept_required=True).select(
        "year", "department_id", "n_hires", F.rank().over(w).cast("int").alias("hire_rank")
    )


def department_share_of_hires(hires: DataFrame) -> DataFrame:
    """Each department's share of the year's hires; NULL when the year counts none."""
    total = F.sum("n_hires").over(Window.partitionBy("year"))
    return _yearly(hires).select(
        "year",
        "department_id",
        "n_hires",
        F.when(total > 0, F.col("n_hires") / total).cast("double").alias("share"),
    )


def top_jobs_per_department(hires: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most hired jobs of each department, ties to the smaller job id."""
    pairs = (
        hires.where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("department_id", "job_id")
        .agg(F.count("id").cast("bigint").alias("n_hires"))
    )
    w = Window.partitionBy("department_id").orderBy(F.desc("n_hires"), F.asc("job_id"))
    return (
        pairs.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("department_id", "position", "job_id", "n_hires")
    )


def hires_running_total(hires: DataFrame) -> DataFrame:
    """Daily hires per department with the cumulative total to date."""
    daily = (
        hires.where(_dated() & F.col("department_id").isNotNull())
        .groupBy("department_id", F.to_date("hire_datetime").alias("hire_date"))
        .agg(F.count("id").cast("bigint").alias("n_hires"))
    )
    w = (
        Window.partitionBy("department_id")
        .orderBy("hire_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_total", F.sum("n_hires").over(w).cast("bigint"))


def approx_distinct_employees_by_department(hires: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids per department id.

    A relative standard deviation of 1% keeps every group well within a 5%
    error; the sketch is merged map-side, so a hot department costs nothing.
    """
    return hires.groupBy("department_id").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_distinct")
    )


def approx_top_jobs(hires: DataFrame, support: float = 0.01) -> DataFrame:
    """Jobs holding at least ``support`` of the hire rows that carry a job id.

    Job ids are few, so per-job counts combine map-side into a table the size
    of the job list; the threshold is a scalar subquery over the same counts.
    Counts are exact, which is within any heavy-hitter error bound.
    """
    with_job = hires.where(F.col("job_id").isNotNull())
    counts = with_job.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(support)).select(
        "job_id", F.col("_n").cast("double").alias("est_count")
    )


def quarterly_hiring_forecast(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Next quarter's hires per department: a mean of the last eight quarters that halves in weight going back.

    Hiring levels shift from year to year, so recent quarters count most.  The
    quarter that the data end in is left out, and is the one forecast, unless
    hires reach into its last week; a few early rows would otherwise pass for a
    whole quarter.  Quarters without hires count as 0 from a department's first
    hire on.  A few hires dated years ahead by mistake don't move the end: quarters
    behind a year without hires are left out if they hold under one in a hundred.
    """
    quarter = (F.year("hire_datetime") * 4 + F.quarter("hire_datetime") - 1).cast("long")
    counts = (
        hires.where(_dated() & F.col("department_id").isNotNull())
        .groupBy("department_id", quarter.alias("t"))
        .agg(F.count("id").alias("y"), F.max("hire_datetime").alias("latest"))
    )
    totals = counts.groupBy("t").agg(F.sum("y").alias("n"))  # one row per quarter
    order = Window.orderBy("t")
    rest = F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)) / F.sum("n").over(Window.partitionBy())
    astray = totals.select("t", ((F.col("t") - F.lag("t").over(order) > 4) & (rest < 0.01)).alias("astray"))
    stray = astray.where("astray").agg(F.min("t")).first()[0]
    counts = counts if stray is None else counts.where(F.col("t") < stray)
    end = F.add_months(F.date_trunc("quarter", "latest"), 3)
    last = counts.agg(F.max(F.struct("latest", (F.col("t") - (F.datediff(end, "latest") > 7).cast("int")).alias("t")))["t"]).first()[0]
    last = -1 if last is None else last
    age = last - F.col("t")
    known = F.least(F.lit(8), last - F.min("t") + 1)
    names = departments.where("id is not null").groupBy(F.col("id").alias("department_id")).agg(F.min("department_name").alias("department_name"))
    recent = F.col("y") * F.when(age < 8, F.pow(F.lit(0.5), age)).otherwise(0)
    return (
        counts.where(F.col("t") <= last)
        .groupBy("department_id")
        .agg(
            F.lit((last + 1) // 4).alias("next_year"),
            F.lit((last + 1) % 4 + 1).alias("next_quarter"),
            (last - F.min("t") + 1).alias("n_quarters"),
            F.sum(F.when(F.col("t") == last, F.col("y")).otherwise(0)).alias("last_count"),
            (F.sum(recent) / (2 - F.pow(F.lit(0.5), known - 1))).alias("forecast_hires"),
        )
        .join(names, "department_id", "left")
        .select("department_id", "department_name", "next_year", "next_quarter", "n_quarters", "last_count", "forecast_hires")
    )


def run_hires_by_month_department(spark: SparkSession, folder: str) -> DataFrame:
    return hires_by_month_department(read_table(spark, folder, "hired_employees"))


def run_department_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return department_year_over_year(read_table(spark, folder, "hired_employees"))


def run_department_hiring_rank(spark: SparkSession, folder: str) -> DataFrame:
    return department_hiring_rank(read_table(spark, folder, "hired_employees"))


def run_department_share_of_hires(spark: SparkSession, folder: str) -> DataFrame:
    return department_share_of_hires(read_table(spark, folder, "hired_employees"))


def run_top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return top_jobs_per_department(read_table(spark, folder, "hired_employees"))


def run_hires_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return hires_running_total(read_table(spark, folder, "hired_employees"))


def run_approx_distinct_employees_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_employees_by_department(read_table(spark, folder, "hired_employees"))


def run_approx_top_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_jobs(read_table(spark, folder, "hired_employees"))


def run_quarterly_hiring_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return quarterly_hiring_forecast(t["hired_employees"], t["departments"])
