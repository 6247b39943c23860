"""Hiring reports over the stage star: hires (fact), departments and jobs (dimensions).

Fact rows are aggregated before they meet a dimension, so only small
aggregates are joined; the dimensions are broadcast after a size check.  The
reports keep the original semantics exactly: grouping happens on raw names,
so same-named departments merge, NULL and unknown jobs share a row, repeated
dimension ids multiply matches, and a NULL hire id adds nothing to a count
but still creates its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.calendar import in_year
from stagehand.functions.labels import en_us_keys, label, name_key, trimmed
from stagehand.operators.ordering import positions
from stagehand.sources.tables import read_stage, read_table

QUARTERS = (1, 2, 3, 4)
DEFAULT_YEAR = 2021


def _quarter_counts() -> list:
    return [
        F.count(F.when(F.quarter("hire_datetime") == q, F.col("id"))).alias(f"q{q}")
        for q in QUARTERS
    ]


def _summed_quarters() -> list:
    return [F.coalesce(F.sum(f"q{q}"), F.lit(0)).cast("bigint").alias(f"q{q}") for q in QUARTERS]


def _department_dim(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("_d_id"), "department_name")


def _job_dim(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("_j_id"), "job_name")


def order_by_labels(df: DataFrame) -> DataFrame:
    """Order report rows by department, then job, in en_US collation."""
    return df.orderBy(*en_us_keys("department"), *en_us_keys("job"))


def hires_by_quarter(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = DEFAULT_YEAR,
    ordered: bool = True,
) -> DataFrame:
    """Hires per department and job in ``year``, one column per UTC quarter.

    Starts from every department row, so departments that hired nobody that
    year keep one ('N/A' job) row of zeros.  Hires with a NULL or unknown
    department are left out.
    """
    pairs = (
        hires.where(in_year("hire_datetime", year))
        .groupBy("department_id", "job_id")
        .agg(*_quarter_counts())
    )
    return quarterly_report(pairs, departments, jobs, ordered)


def quarterly_report(pairs: DataFrame, departments: DataFrame, jobs: DataFrame, ordered: bool = True) -> DataFrame:
    """The report of ``hires_by_quarter`` from counts q1 to q4 per department_id and job_id."""
    joined = _department_dim(departments).join(
        pairs, F.col("_d_id") == F.col("department_id"), "left"
    ).join(_job_dim(jobs), F.col("job_id") == F.col("_j_id"), "left")
    grouped = joined.groupBy("department_name", "job_name").agg(*_summed_quarters())
    out = grouped.select(
        label("department_name").alias("department"),
        label("job_name").alias("job"),
        *[f"q{q}" for q in QUARTERS],
    )
    return order_by_labels(out) if ordered else out


def hires_by_quarter_labels_normalised(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = DEFAULT_YEAR,
    ordered: bool = True,
) -> DataFrame:
    """The quarterly report with names trimmed and case-folded before grouping.

    Department and job names that differ only in padding or letter case
    (' Sales', 'SALES') fall into one row, labelled with the smallest trimmed
    spelling.  Everything else is as in ``hires_by_quarter``: every department
    row takes part, hires with a NULL or unknown department are left out, and
    NULL names show as 'N/A'.
    """
    pairs = (
        hires.where(in_year("hire_datetime", year))
        .groupBy("department_id", "job_id")
        .agg(*_quarter_counts())
    )
    d = departments.select(
        F.col("id").alias("_d_id"), name_key("department_name").alias("_dk"), trimmed("department_name").alias("_dn")
    )
    j = (
        jobs.select(F.col("id").alias("_j_id"), name_key("job_name").alias("_jk"), trimmed("job_name").alias("_jn"))
    )
    joined = d.join(pairs, F.col("_d_id") == F.col("department_id"), "left").join(
        j, F.col("job_id") == F.col("_j_id"), "left"
    )
    grouped = joined.groupBy("_dk", "_jk").agg(
        F.min("_dn").alias("department_name"), F.min("_jn").alias("job_name"), *_summed_quarters()
    )
    out = grouped.select(
        label("department_name").alias("department"),
        label("job_name").alias("job"),
        *[f"q{q}" for q in QUARTERS],
    )
    return order_by_labels(out) if ordered else out


def hires_by_quarter_all_years(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The quarterly report for every year that has a dated hire, with a year column."""
    dated = hires.where(F.col("hire_datetime").isNotNull())
    pairs = dated.groupBy(
        F.year("hire_datetime").alias("_p_year"), "department_id", "job_id"
    ).agg(*_quarter_counts())
    # The set of years is bounded by the calendar; it reaches every department
    # row through a scalar subquery, not a cross join.
    years = dated.agg(F.array_sort(F.collect_set(F.year("hire_datetime")))).scalar()
    dept_years = _department_dim(departments).withColumn("year", F.explode(years))
    joined = dept_years.join(
        pairs,
        (F.col("_d_id") == F.col("department_id")) & (F.col("year") == F.col("_p_year")),
        "left",
    ).join(_job_dim(jobs), F.col("job_id") == F.col("_j_id"), "left")
    grouped = joined.groupBy("year", "department_name", "job_name").agg(*_summed_quarters())
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        label("department_name").alias("department"),
        label("job_name").alias("job"),
        *[f"q{q}" for q in QUARTERS],
    )


def department_groups(
    hires: DataFrame, departments: DataFrame, year: int | None = None
) -> DataFrame:
    """Hire groups by (department_id, department_name) with their non-NULL id count.

    Starts from hires: the NULL department and each unknown id (with a NULL
    name) are groups; departments without hires are not.  ``year`` restricts
    the hires to one calendar year.
    """
    h = hires if year is None else hires.where(in_year("hire_datetime", year))
    counts = h.groupBy("department_id").agg(F.count("id").alias("_n"))
    d = _department_dim(departments)
    joined = counts.join(d, F.col("department_id") == F.col("_d_id"), "left")
    return joined.groupBy("department_id", "department_name").agg(
        F.sum("_n").cast("bigint").alias("total_count")
    )


def _above_mean(groups: DataFrame) -> DataFrame:
    stats = groups.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n_groups"),
        F.sum("total_count").cast("decimal(38,0)").alias("total"),
    )
    n_groups = stats.select("n_groups").scalar()
    total = stats.select("total").scalar()
    # count > total / n, compared exactly in integers.
    return groups.where(F.col("total_count").cast("decimal(38,0)") * n_groups > total)


def departments_above_mean(
    hires: DataFrame, departments: DataFrame, year: int | None = None, ordered: bool = True
) -> DataFrame:
    """Departments whose hire count exceeds the plain mean over all hire groups.

    ``year=None`` counts every year and NULL dates; a year restricts both the
    counts and the mean to that year.  Ordered by count, descending.
    """
    out = _above_mean(department_groups(hires, departments, year)).select(
        "department_id", "department_name", "total_count"
    )
    if ordered:
        out = out.orderBy(
            F.desc("total_count"),
            F.asc_nulls_last("department_id"),
            F.asc_nulls_last("department_name"),
        )
    return out


def departments_above_mean_per_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-the-mean list for every year with a dated hire, each year on its own."""
    dated = hires.where(F.col("hire_datetime").isNotNull())
    counts = dated.groupBy(F.year("hire_datetime").alias("year"), "department_id").agg(
        F.count("id").alias("_n")
    )
    d = _department_dim(departments)
    groups = (
        counts.join(d, F.col("department_id") == F.col("_d_id"), "left")
        .groupBy("year", "department_id", "department_name")
        .agg(F.sum("_n").cast("bigint").alias("total_count"))
    )
    stats = groups.groupBy("year").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_groups"),
        F.sum("total_count").cast("decimal(38,0)").alias("_total"),
    )
    kept = groups.join(stats, "year").where(
        F.col("total_count").cast("decimal(38,0)") * F.col("_groups") > F.col("_total")
    )
    return kept.select(
        F.col("year").cast("int").alias("year"), "department_id", "department_name", "total_count"
    )


def departments_hire_mean(
    hires: DataFrame, departments: DataFrame, year: int | None = None
) -> DataFrame:
    """Group count, total and mean hire count the above-the-mean report compares against."""
    groups = department_groups(hires, departments, year)
    return groups.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
        F.coalesce(F.sum("total_count"), F.lit(0)).cast("bigint").alias("total_hires"),
    ).select(
        "n_groups",
        "total_hires",
        F.when(
            F.col("n_groups") > 0, F.col("total_hires").cast("double") / F.col("n_groups")
        ).alias("mean_count"),
    )


def hires_in_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hire rows of one UTC calendar year with their year and quarter."""
    return hires.where(in_year("hire_datetime", year)).select(
        "id",
        "employee_name",
        "hire_datetime",
        "department_id",
        "job_id",
        "load_file_name",
        "load_timestamp",
        "load_row_number",
        F.year("hire_datetime").cast("int").alias("hire_year"),
        F.quarter("hire_datetime").cast("int").alias("hire_quarter"),
    )


def departments_with_hires(
    hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Every department row with each of its hires in ``year``, or once with none.

    Written as an inner join against the broadcast departments plus the
    departments with no hire that year, so the fact side is never shuffled
    and a hot department cannot skew a join.
    """
    e = hires.where(in_year("hire_datetime", year)).select(
        F.col("load_row_number").alias("hire_row"),
        F.col("id").alias("hire_id"),
        "job_id",
        "hire_datetime",
        F.col("department_id").alias("_e_dept"),
    )
    d = departments.select(
        F.col("load_row_number").alias("department_row"),
        F.col("id").alias("department_id"),
        "department_name",
    )
    matched = e.join(d, F.col("_e_dept") == F.col("department_id"), "inner")
    hiring = e.where(F.col("_e_dept").isNotNull()).select("_e_dept").distinct()
    idle = d.join(hiring, F.col("department_id") == F.col("_e_dept"), "left_anti")
    cols = ["department_row", "department_id", "department_name", "hire_row", "hire_id", "job_id", "hire_datetime"]
    idle_rows = idle.select(
        "department_row",
        "department_id",
        "department_name",
        F.lit(None).cast("bigint").alias("hire_row"),
        F.lit(None).cast("bigint").alias("hire_id"),
        F.lit(None).cast("bigint").alias("job_id"),
        F.lit(None).cast("timestamp_ntz").alias("hire_datetime"),
    )
    return matched.select(*cols).unionByName(idle_rows)


def hires_with_job(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire row with each jobs row its job_id matches, or once with none."""
    j = (
        jobs.select(F.col("load_row_number").alias("job_row"), F.col("id").alias("_j_id"), "job_name")
    )
    return hires.select(
        F.col("load_row_number").alias("hire_row"), F.col("id").alias("hire_id"), "job_id"
    ).join(j, F.col("job_id") == F.col("_j_id"), "left").select(
        "hire_row", "hire_id", "job_id", "job_row", "job_name"
    )


def hires_with_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Every hire row with each departments row its department_id matches, or once with none."""
    d = (
        departments.select(
            F.col("load_row_number").alias("department_row"),
            F.col("id").alias("_d_id"),
            "department_name",
        )
    )
    return hires.select(
        F.col("load_row_number").alias("hire_row"), F.col("id").alias("hire_id"), "department_id"
    ).join(d, F.col("department_id") == F.col("_d_id"), "left").select(
        "hire_row", "hire_id", "department_id", "department_row", "department_name"
    )


def hires_enriched(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with their department and job rows attached (left lookups, both broadcast)."""
    d = (
        departments.select(
            F.col("load_row_number").alias("department_row"),
            F.col("id").alias("_d_id"),
            "department_name",
        )
    )
    j = (
        jobs.select(F.col("load_row_number").alias("job_row"), F.col("id").alias("_j_id"), "job_name")
    )
    return (
        hires.select(
            F.col("load_row_number").alias("hire_row"),
            "id",
            "employee_name",
            "hire_datetime",
            "department_id",
            "job_id",
        )
        .join(d, F.col("department_id") == F.col("_d_id"), "left")
        .join(j, F.col("job_id") == F.col("_j_id"), "left")
        .select(
            "hire_row",
            "id",
            "employee_name",
            "hire_datetime",
            "department_id",
            "department_row",
            "department_name",
            "job_id",
            "job_row",
            "job_name",
        )
    )


def sorted_by_label(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The quarterly report with each row's 1-based position in en_US label order."""
    report = hires_by_quarter(hires, departments, jobs, year, ordered=False)
    return positions(report, [], [*en_us_keys("department"), *en_us_keys("job")])


def sorted_by_count(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The all-years above-the-mean list with each row's position by descending count."""
    report = departments_above_mean(hires, departments, None, ordered=False)
    order = [F.desc("total_count"), F.asc_nulls_last("department_id"), F.asc_nulls_last("department_name")]
    return positions(report, [], order)


def hires_rollup(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hires of one year by department and job labels, with department subtotals and a total.

    level 0 is a (department, job) cell, 1 a department subtotal, 2 the grand
    total.  Labels are grouped after labelling, so NULL and 'N/A' merge.
    """
    pairs = (
        hires.where(in_year("hire_datetime", year))
        .groupBy("department_id", "job_id")
        .agg(F.count("id").alias("_n"))
    )
    d = _department_dim(departments)
    labelled = (
        pairs.join(d, F.col("department_id") == F.col("_d_id"), "left")
        .join(_job_dim(jobs), F.col("job_id") == F.col("_j_id"), "left")
        .select(
            label("department_name").alias("department"), label("job_name").alias("job"), "_n"
        )
    )
    n_hires = F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_hires")
    level = (F.grouping("department") + F.grouping("job")).cast("int")
    cells = labelled.rollup("department", "job").agg(level.alias("level"), n_hires).where("level < 2")
    # A year without hires has a total as well, of 0.
    none = F.lit(None).cast("string")
    total = labelled.agg(n_hires).select(none.alias("department"), none.alias("job"), F.lit(2).alias("level"), "n_hires")
    return cells.select("department", "job", "level", "n_hires").unionByName(total)


# ---------------------------------------------------------------------------
# Entry points taking (spark, folder of tables).


def run_hires_by_quarter(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_by_quarter(t["hired_employees"], t["departments"], t["jobs"], year)


def run_hires_by_quarter_labels_normalised(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_by_quarter_labels_normalised(t["hired_employees"], t["departments"], t["jobs"], year)


def run_hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_by_quarter_all_years(t["hired_employees"], t["departments"], t["jobs"])


def run_departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return departments_above_mean(t["hired_employees"], t["departments"], None)


def run_departments_above_mean_in_year(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    t = read_stage(spark, folder)
    return departments_above_mean(t["hired_employees"], t["departments"], year)


def run_departments_above_mean_per_year(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return departments_above_mean_per_year(t["hired_employees"], t["departments"])


def run_departments_hire_mean(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    t = read_stage(spark, folder)
    return departments_hire_mean(t["hired_employees"], t["departments"], year)


def run_hires_in_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return hires_in_year(read_table(spark, folder, "hired_employees"), year)


def run_departments_with_hires(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    t = read_stage(spark, folder)
    return departments_with_hires(t["hired_employees"], t["departments"], year)


def run_hires_with_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_with_job(t["hired_employees"], t["jobs"])


def run_hires_with_department(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_with_department(t["hired_employees"], t["departments"])


def run_hires_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_enriched(t["hired_employees"], t["departments"], t["jobs"])


def run_sorted_by_label(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return sorted_by_label(t["hired_employees"], t["departments"], t["jobs"])


def run_sorted_by_count(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stage(spark, folder)
    return sorted_by_count(t["hired_employees"], t["departments"])


def run_hires_rollup(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = read_stage(spark, folder)
    return hires_rollup(t["hired_employees"], t["departments"], t["jobs"], year)
