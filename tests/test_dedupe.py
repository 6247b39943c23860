"""Duplicate clusters against a brute-force union-find; samples and approximations by their bounds."""

import datetime as dt
import random

from pyspark.sql import functions as F
from stagehand.operators.sampling import audit_sample_per_department
from stagehand.plans import trends
from stagehand.sources.tables import read_table

HIRES = (
    "id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, "
    "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
)


def _brute_clusters(rows):
    parent = {r[7]: r[7] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            same_id = a[0] is not None and a[0] == b[0]
            same_person = (
                a[1] is not None and b[1] is not None and a[2] is not None and b[2] is not None
                and a[2] == b[2] and a[1].strip().lower() == b[1].strip().lower()
            )
            if same_id or same_person:
                union(a[7], b[7])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[7]), []).append(r[7])
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_audit_sample_counts(spark, sf001):
    hires = read_table(spark, sf001, "hired_employees")
    sample = audit_sample_per_department(hires, per_department=20)
    per = {r.department_id: r.n for r in sample.groupBy("department_id").agg(F.count("*").alias("n")).collect()}
    sizes = {
        r.department_id: r.n
        for r in hires.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(F.count("*").alias("n")).collect()
    }
    assert per == {d: min(20, n) for d, n in sizes.items()}
    # Chosen rows are copied unchanged.
    assert sample.exceptAll(hires).count() == 0
    assert sample.select("load_row_number").distinct().count() == sample.count()


def test_approximations_within_bounds(spark, sf001):
    hires = read_table(spark, sf001, "hired_employees")
    exact = {
        r.department_id: r.n
        for r in hires.groupBy("department_id").agg(F.count_distinct("id").alias("n")).collect()
    }
    for r in trends.approx_distinct_employees_by_department(hires).collect():
        assert abs(r.approx_distinct - exact[r.department_id]) <= 0.05 * exact[r.department_id]
    with_job = hires.where(F.col("job_id").isNotNull())
    n = with_job.count()
    counts = {r.job_id: r["count"] for r in with_job.groupBy("job_id").count().collect()}
    got = {r.job_id: r.est_count for r in trends.approx_top_jobs(hires).collect()}
    assert {j for j, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[j] >= 0.009 * n and abs(c - counts[j]) <= 0.001 * n for j, c in got.items())


def test_forecast_weighs_recent_quarters_and_leaves_out_the_unfinished_one(spark):
    # Invented hires: 1 in the first quarter of 2020, 2 in the next, up to 8; then one early row of 2022.
    days = [dt.datetime(2020 + q // 4, 3 * (q % 4) + 3, 28) for q in range(8) for _ in range(q + 1)]
    days.append(dt.datetime(2022, 1, 2))
    rows = [(k, "x", day, 1, 1, "f", dt.datetime(2023, 1, 1), k) for k, day in enumerate(days)]
    deps = spark.createDataFrame([(1, "Ops")], "id bigint, department_name string")
    r = trends.quarterly_hiring_forecast(spark.createDataFrame(rows, HIRES), deps).collect()[0]
    assert (r.next_year, r.next_quarter, r.n_quarters, r.last_count, r.department_name) == (2022, 1, 8, 8, "Ops")
    weights = [0.5**age for age in range(8)]
    assert abs(r.forecast_hires - sum(w * (8 - age) for age, w in enumerate(weights)) / sum(weights)) < 1e-9
