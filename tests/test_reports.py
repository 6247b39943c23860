"""Reports against DuckDB SQL on the shared tables, and goldens on a hand-made edge fixture."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stagehand.operators import quality
from stagehand.plans import landing, reports, trends
from tests.helpers import assert_same, library_sql

REPORT_ORACLES = {
    "hires_in_year": reports.run_hires_in_year,
    "departments_with_hires": reports.run_departments_with_hires,
    "hires_with_job": reports.run_hires_with_job,
    "hires_with_department": reports.run_hires_with_department,
    "hires_enriched": reports.run_hires_enriched,
    "hires_rollup": reports.run_hires_rollup,
    "hires_by_month_department": trends.run_hires_by_month_department,
    "department_year_over_year": trends.run_department_year_over_year,
    "department_hiring_rank": trends.run_department_hiring_rank,
    "department_share_of_hires": trends.run_department_share_of_hires,
    "top_jobs_per_department": trends.run_top_jobs_per_department,
    "hires_running_total": trends.run_hires_running_total,
}
QUALITY_ORACLES = {
    "check_primary_key": quality.run_check_primary_key,
    "check_required": quality.run_check_required,
    "check_domains": quality.run_check_domains,
    "stage_quality_report": quality.run_stage_quality_report,
    "snapshot_lineage_check": quality.run_snapshot_lineage_check,
    "orphan_references": quality.run_orphan_references,
    "duplicate_dimension_names": quality.run_duplicate_dimension_names,
    "column_profile": quality.run_column_profile,
    "daily_load_volume": landing.run_daily_load_volume,
    "unrouted_files": landing.run_unrouted_files,
    "object_utf8_check": landing.run_object_utf8_check,
    "landed_file_fingerprints": landing.run_landed_file_fingerprints,
    "event_validation": landing.run_event_validation,
}


@pytest.mark.parametrize("name", sorted(REPORT_ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(REPORT_ORACLES[name](spark, folder), library_sql(f"plans/{name}.sql"), folder)


# A hand-made fixture covering the report semantics; every name and row is
# invented for the test.
DEPARTMENTS = [(1, "Audit"), (2, "Billing"), (3, "Catering"), (4, "Design"), (5, "Audit")]
JOBS = [(1, "Gardener"), (2, "GPS Technician"), (3, "Welder")]
HIRES_UTC = [
    (1, "Emp A", "2021-01-01 00:00:00", 1, 1),
    (2, "Emp B", "2021-04-01 01:30:00", 1, 1),
    (3, "Emp, C", "2021-07-15 09:00:00", 1, 2),
    (4, "Emp D", "2021-12-31 23:59:59", 1, None),
    (5, "Emp E", "2021-10-01 00:00:00", 1, 99),
    (6, None, "2021-02-10 12:00:00", 5, 1),
    (7, "Emp G", "2020-12-31 23:30:00", 2, 3),
    (8, "Emp H", "2022-01-01 00:00:00", 2, 3),
    (9, "Emp I", None, 2, 3),
    (10, "Emp J", "2020-06-01 08:00:00", 2, 1),
    (11, "Emp K", "2021-05-05 10:00:00", None, 1),
    (12, "Emp L", "2021-06-06 10:00:00", None, 2),
    (13, "Emp M", "2021-08-08 10:00:00", None, 3),
    (14, "Emp N", "2021-09-09 10:00:00", 77, 1),
    (None, "Emp O", "2021-04-04 10:00:00", 3, 3),
]


def _edge(spark, departments=DEPARTMENTS):
    lineage = "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
    ts = dt.datetime(2025, 1, 31)
    d = spark.createDataFrame(
        [(i, n, "d.csv", ts, k + 1) for k, (i, n) in enumerate(departments)],
        f"id bigint, department_name string, {lineage}",
    )
    j = spark.createDataFrame(
        [(i, n, "j.csv", ts, k + 1) for k, (i, n) in enumerate(JOBS)], f"id bigint, job_name string, {lineage}"
    )
    h = spark.createDataFrame(
        [(i, n, t, dep, job, "h.csv", ts, k + 1) for k, (i, n, t, dep, job) in enumerate(HIRES_UTC)],
        f"id bigint, employee_name string, hire_text string, department_id bigint, job_id bigint, {lineage}",
    ).withColumn("hire_datetime", F.col("hire_text").cast("timestamp_ntz")).drop("hire_text")
    return h, d, j


def test_quarterly_report_golden(spark):
    h, d, j = _edge(spark)
    rows = [tuple(r) for r in reports.hires_by_quarter(h, d, j, 2021).collect()]
    assert rows == [
        ("Audit", "Gardener", 2, 1, 0, 0),
        ("Audit", "GPS Technician", 0, 0, 1, 0),
        ("Audit", "N/A", 0, 0, 0, 2),
        ("Billing", "N/A", 0, 0, 0, 0),
        ("Catering", "Welder", 0, 0, 0, 0),
        ("Design", "N/A", 0, 0, 0, 0),
    ]


def test_above_mean_goldens(spark):
    h, d, _ = _edge(spark)
    all_years = [tuple(r) for r in reports.departments_above_mean(h, d).collect()]
    assert all_years == [(1, "Audit", 5), (2, "Billing", 4), (None, None, 3)]
    in_2021 = [tuple(r) for r in reports.departments_above_mean(h, d, 2021).collect()]
    assert in_2021 == [(1, "Audit", 5), (None, None, 3)]
    h2, d2, _ = _edge(spark, DEPARTMENTS + [(2, "Billing")])
    doubled = [tuple(r) for r in reports.departments_above_mean(h2, d2).collect()]
    assert doubled == [(2, "Billing", 8), (1, "Audit", 5)]
    mean = reports.departments_hire_mean(h, d).collect()[0]
    assert (mean.n_groups, mean.total_hires) == (6, 14)


def test_label_order_is_locale_aware(spark):
    df = spark.createDataFrame(
        [(n, "x") for n in ["GIS Surveyor", "General Counsel", "N/A", "Nurse", "Mz", "accountant", "Zed"]],
        "department string, job string",
    )
    got = [r.department for r in reports.order_by_labels(df).collect()]
    assert got == ["accountant", "General Counsel", "GIS Surveyor", "Mz", "N/A", "Nurse", "Zed"]


def test_sorted_positions(spark, sf001):
    ranked = reports.run_sorted_by_count(spark, sf001).orderBy("position").collect()
    counts = [r.total_count for r in ranked]
    assert counts == sorted(counts, reverse=True)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    labelled = reports.run_sorted_by_label(spark, sf001)
    assert labelled.count() == reports.run_hires_by_quarter(spark, sf001).count()


def test_year_filter_reaches_scan(spark, sf001):
    plan = reports.run_hires_by_quarter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hire_datetime), GreaterThanOrEqual(hire_datetime" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rollup_levels(spark):
    h, d, j = _edge(spark)
    rows = {(r.department, r.job, r.level): r.n_hires for r in reports.hires_rollup(h, d, j, 2021).collect()}
    assert rows[(None, None, 2)] == 10
    assert rows[("Audit", None, 1)] == 6
    assert rows[("N/A", "Gardener", 0)] == 2


def test_normalised_labels_merge_padding_and_case(spark):
    lineage = "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
    ts = dt.datetime(2025, 1, 31)
    d = spark.createDataFrame(
        [(1, "Sales", "d", ts, 1), (2, " SALES ", "d", ts, 2), (3, "Ops", "d", ts, 3), (4, None, "d", ts, 4)],
        f"id bigint, department_name string, {lineage}",
    )
    j = spark.createDataFrame(
        [(10, "Clerk", "j", ts, 1), (11, "clerk ", "j", ts, 2), (12, "N/A", "j", ts, 3)],
        f"id bigint, job_name string, {lineage}",
    )
    hires = [
        (1, dt.datetime(2021, 1, 5), 1, 10),
        (2, dt.datetime(2021, 4, 5), 2, 11),
        (3, dt.datetime(2021, 7, 5), 2, None),
        (4, dt.datetime(2021, 10, 5), 1, 99),
        (5, dt.datetime(2021, 2, 5), 4, 12),
        (6, dt.datetime(2020, 2, 5), 3, 10),
        (None, dt.datetime(2021, 2, 5), 3, 10),
        (7, dt.datetime(2021, 3, 5), 77, 10),
    ]
    h = spark.createDataFrame(
        [(i, "x", t, dep, job, "h", ts, k + 1) for k, (i, t, dep, job) in enumerate(hires)],
        f"id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, {lineage}",
    )
    rows = {tuple(r) for r in reports.hires_by_quarter_labels_normalised(h, d, j, 2021).collect()}
    assert rows == {
        ("SALES", "Clerk", 1, 1, 0, 0),
        ("SALES", "N/A", 0, 0, 1, 1),
        ("Ops", "Clerk", 0, 0, 0, 0),
        ("N/A", "N/A", 1, 0, 0, 0),
    }


def test_normalised_labels_keep_every_hire(spark, sf001):
    t = reports.read_stage(spark, sf001)
    args = (t["hired_employees"], t["departments"], t["jobs"], 2021)
    sums = [F.sum(f"q{q}") for q in (1, 2, 3, 4)]
    raw = reports.hires_by_quarter(*args, ordered=False)
    merged = reports.hires_by_quarter_labels_normalised(*args, ordered=False)
    assert raw.agg(*sums).collect() == merged.agg(*sums).collect()
    assert merged.count() <= raw.count()


def _odd_rows(folder):
    con = duckdb.connect()
    table = lambda name, columns: con.execute(f"select {columns} from '{folder}/{name}.parquet'").fetchall()
    return table("hired_employees", "id, hire_datetime, department_id, job_id"), table("departments", "id, department_name"), table("jobs", "id, job_name")


def test_above_mean_reports_match_a_plain_count(spark, odd):
    hires, departments, _ = _odd_rows(odd)

    def above(rows):
        groups = Counter(d for i, _, d, _ in rows if i is not None)
        for _, _, d, _ in rows:
            groups.setdefault(d, 0)
        mean = sum(groups.values()) / len(groups)
        return sorted((i, groups[i]) for i in {i for i, _ in departments if i is not None} if groups.get(i, 0) > mean)

    got = reports.run_departments_above_mean(spark, odd).toPandas()
    assert sorted({(r[0], r[-1]) for r in got.itertuples(index=False)}) == above(hires)
    dated = [h for h in hires if h[1] is not None]
    year = reports.run_departments_above_mean_in_year(spark, odd).toPandas()
    assert sorted({(r[0], r[-1]) for r in year.itertuples(index=False)}) == above([h for h in dated if h[1].year == 2021])


def test_quarterly_report_matches_a_plain_count(spark, odd):
    hires, departments, jobs = _odd_rows(odd)
    names, titles = defaultdict(list), defaultdict(list)
    for i, name in departments:
        names[i].append(name or "N/A")
    for i, name in jobs:
        titles[i].append(name or "N/A")
    want = Counter()
    for i, at, d, j in hires:
        if i is not None and at is not None and at.year == 2021 and d in names and d is not None:
            for name in names[d]:
                for title in titles.get(j, ["N/A"]) if j is not None else ["N/A"]:
                    want[name, title, (at.month - 1) // 3] += 1
    got = Counter()
    for row in reports.run_hires_by_quarter(spark, odd).collect():
        for k in range(4):
            got[row[0], row[1], k] += row[2 + k]
    assert +got == want


def test_rollup_of_a_year_without_hires_is_one_total(spark, sf001):
    rows = reports.hires_rollup(*read_stage_tables(spark, sf001), 1990).collect()
    assert [tuple(r) for r in rows] == [(None, None, 2, 0)]


def read_stage_tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("hired_employees", "departments", "jobs")]


def test_one_hire_dated_far_ahead_does_not_spoil_the_forecast(spark):
    schema = "id bigint, hire_datetime timestamp_ntz, department_id bigint"
    rows = [(k, dt.datetime(2020 + k % 2, 1 + k % 12, 28), 1) for k in range(240)]
    names = spark.createDataFrame([(1, "Sales")], "id bigint, department_name string")
    plain = trends.quarterly_hiring_forecast(spark.createDataFrame(rows, schema), names).collect()
    stray = trends.quarterly_hiring_forecast(spark.createDataFrame([*rows, (999, dt.datetime(2099, 1, 1), 1)], schema), names).collect()
    assert plain == stray
