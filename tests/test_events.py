"""Notification validation, flattening and routing on bodies made up for the tests."""

import json

import pytest

from stagehand.functions.routing import column_kinds
from stagehand.operators import events as E

ARRIVALS_SCHEMA = "event_id bigint, received_at timestamp_ntz, body string"


def _record(key, bucket="landing", seq="01", time="2021-06-02T08:00:00.000Z"):
    return {"eventTime": time, "s3": {"bucket": {"name": bucket}, "object": {"key": key, "sequencer": seq}}}


def _arrivals(spark, bodies):
    import datetime as dt

    base = dt.datetime(2021, 6, 2, 9)
    return spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)], ARRIVALS_SCHEMA
    )


def test_validation_codes(spark):
    bodies = [
        "{}",
        '{"Records": []}',
        '{"Records": null}',
        '{"Records": [{"x": 1}]}',
        '{"Records": [{"eventTime',
        "[1, 2]",
        json.dumps({"Records": [_record("stage/jobs.csv")]}),
        json.dumps({"Records": [{"s3": {"bucket": {"name": 5}, "object": {"key": "k"}}}]}),
    ]
    got = {r.event_id: (r.status_code, r.record_count) for r in E.event_validation(_arrivals(spark, bodies)).collect()}
    assert got == {
        1: (400, None),
        2: (200, 0),
        3: (500, None),
        4: (500, 1),
        5: (400, None),
        6: (400, None),
        7: (200, 1),
        8: (500, 1),
    }


KEYS = {
    "stage/jobs.csv": ("jobs.csv", "jobs", None),
    "stage/jobsite.v2.csv": ("jobsite.v2.csv", "jobs", None),
    "stage/departments_a.csv": ("departments_a.csv", "departments", None),
    "stage/hired_employees_1.csv": ("hired_employees_1.csv", "hired_employees", None),
    "stage/stage/jobs_b.csv": ("jobs_b.csv", "jobs", None),
    "stage/jobs/x.csv": ("jobs/x.csv", "jobs", None),
    "stage/departments.csv": ("departments.csv", None, "no_feed"),
    "stage/Jobs.csv": ("Jobs.csv", None, "no_feed"),
    "stage/jobs.CSV": ("jobs.CSV", None, "no_feed"),
    "stage/jobs.csv.gz": ("jobs.csv.gz", None, "no_feed"),
    "other/jobs.csv": (None, None, "outside_prefix"),
}


def test_routing(spark):
    body = json.dumps({"Records": [_record(k) for k in KEYS]})
    recs = E.event_records(_arrivals(spark, [body]))
    got = {r.object_key: (r.file_name, r.target_table, r.reason) for r in E.route_files(recs).collect()}
    assert got == KEYS


def test_keys_are_url_decoded(spark):
    body = json.dumps({"Records": [_record("stage/jobs+a.csv"), _record("stage/jobs%2Bb%C3%B1.csv")]})
    got = [r.object_key for r in E.event_records(_arrivals(spark, [body])).orderBy("record_pos").collect()]
    assert got == ["stage/jobs a.csv", "stage/jobs+bñ.csv"]


def test_duplicates_and_latency(spark):
    body = json.dumps({"Records": [_record("stage/jobs.csv", time="2021-06-02T07:00:00Z")]})
    arrivals = _arrivals(spark, [body, body, '{"Records": []}', '{"Records": []}'])
    dup = E.duplicate_deliveries(arrivals).collect()
    assert len(dup) == 1 and dup[0].event_ids == [1, 2] and dup[0].first_event_id == 1
    lat = E.arrival_latency_by_day(arrivals).collect()[0]
    assert lat.n_records == 2 and lat.max_latency_s == 7260.0 and lat.n_late == 2


def test_column_kinds_follow_names():
    kinds = column_kinds(("id", "Start_DateTime", "hire_datetime", "name", "job_id"), ("id", "job_id"))
    assert kinds == (
        ("id", "bigint"),
        ("Start_DateTime", "timestamp"),
        ("hire_datetime", "timestamp"),
        ("name", "string"),
        ("job_id", "bigint"),
    )
