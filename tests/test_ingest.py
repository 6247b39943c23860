"""Load sequences on small landed objects: winners, failures, replays and archive keys."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stagehand.functions.routing import DEFAULT_FEEDS, Feed, column_kinds
from stagehand.operators import content
from stagehand.plans import ingest as I
from stagehand.plans.landing import ingested, curated_hires_upsert, dimension_snapshot_diff, passing_hire_rows
from stagehand.sinks.history import append_once

LISTING = "object_id bigint, bucket string, object_key string, sequencer string, uploaded_at timestamp_ntz"
CLOCK = dt.datetime(2025, 1, 31, 13, 4, 5)


def _stage_folder(spark, jobs_rows):
    """A stage folder holding a current jobs table (departments and hires left empty)."""
    folder = tempfile.mkdtemp(prefix="stage-")
    ts = dt.datetime(2021, 1, 1)
    lineage = "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
    spark.createDataFrame(
        [(i, n, "jobs_old.csv", ts, k + 1) for k, (i, n) in enumerate(jobs_rows)], f"id bigint, job_name string, {lineage}"
    ).write.parquet(f"{folder}/jobs.parquet")
    spark.createDataFrame([], f"id bigint, department_name string, {lineage}").write.parquet(
        f"{folder}/departments.parquet"
    )
    spark.createDataFrame(
        [],
        f"id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, {lineage}",
    ).write.parquet(f"{folder}/hired_employees.parquet")
    return folder


def _landing(spark, objects):
    """objects: list of (object_id, key, content, uploaded_at)."""
    listing = spark.createDataFrame(
        [(oid, "landing", key, f"{oid:04X}", up) for oid, key, _, up in objects], LISTING
    )
    rows = [
        (oid, pos, bytearray(line))
        for oid, _, content, _ in objects
        for pos, line in enumerate(content.split(b"\n"))
    ]
    lines = spark.createDataFrame(rows, "object_id bigint, line_pos bigint, line binary")
    return listing, lines


def _arrivals(spark, deliveries):
    """deliveries: list of lists of (key, sequencer); one delivery per list."""
    rows = []
    for i, recs in enumerate(deliveries):
        body = {
            "Records": [
                {"eventTime": "2021-06-02T08:00:00Z", "s3": {"bucket": {"name": "landing"}, "object": {"key": k, "sequencer": s}}}
                for k, s in recs
            ]
        }
        rows.append((i + 1, dt.datetime(2021, 6, 2, 9) + dt.timedelta(hours=i), json.dumps(body)))
    return spark.createDataFrame(rows, "event_id bigint, received_at timestamp_ntz, body string")


def _run(spark, folder):
    return I.LoadRun(spark, tempfile.mkdtemp(prefix="work-"), folder)


def test_last_good_file_wins_and_bad_file_keeps_table(spark):
    folder = _stage_folder(spark, [(1, "Old")])
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(
        spark,
        [
            (1, "stage/jobs_a.csv", b"1,Alpha\n2,Beta", up),
            (2, "stage/jobs_b.csv", b"1,Alpha\n2,Gamma\n3,Delta", up),
            (3, "stage/jobs_c.csv", b"1,Alpha\nabc,Broken", up),
        ],
    )
    # A then B: the table equals B; both archived.
    run = _run(spark, folder)
    arrivals = _arrivals(spark, [[("stage/jobs_a.csv", "0001")], [("stage/jobs_b.csv", "0002")]])
    I.ingest_batch(run, arrivals, listing, lines, CLOCK, 0)
    jobs = run.table("jobs").orderBy("load_row_number").collect()
    assert [(r.id, r.job_name, r.load_row_number) for r in jobs] == [(1, "Alpha", 1), (2, "Gamma", 2), (3, "Delta", 3)]
    assert jobs[0].load_file_name == "jobs_b_20250131-130405.csv"
    assert run.moved_objects().count() == 2
    # B then bad C: the table stays B; C is archived and reported failed.
    run2 = _run(spark, folder)
    arrivals2 = _arrivals(spark, [[("stage/jobs_b.csv", "0002")], [("stage/jobs_c.csv", "0003")]])
    I.ingest_batch(run2, arrivals2, listing, lines, CLOCK, 0)
    assert run2.table("jobs").count() == 3
    status = {r.object_id: (r.outcome, r.event_status) for r in run2.status().collect()}
    assert status == {2: ("loaded", 200), 3: ("failed", 500)}
    # Nothing loads: the seed table stays current.
    run3 = _run(spark, folder)
    I.ingest_batch(run3, _arrivals(spark, [[("stage/jobs_c.csv", "0003")]]), listing, lines, CLOCK, 0)
    assert [r.job_name for r in run3.table("jobs").collect()] == ["Old"]


def test_replay_and_repeated_delivery(spark):
    folder = _stage_folder(spark, [])
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(
        spark,
        [(1, "stage/jobs.csv", b"1,A", up), (2, "stage/jobs.csv", b"1,B\n2,C", up + dt.timedelta(days=1))],
    )
    deliveries = [[("stage/jobs.csv", "0001")], [("stage/jobs.csv", "0001")], [("stage/jobs.csv", "0002")]]
    arrivals = _arrivals(spark, deliveries)
    run = _run(spark, folder)
    I.ingest_batch(run, arrivals, listing, lines, CLOCK, 0)
    first = sorted(tuple(r) for r in run.table("jobs").collect())
    # The same name uploaded twice gives two archive keys in one batch.
    keys = sorted(r.archive_key for r in run.moved_objects().collect())
    assert keys == ["jobs/jobs_20250131-130405.csv", "jobs/jobs_20250131-130405_2.csv"]
    status = sorted((r.event_id, r.outcome) for r in run.status().collect())
    assert status == [(1, "loaded"), (2, "missing"), (3, "loaded")]
    # A replayed batch reuses its manifest and clock and changes nothing.
    I.ingest_batch(run, arrivals, listing, lines, dt.datetime(2030, 1, 1), 0)
    assert sorted(tuple(r) for r in run.table("jobs").collect()) == first
    assert run.moved_objects().count() == 2
    # A later batch finds the objects already moved.
    I.ingest_batch(run, _arrivals(spark, [[("stage/jobs.csv", "0002")]]), listing, lines, CLOCK, 1)
    assert [r.outcome for r in run.status().where(F.col("batch") == 1).collect()] == ["missing"]


def test_drain_orders_by_upload(spark):
    folder = _stage_folder(spark, [])
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(
        spark,
        [
            (1, "stage/jobs_new.csv", b"1,New", up + dt.timedelta(days=2)),
            (2, "stage/jobs_old.csv", b"1,Old", up),
            (3, "other/jobs_x.csv", b"1,Elsewhere", up + dt.timedelta(days=3)),
        ],
    )
    run = _run(spark, folder)
    I.drain_batch(run, listing, lines, CLOCK, 0)
    assert [r.job_name for r in run.table("jobs").collect()] == ["New"]
    assert sorted(r.object_id for r in run.moved_objects().collect()) == [1, 2]


def test_curated_upsert_history_and_diff(spark):
    lineage = "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
    ts = dt.datetime(2021, 1, 1)
    hires = spark.createDataFrame(
        [(1, "a", ts, 1, 1, "f", ts, 1), (2, "b", ts, 1, 1, "f", ts, 2), (1, "a2", ts, 2, 1, "f", ts, 3)],
        f"id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, {lineage}",
    )
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(
        spark,
        [
            (5, "stage/hired_employees_1.csv", b"2,b-new,2021-01-01T00:00:00Z,3,3\n3,c,,,", up),
            (6, "stage/hired_employees_2.csv", b"3,c-late,,,\nx,bad,,,", up + dt.timedelta(days=1)),
        ],
    )
    curated = {r.id: (r.employee_name, r.source, r.source_object_id, r.source_record) for r in curated_hires_upsert(hires, listing, lines).collect()}
    assert curated == {1: ("a2", "stage", None, 3), 2: ("b-new", "landed", 5, 1), 3: ("c", "landed", 5, 2)}
    rows = spark.createDataFrame([(5, up, 1), (5, up, 2)], "object_id bigint, uploaded_at timestamp_ntz, record_number bigint")
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    assert append_once(spark, path, rows).count() == 2
    assert append_once(spark, path, rows).count() == 2
    jobs = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B2"), (3, None)], "id bigint, job_name string")
    cand = spark.createDataFrame([(1, "A"), (2, "B"), (4, "D")], "id bigint, job_name string")
    diff = {r.id: r.change for r in dimension_snapshot_diff(jobs, cand).collect()}
    assert diff == {1: "same", 2: "renamed", 3: "removed", 4: "added"}


def test_hire_files_are_judged_and_typed_from_one_table_of_line_facts(spark, monkeypatch):
    contents = [
        b"\xef\xbb\xbf1,a,2021-01-01T00:00:00Z,1,1\r\n\r\n,no id,,,\n1,a,,,",  # byte order mark, CRs, blank line, no id, repeated id
        b"2,b,,,\nx,bad id,,,",
        b"3,\xff,,,",
        b"",
        b"\n\n4,d",
    ]
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(spark, [(k, f"stage/hired_employees_{k}.csv", c, up) for k, c in enumerate(contents)] + [(9, "stage/jobs_9.csv", b"5,e", up)])
    kept, cut = [], content.cut_lineage
    monkeypatch.setattr(content, "cut_lineage", lambda df: kept.append(df) or cut(df))
    rows = passing_hire_rows(listing, lines).select("object_id", "record_number", "id", "employee_name", "job_id")
    assert sorted(map(tuple, rows.collect())) == [(0, 1, 1, "a", 1), (0, 2, None, "no id", None), (0, 3, 1, "a", None), (4, 1, 4, "d", None)]
    assert len(kept) == 1


def test_out_of_order_loads_match_brute_force(spark, sf001):
    run = ingested(spark, sf001, "out_of_order_test", CLOCK)
    arrivals = spark.read.parquet(f"{sf001}/arrivals.parquet")
    listing = spark.read.parquet(f"{sf001}/landed_objects.parquet")
    got = I.out_of_order_loads(run.status(), arrivals, listing)
    received = {r.event_id: r.received_at for r in arrivals.select("event_id", "received_at").collect()}
    uploaded = {r.object_id: r.uploaded_at for r in listing.select("object_id", "uploaded_at").collect()}
    loaded = [r for r in run.status().collect() if r.outcome == "loaded"]
    loaded.sort(key=lambda r: (received[r.event_id], r.event_id, r.record_pos))
    want, newest = [], {}
    for r in loaded:
        up = uploaded[r.object_id]
        prior = newest.get(r.target_table)
        if prior is not None and up < prior:
            want.append((r.event_id, r.record_pos, r.target_table, r.object_id, up, prior))
        newest[r.target_table] = up if prior is None else max(prior, up)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def _late_loads_brute_force(status, received, uploaded):
    loaded = [r for r in status if r[4] == "loaded"]
    loaded.sort(key=lambda r: (received[r[0]], r[0], r[1]))
    want, newest = [], {}
    for event_id, pos, table, oid, _ in loaded:
        up, prior = uploaded[oid], newest.get(table)
        if prior is not None and up < prior:
            want.append((event_id, pos, table, oid, up, prior))
        newest[table] = up if prior is None else max(prior, up)
    return sorted(want)


def test_out_of_order_loads_small_cases(spark):
    base = dt.datetime(2021, 6, 1)
    rnd = random.Random(5)
    uploaded = {oid: base + dt.timedelta(hours=rnd.randint(0, 30)) for oid in range(1, 80)}
    # Several events share one delivery time, so event_id and record_pos decide the order.
    received = {e: base + dt.timedelta(days=2, minutes=rnd.randint(0, 10)) for e in range(1, 40)}
    status = []
    for e in range(1, 40):
        for pos in range(rnd.randint(1, 3)):
            table = "jobs" if rnd.random() < 0.8 else "departments"
            outcome = rnd.choice(["loaded", "loaded", "loaded", "failed", "missing"])
            status.append((e, pos, table, rnd.randint(1, 79), outcome))
    status_df = spark.createDataFrame(
        status, "event_id bigint, record_pos int, target_table string, object_id bigint, outcome string"
    )
    arrivals = spark.createDataFrame(list(received.items()), "event_id bigint, received_at timestamp_ntz")
    listing = spark.createDataFrame(list(uploaded.items()), "object_id bigint, uploaded_at timestamp_ntz")
    want = _late_loads_brute_force(status, received, uploaded)
    assert want
    got = I.out_of_order_loads(status_df, arrivals, listing)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_event_outcome_documents(spark):
    status = spark.createDataFrame(
        [
            (1, 0, "jobs", 5, "loaded", 500),
            (1, 1, "jobs", 6, "failed", 500),
            (1, 2, None, None, "skipped_no_feed", 500),
            (2, None, None, None, None, 400),
        ],
        "event_id bigint, record_pos int, target_table string, object_id bigint, outcome string, event_status int",
    )

    def rec(key):
        return {"s3": {"bucket": {"name": "landing"}, "object": {"key": key}}}

    body = json.dumps({"Records": [rec("stage/jobs_a.csv"), rec("stage/jobs%20b.csv"), rec("stage/notes.txt")]})
    arrivals = spark.createDataFrame(
        [(1, dt.datetime(2021, 6, 2), body), (2, dt.datetime(2021, 6, 2), "{}")],
        "event_id bigint, received_at timestamp_ntz, body string",
    )
    got = {r.event_id: json.loads(r.outcome_json) for r in I.event_outcomes(status, arrivals).collect()}
    assert got == {
        1: {
            "statusCode": 500,
            "body": {
                "loaded": ["stage/jobs_a.csv"],
                "failed": ["stage/jobs b.csv"],
                "skipped_no_feed": ["stage/notes.txt"],
            },
        },
        2: {"statusCode": 400, "body": {}},
    }


STATUS = "event_id bigint, record_pos int, target_table string, object_id bigint, outcome string, event_status int"


def _brute_superseded(status_rows, listing_rows):
    by_id = {r[0]: r for r in listing_rows}
    out = set()
    for ev, pos, table, oid, outcome, _ in status_rows:
        if outcome != "failed":
            continue
        _, bucket, key, seq, _ = by_id[oid]
        later = [
            by_id[o] for _, _, _, o, oc, _ in status_rows
            if oc == "loaded" and by_id[o][1] == bucket and by_id[o][2] == key and by_id[o][3] > seq
        ]
        if later:
            newest = max(later, key=lambda r: r[3])
            out.add((ev, pos, table, oid, bucket, key, seq, newest[0], newest[3]))
    return out


def test_superseded_failures_match_brute_force(spark):
    # Made-up listing: a key fixed by a later upload, one fixed twice, one loaded
    # before it failed, the same key in another bucket, and a failure that was
    # never loaded again.
    t = dt.datetime(2022, 1, 1)
    listing = [
        (1, "b1", "stage/jobs_a.csv", "01", t),
        (2, "b1", "stage/jobs_a.csv", "02", t),
        (3, "b1", "stage/jobs_c.csv", "01", t),
        (4, "b1", "stage/jobs_c.csv", "02", t),
        (5, "b1", "stage/jobs_c.csv", "03", t),
        (6, "b1", "stage/jobs_b.csv", "01", t),
        (7, "b1", "stage/jobs_b.csv", "02", t),
        (8, "b2", "stage/jobs_a.csv", "01", t),
        (9, "b1", "stage/jobs_d.csv", "01", t),
        (10, "b1", "stage/jobs_d.csv", "02", t),
    ]
    status = [
        (1, 0, "jobs", 1, "failed", 500),
        (2, 0, "jobs", 2, "loaded", 200),
        (3, 0, "jobs", 3, "failed", 500),
        (3, 1, "jobs", 4, "loaded", 500),
        (4, 0, "jobs", 5, "loaded", 200),
        (5, 0, "jobs", 6, "loaded", 200),
        (6, 0, "jobs", 7, "failed", 500),
        (7, 0, "jobs", 8, "failed", 500),
        (8, 0, "jobs", 9, "failed", 500),
        (9, 0, "jobs", 10, "missing", 500),
        (9, 1, None, None, "skipped_no_feed", 500),
    ]
    got = I.superseded_failures(spark.createDataFrame(status, STATUS), spark.createDataFrame(listing, LISTING))
    rows = {tuple(r) for r in got.collect()}
    assert rows == _brute_superseded(status, listing)
    assert {(r[3], r[7]) for r in rows} == {(1, 2), (3, 5)}


def test_archive_reconcile_finds_each_issue(spark):
    # Made-up listing and moves log: a routed object never moved, one moved
    # twice, a move naming an unlisted object, two objects given one archive
    # key, an unrouted object left alone, and an object moved once as it should.
    t = dt.datetime(2022, 1, 1)
    listing = [
        (1, "b1", "stage/jobs_a.csv", "01", t),
        (2, "b1", "stage/jobs_b.csv", "01", t),
        (3, "b1", "stage/jobs_c.csv", "01", t),
        (4, "b1", "stage/jobs_c.csv", "02", t),
        (5, "b1", "stage/notes.txt", "01", t),
        (6, "b1", "stage/jobs_d.csv", "01", t),
        (7, "b1", "other/jobs_e.csv", "01", t),
    ]
    moves = [
        (2, "b1", "jobs/jobs_b_20220101-000000.csv"),
        (2, "b1", "jobs/jobs_b_20220102-000000.csv"),
        (3, "b1", "jobs/jobs_c_20220101-000000.csv"),
        (4, "b1", "jobs/jobs_c_20220101-000000.csv"),
        (6, "b1", "jobs/jobs_d_20220101-000000.csv"),
        (99, "b1", "jobs/jobs_z_20220101-000000.csv"),
    ]
    got = I.archive_reconcile(
        spark.createDataFrame(listing, LISTING),
        spark.createDataFrame(moves, "object_id bigint, bucket string, archive_key string"),
    )
    rows = {(r.object_id, r.issue, r.times_moved) for r in got.collect()}
    assert rows == {
        (1, "never_moved", 0),
        (2, "moved_more_than_once", 2),
        (3, "shared_archive_key", 1),
        (4, "shared_archive_key", 1),
        (99, "not_listed", 1),
    }


def test_table_freshness_against_brute_force(spark):
    # Made-up deliveries: jobs loads then fails twice, departments only fails,
    # and hires load last in the same event as a failure of an earlier record.
    t = dt.datetime(2022, 3, 1, 8, 0, 0)
    arrivals = [(e, t + dt.timedelta(minutes=10 * e, microseconds=250 * e), "{}") for e in range(1, 7)]
    status = [
        (1, 0, "jobs", 1, "loaded", 200),
        (2, 0, "jobs", 2, "loaded", 200),
        (3, 0, "jobs", 3, "failed", 500),
        (4, 0, "jobs", 4, "missing", 500),
        (4, 1, "departments", 5, "failed", 500),
        (5, 0, "hired_employees", 6, "failed", 500),
        (5, 1, "hired_employees", 7, "loaded", 500),
        (6, 0, None, None, "skipped_no_feed", 200),
    ]
    got = {
        r.target_table: r
        for r in I.table_freshness(
            spark.createDataFrame(status, STATUS),
            spark.createDataFrame(arrivals, "event_id bigint, received_at timestamp_ntz, body string"),
        ).collect()
    }
    at = {e: ts for e, ts, _ in arrivals}
    for table in ("jobs", "departments", "hired_employees"):
        recs = sorted((at[e], e, p, o) for e, p, tt, _, o, _ in status if tt == table)
        loaded = [r for r in recs if r[3] == "loaded"]
        last = loaded[-1] if loaded else None
        since = [r for r in recs if last is None or r[:3] > last[:3]]
        row = got[table]
        assert row.newest_notified_at == recs[-1][0]
        assert row.records_since_load == len(since)
        assert row.failed_since_load == sum(r[3] in ("failed", "missing") for r in since)
        if last is None:
            assert row.last_loaded_at is None and row.lag_seconds is None
        else:
            assert row.last_loaded_at == last[0] and row.last_loaded_event_id == last[1]
            assert row.lag_seconds == pytest.approx((recs[-1][0] - last[0]).total_seconds())
    assert set(got) == {"jobs", "departments", "hired_employees"}


def test_half_written_manifest_is_written_again(spark):
    folder = _stage_folder(spark, [])
    listing, lines = _landing(spark, [(1, "stage/jobs_a.csv", b"1,Alpha", dt.datetime(2021, 6, 1))])
    run = _run(spark, folder)
    os.makedirs(f"{run.path('manifests', 0)}/_temporary/0")
    I.ingest_batch(run, _arrivals(spark, [[("stage/jobs_a.csv", "0001")]]), listing, lines, CLOCK, 0)
    assert [r.job_name for r in run.table("jobs").collect()] == ["Alpha"]


def test_batches_with_one_clock_archive_under_different_keys(spark):
    folder = _stage_folder(spark, [])
    up = dt.datetime(2021, 6, 1)
    listing, lines = _landing(spark, [(1, "stage/jobs_a.csv", b"1,A", up), (2, "stage/jobs_a.csv", b"1,B", up)])
    run = _run(spark, folder)
    for batch, sequencer in enumerate(("0001", "0002")):
        I.ingest_batch(run, _arrivals(spark, [[("stage/jobs_a.csv", sequencer)]]), listing, lines, CLOCK, batch)
    keys = sorted(r.archive_key for r in run.moved_objects().collect())
    assert keys == ["jobs/jobs_a_20250131-130405.csv", "jobs/jobs_a_20250131-130405_2.csv"]


def test_further_feed_with_header_row_loads_from_its_entry_alone(spark):
    feed = Feed("contractors", r"^contractors_.*\.csv$", True, column_kinds(("code", "full_name"), ("code",)))
    up = dt.datetime(2021, 6, 1)
    files = [(1, "stage/contractors_a.csv", b"code,full_name\n7,Ann\n8,Bo", up), (2, "stage/jobs_a.csv", b"1,A", up)]
    listing, lines = _landing(spark, files)
    run = _run(spark, _stage_folder(spark, []))
    I.drain_batch(run, listing, lines, CLOCK, 0, (*DEFAULT_FEEDS, feed))
    rows = run.table("contractors").orderBy("load_row_number").collect()
    assert [(r.code, r.full_name, r.load_row_number) for r in rows] == [(7, "Ann", 1), (8, "Bo", 2)]
    assert run.table("jobs").count() == 1
