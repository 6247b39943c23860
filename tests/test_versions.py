"""What changes over many loads: history, withdrawal, clean tables, the curated table, load impact; and multi-line records."""

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stagehand.functions.routing import DEFAULT_FEEDS, feed_for
from stagehand.operators.inference import infer_file_columns
from stagehand.operators.multiline import load_multiline_files, multiline_records
from stagehand.plans import impact
from stagehand.plans.clean import REJECTED, publish_clean_tables
from stagehand.plans.history import employee_history
from stagehand.plans.impact import load_impact
from stagehand.plans.ingest import LoadRun, ingest_batch
from stagehand.plans.reports import hires_by_quarter
from stagehand.plans.withdrawal import current_files, withdraw_files
from stagehand.session import materialise
from stagehand.sinks.curated import SCHEMA, CuratedTable
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import STAGE_SCHEMAS, read_stage
from stagehand.streaming.curated import REPORT, update_report
from tests.test_ingest import CLOCK, _arrivals, _landing, _stage_folder

RANDOM = random.Random(9)
DAY = dt.datetime(2021, 1, 1)


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_history_equals_a_loop_over_statements(spark):
    rows = [
        (RANDOM.choice([None, *range(12)]), RANDOM.choice("ab") if RANDOM.random() < 0.9 else None, DAY, RANDOM.randint(1, 2), 1, o, n, DAY + dt.timedelta(days=o // 2))
        for o in range(40)
        for n in range(15)
    ]
    schema = "id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, object_id bigint, record_number bigint, uploaded_at timestamp_ntz"
    said = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[7], r[5], r[6])):
        said.setdefault(r[0], {})[r[7]] = (r[1:5], r[5])
    want = set()
    for i, states in said.items():
        versions, before = [], None
        for at, (values, source) in states.items():
            if values != before:
                versions.append((at, values, source))
            before = values
        ends = [v[0] for v in versions[1:]] + [None]
        want |= {(i, at, end, *values, source) for (at, values, source), end in zip(versions, ends, strict=True)}
    assert {tuple(r) for r in employee_history(spark.createDataFrame(rows, schema)).collect()} == want


def test_multiline_records_equal_the_csv_module_at_any_block_size(spark):
    cells = ["1", "", "plain", '"quoted"', '"a, b"', '"say ""hi"""', '"one\ntwo"', '"\n\n"', '"x\r\ny"', '"""\n"', 'in"side', '"glued"on', '"é\n,"']
    files = ["\n".join(",".join(RANDOM.choices(cells, k=RANDOM.randint(1, 5))) if RANDOM.random() < 0.9 else "" for _ in range(60)) for _ in range(6)]
    files += ['a,b\n"never closed\nc,d', "﻿1,2\r\n3,4\r\n"]
    rows = [(k, n, bytearray(line)) for k, text in enumerate(files) for n, line in enumerate(text.encode().split(b"\n"))]
    lines = spark.createDataFrame(rows, "object_id bigint, line_pos bigint, line binary")
    objects = lines.select("object_id", F.lit("jobs").alias("target_table")).distinct()
    want = {k: [r for r in csv.reader(io.StringIO(t.removeprefix("﻿"), newline="")) if r] for k, t in enumerate(files)}
    want[6] = []
    for block in (4, 1 << 18):
        got = {k: [] for k in want}
        for r in multiline_records(lines, objects, block).orderBy("object_id", "record_number").collect():
            got[r.object_id].append(r.fields)
            assert r.record_number == len(got[r.object_id]) and r.line_pos <= r.last_line_pos
        assert got == want


def test_multiline_feed_loads_what_others_reject(spark):
    listing, lines = _landing(spark, [(1, "stage/jobs_a.csv", b'1,"Chief\r\ncook"\n2,Clerk', DAY), (2, "stage/jobs_b.csv", b'x,"a\nb"', DAY)])
    got = load_multiline_files(listing, lines, feed_for("jobs"), DEFAULT_FEEDS).orderBy("record_number").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, "Chief\r\ncook", 0, 1), (2, 2, "Clerk", 2, 2)]


@pytest.fixture(scope="module")
def loads(spark):
    """Six deliveries of jobs files, one of which fails, loaded as one batch."""
    contents = [b"1,a\n2,b\n2,c", b"2,c\n3,d\n,none", b"x,broken", b"1,a\n2,c", b"", b"3,d\n1,A\n2,c\n4,e"]
    listing, lines = _landing(spark, [(k, f"stage/jobs_{k}.csv", c, DAY) for k, c in enumerate(contents)])
    arrivals = _arrivals(spark, [[(f"stage/jobs_{k}.csv", f"{k:04X}")] for k in range(len(contents))])
    stage = _stage_folder(spark, [(1, "a"), (9, "old")])

    def load():
        run = LoadRun(spark, _fresh("versions"), stage)
        ingest_batch(run, arrivals, listing, lines, CLOCK)
        return run

    return load, stage, listing, lines


def test_load_impact_equals_comparing_neighbours(spark, loads):
    load, stage, listing, lines = loads
    got = load_impact(load(), read_stage(spark, stage), listing, lines).orderBy("object_id").collect()
    states = [{1: "a", 9: "old"}, {1: "a", 2: "c"}, {2: "c", 3: "d"}, {1: "a", 2: "c"}, {}, {3: "d", 1: "A", 2: "c", 4: "e"}]
    sizes, objects = [2, 3, 3, 2, 0, 4], [None, 0, 1, 3, 4, 5]
    want = []
    for k in range(1, 6):
        old, new = states[k - 1], states[k]
        both = old.keys() & new.keys()
        changed = sum(old[i] != new[i] for i in both)
        want.append((objects[k], objects[k - 1], sizes[k - 1], sizes[k], len(new.keys() - old), len(old.keys() - new), changed, len(both) - changed))
    assert [tuple(r)[3:] for r in got] == want


def test_load_impact_writes_a_row_per_load_not_per_id(spark, loads, monkeypatch):
    load, stage, listing, lines = loads
    written = []

    def spied(df, *args, **kwargs):
        written.append(materialise(df, *args, **kwargs))
        return written[-1]

    monkeypatch.setattr(impact, "materialise", spied)
    load_impact(load(), read_stage(spark, stage), listing, lines)
    # The three stage tables as given, where they have rows, and five loads.
    assert written and all(table.count() <= 8 for table in written)
    assert not any({"id", "state"} & set(table.columns) for table in written)


def test_withdrawing_together_or_one_by_one_is_the_same(spark, loads):
    load, _, listing, lines = loads
    results = []
    for steps in ([[5, 3]], [[3], [5], [5]], [[0, 1, 3, 4, 5]]):
        run = load()
        for objects in steps:
            withdraw_files(run, listing, lines, spark.createDataFrame([(k,) for k in objects], "object_id bigint"))
        results.append((sorted(map(tuple, run.table("jobs").select("id", "job_name", "load_row_number").collect()), key=repr), current_files(run).select("object_id").collect()))
    assert results[0] == results[1] and results[0][0] == [] and results[0][1][0][0] == 4
    assert results[2] == ([(1, "a", 1), (9, "old", 2)], [])


def test_clean_tables_switch_together(spark):
    def table(name, rows):
        return spark.createDataFrame([(*r, "f.csv", DAY, k + 1) for k, r in enumerate(rows)], STAGE_SCHEMAS[name])

    tables = {
        "departments": table("departments", [(1, "a"), (1, "b"), (None, "c"), (1, None), (2**31, "x" * 256)]),
        "jobs": table("jobs", [(1, "a")]),
        "hired_employees": table("hired_employees", [(1, "n", DAY, 7, 7), (2, None, DAY, 2**40, 1)]),
    }
    store = SnapshotStore(spark, _fresh("clean"))
    got = publish_clean_tables(store, tables).where("table_name = 'departments'").orderBy("load_row_number").collect()
    assert [r.reasons for r in got] == [["superseded"], [], ["required_null"], ["required_null"], ["int32_range", "max_length"]]
    assert [r.accepted for r in got] == [False, True, False, False, False]
    assert store.read("departments").collect() == tables["departments"].where("load_row_number = 2").collect()
    assert store.read(REJECTED).count() == 5
    # A run that stops before its commit has written files, but no table has changed.
    store._write("jobs", tables["jobs"].limit(0), 1)
    assert store.read("jobs").count() == 1


def _updates(spark, rows):
    """rows: (id, department_id, upload day, record)."""
    return spark.createDataFrame([(i, "n", DAY, d, 1, None if at is None else DAY + dt.timedelta(days=at), at, n) for i, d, at, n in rows], SCHEMA)


def test_curated_report_is_the_same_in_any_order(spark):
    dims = [spark.createDataFrame([(k, f"name {k}", "f.csv", DAY, k) for k in (1, 2, 3)], STAGE_SCHEMAS[t]) for t in ("departments", "jobs")]
    start = _updates(spark, [(i, 1, None, i) for i in range(20)])
    files = [_updates(spark, [(i, RANDOM.choice([1, 2, 3]), at, i) for i in RANDOM.sample(range(25), 8)]) for at in range(3)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 1]):
        table, store = CuratedTable(spark, _fresh("curated"), 8), SnapshotStore(spark, _fresh("report"))
        for batch, rows in enumerate([start, *(files[k] for k in order)]):
            update_report(table, store, rows, *dims, min(batch, 3))
        report = sorted(map(tuple, store.read(REPORT).collect()))
        assert report == sorted(map(tuple, hires_by_quarter(table.read(), *dims).collect()))
        results.append((report, sorted(map(tuple, table.read().collect()))))
    assert results[0] == results[1]
    before = table.files()
    table.merge(_updates(spark, [(3, 2, 9, 1), (4, 2, -5, 1)]), 9)
    assert sum(before[b] != path for b, path in table.files().items()) == 1  # an old update touches nothing
    table.merge(_updates(spark, [(3, 2, 9, 1)]), 10)
    assert table.read().count() == len(results[0][1])


def test_first_merge_writes_the_rows_once(spark):
    root = _fresh("curated")
    table = CuratedTable(spark, root, 4)
    assert table.merge(_updates(spark, []), 0).count() == table.read().count() == 0
    start = [(1, 1, None, 1), (1, 2, None, 2), (None, 1, None, 3), (2, 1, None, 4), (2, 1, None, 4)]
    for _ in range(2):  # a repeated batch returns the same changes
        changed = table.merge(_updates(spark, start), 1)
        assert sorted((r.old, r.new.id, r.new.department_id) for r in changed.collect()) == [(None, 1, 2), (None, 2, 1)]
    assert not os.path.exists(f"{root}/changes")
    later = table.merge(_updates(spark, [(2, 3, 0, 1), (3, 3, 0, 2)]), 2)
    assert {(r.old and r.old.department_id, r.new.id) for r in later.collect()} == {(1, 2), (None, 3)}
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]


def test_inferred_columns(spark):
    contents = [b"code,price,when\n1,2.5,2021-01-01 10:00:00\n2,3,2021-01-01T10:00:00Z,x", b"a,b\nc,d", b'1,"open\n2"', b"5,NA\n7.0,", b"name\n\n1"]
    listing, lines = _landing(spark, [(k, f"any/{k}", c, DAY) for k, c in enumerate(contents)])
    got = {(r.object_id, r.column_pos): tuple(r)[2:] for r in infer_file_columns(listing, lines).collect()}
    assert got == {
        (0, 1): (True, "code", "bigint", 2, 0), (0, 2): (True, "price", "double", 2, 0), (0, 3): (True, "when", "timestamp", 2, 0), (0, 4): (True, None, "string", 1, 1),
        (1, 1): (False, None, "string", 2, 0), (1, 2): (False, None, "string", 2, 0),
        (3, 1): (False, None, "bigint", 2, 0), (3, 2): (False, None, None, 0, 2),
        (4, 1): (True, "name", "bigint", 1, 0),
    }
