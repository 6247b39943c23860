"""Erasing employees from tables and files, and rescuing records of failed files."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stagehand.operators.csv import csv_typing
from stagehand.operators.salvage import salvage_failed_files
from stagehand.plans.erasure import HIRES, LOG, REWRITTEN, current_lines, erase_employees
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import STAGE_SCHEMAS
from tests.test_ingest import _landing

DAY = dt.datetime(2021, 1, 1)
MARK = b"\xef\xbb\xbf"
# Made-up hire files: several cannot be loaded.
FILES = [
    ("stage/hired_employees_1.csv", MARK + b'7,Ana,2021-01-01T00:00:00Z,1,1\r\n"8",Bo,,1,1\r\n\r\n7.0,Ana,,,\n17,Cy,,,'),
    ("stage/hired_employees_2.csv", b'7,"Ana\n7, Lee",,,\n9,D\xff,,,\n7,\xff,,,\n+7,x,,,\nabc,7,,,'),
    ("stage/hired_employees_3.csv", b"9,E,,,\n"),
    ("stage/hired_employees_4.csv", b"7,all,,,"),
    ("stage/hired_employees_5.csv", b"7,a,,,\n" + MARK + b"7,b,,,\n8,c,,,"),
    ("stage/jobs_1.csv", b"7,Clerk"),
]


@pytest.fixture(scope="module")
def landed(spark):
    return _landing(spark, [(k, key, content, DAY) for k, (key, content) in enumerate(FILES)])


def _store(spark):
    root = tempfile.mkdtemp(prefix="erasure-")
    rows = [(i, "n", DAY, 1, 1, "f.csv", DAY, k + 1) for k, i in enumerate([7, 8, None, 7, 9])]
    spark.createDataFrame(rows, STAGE_SCHEMAS[HIRES]).write.parquet(f"{root}/seed")
    return SnapshotStore(spark, f"{root}/tables", {HIRES: f"{root}/seed"})


def _content(lines):
    rows = lines.orderBy("object_id", "line_pos").collect()
    return {k: b"\n".join(bytes(r.line) for r in rows if r.object_id == k) for k in {r.object_id for r in rows}}


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def test_erasure_takes_every_record_of_a_person_once(spark, landed):
    listing, lines = landed
    store = _store(spark)
    log = erase_employees(store, listing, lines, _ids(spark, 7, None), 0)
    want = [("landed", 0, 0), ("landed", 0, 3), ("landed", 1, 0), ("landed", 1, 1), ("landed", 1, 3), ("landed", 1, 4), ("landed", 3, 0), ("landed", 4, 0), ("landed", 4, 1)]
    assert sorted(map(tuple, log.where("source = 'landed'").collect())) == want
    assert sorted(r.position for r in log.where("source = 'stage'").collect()) == [1, 4]
    assert [r.id for r in store.read(HIRES).orderBy("load_row_number").collect()] == [8, None, 9]
    files = {
        0: b'"8",Bo,,1,1\r\n\r\n17,Cy,,,',
        1: b"9,D\xff,,,\nabc,7,,,",
        2: b"9,E,,,\n",
        4: b"8,c,,,",
        5: b"7,Clerk",
    }
    assert _content(current_lines(store, lines)) == files
    # Again: nothing is left.  The same batch returns its log.
    assert erase_employees(store, listing, lines, _ids(spark, 7), 1).isEmpty()
    assert erase_employees(store, listing, lines, _ids(spark, 7), 0).count() == 11
    # A later erasure rewrites only the files it changes.
    assert erase_employees(store, listing, lines, _ids(spark, 8), 2).count() == 3
    assert sorted(r.object_id for r in store.read_batch(REWRITTEN, 2).collect()) == [0, 4]
    assert _content(current_lines(store, lines)) == {**{k: files[k] for k in (1, 2, 5)}, 0: b"\r\n17,Cy,,,"}


def test_a_stopped_erasure_changes_nothing(spark, landed, monkeypatch):
    listing, lines = landed
    store = _store(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "_commit", stop)
        with pytest.raises(RuntimeError):
            erase_employees(store, listing, lines, _ids(spark, 7), 0)
    assert store.read(HIRES).count() == 5 and _content(current_lines(store, lines)) == _content(lines)
    assert erase_employees(store, listing, lines, _ids(spark, 7), 0).count() == 11
    assert store.committed_batch(LOG, 0)


def test_rescued_lines_make_a_file_that_loads(spark):
    rng = random.Random(4)
    good = [b"1,Ana,2021-01-01T00:00:00+01:00,1,2", b'2,"B, o",,,', b"3.0", b"NA,,2021-05-05 10:00:00,5,6,x,y,z", b"", b"\r", b"4,C\r"]
    bad = {b"abc,x": "bad_integer", b"1,x,junk,z": "bad_timestamp", b'5,"open': "unterminated_quote", b"6,\xff": "invalid_utf8", b"1,2,3,4,5,6,7,8,9": "too_many_fields", b'7,"\xff': "invalid_utf8"}
    files = [[rng.choice(good) if rng.random() < 0.7 else rng.choice(list(bad)) for _ in range(30)] for _ in range(5)]
    files[0][0] = MARK + b"9,first"
    files.append([b"1,Ana", b"2,Bo"])  # loads, so nothing to rescue
    listing, lines = _landing(spark, [(k, f"stage/hired_employees_{k}.csv", b"\n".join(f), DAY) for k, f in enumerate(files)])
    work = f"{tempfile.mkdtemp(prefix='salvage-')}/out"
    got = {(r.object_id, r.line_pos): r for r in salvage_failed_files(listing, lines, work).collect()}
    want = {}
    for k, content in enumerate(files[:5]):
        for n, line in enumerate(content):
            if line.strip(b"\r"):
                broken = n > 0 and content[n - 1] in (b'5,"open', b'7,"\xff')
                own = bad.get(line)
                want[k, n] = own if own == "invalid_utf8" else "unterminated_quote" if broken else own
    assert {k: r.reason for k, r in got.items()} == want
    broken = spark.read.parquet(f"{work}/broken").collect()
    assert {(r.object_id, r.line_pos): bytes(r.line) for r in broken} == {(k, n): files[k][n] for (k, n), reason in want.items() if reason}

    places = spark.createDataFrame([k for k, reason in want.items() if reason is None], "object_id bigint, line_pos bigint")
    typed = csv_typing(listing, lines.join(places, ["object_id", "line_pos"], "left_semi")).orderBy("object_id", "record_number")
    rescued = sorted((k for k, reason in want.items() if reason is None))
    assert [tuple(r)[2:] for r in typed.collect()] == [tuple(got[k])[4:] for k in rescued]
    assert spark.read.parquet(f"{work}/rescued/jobs").agg(F.count("*")).first()[0] == 0
