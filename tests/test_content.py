"""CSV records, typing and numbering on small landed objects built by the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stagehand.functions.csvfields import ends_inside_quotes, integer_value, raw_fields, unquote_fields
from stagehand.functions.timeparse import iso_to_utc
from stagehand.operators import csv as C
from stagehand.operators.content import (
    content_lines,
    landed_file_fingerprints,
    number_records,
    numbered_content,
    object_stats,
    object_utf8_check,
    object_verdicts,
    record_checks,
)

LISTING_SCHEMA = "object_id bigint, bucket string, object_key string, sequencer string, uploaded_at timestamp_ntz"


def _landed(spark, files: dict[int, tuple[str, bytes]]):
    """A listing and its lines from {object_id: (key, content bytes)}."""
    listing = spark.createDataFrame(
        [(oid, "bucket", key, f"{oid:04X}", None) for oid, (key, _) in files.items()], LISTING_SCHEMA
    )
    rows = []
    for oid, (_, content) in files.items():
        for pos, line in enumerate(content.split(b"\n")):
            rows.append((oid, pos * 3, bytearray(line)))
    lines = spark.createDataFrame(rows, "object_id bigint, line_pos bigint, line binary")
    return listing, lines


@pytest.mark.parametrize(
    "line,fields,open_quote",
    [
        ('1,"a ""q"", b"', ["1", 'a "q", b'], False),
        ("7", ["7"], False),
        (",a,", ["", "a", ""], False),
        ('1,"abc', ["1", '"abc'], True),
        ('1,"ab""', ["1", '"ab""'], True),
        ('x,ab"c,3', ["x", 'ab"c', "3"], False),
    ],
)
def test_fields(spark, line, fields, open_quote):
    df = spark.createDataFrame([(line,)], "line string").select(raw_fields("line").alias("r"))
    row = df.select(unquote_fields(F.col("r")).alias("f"), ends_inside_quotes(F.col("r")).alias("o")).first()
    assert row.o == open_quote
    if not open_quote:
        assert row.f == fields


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), ("12.0", 12), ("-3", -3), ("+4", 4), ("17.5", None), ("abc", None), ("9223372036854775808", None)],
)
def test_integers(spark, text, value):
    assert spark.range(1).select(integer_value(F.lit(text)).alias("v")).first().v == value


@pytest.mark.parametrize(
    "text,utc",
    [
        ("2021-03-31T23:30:00-02:00", "2021-04-01 01:30:00"),
        ("2021-01-01T00:30:00+01:00", "2020-12-31 23:30:00"),
        ("2021-06-01 08:00:00", "2021-06-01 08:00:00"),
        ("2021-06-01T08:00:00.123456Z", "2021-06-01 08:00:00.123456"),
        ("2021-06-01T08:00:00+05:30", "2021-06-01 02:30:00"),
        ("2021-13-01T00:00:00", None),
        ("2021-02-30T00:00:00", None),
        ("31/12/2021 10:00", None),
        ("junk", None),
        ("2021-06-01T24:00:00", None),
        ("2021-06-01T08:00:00.1234567+01:00", "2021-06-01 07:00:00.123456"),
        ("2021-06-01T08:00:00.5Z", "2021-06-01 08:00:00.5"),
        ("2021-06-01 08:00:00.25", "2021-06-01 08:00:00.25"),
        ("2021-06-01T08:00:00.000001-00:30", "2021-06-01 08:30:00.000001"),
        ("2021-06-01T08:00:00+25:00", None),
        ("2021-06-01T08:00:00+05:60", None),
        ("2021-06-01T08:00:00+0530", None),
        ("2021-06-01T08:00:00.Z", None),
        ("", None),
    ],
)
def test_iso_to_utc(spark, text, utc):
    got = spark.range(1).select(iso_to_utc(F.lit(text)).cast("string").alias("v")).first().v
    assert got == utc


def test_record_numbers_match_brute_force(spark):
    rnd = random.Random(7)
    files = {}
    for oid in range(1, 6):
        lines = []
        for _ in range(rnd.randint(1, 400)):
            lines.append("" if rnd.random() < 0.2 else f"{rnd.randint(1, 99)},name")
        files[oid] = (f"stage/jobs_{oid}.csv", "\n".join(lines).encode())
    listing, lines = _landed(spark, files)
    stats = object_stats(lines)
    # Tiny blocks force every object across many numbering blocks.
    got = number_records(content_lines(lines, stats), block=17).select(
        "object_id", "line_pos", "record_number"
    )
    expected = []
    for oid, (_, content) in files.items():
        n = 0
        for pos, line in enumerate(content.split(b"\n")):
            if line:
                n += 1
                expected.append((oid, pos * 3, n))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_bom_cr_blank_and_utf8(spark):
    files = {
        1: ("stage/jobs_a.csv", b"\xef\xbb\xbf1,Alpha\r\n\r\n2,Beta\r\n"),
        2: ("stage/jobs_b.csv", b"1,Bad \xc3\x28 byte\n2,x"),
        3: ("stage/departments_c.csv", b"1,Ok\n2"),
    }
    listing, lines = _landed(spark, files)
    check = {r.object_id: r for r in object_utf8_check(listing, lines).collect()}
    assert check[1].has_bom and check[1].valid_utf8 and check[1].n_lines == 4
    assert check[1].n_bytes == len(files[1][1])
    assert not check[2].valid_utf8
    recs = {(r.object_id, r.record_number): r.fields for r in C.csv_records(listing, lines).collect()}
    assert recs == {(1, 1): ["1", "Alpha"], (1, 2): ["2", "Beta"], (3, 1): ["1", "Ok"], (3, 2): ["2"]}


def test_verdicts_and_quarantine(spark):
    # Invented file contents, each with one kind of defect.
    files = {
        1: ("stage/hired_employees_ok.csv", b'1,"Doe, J",2021-01-01T00:00:00Z,1,2\n2,NA,,3,\n3,x,2021-02-01 10:00:00+01:00,4,5,a,b,c'),
        2: ("stage/hired_employees_int.csv", b"1,a,2021-01-01T00:00:00Z,1,2\n17.5,b,2021-01-01T00:00:00Z,1,2"),
        3: ("stage/hired_employees_ts.csv", b"1,a,31/12/2021 10:00,1,2"),
        4: ("stage/hired_employees_wide.csv", b"1,a,2021-01-01T00:00:00Z,1,2,a,b,c,d"),
        5: ("stage/hired_employees_quote.csv", b'1,"a\nb",2021-01-01T00:00:00Z,1,2'),
        6: ("stage/hired_employees_utf.csv", b"1,a\xff,2021-01-01T00:00:00Z,1,2"),
        7: ("stage/hired_employees_head.csv", b"id,employee_name,hire_datetime,department_id,job_id\n1,a,,1,2"),
    }
    listing, lines = _landed(spark, files)
    v = {r.object_id: (r.passed, r.reason, r.bad_line_pos) for r in object_verdicts(listing, lines).collect()}
    assert v[1] == (True, None, None)
    assert v[2] == (False, "bad_integer", 3)
    assert v[3] == (False, "bad_timestamp", 0)
    assert v[4] == (False, "too_many_fields", 0)
    assert v[5] == (False, "unterminated_quote", 0)
    assert v[6] == (False, "invalid_utf8", 0)
    assert v[7] == (False, "bad_integer", 0)
    typed = {r.record_number: r for r in C.csv_typing(listing, lines).collect()}
    assert set(typed) == {1, 2, 3}
    assert typed[1].employee_name == "Doe, J"
    assert typed[2].employee_name is None and typed[2].hire_datetime is None and typed[2].job_id is None
    assert str(typed[3].hire_datetime) == "2021-02-01 09:00:00"
    bad = {r.object_id: r.reason for r in C.quarantine_bad_files(listing, lines).collect()}
    assert set(bad) == {2, 3, 4, 5, 6, 7}
    audit = {r.object_id: r for r in C.file_load_audit(listing, lines).collect()}
    assert audit[1].n_records == 3 and audit[1].n_surplus == 1 and audit[1].n_null == 3 and audit[1].passed


def test_fingerprints(spark):
    files = {
        1: ("stage/jobs_a.csv", b"1,A\n2,B"),
        2: ("stage/jobs_b.csv", b"1,A\n2,B"),
        3: ("stage/jobs_c.csv", b"1,A\n2,C"),
    }
    listing, lines = _landed(spark, files)
    import hashlib

    got = {r.object_id: (r.content_sha256, r.duplicate_of) for r in landed_file_fingerprints(listing, lines).collect()}
    assert got[1] == (hashlib.sha256(files[1][1]).hexdigest(), None)
    assert got[2] == (hashlib.sha256(files[2][1]).hexdigest(), 1)
    assert got[3][1] is None


def test_two_pass_numbering_matches_stepwise(spark):
    # Made-up files: BOM-only and BOM-plus-CR first lines, lone CRs, blank
    # runs, CRLF endings and one object with bytes that are not UTF-8.
    rnd = random.Random(11)
    files = {}
    for oid in range(1, 9):
        lines = [rnd.choice([b"", b"\r", b"1,a", b"2,b\r", b"\xef\xbb\xbf3,c"]) for _ in range(rnd.randint(1, 300))]
        if oid in (2, 5):
            lines[0] = b"\xef\xbb\xbf"
        if oid == 3:
            lines[0] = b"\xef\xbb\xbf\r"
        if oid == 7:
            lines[rnd.randrange(len(lines))] = b"\xff\xfe"
        files[oid] = (f"stage/jobs_{oid}.csv", b"\n".join(lines))
    listing, lines = _landed(spark, files)
    cols = ["object_id", "line_pos", "record_number", "text"]
    for block in (7, 64, 1 << 18):
        stepwise = number_records(content_lines(lines, object_stats(lines)), block=block).select(*cols)
        fused = numbered_content(lines, block=block).select(*cols)
        assert sorted(tuple(r) for r in fused.collect()) == sorted(tuple(r) for r in stepwise.collect())


def test_long_quoted_field_and_line_ends_in_numbers(spark):
    name = "x" * 1_000_000
    rows = spark.createDataFrame([(f'1,"{name}"',)], "line string").select(unquote_fields(raw_fields("line")).alias("f"))
    assert len(rows.first()["f"][1]) == 1_000_000
    bad = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "v string").select(integer_value("v").alias("n"))
    assert [r["n"] for r in bad.collect()] == [None, None, 12]


def test_record_checks_compile_to_methods_that_run_fast(spark):
    """The JVM interprets methods of more than 8,000 bytes forever."""
    rows = spark.range(2).select("id", F.split(F.col("id").cast("string"), ",").alias("fields"), F.col("id").cast("string").alias("target_table"))
    checked = record_checks(rows.withColumn("n_fields", F.size("fields")).withColumn("open_quote", F.col("id") > 5))
    code = spark._jvm.PythonSQLUtils.explainString(checked._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)]
    assert sizes and all(0 < size <= 8000 for size in sizes), sizes
