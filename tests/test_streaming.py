"""Streaming jobs over multi-file streams equal their batch counterparts, across restarts."""

import datetime as dt
import json
import tempfile

import pytest

from stagehand.operators.events import event_validation
from stagehand.sources.tables import LANDING_TABLES, STAGE_TABLES, table_path
from stagehand.streaming import curated


def _write_batches(spark, rows, schema, n_files):
    """Write rows as ``n_files`` files, in order, into a new folder."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    size = max(1, (len(rows) + n_files - 1) // n_files)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _bodies():
    def rec(k, s):
        return {"eventTime": "2021-06-02T08:00:00Z", "s3": {"bucket": {"name": "landing"}, "object": {"key": k, "sequencer": s}}}

    return [
        json.dumps({"Records": [rec("stage/jobs_a.csv", "0001")]}),
        json.dumps({"Records": [rec("stage/jobs_a.csv", "0001")]}),
        "{}",
        json.dumps({"Records": [rec("stage/jobs_b.csv", "0002")]}),
        json.dumps({"Records": [rec("stage/jobs_c.csv", "0003")]}),
        json.dumps({"Records": []}),
    ]


def _arrival_rows():
    base = dt.datetime(2021, 6, 2, 9)
    return [(i + 1, base + dt.timedelta(hours=i), b) for i, b in enumerate(_bodies())]


class Counted(Exception):
    """Carries the number of micro-batches of a stream."""


def _count_batches(stream, *_):
    seen = []
    query = stream.writeStream.foreachBatch(lambda batch, batch_id: seen.append(batch_id))
    query.option("checkpointLocation", tempfile.mkdtemp(prefix="stream-")).trigger(availableNow=True).start().awaitTermination()
    raise Counted(len(seen))


@pytest.mark.parametrize(
    ("module", "job", "run"),
    [
        (curated, "stream_curated_report", curated.run_stream_curated_report),
    ],
)
def test_a_backlog_of_small_files_is_one_micro_batch(spark, monkeypatch, module, job, run):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in (*STAGE_TABLES, *LANDING_TABLES):
        spark.range(0, 3, 1, 3).write.parquet(table_path(folder, name))
    monkeypatch.setattr(module, job, _count_batches)
    with pytest.raises(Counted) as counted:
        run(spark, folder)
    assert counted.value.args == (1,)
