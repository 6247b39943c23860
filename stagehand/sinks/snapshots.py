"""Replacement snapshots that never leave a table empty or half written.

Each table is a folder of immutable versions plus a commit log.  Publishing
writes the new version's Parquet files first and appends a commit entry
after the write succeeded; readers resolve the table to the newest committed
version.  A failed or interrupted write therefore leaves the previous
version current and readable.  Versions named after a batch are
idempotent: publishing the same batch again rewrites the same uncommitted
folder or finds the batch already committed.

Tables that were never published resolve to a seed path, such as the
existing stage table, so the first load does not copy the old data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "table string, version string, path string, batch_id long, committed_at timestamp_ntz"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    def _log_path(self, table: str | None) -> str:
        """A table's own log, or the one for commits of several tables."""
        return f"{self.root}/{table}/_commits" if table else f"{self.root}/_commits"

    def commits(self, table: str) -> DataFrame:
        return self._log(table).unionByName(self._log(None).where(F.col("table") == table))

    def _log(self, table: str | None) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log_path(table))
        except Exception as exc:  # no commit has been written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def current_path(self, table: str) -> str | None:
        """Path of the newest committed version, else the seed path."""
        rows = (
            self.commits(table)
            .orderBy(F.desc("batch_id"), F.desc("committed_at"))
            .select("path")
            .limit(1)
            .collect()
        )
        if rows:
            return rows[0]["path"]
        return self.seeds.get(table)

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no committed version and no seed")
        return self.spark.read.parquet(path)

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """What the committed batch ``batch_id`` wrote to ``table``."""
        return self.spark.read.parquet(self._version_path(table, batch_id))

    def committed_batch(self, table: str, batch_id: int) -> bool:
        return self.commits(table).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def publish(self, table: str, df: DataFrame, batch_id: int) -> str:
        """Write ``df`` as batch ``batch_id``'s version of ``table`` and commit it."""
        if not self.committed_batch(table, batch_id):
            self._commit(table, [self._write(table, df, batch_id)])
        return self._version_path(table, batch_id)

    def publish_together(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        """Write a version of each table, then switch to all of them with one commit.

        A run that stops before that leaves every table at its old version.
        """
        if not all(self.committed_batch(table, batch_id) for table in tables):
            self._commit(None, [self._write(table, df, batch_id) for table, df in tables.items()])

    def _version_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def _write(self, table: str, df: DataFrame, batch_id: int) -> tuple:
        path = self._version_path(table, batch_id)
        df.write.mode("overwrite").parquet(path)
        return table, f"batch={batch_id}", path, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def _commit(self, table: str | None, entries: list[tuple]) -> None:
        """Add the entries as one file, which readers see whole or not at all."""
        log = self.spark.createDataFrame(entries, _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").json(self._log_path(table))
