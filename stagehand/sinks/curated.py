"""A table with one current row per employee, in which a merge rewrites only what it changes.

Rows are dealt to buckets by a hash of the id.  Every merge writes new files for
the buckets in which a row changes, then adds one commit that names them; the
other buckets keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.session import is_complete

BUCKETS = 64
VALUES = ("employee_name", "hire_datetime", "department_id", "job_id")
# A later upload wins, then the greater object and record.  Rows of the loaded snapshot have no upload.
ORDER = ("uploaded_at", "source_object_id", "source_record")
SCHEMA = (
    "id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, "
    "uploaded_at timestamp_ntz, source_object_id bigint, source_record bigint"
)
_COLUMNS = ("id", *VALUES, *ORDER)
_LOG = "bucket int, path string, batch_id bigint"


def snapshot_updates(hires: DataFrame) -> DataFrame:
    """The rows of the loaded hire table, as updates that any uploaded file overrides."""
    return hires.select(
        "id", *VALUES, F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), F.lit(None).cast("bigint").alias("source_object_id"), F.col("load_row_number").alias("source_record")
    )


class CuratedTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _batch(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def files(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        try:
            log = self.spark.read.schema(_LOG).json(f"{self.root}/commits/*")
        except Exception as exc:  # no merge yet
            if "PATH_NOT_FOUND" in str(exc):
                return {}
            raise
        return {r["bucket"]: r["path"] for r in log.groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path")).collect()}

    def read(self) -> DataFrame:
        paths = list(self.files().values())
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def merge(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Bring in ``updates`` and return what changed: ``old`` (NULL for a new id) and ``new`` rows.

        Updates that are older than the row they meet change nothing, so files
        may arrive in any order.  Rows without an id are ignored.  A batch that is
        merged again finds its work done and returns the same changes.
        """
        changes, data = self._batch("changes", batch_id), self._batch("data", batch_id)
        row = F.struct(*_COLUMNS)
        if not is_complete(self.spark, self._batch("commits", batch_id)):
            newest = updates.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(row, F.struct(*ORDER)).alias("new"))
            bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int").alias("bucket")
            if files := self.files():
                both = newest.join(self.read().select("id", row.alias("old")), "id", "left")
                later = F.struct(*(F.col(f"new.{c}") for c in ORDER)) > F.struct(*(F.col(f"old.{c}") for c in ORDER))
                won = both.where(F.col("old").isNull() | later).select("id", "old", "new", bucket)
                won.write.mode("overwrite").parquet(changes)
                won = self.spark.read.parquet(changes)
                touched = [r["bucket"] for r in won.select("bucket").distinct().collect()]
                rows = won.select("new.*", "bucket")
                if held := [files[b] for b in touched if b in files]:
                    kept = self.spark.read.schema(SCHEMA).parquet(*held).join(won.select("id"), "id", "left_anti")
                    rows = rows.unionByName(kept.select("*", bucket))
            else:  # an empty table: every row is new, so the data are the changes
                rows = newest.select("new.*", bucket)
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
            entries = [(b, f"{data}/bucket={b}", batch_id) for b in self._written(data)]
            self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("overwrite").json(self._batch("commits", batch_id))
        if is_complete(self.spark, changes):
            return self.spark.read.parquet(changes).select("old", "new")
        return self.spark.read.schema(SCHEMA).parquet(data).select(F.when(F.lit(False), row).alias("old"), row.alias("new"))

    def _written(self, data: str) -> list[int]:
        """The buckets that have rows in the folder ``data``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(data)
        names = [s.getPath().getName() for s in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
        return sorted(int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket="))
