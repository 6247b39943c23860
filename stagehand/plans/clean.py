"""Clean copies of the stage tables, and the rows that they leave out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.quality import REQUIRED_COLUMNS, domain_flags
from stagehand.session import materialise, work_root
from stagehand.sinks.snapshots import SnapshotStore
from stagehand.sources.tables import STAGE_TABLES, read_stage

REJECTED = "rejected_rows"
# JSON would cut timestamps to milliseconds.
_EXACT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def judged_rows(table: DataFrame, name: str) -> DataFrame:
    """The rows of a stage table with ``reasons``: the constraints each breaks, in alphabetical order.

    Among rows that break none and share an id, the last one counts; the others
    are 'superseded'.  So a bad row never displaces a good one.
    """
    flags = [("required_null", F.col(c).isNull()) for c in REQUIRED_COLUMNS[name]]
    flags += [(rule, broken) for _, rule, broken in domain_flags(name)]
    broken = F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(cond, F.lit(rule)) for rule, cond in flags)))))
    rows = table.withColumn("reasons", broken)
    last = rows.where(F.size("reasons") == 0).groupBy("id").agg(F.max("load_row_number").alias("_last"))
    older = (F.size("reasons") == 0) & (F.col("load_row_number") < F.col("_last"))
    return rows.join(last, "id", "left").select(
        *table.columns, F.when(older, F.array(F.lit("superseded"))).otherwise(F.col("reasons")).alias("reasons")
    )


def publish_clean_tables(store: SnapshotStore, tables: dict[str, DataFrame], batch_id: int = 0) -> DataFrame:
    """Publish the accepted rows of each stage table and all rejected ones, with one commit.

    Returns table_name, load_row_number, id, accepted and reasons of every row.
    Rejected rows are kept whole, as JSON, in the table ``rejected_rows``.
    """
    judged = {name: materialise(judged_rows(tables[name], name), "judged") for name in STAGE_TABLES}
    clean = {name: rows.where(F.size("reasons") == 0).drop("reasons") for name, rows in judged.items()}
    about = [F.col("load_row_number"), F.col("id")]
    rejected = [
        rows.where(F.size("reasons") > 0).select(F.lit(name).alias("table_name"), *about, "reasons", F.to_json(F.struct(*tables[name].columns), _EXACT).alias("row"))
        for name, rows in judged.items()
    ]
    store.publish_together({**clean, REJECTED: reduce(DataFrame.unionByName, rejected)}, batch_id)
    accepted = (F.size("reasons") == 0).alias("accepted")
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), *about, accepted, "reasons") for name, rows in judged.items()])


def run_publish_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    store = SnapshotStore(spark, f"{work_root(spark, 'clean_tables')}/tables")
    return publish_clean_tables(store, read_stage(spark, folder))
