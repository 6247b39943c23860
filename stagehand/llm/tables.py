"""Reading corpus tables, and the settings that bound memory in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from stagehand.sources.tables import read_table

# White space that separates words: space, tab, LF, VT, FF and CR.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A corpus table, handed to Python workers in small batches.

    Documents may be very long, so a batch holds few of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return read_table(spark, folder, name)


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` with further columns, given as name and type."""
    return StructType([*df.schema.fields, *(StructField(n, DataType.fromDDL(t)) for n, t in added.items())])
