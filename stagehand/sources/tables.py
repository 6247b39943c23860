"""Reading stage and landing tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.session import configure_session

STAGE_TABLES = ("departments", "jobs", "hired_employees")
LANDING_TABLES = ("landed_objects", "landed_lines", "arrivals")

# Declared schemas of the stage tables: the data columns, then the lineage
# columns every load stamps.
_LINEAGE_SCHEMA = "load_file_name string, load_timestamp timestamp_ntz, load_row_number bigint"
STAGE_SCHEMAS = {
    "departments": f"id bigint, department_name string, {_LINEAGE_SCHEMA}",
    "jobs": f"id bigint, job_name string, {_LINEAGE_SCHEMA}",
    "hired_employees": (
        "id bigint, employee_name string, hire_datetime timestamp_ntz, department_id bigint, "
        f"job_id bigint, {_LINEAGE_SCHEMA}"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; a file or a directory of Parquet parts."""
    configure_session(spark)
    return spark.read.parquet(table_path(folder, name))


def read_stage(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three stage tables: departments, jobs and hired_employees."""
    return {name: read_table(spark, folder, name) for name in STAGE_TABLES}


def create_stage_tables(spark: SparkSession, database: str = "stage", location: str | None = None) -> None:
    """Create the stage namespace and empty typed stage tables in the session catalog.

    Reports can then run before any file is loaded; existing tables are left
    as they are.  ``location`` places the namespace's data in a shared folder.
    """
    configure_session(spark)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, schema in STAGE_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schema}) USING parquet")


def read_catalog_stage(spark: SparkSession, database: str = "stage") -> dict[str, DataFrame]:
    """The three stage tables by schema-qualified name from the session catalog."""
    configure_session(spark)
    return {name: spark.table(f"{database}.{name}") for name in STAGE_TABLES}
