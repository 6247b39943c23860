"""Stage tables created empty in the catalog: reports run before any load, and after one."""

import tempfile

from stagehand.plans import reports
from stagehand.sources.tables import STAGE_SCHEMAS, create_stage_tables, read_catalog_stage


def test_reports_run_on_empty_then_loaded_catalog_tables(spark, sf001):
    db = "stage_catalog_test"
    create_stage_tables(spark, db, tempfile.mkdtemp(prefix="catalog-"))
    create_stage_tables(spark, db)  # a second call leaves the tables alone
    t = read_catalog_stage(spark, db)
    for name, df in t.items():
        assert df.count() == 0
        assert df.schema.simpleString() == spark.createDataFrame([], STAGE_SCHEMAS[name]).schema.simpleString()
    assert reports.hires_by_quarter(t["hired_employees"], t["departments"], t["jobs"]).count() == 0
    assert reports.departments_above_mean(t["hired_employees"], t["departments"]).count() == 0

    for name in STAGE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.insertInto(f"{db}.{name}", overwrite=True)
    t = read_catalog_stage(spark, db)
    got = reports.hires_by_quarter(t["hired_employees"], t["departments"], t["jobs"], ordered=False)
    want = reports.run_hires_by_quarter(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())
