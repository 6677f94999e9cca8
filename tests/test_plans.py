"""Plan shape: filters reach the scan, no Python in the hot path, bounded broadcasts."""

from tidemark.jobs import analytics, extract, history, sync


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_filter_is_pushed(spark, data_root):
    p = plan(extract.extract_measurement_delta(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in p and "GreaterThan(created_at" in p


def test_projection_is_pruned(spark, data_root):
    p = plan(extract.attach_checkpoint(spark, f"{data_root}/sf0.001"))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "measurement" in line][0]
    assert "metrics" not in scan and "note" not in scan


def test_no_python_udfs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (
        extract.conform_measurement_types,
        history.physician_current_snapshot,
        analytics.patient_measurement_sessions,
        analytics.measurement_enriched,
    ):
        p = plan(job(spark, folder))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_patients_are_windowed_by_day(spark, data_root):
    s = plan(analytics.patient_measurement_sessions(spark, f"{data_root}/sf0.001"))
    shuffles = [line for line in s.splitlines() if "Exchange hashpartitioning(" in line]
    first = shuffles[-1].split("hashpartitioning(")[1].split(")")[0]  # the one that moves the rows themselves
    assert "patient_id" in first and "_bucket" in first


def test_replayed_rows_are_not_shuffled_to_the_daily_table(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(history.incremental_rounds_missed_rows(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_partitioned_scan_reads_the_table_once(spark, data_root):
    assert plan(extract.scan_measurement_partitioned(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == 1


def test_enrichment_writes_before_returning(spark, data_root):
    df = sync.enrich_physician_facility(spark, f"{data_root}/sf0.001")
    assert "FileScan parquet" in plan(df) and "physician" not in plan(df).split("Location")[0]
