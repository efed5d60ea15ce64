"""Plan checks: no Python UDF anywhere, scans read only the columns a query
needs, and file-name filters reach the listing scan."""

import pytest

from conftest import data_dir
from ledgerlens import jobs

# Jobs that write files while being built are checked by their bundle tests.
WRITING = {"yearly_analysis", "forecast_report", "anomaly_report", "multi_year_report", "export_report",
           "file_report", "pattern_report", "ingest_extracts", "merge_reissued_periods",
           "reissue_changes", "amount_audit", "charge_catalogue", "forecast_backtest", "export_delimited",
           "yearly_documents"}
JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "ledgerlens.jobs" and n not in WRITING)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_is_pruned_and_listing_filter_pushed(spark):
    text = plan_text(jobs.monthly_metrics(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<file_id:bigint,invoice_id:string,amount:double,quantity:double>" in text \
        or "struct<file_id:bigint,invoice_id:string,amount:double,quantity:double>" in text
    assert "description" not in text.split("extract_files")[0]
    assert "StringStartsWith(file_name,Datalle)" in text


def test_file_listing_is_broadcast(spark):
    text = plan_text(jobs.revenue_anomalies(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
