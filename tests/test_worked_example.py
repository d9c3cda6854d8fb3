"""The daily job end to end on a hand-written day of both feeds, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.plans import daily_run, sinks
from ledgerline.sources import tables


def ts(text):
    return dt.datetime.fromisoformat(text)


def write_inputs(spark, root):
    # Made-up billing data for the test.
    body = {"ResultsByTime": [{"Groups": [
        {"Keys": ["AmazonEC2", "000000000001", "CostCenter$eng-data"], "Metrics": {"UnblendedCost": {"Amount": "10.00"}}},
        {"Keys": ["AmazonEC2", "000000000001", "CostCenter$data"], "Metrics": {"UnblendedCost": {"Amount": "2.50"}}},
        {"Keys": ["AmazonS3", "000000000001", "CostCenter$"], "Metrics": {"UnblendedCost": {"Amount": "1.25"}}},
        {"Keys": ["AmazonS3", "000000000002", "CostCenter$ENG-DATA"], "Metrics": {"UnblendedCost": {"Amount": "-0.75"}}},
    ]}, {}]}
    responses = [
        (1, 1, dt.date(2024, 2, 1), 1, ts("2024-02-02 07:10:00"), json.dumps(body)),
        (1, 1, dt.date(2024, 2, 1), 1, ts("2024-02-02 07:10:00"), json.dumps(body)),
    ]
    spark.createDataFrame(responses, tables.AWS_COST_RESPONSES).write.parquet(f"{root}/aws_cost_responses.parquet")

    def row(start, service, sku, project, resource, cost, credits, labels, exported):
        return (
            "acct", (service, service), (sku, sku), ts(start), ts(start) + dt.timedelta(hours=1),
            (project, project), labels, None if resource is None else (resource, resource), Decimal(cost), "USD",
            (1.0, "h"), credits, ("202402",), "regular", ts(exported),
        )

    def cud(amount):
        return ("cud", Decimal(amount), "COMMITTED_USAGE_DISCOUNT")

    def promo(amount):
        return ("promo", Decimal(amount), "PROMOTION")

    export = [
        row("2024-02-01 00:00:00", "Compute", "a", "p1", "vm-1", "100", [cud("-20")], [("cost-centre", "platform")], "2024-02-02 01:00:00"),
        row("2024-02-01 00:00:00", "Compute", "a", "p1", "vm-1", "100", [cud("-20"), cud("-10"), promo("-5")],
            [("env", "prod"), ("cost-centre", "platform")], "2024-02-02 02:00:00"),
        row("2024-02-01 05:00:00", "Compute", "b", "p1", "vm-1", "7", [], [("cost-centre", "platform")], "2024-02-02 01:30:00"),
        row("2024-02-01 08:00:00", "Storage", "c", "p1", None, "4", [promo("-1")], [], "2024-02-02 01:00:00"),
        row("2024-02-01 09:00:00", "Storage", "c", "p2", None, "3", None, None, "2024-02-02 01:00:00"),
        row("2024-02-01 23:59:59", "Storage", "c", "p2", "b-1", "6", [], [("cost-centre", "untagged"), ("cost-centre", "data")],
            "2024-02-02 03:00:00"),
        row("2024-02-02 00:00:00", "Storage", "c", "p2", "b-1", "9", [], [], "2024-02-02 04:00:00"),
    ]
    spark.createDataFrame(export, tables.GCP_EXPORT).write.parquet(f"{root}/gcp_billing_export.parquet")


EXPECTED = {
    ("AWS", "Engineering / Data", "AmazonEC2", "000000000001"): (Decimal("12.5"), Decimal("0"), Decimal("12.5"), 2),
    ("AWS", "Unallocated", "AmazonS3", "000000000001"): (Decimal("1.25"), Decimal("0"), Decimal("1.25"), 1),
    ("AWS", "ENG-DATA", "AmazonS3", "000000000002"): (Decimal("-0.75"), Decimal("0"), Decimal("-0.75"), 1),
    ("GCP", "Engineering / Platform", "Compute", "p1"): (Decimal("100"), Decimal("-30"), Decimal("130"), 1),
    ("GCP", "untagged", "Storage", "p1"): (Decimal("4"), None, Decimal("4"), 1),
    ("GCP", "Unallocated", "Storage", "p2"): (Decimal("6"), None, Decimal("6"), 1),
}


@pytest.fixture
def example(spark, work_dir):
    root = f"{work_dir}/inputs"
    write_inputs(spark, root)
    params = daily_run.RunParams(first_day=dt.date(2024, 2, 1), last_day=dt.date(2024, 2, 1), as_of=dt.date(2024, 2, 2))
    return root, f"{work_dir}/warehouse", params


def spend_rows(df):
    out = {}
    for r in df.collect():
        assert r["date"] == dt.date(2024, 2, 1)
        key = (r["cloud_provider"], r["cost_centre"], r["service_name"], r["account_id"])
        vals = tuple(None if v is None else v.normalize() for v in (r["total_cost_usd"], r["committed_usd"], r["on_demand_usd"]))
        out[key] = (*vals, r["row_count"])
    return out


def test_worked_example(spark, example):
    root, warehouse, params = example
    clock = dt.datetime(2024, 2, 2, 7, 5)
    result = daily_run.daily_billing_run(spark, root, warehouse, params, completed_at=clock)
    assert spend_rows(result) == EXPECTED
    audit = tables.read_table(spark, f"{warehouse}/pipeline_runs", tables.RUN_AUDIT).collect()
    assert len(audit) == 1
    assert audit[0]["status"] == "warning"
    assert audit[0]["warnings"] == (
        "aws_billing: only 4 rows (expected ≥ 500); gcp_billing: only 6 rows (expected ≥ 200)"
    )


def test_rerun_changes_only_the_audit(spark, example):
    root, warehouse, params = example
    first = spend_rows(daily_run.daily_billing_run(spark, root, warehouse, params))
    landing = tables.read_table(spark, f"{warehouse}/gcp_billing", tables.GCP_BILLING).collect()
    second = spend_rows(daily_run.daily_billing_run(spark, root, warehouse, params))
    assert first == second
    again = tables.read_table(spark, f"{warehouse}/gcp_billing", tables.GCP_BILLING).collect()
    assert sorted(map(tuple, landing), key=repr) == sorted(map(tuple, again), key=repr)
    assert tables.read_table(spark, f"{warehouse}/pipeline_runs", tables.RUN_AUDIT).count() == 2


def test_stopped_run_resumes_to_the_same_tables(spark, example, work_dir):
    root, warehouse, params = example
    assert daily_run.daily_billing_run(spark, root, warehouse, params, until="test") is None
    assert sinks.current_version(spark, f"{warehouse}/daily_spend") is None
    resumed = spend_rows(daily_run.daily_billing_run(spark, root, warehouse, params))
    straight = spend_rows(daily_run.daily_billing_run(spark, root, f"{work_dir}/other", params))
    assert resumed == straight
    assert tables.read_table(spark, f"{warehouse}/pipeline_runs", tables.RUN_AUDIT).count() == 1
