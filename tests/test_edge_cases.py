"""Edge cases of the staging rules, checks and response parsing, on small rows built here."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import aws_responses, normalize, quality, spend, staging
from ledgerline.sources import tables

D = dt.date(2024, 2, 1)


def aws_rows(spark, types):
    rows = [(D, "svc", "acct", "tag", Decimal("1"), t, "acct/svc") for t in types]
    return spark.createDataFrame(rows, tables.AWS_BILLING)


def test_credit_and_refund_filter_is_exact_and_drops_null(spark):
    df = aws_rows(spark, ["Usage", "Tax", "credit", "Credit", "Refund", None])
    kept = sorted(r["line_item_type"] for r in staging.filter_line_types(df).collect())
    assert kept == ["Tax", "Usage", "credit"]


def test_identical_rows_both_stay_in_staging(spark):
    assert staging.stage_aws(aws_rows(spark, ["Usage", "Usage"])).count() == 2


def test_rolling_window_clamps_month_end_and_has_no_upper_bound(spark):
    rows = [(d, "AWS", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a")
            for d in (dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2026, 1, 1))]
    stg = spark.createDataFrame(rows, tables.STG_BILLING_RAW)
    kept = sorted(r["date"] for r in spend.rolling_window(stg, "2025-03-31", 13).collect())
    assert kept == [dt.date(2024, 2, 29), dt.date(2026, 1, 1)]


def test_empty_gcp_label_stays_empty_and_missing_becomes_untagged(spark):
    rows = [(D, "svc", "sku", "p", f"r{i}", Decimal("1"), None, label, dt.datetime(2024, 2, 2)) for i, label in
            enumerate(["", None])]
    gcp = spark.createDataFrame(rows, tables.GCP_BILLING)
    got = sorted(r["cost_centre"] for r in staging.stage_gcp(gcp).collect())
    assert got == ["", "untagged"]


def test_column_tests_catch_null_and_wrong_case_providers(spark):
    base = (D, "AWS", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a")
    bad_null = (D, None, "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a")
    bad_case = (D, "aws", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a")
    stg = spark.createDataFrame([base, bad_null, bad_case], tables.STG_BILLING_RAW)
    report = {(r["column_name"], r["check"]): r for r in quality.column_tests(stg, spend.daily_spend(stg, D, 13)).collect()}
    assert report[("cloud_provider", "not_null")]["failures"] == 1
    assert report[("cloud_provider", "accepted_values")]["failures"] == 1
    assert all(r["blocked"] for r in report.values())
    clean = quality.column_tests(stg.limit(1), spend.daily_spend(stg.limit(1), D, 13)).collect()
    assert not any(r["blocked"] for r in clean)


def test_column_tests_from_spend_groups_equal_the_direct_tests(spark):
    rows = [
        (D, "AWS", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a"),
        (D, "AWS", "x", "s", None, Decimal("0"), None, "r", "a"),
        (None, "GCP", "x", "s", None, None, Decimal("2"), "r", "a"),
        (D, None, None, "s", Decimal("1"), None, Decimal("1"), None, None),
        (D, "aws", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a"),
        (D, "aws", "x", "s", Decimal("1"), Decimal("0"), Decimal("1"), "r", "a"),
    ]
    for stg in (spark.createDataFrame(rows, tables.STG_BILLING_RAW), spark.createDataFrame([], tables.STG_BILLING_RAW)):
        spend_df = spend.daily_spend(stg, D, 13)
        direct = sorted(tuple(r) for r in quality.column_tests(stg, spend_df).collect())
        groups = spend.spend_groups_with_null_costs(stg)
        grouped = sorted(tuple(r) for r in quality.column_tests_from_groups(groups, spend_df).collect())
        assert grouped == direct
        windowed = spend.rolling_window(groups, D, 13).drop("null_cost_rows")
        assert sorted(map(tuple, windowed.collect()), key=repr) == sorted(map(tuple, spend_df.collect()), key=repr)


def landing(spark, n_aws, n_gcp):
    aws = aws_rows(spark, ["Usage"] * n_aws)
    gcp_rows = [(D, "svc", "sku", "p", "r", Decimal("1"), None, None, dt.datetime(2024, 2, 2))] * n_gcp
    return aws, spark.createDataFrame(gcp_rows, tables.GCP_BILLING)


def audit_for(spark, n_aws, n_gcp):
    aws, gcp = landing(spark, n_aws, n_gcp)
    counts = quality.landing_counts_by_day(spark, aws, gcp, D, D)
    return quality.audit_rows(counts, dt.datetime(2024, 2, 2, 7)).first()


def test_exact_minimums_succeed(spark):
    row = audit_for(spark, 500, 200)
    assert row["status"] == "success" and row["warnings"] is None


def test_below_minimums_warn_aws_first(spark):
    row = audit_for(spark, 499, 199)
    assert row["status"] == "warning"
    assert row["warnings"] == (
        "aws_billing: only 499 rows (expected ≥ 500); gcp_billing: only 199 rows (expected ≥ 200)"
    )


def test_response_problems_are_reported_with_positions(spark):
    # Made-up cost responses with broken groups, for the test.
    def grp(keys, metrics):
        return {"Keys": keys, "Metrics": metrics}

    good = grp(["S", "1", "CostCenter$x"], {"UnblendedCost": {"Amount": "1.5"}})
    body = {"ResultsByTime": [
        {"Groups": [good, grp(["S", "1"], {"UnblendedCost": {"Amount": "1"}})]},
        {},
        {"Groups": [grp(["S", "1", "CostCenter$"], {}), grp(["S", "1", "CostCenter$y"], {"UnblendedCost": {"Amount": "n/a"}}),
                    grp(["S", "1", "a", "b"], {"UnblendedCost": {"Amount": "2"}})]},
    ]}
    rows = [
        (1, 1, D, 1, dt.datetime(2024, 2, 2, 7), json.dumps(body)),
        (2, 2, dt.date(2024, 2, 2), 1, dt.datetime(2024, 2, 3, 7), '{"ResultsByTime": [{"Groups": ['),
        (3, 3, dt.date(2024, 2, 3), 1, dt.datetime(2024, 2, 4, 7), json.dumps({"ResultsByTime": [{"Groups": [good]}]})),
        (4, 4, dt.date(2024, 2, 4), 1, dt.datetime(2024, 2, 5, 7), "{}"),
    ]
    responses = spark.createDataFrame(rows, tables.AWS_COST_RESPONSES)
    good_rows, problems = aws_responses.quarantine_responses(responses)
    got = [(r["response_id"], r["bucket_index"], r["group_index"], r["reason"]) for r in problems.collect()]
    assert sorted(got, key=repr) == sorted([
        (1, 0, 1, "bad_keys"), (1, 2, 0, "missing_amount"), (1, 2, 1, "bad_amount"), (1, 2, 2, "bad_keys"),
        (2, None, None, "malformed_body"),
    ], key=repr)
    assert good_rows.count() == 2
    landed, rejected = aws_responses.land_responses(responses)
    assert sorted(r["export_date"] for r in landed.collect()) == [dt.date(2024, 2, 3)]
    assert sorted(r["export_date"] for r in rejected.collect()) == [D, dt.date(2024, 2, 2)]
    row = landed.first()
    assert row["cost_center_tag"] == "x" and row["line_item_unblended_cost"] == Decimal("1.5")
    assert row["line_item_resource_id"] == "1/S" and row["line_item_type"] == "Usage"


def test_tags_are_mapped_after_the_untagged_default(spark):
    df = spark.createDataFrame([("untagged",), ("",)], "cost_center_tag string")
    got = [r[0] for r in normalize.apply_tag_map(df, "cost_center_tag").select(F.col("cost_center_tag")).collect()]
    assert got == ["Unallocated", ""]
