"""Streams and batch merges must end equal to the batch jobs, whatever the batch sizes."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import coverage, line_items, staging
from ledgerline.plans import coverage_ledger, inputs, jobs, line_item_store
from ledgerline.sources import tables
from ledgerline.streaming import feeds
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


def split_into_files(spark, root, name, folder, parts, order):
    """The raw table written as several files, as if it had arrived in pieces."""
    df = tables.read_raw(spark, root, name).repartitionByRange(parts, order)
    df.write.parquet(folder)
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_gcp_landing_stream_equals_batch(spark, odd_root, work_dir):
    src = split_into_files(spark, odd_root, "gcp_billing_export", f"{work_dir}/src", 4, "export_time")
    feeds.land_gcp_export_stream(spark, src, f"{work_dir}/out", f"{work_dir}/ckpt")
    # A restart with nothing new must not add rows.
    feeds.land_gcp_export_stream(spark, src, f"{work_dir}/out", f"{work_dir}/ckpt")
    got = tables.read_table(spark, f"{work_dir}/out", tables.GCP_BILLING)
    assert_same_rows(rows(got), rows(inputs.gcp_landing(spark, odd_root)))


def test_latest_export_upsert_stream_equals_batch(spark, odd_root, work_dir):
    src = split_into_files(spark, odd_root, "gcp_billing_export", f"{work_dir}/src", 5, "usage_start_time")
    feeds.latest_export_upsert_stream(spark, src, f"{work_dir}/out", f"{work_dir}/ckpt", files_per_batch=1)
    got = tables.read_table(spark, f"{work_dir}/out", tables.GCP_BILLING)
    assert_same_rows(rows(got), rows(jobs.dedup_latest_export(spark, odd_root)))


def test_gcp_daily_cost_stream_equals_brute_force(spark, odd_root, work_dir):
    src = split_into_files(spark, odd_root, "gcp_billing_export", f"{work_dir}/src", 3, "export_time")
    for _ in range(2):  # the second start finds nothing new
        feeds.gcp_daily_cost_stream(spark, src, f"{work_dir}/out", f"{work_dir}/ckpt", files_per_batch=1)
    got = spark.read.parquet(f"{work_dir}/out").select(*feeds.GCP_DAILY_KEYS, "rows", "cost", "credits_amount")
    flat = inputs.gcp_landing(spark, odd_root)
    expected = flat.groupBy(*feeds.GCP_DAILY_KEYS).agg(
        F.count(F.lit(1)), F.sum("cost").cast("decimal(38,10)"), F.sum("credits_amount").cast("decimal(38,10)")
    )
    assert_same_rows(rows(got), rows(expected))


def test_line_item_merge_in_batches_equals_one_merge(spark, odd_root, work_dir):
    items = tables.read_raw(spark, odd_root, "aws_line_items")
    bucket = F.pmod(F.xxhash64("loaded_at", "line_item_id"), F.lit(3))
    for b in (2, 0, 1, 0):
        line_item_store.merge_line_items(spark, items.where(bucket == b), f"{work_dir}/store")
    got = line_item_store.read_current(spark, f"{work_dir}/store")
    assert_same_rows(rows(got), rows(line_items.current_line_items(items)))


def test_quarantine_stream_equals_batch(spark, odd_root, work_dir):
    src = split_into_files(spark, odd_root, "aws_cost_responses", f"{work_dir}/src", 3, "fetched_at")
    feeds.response_quarantine_stream(spark, src, f"{work_dir}/out", f"{work_dir}/ckpt")
    got = spark.read.parquet(f"{work_dir}/out/aws_response_errors").select(
        "response_id", "export_date", "bucket_index", "group_index", "reason"
    )
    assert_same_rows(rows(got), rows(jobs.quarantine_aws_responses(spark, odd_root)))


def test_tag_coverage_stream_equals_batch(spark, odd_root):
    assert_same_rows(rows(jobs.stream_tag_coverage(spark, odd_root)), rows(jobs.tag_coverage(spark, odd_root)))


def test_tag_coverage_is_right_after_every_batch_and_a_stopped_one(spark, odd_root, work_dir, monkeypatch):
    names = ("aws_cost_responses", "gcp_billing_export")
    raw = [tables.read_raw(spark, odd_root, name).where(F.col(day) < "2025-01-20") for name, day in zip(names, ("export_date", "usage_start_time"))]
    # Rows of one key are spread over the batches, so that later ones take earlier ones back.
    batches = [[df.where(F.pmod(F.xxhash64(*order), F.lit(3)) == n) for df, order in zip(raw, (["response_id"], ["export_time", "cost"]))] for n in range(3)]
    merge_days, stopped = feeds.sinks.merge_days, []

    def stop_once(df, path, *args, **kwargs):
        if path.endswith("gcp_latest") and not stopped:
            stopped.append(path)
            raise OSError("stopped before the merge")
        return merge_days(df, path, *args, **kwargs)

    for n, parts in enumerate(batches):
        for name, df in zip(names, parts):
            df.coalesce(1).write.mode("append").parquet(f"{work_dir}/raw/{name}.parquet")
        args = spark, f"{work_dir}/raw/{names[0]}.parquet", f"{work_dir}/raw/{names[1]}.parquet", f"{work_dir}/out", f"{work_dir}/ckpt"
        if n == 1:
            monkeypatch.setattr(feeds.sinks, "merge_days", stop_once)
            with pytest.raises(Exception, match="stopped before the merge"):
                feeds.tag_coverage_streams(*args)
        feeds.tag_coverage_streams(*args)
        found = coverage_ledger.read_coverage(spark, f"{work_dir}/out/tag_coverage")
        assert_same_rows(rows(found), rows(jobs.tag_coverage(spark, f"{work_dir}/raw")))


def test_ledger_reads_the_last_balance_and_later_entries(spark, odd_root, work_dir, monkeypatch):
    monkeypatch.setattr(coverage_ledger, "BALANCE_EVERY", 2)
    stg = inputs.stg_billing_raw(spark, odd_root).where("cloud_provider = 'AWS'")
    nothing = stg.limit(0)
    for n in range(4):
        part = stg.where(F.pmod(F.xxhash64("resource_id"), F.lit(4)) == n)
        coverage_ledger.record(f"{work_dir}/ledger", n, nothing, part)
        coverage_ledger.record(f"{work_dir}/ledger", n, nothing, part)  # repeated after a stop
    found = coverage.coverage_of_resources(coverage_ledger.read_ledger(spark, f"{work_dir}/ledger"))
    assert_same_rows(rows(found), rows(coverage.tag_coverage(stg)))


def test_late_alerts_stream_delivers_each_row_once(spark, odd_root):
    got = jobs.stream_late_row_alerts(spark, odd_root)
    export = tables.read_raw(spark, odd_root, "gcp_billing_export")
    late = export.where(F.col("export_time") > F.col("usage_end_time") + F.expr("INTERVAL 72 HOURS"))
    assert got.count() == late.count()


def test_staging_union_keeps_duplicates(spark):
    row = ("2024-01-01", "svc", "acct", "tag", "1.5", "Usage", "acct/svc")
    df = spark.createDataFrame([row, row], "export_date string, service_name string, linked_account_id string, "
                               "cost_center_tag string, line_item_unblended_cost string, line_item_type string, "
                               "line_item_resource_id string")
    df = df.withColumn("export_date", F.to_date("export_date"))
    assert staging.stage_aws(df).count() == 2
    assert coverage.tag_coverage(staging.stage_aws(df)).first()["rows"] == 2
