"""Estimates checked against exact answers computed by brute force on the same rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import models
from ledgerline.plans import inputs, jobs
from ledgerline.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_cost_quantiles_are_within_one_percent_rank(spark, root):
    stg = inputs.stg_billing_raw(spark, root).where(F.col("cost_usd").isNotNull())
    groups = {}
    for r in stg.select("cloud_provider", "service_name", F.col("cost_usd").cast("double")).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.approx_cost_quantiles_by_service(spark, root).collect():
        values = sorted(groups[(r["cloud_provider"], r["service_name"])])
        n = len(values)
        assert r["rows"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, name
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_daily_active_resources_within_two_percent(spark, root):
    export = tables.read_raw(spark, root, "gcp_billing_export")
    exact = dict(
        export.groupBy(F.to_date("usage_start_time").alias("d"))
        .agg(F.count_distinct("resource.name"))
        .collect()
    )
    for r in jobs.approx_daily_active_resources(spark, root).collect():
        true = exact[r["usage_date"]]
        bound = 2 if true < 100 else 0.02 * true
        assert abs(r["active_resources_est"] - true) <= bound


def test_top_resources_cover_every_heavy_resource(spark, root):
    export = tables.read_raw(spark, root, "gcp_billing_export").where(F.col("resource.name").isNotNull())
    exact = {r[0]: float(r[1]) for r in export.groupBy("resource.name").agg(F.sum("cost")).collect()}
    total = float(tables.read_raw(spark, root, "gcp_billing_export").where("cost > 0").agg(F.sum("cost")).first()[0])
    got = {r["resource_name"]: r["cost_est"] for r in jobs.approx_top_resources_by_cost(spark, root).collect()}
    assert len(got) <= 20
    for name, cost in exact.items():
        if cost >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total


def test_sample_is_reproducible_and_near_one_percent(spark, root):
    a = jobs.sample_line_items(spark, root)
    b = jobs.sample_line_items(spark, root).repartition(3)
    n = jobs.ingest_aws_line_items(spark, root).count()
    ids_a = sorted(r[0] for r in a.select("line_item_id").collect())
    assert ids_a == sorted(r[0] for r in b.select("line_item_id").collect())
    assert len(ids_a) == len(set(ids_a))
    assert abs(len(ids_a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)


def test_cost_centre_inference_beats_the_majority_label(spark, root):
    gcp = inputs.stg_billing_raw(spark, root).where(F.col("cloud_provider") == "GCP")
    accuracy, majority = models.holdout_accuracy(gcp, tables.read_raw(spark, root, "gcp_billing_export"))
    assert accuracy >= majority
    out = jobs.infer_cost_centre_untagged(spark, root)
    bad = out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count()
    assert bad == 0


def test_month_end_forecast_is_near_the_actual_month(spark, root):
    spend = inputs.daily_spend(spark, root)
    march = spend.where("date >= '2026-03-01' AND date < '2026-04-01'")
    actual = float(march.agg(F.sum("total_cost_usd")).first()[0])
    found = jobs.forecast_month_end_spend(spark, root).agg(F.sum("forecast_month_total"), F.sum("mtd_cost")).first()
    assert abs(found[0] - actual) <= 0.25 * actual
    assert abs(found[0] - actual) < abs(float(found[1]) - actual)  # nearer than the month so far


def test_cost_centre_inference_finds_a_telling_feature(spark):
    """Made-up resources whose project alone tells the cost centre, among features that say nothing."""
    names = models.COST_CENTRES
    assert len(names) == 5 and "Unallocated" not in names
    resources = [(f"vm-{n}", n % 10) for n in range(300)]
    features = [(r, f"project:{p}") for r, p in resources] + [(r, f"noise:{len(r) * int(r[3:]) % (k + 2)}-{k}") for r, _ in resources for k in range(6)]
    # Half of the resources share one label, so always answering with it would be right for half of them only.
    label = {r: names[0] if p < 5 else names[p - 5] for r, p in resources}
    feature_rows = spark.createDataFrame(features, "resource_id string, feature string")
    known = spark.createDataFrame([(r, label[r]) for r, _ in resources[:200]], "resource_id string, label string")
    asked = spark.createDataFrame([(r,) for r, _ in resources[200:]], "resource_id string")
    found = models.train_and_predict(feature_rows, known, asked).collect()
    assert len(found) == 100 and sum(label[r["resource_id"]] == r["predicted_cost_centre"] for r in found) >= 95
    assert all(0 <= r["confidence"] <= 1 for r in found)
