"""Physical plans: no Python in the hot path, filters reach the scans, flattening does not shuffle."""

import os

from ledgerline.plans import inputs, jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_spend_plan_is_jvm_only_and_pushes_the_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan_text(inputs.daily_spend(spark, root))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(usage_start_time), GreaterThanOrEqual(usage_start_time" in text
    responses = [line for line in text.splitlines() if "FileScan" in line and "fetched_at" not in line and "body" in line]
    assert 1 <= len(responses) <= 2
    assert all("GreaterThanOrEqual(export_date" in line for line in responses)


def test_flattening_needs_no_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan_text(inputs.gcp_landing(spark, root))
    assert "Exchange" not in text
    assert "ReadSchema" in text and "usage:" not in text.split("ReadSchema")[1].split("\n")[0]


def test_reports_have_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.spend_rolling_7d, jobs.tag_coverage, jobs.project_monthly_spend, jobs.label_key_variants):
        text = plan_text(job(spark, root))
        assert "Python" not in text, job.__name__
