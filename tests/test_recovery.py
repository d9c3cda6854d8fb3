"""Runs that were blocked, many-day writes, refused groups and anomalies in flat series. All rows here are made up."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aws_responses, line_items, models, quality
from ledgerline.plans import catch_up, daily_run, jobs, line_item_store, sinks
from ledgerline.sources import tables
from tests.compare import assert_same_rows
from tests.test_worked_example import write_inputs


def test_a_blocked_run_reads_corrected_input_again(spark, work_dir):
    root, warehouse = f"{work_dir}/inputs", f"{work_dir}/warehouse"
    write_inputs(spark, root)
    good = spark.read.schema(tables.GCP_EXPORT).parquet(f"{root}/gcp_billing_export.parquet").collect()
    export = spark.createDataFrame(good, tables.GCP_EXPORT)
    path = f"{root}/gcp_billing_export.parquet"
    export.withColumn("cost", F.lit(None).cast("decimal(18,6)")).write.mode("overwrite").parquet(path)
    day = dt.date(2024, 2, 1)
    params = daily_run.RunParams(first_day=day, last_day=day, as_of=dt.date(2024, 2, 2))
    with pytest.raises(quality.QualityGateError):
        daily_run.daily_billing_run(spark, root, warehouse, params)
    assert sinks.current_version(spark, f"{warehouse}/daily_spend") is None
    assert not sinks.path_exists(spark, f"{warehouse}/pipeline_runs")
    export.write.mode("overwrite").parquet(path)
    assert daily_run.daily_billing_run(spark, root, warehouse, params).count() == 6


def test_a_run_writes_only_the_days_it_lands(spark, work_dir):
    root, warehouse = f"{work_dir}/inputs", f"{work_dir}/warehouse"
    write_inputs(spark, root)
    path = f"{root}/gcp_billing_export.parquet"
    export = spark.createDataFrame(spark.read.schema(tables.GCP_EXPORT).parquet(path).collect(), tables.GCP_EXPORT)
    days = [export.withColumn("usage_start_time", F.expr(f"usage_start_time + INTERVAL {n} DAYS")) for n in range(4)]
    days[0].unionByName(days[1]).unionByName(days[2]).unionByName(days[3]).write.mode("overwrite").parquet(path)
    run = lambda target, first, last: daily_run.daily_billing_run(
        spark, root, target, daily_run.RunParams(first_day=first, last_day=last, as_of="2024-02-05"))

    def staged():
        return {d: sorted(os.listdir(f"{warehouse}/staging/{d}")) for d in os.listdir(f"{warehouse}/staging") if d.startswith("date=")}

    run(warehouse, "2024-02-01", "2024-02-03")
    before = staged()
    daily_run.land_gcp_days(spark, spark.read.schema(tables.GCP_EXPORT).parquet(path), daily_run.Warehouse(warehouse),
                            daily_run.RunParams(first_day="2024-02-02", last_day="2024-02-02"))  # by a run that went no further
    spend = run(warehouse, "2024-02-04", "2024-02-04")
    after = staged()
    assert {d for d in after if after[d] != before.get(d)} == {"date=2024-02-02", "date=2024-02-04"}
    whole = run(f"{work_dir}/other", "2024-02-01", "2024-02-04")
    assert_same_rows([tuple(r) for r in spend.collect()], [tuple(r) for r in whole.collect()])


def test_reloading_changed_days_twice_changes_no_table(spark, work_dir):
    root, warehouse = f"{work_dir}/inputs", f"{work_dir}/warehouse"
    write_inputs(spark, root)
    params = daily_run.RunParams(first_day="2024-02-01", last_day="2024-02-02", as_of="2024-02-02")
    daily_run.daily_billing_run(spark, root, warehouse, params)
    since = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

    def tables_now():
        wh = daily_run.Warehouse(warehouse)
        frames = [*daily_run.read_landing(spark, wh), sinks.read_published(spark, wh.daily_spend, tables.DAILY_SPEND)]
        return [sorted(map(repr, f.collect())) for f in frames]

    first = tables_now()
    for _ in range(2):
        changed = catch_up.reload_changed_days(spark, root, warehouse, since, params).collect()
        assert changed and all(r["rows_before"] == r["rows_after"] and r["cost_before"] == r["cost_after"] for r in changed)
        assert tables_now() == first


def test_small_days_are_written_as_one_file_each(spark, work_dir):
    first = dt.date(2025, 1, 1)
    rows = spark.range(4000).select((F.lit(first) + (F.col("id") % 40).cast("int")).alias("day"), "id").repartition(8)
    sinks.replace_days(rows, f"{work_dir}/days", "day", (first, first + dt.timedelta(days=39)))
    files = [n for _, _, names in os.walk(f"{work_dir}/days") for n in names if n.startswith("part-")]
    assert len(files) == 40 and spark.read.parquet(f"{work_dir}/days").count() == 4000


def test_tags_are_normalised_on_every_landed_day(spark, work_dir):
    write_inputs(spark, work_dir)  # both days lie outside the default range
    report = jobs.normalize_landing_tags(spark, work_dir)
    assert {r[0] for r in report.collect()} and report.count() > 0


def test_days_after_the_default_range_are_loaded(spark, work_dir):
    write_inputs(spark, work_dir)
    path = f"{work_dir}/gcp_billing_export.parquet"
    export = spark.createDataFrame(spark.read.schema(tables.GCP_EXPORT).parquet(path).collect(), tables.GCP_EXPORT)
    export.withColumn("usage_start_time", F.expr("usage_start_time + INTERVAL 800 DAYS")).write.mode("overwrite").parquet(path)
    spark.createDataFrame([], tables.COST_CENTRE_REGISTRY).write.parquet(f"{work_dir}/cost_centre_registry.parquet")
    found = jobs.registry_billing_run(spark, work_dir).where("cloud_provider = 'GCP'").select("date").distinct().collect()
    assert found and all(r["date"] > daily_run.RunParams().last_day for r in found)


def test_refused_groups_keep_all_their_text(spark):
    bad = {"Keys": ["AmazonEC2", "1"], "Metrics": {"UnblendedCost": {"Amount": "1", "Unit": "USD"}}, "Extra": [1, None]}
    good = {"Keys": ["AmazonEC2", "1", "CostCenter$a"], "Metrics": {"UnblendedCost": {"Amount": "1", "Unit": "USD"}}}
    bodies = [json.dumps({"ResultsByTime": [{}, {"Groups": [good, bad]}]}), '{"ResultsByTime": [', "{}"]
    rows = [(n, n, dt.date(2025, 1, 1), 1, dt.datetime(2025, 1, 2), body) for n, body in enumerate(bodies)]
    landed, problems = aws_responses.quarantine_responses(spark.createDataFrame(rows, tables.AWS_COST_RESPONSES))
    found = {r["response_id"]: r for r in problems.collect()}
    assert landed.count() == 1 and set(found) == {0, 1}
    assert (found[0]["bucket_index"], found[0]["group_index"]) == (1, 1) and json.loads(found[0]["raw_text"]) == bad
    assert found[1]["raw_text"] == bodies[1] and found[1]["group_index"] is None


def test_a_jump_in_a_flat_or_short_series_is_an_anomaly(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=n), "AWS", "Data", "Support", 5000.0 if n == 30 else 50.0) for n in range(40)]
    spend = spark.createDataFrame(days, "date date, cloud_provider string, cost_centre string, service_name string, total_cost_usd double")
    scored = models.spend_anomaly_model(spend).where("is_anomaly").collect()
    assert [r["date"] for r in scored] == [dt.date(2025, 1, 31)]


def test_day_spans():
    days = [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 3, 5)]
    assert sinks.spans(days) == "2025-01-30..2025-02-01, 2025-03-05"


@pytest.mark.parametrize("stopped_table", ["versions", "current"])
def test_a_merge_stopped_between_days_loses_no_rows(spark, data_dir, work_dir, monkeypatch, stopped_table):
    items = tables.read_raw(spark, os.path.join(data_dir, "odd"), "aws_line_items").where("usage_start_time < '2025-01-09'")
    first = F.pmod(F.xxhash64("line_item_id", "loaded_at"), F.lit(2)) == 0
    store = f"{work_dir}/store"
    line_item_store.merge_line_items(spark, items.where(first), store)
    write = sinks._write_days

    def stop(df, path, *rest):
        if not path.endswith(stopped_table):
            return write(df, path, *rest)
        shutil.rmtree(f"{path}/{next(n for n in sorted(os.listdir(path)) if n.startswith('usage_date='))}")
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_write_days", stop)
        with pytest.raises(InterruptedError):
            line_item_store.merge_line_items(spark, items.where(~first), store)
    line_item_store.merge_line_items(spark, items.where(~first), store)
    got, expected = line_item_store.read_current(spark, store), line_items.current_line_items(items)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_newer_rows_win_over_a_merge_left_behind(spark, work_dir):
    path, day = f"{work_dir}/days", dt.date(2025, 1, 1)
    frame = lambda n: spark.createDataFrame([(day, n)], "day date, n int")
    sinks.replace_days(frame(1), path, "day", [day])
    sinks.save_merge(frame(2), path, "day", [day])
    sinks.replace_days(frame(3), path, "day", [day])
    sinks.finish_merges(spark, path)
    assert [r["n"] for r in spark.read.parquet(path).collect()] == [3]
