"""Merging later days into a stored cost-centre history equals rebuilding it from all days."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators import resources
from ledgerline.plans import inputs, tag_history_store
from tests.compare import assert_same_rows


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_merge_matches_rebuild_on_small_rows(spark):
    # Resource a: x, x, gap, x, y, y, x ; resource b: z then only later days ; c only in the later days.
    values = [
        ("a", day(0), "x"), ("a", day(1), "x"), ("a", day(4), "x"), ("a", day(5), "y"), ("a", day(6), "y"),
        ("a", day(7), "x"), ("b", day(2), "z"), ("b", day(6), "z"), ("b", day(8), "w"), ("c", day(7), "v"),
        ("d", day(1), "u"),
    ]
    df = spark.createDataFrame(values, "resource_id string, date date, cost_centre string")
    cut = F.col("date") <= F.lit(day(4))
    stored = resources.tag_history_from_days(df.where(cut))
    merged = resources.merge_tag_history(stored, df.where(~cut))
    full = resources.tag_history_from_days(df)
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in full.collect()])


def test_merge_matches_rebuild_on_the_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    gcp = inputs.stg_billing_raw(spark, root).where(F.col("cloud_provider") == "GCP")
    days = resources.daily_tag_values(gcp)
    cut = F.col("date") < F.lit(dt.date(2025, 9, 1))
    merged = resources.merge_tag_history(resources.tag_history_from_days(days.where(cut)), days.where(~cut))
    full = resources.tag_history_from_days(days)
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in full.collect()])


def test_stored_history_advanced_in_steps_equals_rebuild(spark, data_dir, work_dir):
    root = os.path.join(data_dir, "odd")
    gcp = inputs.stg_billing_raw(spark, root).where(F.col("cloud_provider") == "GCP")
    store = f"{work_dir}/history"
    for lo, hi in ((dt.date(2000, 1, 1), dt.date(2025, 6, 1)), (dt.date(2025, 6, 1), dt.date(2025, 11, 1)),
                   (dt.date(2025, 11, 1), dt.date(2100, 1, 1))):
        batch = gcp.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
        tag_history_store.update_tag_history(spark, batch, store)
    got = tag_history_store.read_tag_history(spark, store)
    full = resources.resource_tag_history(gcp)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()])


def test_days_loaded_again_equal_a_rebuild(spark, work_dir):
    store, seen = f"{work_dir}/history", {}
    # The third load repeats day 3, the fourth corrects day 1 and leaves resource b out of it.
    loads = [{0: "ax bz", 1: "ax bz", 2: "ay bz"}, {3: "ay bz"}, {3: "ay bz"}, {1: "ay"}, {4: "ax bw"}]
    for load in loads:
        seen |= load
        frames = []
        for values in (load, seen):
            rows = [(v[0], day(n), v[1]) for n, text in values.items() for v in text.split()]
            frames.append(spark.createDataFrame(rows, "resource_id string, date date, cost_centre string"))
        tag_history_store.update_tag_history(spark, frames[0], store)
        got, full = tag_history_store.read_tag_history(spark, store), resources.tag_history_from_days(frames[1])
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()])
