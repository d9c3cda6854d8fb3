"""Mornings replayed as a range and one by one."""

import datetime as dt
import os

from ledgerline.plans import morning_runs
from ledgerline.plans.daily_run import RunParams
from ledgerline.sources import tables
from tests.compare import assert_same_rows

TABLES = {"staging_days": tables.STG_BILLING_RAW, "daily_spend_days": tables.DAILY_SPEND, "pipeline_runs": tables.RUN_AUDIT}


def stored(spark, warehouse, name):
    return [tuple(r) for r in tables.read_table(spark, f"{warehouse}/{name}", TABLES[name]).collect()]


def test_a_range_ends_as_its_days_one_by_one(spark, data_dir, work_dir):
    root = os.path.join(data_dir, "sf0.01")
    days = [dt.date(2025, 7, 30), dt.date(2025, 7, 31)]
    for day in days:
        morning_runs.replay_mornings(spark, root, f"{work_dir}/single", RunParams(first_day=day, last_day=day))
    morning_runs.replay_mornings(spark, root, f"{work_dir}/range", RunParams(first_day=days[0], last_day=days[1]))
    for name in TABLES:
        rows = stored(spark, f"{work_dir}/range", name)
        assert len(rows) >= 2
        assert_same_rows(stored(spark, f"{work_dir}/single", name), rows)
    # A run more than 13 months later takes the old days out of daily spend, and leaves staging alone.
    later = dt.date(2026, 3, 2)
    months = (later.year - days[0].year) * 12 + later.month - days[0].month - 1
    morning_runs.replay_mornings(spark, root, f"{work_dir}/single", RunParams(first_day=later, last_day=later, months=months))
    assert {r[0] for r in stored(spark, f"{work_dir}/single", "daily_spend_days")} == {later}
    assert {r[0] for r in stored(spark, f"{work_dir}/single", "staging_days")} == {*days, later}
