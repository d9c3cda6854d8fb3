"""Figures of any period from stored summaries, and what drove a rise in spend. Small tables are made up for the tests."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil

import numpy as np

from ledgerline.operators import drivers, volume_shifts
from ledgerline.plans import inputs, period_figures
from ledgerline.sources import tables


def test_any_period_is_answered_within_the_allowed_error(spark, data_dir, work_dir):
    stg = inputs.stg_billing_raw(spark, os.path.join(data_dir, "sf0.1")).select("date", "cloud_provider", "resource_id", "cost_usd")
    stg = stg.where("date >= '2026-01-01' AND date < '2026-02-15'").checkpoint()
    first, last = dt.date(2026, 1, 1), dt.date(2026, 2, 14)
    store = f"{work_dir}/summaries"
    period_figures.store_days(stg, store, (first, last))
    # Loading a day again replaces its summary and no other.
    again = dt.date(2026, 1, 9)
    period_figures.store_days(stg.where(stg.date == again), store, [again])
    periods = [(first, last), (again, again), (dt.date(2026, 1, 5), dt.date(2026, 1, 11)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    rows = stg.collect()
    found = {(r["first_day"], r["last_day"], r["cloud_provider"]): r for r in period_figures.figures_of_periods(spark, store, periods).collect()}
    expected = {(a, b, r["cloud_provider"]) for a, b in periods for r in rows if a <= r["date"] <= b}
    assert set(found) == expected and len(expected) >= 4
    for (a, b, cloud), figures in found.items():
        own = [r for r in rows if a <= r["date"] <= b and r["cloud_provider"] == cloud]
        resources = len({r["resource_id"] for r in own} - {None})
        assert figures["rows"] == len(own)
        assert abs(figures["resources_est"] - resources) <= (3 if resources < 100 else 0.03 * resources)
        costs = sorted(float(r["cost_usd"]) for r in own)
        for name, q in (("cost_p50", 0.5), ("cost_p95", 0.95)):
            low, high, exact = bisect_left(costs, figures[name]) + 1, bisect_right(costs, figures[name]), ceil(q * len(costs))
            assert low <= high and max(low - exact, exact - high, 0) <= max(1, 0.01 * len(costs))


def test_month_spans_cover_whole_months():
    spans = period_figures.month_spans(dt.date(2025, 1, 1), dt.date(2026, 3, 31))
    assert len(set(spans)) == 120 and (dt.date(2025, 12, 1), dt.date(2026, 2, 28)) in spans


def test_planted_combination_is_found(spark):
    def row(month, cost, service, account, centre):
        return dt.date(2025, month, 3), "GCP", centre, service, account, Decimal(cost), None, None, 1

    even = [row(m, 10, f"s{n % 3}", f"a{n % 4}", None if n % 5 == 0 else f"c{n % 5}") for m in (1, 2) for n in range(60)]
    planted = [row(2, 50, "s1", f"a{n}", None) for n in range(20, 24)]  # a rise of one service without a cost centre
    moved = [row(1, 30, "s2", "a1", "c1"), row(2, 30, "s2", "a1", "c2")]  # a move is no rise of the account
    changes = drivers.monthly_changes(spark.createDataFrame(even + planted + moved, tables.DAILY_SPEND)).checkpoint()
    found = {(r["fixed_fields"], r["service_name"], r["account_id"], r["cost_centre"]): r for r in drivers.spend_drivers(changes).collect()}
    assert set(found) == {("service_name,account_id,cost_centre", "s1", f"a{n}", None) for n in range(20, 24)} | {("service_name,account_id,cost_centre", "s2", "a1", "c2")}
    assert {r["rise"] for r in found.values()} == {230}


def test_planted_volume_shifts_are_found_on_their_day(spark):
    rng = np.random.default_rng(3)
    week = np.where(np.arange(300) % 7 < 5, 1.0, 0.7)  # fewer rows at weekends
    levels = {
        "steady": np.full(300, 1000.0),
        "doubled": np.where(np.arange(300) < 120, 1000.0, 2000.0),
        "stopped": np.select([np.arange(300) < 100, np.arange(300) < 200], [500.0, 900.0], 0.0),
    }
    counts = {name: rng.poisson(level * (week if name == "steady" else 1)).astype(int) for name, level in levels.items()}
    counts["steady"][[40, 41, 200]] = 0  # days that failed are no new level
    counts["doubled"][60] = 9000
    counts["sparse"] = np.where(np.arange(300) % 50 == 7, 90, 0)
    first = dt.date(2025, 1, 1)
    rows = [(name, first + dt.timedelta(days=n), int(c)) for name, series in counts.items() for n, c in enumerate(series)]
    found = volume_shifts.volume_shifts(spark.createDataFrame(rows, "table_name string, day date, rows long")).collect()
    assert sorted((r["table_name"], (r["day"] - first).days) for r in found) == [("doubled", 120), ("stopped", 100), ("stopped", 200)]
    assert volume_shifts.volume_shifts(spark.createDataFrame([], "table_name string, day date, rows long")).collect() == []
