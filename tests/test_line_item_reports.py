"""Restatement impact and USD conversion of AWS line items, on small hand-checked inputs."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators import line_items
from ledgerline.sources import tables

ACCOUNT = "004417203355"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def line(item, usage, cost, loaded, currency="USD"):
    return (item, usage, ACCOUNT, "AmazonEC2", None, "eng-data", "Usage", Decimal(cost), currency, loaded)


def items(spark):
    rows = [
        line(1, t(1), "10", t(2, 7)),
        line(1, t(1), "12.5", t(5, 9)),  # restated on its own day
        line(2, t(1), "4", t(2, 7)),
        line(2, t(2), "5", t(6, 9)),  # restated onto the next day
        line(3, t(2), "1", t(3, 7)),
        line(3, t(2), "1", t(3, 7)),  # exact copy: one version
        line(4, None, "2", t(2, 7)),  # no usage time
        line(5, t(1), "3", t(2, 7), "EUR"),
        line(6, t(2), "7", t(3, 7), "EUR"),  # no EUR rate that day
    ]
    return spark.createDataFrame(rows, tables.AWS_LINE_ITEMS)


def test_restatement_impact_counts_each_line_at_both_ends(spark):
    out = line_items.restatement_impact_by_day(items(spark))
    got = {(r["usage_date"], r["currency_code"]): tuple(r)[2:] for r in out.collect()}
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    # first lines, first cost, current lines, current cost, change, restated, moved in, moved out
    assert got == {
        (d1, "USD"): (2, Decimal("14"), 1, Decimal("12.5"), Decimal("-1.5"), 1, 0, 1),
        (d2, "USD"): (1, Decimal("1"), 2, Decimal("6"), Decimal("5"), 1, 1, 0),
        (None, "USD"): (1, Decimal("2"), 1, Decimal("2"), Decimal("0"), 0, 0, 0),
        (d1, "EUR"): (1, Decimal("3"), 1, Decimal("3"), Decimal("0"), 0, 0, 0),
        (d2, "EUR"): (1, Decimal("7"), 1, Decimal("7"), Decimal("0"), 0, 0, 0),
    }
    totals = out.groupBy().sum("cost_change", "first_load_lines", "current_lines").first()
    assert totals[0] == Decimal("3.5") and totals[1] == totals[2] == 6


def test_cost_in_usd_uses_the_days_rate_and_leaves_missing_rates_null(spark):
    rates = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "EUR", Decimal("1.08")), (dt.date(2026, 3, 1), "EUR", Decimal("1.08"))],
        tables.FX_RATES,
    )
    current = line_items.current_line_items(items(spark))
    out = line_items.cost_in_usd(current, rates)
    got = {(r["usage_date"], r["currency_code"]): (r["lines"], r["cost"], r["usd_rate"], r["cost_usd"]) for r in out.collect()}
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == {
        (d1, "USD"): (1, Decimal("12.5"), Decimal("1"), Decimal("12.5")),
        (d2, "USD"): (2, Decimal("6"), Decimal("1"), Decimal("6")),
        (None, "USD"): (1, Decimal("2"), Decimal("1"), Decimal("2")),
        (d1, "EUR"): (1, Decimal("3"), Decimal("1.08"), Decimal("3.24")),
        (d2, "EUR"): (1, Decimal("7"), None, None),
    }
