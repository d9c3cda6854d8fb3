"""Repeated exports, late charges, missing exchange rates and unknown tags on small tables made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import charges, normalize, rates, suggestions
from ledgerline.sources import tables

DAY = dt.datetime(2025, 5, 1, 3, tzinfo=dt.timezone.utc)


def export(spark, rows):
    """Export rows from (resource, usage day number, cost, delivery day number, project); equal otherwise."""
    full = [
        ("A", ("s", "Compute"), ("k", "core"), DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=day, hours=1), (project, project), None,
         None if name is None else (name, None), Decimal(cost), "EUR", (1.0, "h"), [], ("202505",), "regular", DAY + dt.timedelta(days=came, hours=5))
        for name, day, cost, came, project in rows
    ]
    return spark.createDataFrame(full, tables.GCP_EXPORT)


def numbered(df):
    return charges.distinct_charges(df).withColumn("charge", F.monotonically_increasing_id()).checkpoint()


def test_repeated_exports_are_told_from_lost_charges(spark):
    rows = [
        ("vm", 0, "2.5", 0, "p"), ("vm", 0, "2.5", 1, "p"), ("vm", 0, "2.5", 1, "p"),  # one charge, exported three times
        ("vm", 0, "4", 0, "p"),  # another charge of the same key
        ("vm", 1, "1", 1, "p"), ("vm", 1, "1", 2, "p"),  # a repeat only
        (None, 0, "3", 0, "p"), (None, 0, "3", 0, "q"),  # equal in cost, not in project
        ("single", 0, "9", 0, "p"),
    ]
    found = numbered(export(spark, rows))
    report = {(r["resource_name"], r["usage_date"].day): r for r in charges.discarded_by_key(found).collect()}
    assert set(report) == {("vm", 1), ("vm", 2), (None, 1)}
    both, repeat, lost = report["vm", 1], report["vm", 2], report[None, 1]
    assert (both["landed_rows"], both["charges"], both["repeated_rows"], both["repeated_cost"]) == (4, 2, 2, 5)
    assert (both["lost_charges"], both["lost_cost"]) == (1, 4)  # the charge exported last is kept
    assert (repeat["repeated_rows"], repeat["lost_charges"], repeat["lost_cost"]) == (1, 0, 0)
    assert (lost["repeated_rows"], lost["lost_charges"], lost["lost_cost"]) == (0, 1, 3)
    review = charges.lost_charges(found)
    assert set(review.columns) == {*tables.GCP_EXPORT.fieldNames(), "deliveries"}
    assert sorted((r["cost"], r["project"]["id"]) for r in review.collect()) == [(3, "p"), (4, "p")]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_wide_export_rows_move_once(spark, work_dir, capsys):
    """Deliveries, kept charges and reports all come from one exchange, without a join or a table of whole rows in memory."""
    export(spark, [("vm", 0, "1", 0, "p")]).write.parquet(f"{work_dir}/export")
    found = charges.distinct_charges(tables.read_table(spark, f"{work_dir}/export", tables.GCP_EXPORT)).withColumn("charge", F.monotonically_increasing_id())
    for result in (charges.lost_charges(found), charges.discarded_by_key(found)):
        plan = plan_of(result, capsys)
        assert (plan.count("Exchange"), plan.count("Join"), plan.count("Aggregate(")) == (1, 0, 0)


def test_first_deliveries_tell_apart_what_distinct_rows_do(spark, capsys):
    """Rows made up to look alike: NULL or empty, texts that join to the same, both zeros, no number."""
    base = export(spark, [("vm", 0, "1", 0, "p")]).first().asDict()
    changes = [
        {}, {"credits": None}, {"credits": [None]}, {"credits": [(None, None, None)]}, {"credits": [("n", Decimal(1), "")]}, {"credits": [("n", Decimal(1), None)]},
        {"labels": []}, {"labels": [("ab", "c")]}, {"labels": [("a", "bc")]}, {"labels": [("a", "b"), ("c", "d")]}, {"labels": [("c", "d"), ("a", "b")]},
        {"sku": None}, {"sku": (None, None)}, {"sku": ("", None)}, {"sku": (None, "")}, {"sku": ("n", "n")}, {"invoice": ("\u00e9",)}, {"invoice": ("e\u0301",)},
        {"usage": (0.0, "h")}, {"usage": (-0.0, "h")}, {"usage": (float("nan"), "h")}, {"usage": (None, "h")}, {"cost_type": None}, {"cost_type": "Regular"},
        {"usage_end_time": base["usage_end_time"] + dt.timedelta(microseconds=1)}, {"cost": Decimal("1.000001")},
    ]
    late = base["export_time"] + dt.timedelta(days=1)
    rows = [tuple((base | change | {"export_time": came})[name] for name in tables.GCP_EXPORT.fieldNames()) for change in changes for came in (late, base["export_time"])]
    df = spark.createDataFrame(rows, tables.GCP_EXPORT)
    first = charges.first_deliveries(df)
    assert {r["first_export"] for r in first.collect()} == {base["export_time"]}
    assert first.count() == charges.distinct_charges(df).count() == df.drop("export_time").distinct().count() == len(changes) - 1
    held = [line for line in plan_of(charges.accrue_late_cost(first), capsys).splitlines() if "Aggregate(" in line]
    assert held and not any(wide in line.split("functions=")[0] for line in held for wide in ("labels", "credits", "resource", "sku"))


def test_late_cost_is_expected_as_it_grew_before(spark):
    """Every day bills 8 at once and 2 three days later, so the last days are expected to reach 10."""
    rows = [(f"vm{d}", d, cost, d + late, "p") for d in range(20) for cost, late in (("8", 0), ("2", 3))]
    close = DAY.date() + dt.timedelta(days=20)
    found = {r["usage_date"]: r for r in charges.accrue_late_cost(charges.distinct_charges(export(spark, rows)), close).collect()}
    assert len(found) == 20
    assert all(abs(r["expected_cost"] - 10) < 1e-9 for r in found.values())
    assert [found[close - dt.timedelta(days=n)]["billed_cost"] for n in (1, 3, 4)] == [8, 8, 10]
    assert charges.accrue_late_cost(charges.distinct_charges(export(spark, []))).collect() == []


def test_estimate_is_nearer_the_final_cost_than_the_cost_so_far(spark, data_dir):
    every = charges.distinct_charges(tables.read_raw(spark, os.path.join(data_dir, "sf0.1"), "gcp_billing_export")).where("currency = 'USD'")
    final = every.groupBy(F.to_date("usage_start_time").alias("usage_date")).agg(F.sum("cost").alias("final"))
    recent = charges.accrue_late_cost(every).where("age <= 20").join(final, "usage_date")
    billed, expected, known = recent.agg(F.sum("billed_cost"), F.sum("expected_cost"), F.sum("final")).first()
    assert abs(expected - float(known)) < abs(float(billed) - float(known))


def test_last_known_rate_fills_gaps_up_to_its_age(spark):
    known = [(dt.date(2025, 5, 1), "EUR", Decimal("1.1")), (dt.date(2025, 5, 1), "EUR", Decimal("1.1")), (dt.date(2025, 5, 4), "EUR", Decimal("1.2")),
             (dt.date(2025, 5, 3), "GBP", Decimal("1.3"))]
    fx = spark.createDataFrame(known, tables.FX_RATES)
    gaps = [(dt.date(2025, 5, 3), "EUR"), (dt.date(2025, 5, 4), "EUR"), (dt.date(2025, 5, 11), "EUR"), (dt.date(2025, 5, 12), "EUR"),
            (dt.date(2025, 5, 2), "GBP"), (dt.date(2025, 5, 4), "eur")]
    found = {(r["usage_date"].day, r["currency"]): r["usd_rate"] for r in rates.with_last_rate(spark.createDataFrame(gaps, "usage_date date, currency string"), fx).collect()}
    old, new = Decimal("1.1"), Decimal("1.2")
    assert found == {(3, "EUR"): old, (4, "EUR"): old, (11, "EUR"): new, (12, "EUR"): None, (2, "GBP"): None, (4, "eur"): None}


def distance(a, b):
    """Single characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_suggestions_equal_all_pairs(spark, most):
    rng = random.Random(most)

    def tag(longest):
        return "".join(rng.choice("abé-") for _ in range(rng.randint(0, longest)))

    registry = [(tag(12), f"centre {n % 9}") for n in range(60)] + [("eng-platform-x", "one"), ("eng-platform-y", "two"), ("same", None)]
    for name, centre in registry[:20]:  # near relatives of longer tags, changed at any place
        at = rng.randint(0, len(name))
        registry.append((name[:at] + "z" + name[at + 1 :] + "tail", centre))
    landed = sorted({tag(13) for _ in range(80)} | {t.upper() + " " for t, _ in registry[:9]} | {"eng-platform", " Eng-Platform-X", "", "x" * 5000})
    schema = "tag string, cost_centre string, owner_team string, updated_at timestamp"
    entries = spark.createDataFrame([(t, c, None, None) for t, c in registry + registry[:5]], schema)
    aws = spark.createDataFrame([(t,) for t in landed + [None]], "cost_center_tag string")
    gcp = spark.createDataFrame([(t,) for t in landed[:10]], "label_cost_centre string")
    report, _ = normalize.registry_mapping_report(aws, gcp, entries)
    usable = normalize.registry_lookup(entries)[0]
    names = {r["tag"]: r["cost_centre"] for r in usable.collect()}
    expected = set()
    for text in landed:
        if text in names:
            continue
        near = {(distance(text.strip(" ").lower(), t.strip(" ").lower()), c) for t, c in names.items() if abs(len(text) - len(t)) < 20}
        least = min((d for d, _ in near), default=most + 1)
        expected |= {(text, c, d, 1 + (text in landed[:10])) for d, c in near if d == least <= most}
    assert {tuple(r) for r in suggestions.suggest_cost_centres(report, usable, most).collect()} == expected
