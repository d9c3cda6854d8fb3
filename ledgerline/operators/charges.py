"""Distinct GCP charges behind repeated exports: what the keep-latest rule loses, and what late ones will still add.

The export delivers a charge again with a later export time and all else equal, so a key's rows are a bag of charges with a
number of deliveries each. Everything here starts from that bag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, usage_date
from ledgerline.functions.money import RAW_SUM, sum_raw
from ledgerline.functions.nested import credit_sum, digest, first_label_value
from ledgerline.functions.tags import GCP_LABEL_KEY, map_tag

DEFAULT_CLOSE = dt.date(2026, 3, 1)


KEY = ["usage_date", "resource_name", "service_description"]


def _key() -> list[Column]:
    """The columns by which the keep-latest rule takes rows for exports of the same charge."""
    values = usage_date(F.col("usage_start_time")), F.col("resource.name"), F.col("service.description")
    return [value.alias(name) for name, value in zip(KEY, values, strict=True)]


def distinct_charges(export: DataFrame) -> DataFrame:
    """Export rows that differ in nothing but the time of export, as one charge with its deliveries and their first and last time.

    Rows are wide, so they move once, to the task of their key, and are sorted there. A key is at most one day of one service.
    """
    same = [c for c in export.columns if c != "export_time"]
    charge = Window.partitionBy(*KEY, *same).orderBy(F.desc("export_time"))
    deliveries = charge.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        export.select("*", *_key())
        .repartition(*KEY)
        .select(
            "*",
            F.row_number().over(charge).alias("nth_latest"),
            F.count(F.lit(1)).over(deliveries).alias("deliveries"),
            F.min("export_time").over(deliveries).alias("first_export"),
        )
        .where("nth_latest = 1")
        .select(*same, *KEY, "deliveries", "first_export", F.col("export_time").alias("last_export"))
    )


def with_key_report(charges: DataFrame) -> DataFrame:
    """Charges with a ``report`` on their key, a struct, at the one charge that the keep-latest rule keeps; NULL at lost charges.

    ``charges`` must carry a ``charge`` number. Straight after ``distinct_charges``, they are in place and in order already.
    """
    key = Window.partitionBy(*KEY)
    preference = F.struct(
        "last_export", "cost", F.col("project.id"), F.col("sku.description"), credit_sum(F.col("credits")),
        map_tag(first_label_value(F.col("labels"), GCP_LABEL_KEY)), "charge",
    )
    delivered = (F.col("cost") * F.col("deliveries")).cast(RAW_SUM)
    totals = {
        "kept": F.max(preference).over(key)["charge"],
        "landed_rows": F.sum("deliveries").over(key),
        "charges": F.count(F.lit(1)).over(key),
        "delivered_cost": F.sum(delivered).over(key).cast(RAW_SUM),
        "charged_cost": F.sum("cost").over(key).cast(RAW_SUM),
    }
    report = F.struct(
        *KEY,
        "landed_rows",
        "charges",
        (F.col("landed_rows") - F.col("charges")).alias("repeated_rows"),
        (F.col("delivered_cost") - F.col("charged_cost")).cast(RAW_SUM).alias("repeated_cost"),
        (F.col("charges") - 1).alias("lost_charges"),
        (F.col("charged_cost") - F.col("cost")).cast(RAW_SUM).alias("lost_cost"),
    )
    return charges.select("*", *(c.alias(name) for name, c in totals.items())).select(
        *(c for c in charges.columns if c not in (*KEY, "charge", "first_export")), F.when(F.col("kept") == F.col("charge"), report).alias("report")
    )


def reports(reported: DataFrame) -> DataFrame:
    """From ``with_key_report``: the reports of the keys that discard rows."""
    return reported.where("report.landed_rows > 1").select("report.*")


def without_kept(reported: DataFrame) -> DataFrame:
    """From ``with_key_report``: the lost charges, in the export's columns."""
    return reported.where("report IS NULL").drop("report").withColumnRenamed("last_export", "export_time")


def discarded_by_key(charges: DataFrame) -> DataFrame:
    """Per key of the keep-latest rule that discards rows: repeated exports, and charges that are lost, with their cost."""
    return reports(with_key_report(charges))


def lost_charges(charges: DataFrame) -> DataFrame:
    """The charges of which the keep-latest rule keeps no row, in the export's columns, for review."""
    return without_kept(with_key_report(charges))


def first_deliveries(export: DataFrame) -> DataFrame:
    """Usage time, currency, cost and first export of each distinct charge.

    Rows are compared by a digest of all that makes them equal, so tasks hold and exchange short rows however wide the export is.
    """
    same = F.struct(*(c for c in export.columns if c != "export_time"))
    charge = digest(same, export.drop("export_time").schema).alias("charge")
    return export.groupBy(charge, "usage_start_time", "currency", "cost").agg(F.min("export_time").alias("first_export")).drop("charge")


def accrue_late_cost(charges: DataFrame, close: str | dt.date = DEFAULT_CLOSE) -> DataFrame:
    """Per usage day and currency before ``close``: the cost delivered so far and what it is expected to grow to.

    Growth from one day of age to the next is learned from all earlier days old enough to show it. Cost is first summed per
    usage day, currency and age at delivery, so everything after that is as large as the calendar, not the export.
    """
    close_day = as_date(close)
    day = usage_date(F.col("usage_start_time"))
    # Age in days by whose end a charge had come: 1 if it came on its usage day (or was exported ahead of it).
    came = F.greatest(F.datediff(usage_date(F.col("first_export")), day) + 1, F.lit(1))
    cells = (
        charges.where((F.col("first_export") < F.lit(close_day).cast("timestamp")) & (day < F.lit(close_day)))
        .groupBy(day.alias("usage_date"), "currency", came.alias("came"))
        .agg(sum_raw("cost").alias("cost"))
        .withColumn("age", F.datediff(F.lit(close_day), "usage_date"))
    )
    # A cell counts as cost at age k from its arrival until its day is too young to show growth from k to k + 1.
    none = F.lit(0).cast(RAW_SUM)
    events = cells.select(
        "currency",
        F.inline(
            F.array(
                F.struct(F.col("came").alias("k"), F.col("cost").alias("at_age"), none.alias("added")),
                F.struct(F.col("age").alias("k"), (-F.col("cost")).cast(RAW_SUM).alias("at_age"), none.alias("added")),
                F.struct((F.col("came") - 1).alias("k"), none.alias("at_age"), F.col("cost").alias("added")),
            )
        ),
    )
    steps = events.where("k >= 1").groupBy("currency", "k").agg(sum_raw("at_age").alias("at_age"), sum_raw("added").alias("added"))
    base = F.sum("at_age").over(Window.partitionBy("currency").orderBy("k")).cast("double")
    growth = F.when(base != 0, (base + F.col("added").cast("double")) / base).otherwise(F.lit(1.0))
    later = Window.partitionBy("currency").orderBy(F.desc("k"))
    factors = steps.withColumn("growth", growth).select("currency", "k", F.product("growth").over(later).alias("factor"))
    billed = cells.groupBy("usage_date", "currency", "age").agg(sum_raw("cost").alias("billed_cost"))
    # Every usage day's own age is an event, so each finds its factor; growth from that age on is all still to come.
    return billed.join(factors.withColumnRenamed("k", "age"), ["currency", "age"]).select(
        "usage_date", "currency", "age", "billed_cost", (F.col("billed_cost").cast("double") * F.col("factor")).alias("expected_cost")
    )


# Reference SQL (DuckDB dialect) over a view named gcp_billing_export.
_CHARGES_SQL = """
SELECT * EXCLUDE (export_time), count(*) AS deliveries, min(export_time) AS first_export, max(export_time) AS last_export
FROM gcp_billing_export GROUP BY ALL
"""

DISCARDED_CHARGES_SQL = f"""
WITH charges AS ({_CHARGES_SQL})
SELECT CAST(usage_start_time AS DATE) AS usage_date, resource.name AS resource_name,
       service.description AS service_description, CAST(sum(deliveries) AS BIGINT) AS landed_rows, count(*) AS charges,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS repeated_rows, sum(cost * deliveries) - sum(cost) AS repeated_cost,
       count(*) - 1 AS lost_charges, sum(cost) - arg_max(cost, {{'t': last_export, 'c': cost}}) AS lost_cost
FROM charges GROUP BY 1, 2, 3 HAVING sum(deliveries) > 1
"""

ACCRUED_COST_SQL = f"""
WITH charges AS (SELECT CAST(usage_start_time AS DATE) AS usage_date, currency, cost, first_export FROM ({_CHARGES_SQL})),
days AS (SELECT DISTINCT usage_date, currency, date_diff('day', usage_date, DATE '{DEFAULT_CLOSE}') AS age FROM charges
         WHERE usage_date < DATE '{DEFAULT_CLOSE}'),
delivered AS (
    SELECT d.usage_date, d.currency, d.age, k, sum(c.cost) AS cost
    FROM days d CROSS JOIN range(1, 500) AS ages(k) JOIN charges c USING (usage_date, currency)
    WHERE k <= d.age AND c.first_export < CAST(d.usage_date + CAST(k AS INTEGER) AS TIMESTAMPTZ)
    GROUP BY ALL),
growth AS (
    SELECT currency, a.k, CASE WHEN sum(a.cost) = 0 THEN 1 ELSE CAST(sum(b.cost) AS DOUBLE) / CAST(sum(a.cost) AS DOUBLE) END AS g
    FROM (SELECT d.usage_date, d.currency, d.age, k, coalesce(x.cost, 0) AS cost
          FROM days d CROSS JOIN range(1, 500) AS ages(k) LEFT JOIN delivered x USING (usage_date, currency, k)) a
    JOIN delivered b USING (usage_date, currency) WHERE b.k = a.k + 1 GROUP BY 1, 2)
SELECT usage_date, currency, CAST(age AS INTEGER) AS age, cost AS billed_cost,
       CAST(cost AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE growth.currency = d.currency AND growth.k >= d.age), 1)
         AS expected_cost
FROM delivered d WHERE k = age
"""
