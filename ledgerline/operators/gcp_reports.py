"""Reports over the raw GCP export: late arrivals, invoices, credits, label keys, projects and SKUs.

Each counts every export row, repeats included, and is a single grouped aggregate with map-side partial
aggregation; skewed groups (one shared project holds a tenth of all rows) are combined on each map task before the
shuffle, so no task receives a hot group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import hours_between, usage_date, yyyymm
from ledgerline.functions.money import RAW_SUM, SUM_MONEY, money_minus, sum_raw
from ledgerline.functions.nested import all_credit_sum
from ledgerline.operators.gcp_export import GCP_BILLING_SQL
from ledgerline.operators.staging import keep_latest_with_losses

LATE_HOURS = 72
RUN_HOUR = 6


def _delay_hours() -> F.Column:
    return hours_between(F.col("export_time"), F.col("usage_end_time"))


def late_export_rows(export: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per usage day: rows, rows exported more than ``late_hours`` after usage ended, their cost, largest delay."""
    late = F.col("export_time") > F.col("usage_end_time") + F.make_interval(hours=F.lit(late_hours))
    zero = F.lit(0).cast(RAW_SUM)
    return export.groupBy(usage_date(F.col("usage_start_time")).alias("usage_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(sum_raw(F.when(late, F.col("cost"))), zero).alias("late_cost"),
        F.max(_delay_hours()).alias("max_delay_hours"),
    )


def days_to_reload(export: DataFrame, run_hour: int = RUN_HOUR) -> DataFrame:
    """Usage days with rows exported after the next day's daily run, which therefore need a reload."""
    day = usage_date(F.col("usage_start_time"))
    run_time = F.date_add(day, 1).cast("timestamp") + F.make_interval(hours=F.lit(run_hour))
    late = F.col("export_time") > run_time
    out = export.groupBy(day.alias("usage_date")).agg(
        F.count_if(late).alias("late_rows"),
        sum_raw(F.when(late, F.col("cost"))).alias("late_cost"),
        F.max("export_time").alias("last_export_time"),
    )
    return out.where(F.col("late_rows") > 0)


def invoice_month_mismatch(export: DataFrame) -> DataFrame:
    usage_month = yyyymm(F.col("usage_start_time"))
    return (
        export.where(~F.col("invoice.month").eqNullSafe(usage_month))
        .groupBy(usage_month.alias("usage_month"), F.col("invoice.month").alias("invoice_month"))
        .agg(F.count(F.lit(1)).alias("rows"), sum_raw("cost").alias("cost"))
    )


def credit_breakdown_by_type(export: DataFrame) -> DataFrame:
    """Every credit element per usage month and exact type: element count and summed non-NULL amounts."""
    credits = export.select(yyyymm(F.col("usage_start_time")).alias("usage_month"), F.explode("credits").alias("c"))
    return credits.groupBy("usage_month", F.col("c.type").alias("credit_type")).agg(
        F.count(F.lit(1)).alias("credits"), sum_raw("c.amount").alias("amount")
    )


def _variant_key(key: F.Column, canonical: str) -> F.Column:
    folded = F.replace(F.lower(key), F.lit("_"), F.lit("-"))
    return (key != F.lit(canonical)) & folded.isin("cost-centre", "cost-center")


def label_key_variants(export: DataFrame, canonical: str = "cost-centre") -> DataFrame:
    """Label keys that look like the cost-centre key without matching it exactly.

    Each row contributes once per distinct variant key it holds (for the row and cost counts) plus the number of
    its elements with that key (for the label count); no row identity is needed.
    """
    keys = F.array_distinct(
        F.transform(F.filter("labels", lambda l: _variant_key(l["key"], canonical)), lambda l: l["key"])
    )
    per_row = export.select("labels", "cost", F.explode(keys).alias("label_key"))
    per_row = per_row.select(
        "label_key",
        "cost",
        F.size(F.filter("labels", lambda l: l["key"] == F.col("label_key"))).alias("n"),
    )
    return per_row.groupBy("label_key").agg(
        F.sum("n").cast("long").alias("labels"), F.count(F.lit(1)).alias("rows"), sum_raw("cost").alias("cost")
    )


def project_monthly_spend(export: DataFrame) -> DataFrame:
    """Cost and credits of every type per month, project and currency; NULL project is its own group."""
    credits = all_credit_sum(F.col("credits"), RAW_SUM)
    return export.groupBy(
        yyyymm(F.col("usage_start_time")).alias("usage_month"), F.col("project.id").alias("project_id"), "currency"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        sum_raw("cost").alias("cost"),
        F.sum(F.coalesce(credits, F.lit(0).cast(RAW_SUM))).cast(RAW_SUM).alias("credits"),
    )


def spend_by_billing_account(export: DataFrame) -> DataFrame:
    """Per billing account, invoice month and billing currency: what the export charges, to set against invoices.

    Every exported row counts, as the provider bills it: rows, cost, credits of every type, net cost (cost plus the
    negative credits), the usage days covered, and how many rows were used in an earlier month than invoiced.
    The few output groups are reduced on each map task before the shuffle.
    """
    credits = all_credit_sum(F.col("credits"), RAW_SUM)
    invoice_month = F.col("invoice.month")
    out = export.groupBy("billing_account_id", invoice_month.alias("invoice_month"), "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_raw("cost").alias("cost"),
        F.sum(F.coalesce(credits, F.lit(0).cast(RAW_SUM))).cast(RAW_SUM).alias("credits"),
        F.min(usage_date(F.col("usage_start_time"))).alias("first_usage_date"),
        F.max(usage_date(F.col("usage_start_time"))).alias("last_usage_date"),
        F.count_if(yyyymm(F.col("usage_start_time")) < invoice_month).alias("rows_from_earlier_months"),
    )
    return out.select(
        "billing_account_id",
        "invoice_month",
        "currency",
        F.col("rows").cast("long"),
        "cost",
        "credits",
        (F.col("cost") + F.col("credits")).cast(RAW_SUM).alias("net_cost"),
        "first_usage_date",
        "last_usage_date",
        F.col("rows_from_earlier_months").cast("long"),
    )


def unit_cost_by_sku(export: DataFrame) -> DataFrame:
    out = export.groupBy(
        yyyymm(F.col("usage_start_time")).alias("usage_month"),
        F.col("service.description").alias("service_description"),
        F.col("sku.id").alias("sku_id"),
        F.col("sku.description").alias("sku_description"),
        F.col("usage.unit").alias("unit"),
        "currency",
    ).agg(F.sum(F.col("usage.amount").cast("double")).alias("usage_amount"), sum_raw("cost").alias("cost"))
    return out.withColumn(
        "unit_cost", F.when(F.col("usage_amount") != 0, F.col("cost").cast("double") / F.col("usage_amount"))
    )


def duplicate_report(gcp_landing: DataFrame) -> DataFrame:
    """Per usage day: rows landed, rows the keep-latest rule discards and their cost, and a first-of-month flag."""
    per_key = keep_latest_with_losses(gcp_landing)
    out = per_key.groupBy("usage_start_date").agg(
        F.sum("landed_rows").cast("long").alias("landed_rows"),
        F.sum(F.col("landed_rows") - 1).cast("long").alias("discarded_rows"),
        F.sum(money_minus(F.col("landed_cost"), F.col("cost"))).cast(SUM_MONEY).alias("discarded_cost"),
    )
    return out.withColumn("first_of_month", F.dayofmonth("usage_start_date") == 1)


def late_row_alerts(export: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """One alert per export row that arrived more than ``late_hours`` after its usage ended."""
    late = F.col("export_time") > F.col("usage_end_time") + F.make_interval(hours=F.lit(late_hours))
    return export.where(late).select(
        "usage_start_time",
        F.col("project.id").alias("project_id"),
        F.col("resource.name").alias("resource_name"),
        F.col("service.description").alias("service_description"),
        "cost",
        "export_time",
        _delay_hours().alias("delay_hours"),
    )


# Reference SQL (DuckDB dialect) over a view named gcp_billing_export.
_LATE = "export_time > usage_end_time + INTERVAL 72 HOUR"
_DELAY_HOURS = "(epoch_us(export_time) - epoch_us(usage_end_time)) / 3600000000.0"
_RUN_TIME = "CAST(CAST(usage_start_time AS DATE) + 1 AS TIMESTAMPTZ) + INTERVAL 6 HOUR"

LATE_EXPORT_ROWS_SQL = f"""
SELECT CAST(usage_start_time AS DATE) AS usage_date, count(*) AS rows,
       count(*) FILTER (WHERE {_LATE}) AS late_rows,
       coalesce(sum(cost) FILTER (WHERE {_LATE}), 0) AS late_cost,
       max({_DELAY_HOURS}) AS max_delay_hours
FROM gcp_billing_export GROUP BY 1
"""

DAYS_TO_RELOAD_SQL = f"""
SELECT CAST(usage_start_time AS DATE) AS usage_date,
       count(*) FILTER (WHERE export_time > {_RUN_TIME}) AS late_rows,
       sum(cost) FILTER (WHERE export_time > {_RUN_TIME}) AS late_cost,
       max(export_time) AS last_export_time
FROM gcp_billing_export GROUP BY 1 HAVING count(*) FILTER (WHERE export_time > {_RUN_TIME}) > 0
"""

INVOICE_MONTH_MISMATCH_SQL = """
SELECT strftime(usage_start_time, '%Y%m') AS usage_month, invoice.month AS invoice_month,
       count(*) AS rows, sum(cost) AS cost
FROM gcp_billing_export
WHERE invoice.month IS DISTINCT FROM strftime(usage_start_time, '%Y%m')
GROUP BY 1, 2
"""

CREDIT_BREAKDOWN_BY_TYPE_SQL = """
SELECT usage_month, c.type AS credit_type, count(*) AS credits, sum(c.amount) AS amount
FROM (SELECT strftime(usage_start_time, '%Y%m') AS usage_month, unnest(credits) AS c FROM gcp_billing_export)
GROUP BY 1, 2
"""

PROJECT_MONTHLY_SPEND_SQL = """
SELECT strftime(usage_start_time, '%Y%m') AS usage_month, project.id AS project_id, currency,
       count(*) AS rows, sum(cost) AS cost,
       sum(coalesce(list_sum(list_transform(list_filter(credits, lambda c: c.amount IS NOT NULL),
                                            lambda c: c.amount)), 0)) AS credits
FROM gcp_billing_export GROUP BY 1, 2, 3
"""

SPEND_BY_BILLING_ACCOUNT_SQL = """
WITH per_group AS (
    SELECT billing_account_id, invoice.month AS invoice_month, currency, count(*) AS rows, sum(cost) AS cost,
           sum(coalesce(list_sum(list_transform(list_filter(credits, lambda c: c.amount IS NOT NULL),
                                                lambda c: c.amount)), 0)) AS credits,
           min(CAST(usage_start_time AS DATE)) AS first_usage_date,
           max(CAST(usage_start_time AS DATE)) AS last_usage_date,
           count(*) FILTER (WHERE strftime(usage_start_time, '%Y%m') < invoice.month) AS rows_from_earlier_months
    FROM gcp_billing_export GROUP BY 1, 2, 3)
SELECT billing_account_id, invoice_month, currency, rows, cost, credits, cost + credits AS net_cost,
       first_usage_date, last_usage_date, rows_from_earlier_months
FROM per_group
"""

UNIT_COST_BY_SKU_SQL = """
SELECT strftime(usage_start_time, '%Y%m') AS usage_month, service.description AS service_description,
       sku.id AS sku_id, sku.description AS sku_description, usage.unit AS unit, currency,
       sum(usage.amount) AS usage_amount, sum(cost) AS cost,
       CASE WHEN sum(usage.amount) <> 0 THEN CAST(sum(cost) AS DOUBLE) / sum(usage.amount) END AS unit_cost
FROM gcp_billing_export GROUP BY 1, 2, 3, 4, 5, 6
"""

LABEL_KEY_VARIANTS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, labels, cost FROM gcp_billing_export),
elements AS (SELECT rid, cost, unnest(labels) AS l FROM numbered),
variants AS (
    SELECT rid, cost, l.key AS label_key FROM elements
    WHERE l.key <> 'cost-centre' AND replace(lower(l.key), '_', '-') IN ('cost-centre', 'cost-center')),
per_row AS (SELECT rid, label_key, count(*) AS n, any_value(cost) AS cost FROM variants GROUP BY 1, 2)
SELECT label_key, sum(n) AS labels, count(*) AS rows, sum(cost) AS cost FROM per_row GROUP BY 1
"""

DUPLICATE_REPORT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY usage_start_date, resource_name, service_description
        ORDER BY export_time DESC NULLS LAST, cost DESC NULLS LAST, project_id DESC NULLS LAST,
                 sku_description DESC NULLS LAST, credits_amount DESC NULLS LAST,
                 label_cost_centre DESC NULLS LAST) AS rn
    FROM ({GCP_BILLING_SQL}))
SELECT usage_start_date, count(*) AS landed_rows, count(*) FILTER (WHERE rn > 1) AS discarded_rows,
       coalesce(sum(cost) FILTER (WHERE rn > 1), 0) AS discarded_cost, day(usage_start_date) = 1 AS first_of_month
FROM ranked GROUP BY 1
"""

LATE_ROW_ALERTS_SQL = f"""
SELECT usage_start_time, project.id AS project_id, resource.name AS resource_name,
       service.description AS service_description, cost, export_time, {_DELAY_HOURS} AS delay_hours
FROM gcp_billing_export WHERE {_LATE}
"""

GCP_DAILY_COST_SQL = f"""
SELECT usage_start_date, project_id, service_description, label_cost_centre, count(*) AS rows,
       CAST(sum(cost) AS DECIMAL(38,10)) AS cost, CAST(sum(credits_amount) AS DECIMAL(38,10)) AS credits_amount
FROM ({GCP_BILLING_SQL}) GROUP BY 1, 2, 3, 4
"""
