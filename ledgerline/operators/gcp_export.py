"""The nested GCP billing export flattened into ``gcp_billing`` landing rows.

One row out per row in, repeats included: four struct fields, the committed-use credit sum and the cost-centre label.
A pure projection: it fuses into the scan's codegen stage and needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, usage_date
from ledgerline.functions.money import MONEY
from ledgerline.functions.nested import credit_sum, first_label_value
from ledgerline.functions.tags import GCP_LABEL_KEY


def select_usage_days(export: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose usage started on a UTC day in [start, end]; export time never selects the day.

    Written as a half-open timestamp range so that it reaches the Parquet scan as pushed filters.
    """
    lo = F.lit(as_date(start)).cast("timestamp")
    hi = F.lit(as_date(end) + dt.timedelta(days=1)).cast("timestamp")
    return export.where((F.col("usage_start_time") >= lo) & (F.col("usage_start_time") < hi))


def flatten_export(export: DataFrame, keep_currency: bool = False, label_key: str = GCP_LABEL_KEY) -> DataFrame:
    """``gcp_billing`` columns; with ``keep_currency`` the billing currency is kept for later conversion."""
    cols = [
        usage_date(F.col("usage_start_time")).alias("usage_start_date"),
        F.col("service.description").alias("service_description"),
        F.col("sku.description").alias("sku_description"),
        F.col("project.id").alias("project_id"),
        F.col("resource.name").alias("resource_name"),
        F.col("cost").cast(MONEY).alias("cost"),
        credit_sum(F.col("credits")).alias("credits_amount"),
        first_label_value(F.col("labels"), label_key).alias("label_cost_centre"),
        F.col("export_time"),
    ]
    if keep_currency:
        cols.append(F.col("currency"))
    return export.select(*cols)


# Reference SQL (DuckDB dialect) for the flattened landing rows, over a view named gcp_billing_export.
GCP_BILLING_COLUMNS_SQL = """
       CAST(usage_start_time AS DATE) AS usage_start_date,
       service.description AS service_description,
       sku.description AS sku_description,
       project.id AS project_id,
       resource.name AS resource_name,
       CAST(cost AS DECIMAL(28,10)) AS cost,
       CAST(list_sum(list_transform(
           list_filter(credits, lambda c: c.type = 'COMMITTED_USAGE_DISCOUNT' AND c.amount IS NOT NULL),
           lambda c: c.amount)) AS DECIMAL(28,10)) AS credits_amount,
       list_filter(labels, lambda l: l.key = 'cost-centre')[1].value AS label_cost_centre,
       export_time"""

GCP_BILLING_SQL = f"SELECT {GCP_BILLING_COLUMNS_SQL}\nFROM gcp_billing_export"

GCP_BILLING_WITH_CURRENCY_SQL = f"SELECT {GCP_BILLING_COLUMNS_SQL}, currency\nFROM gcp_billing_export"
