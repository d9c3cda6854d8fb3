"""Declared schemas of the raw inputs and of the tables the jobs write, and readers that never infer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.functions.money import MONEY, RAW_MONEY, SUM_MONEY

S, D, TS, L, I = T.StringType(), T.DateType(), T.TimestampType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GCP_EXPORT = _struct(
    ("billing_account_id", S),
    ("service", _struct(("id", S), ("description", S))),
    ("sku", _struct(("id", S), ("description", S))),
    ("usage_start_time", TS),
    ("usage_end_time", TS),
    ("project", _struct(("id", S), ("name", S))),
    ("labels", T.ArrayType(_struct(("key", S), ("value", S)))),
    ("resource", _struct(("name", S), ("global_name", S))),
    ("cost", RAW_MONEY),
    ("currency", S),
    ("usage", _struct(("amount", T.DoubleType()), ("unit", S))),
    ("credits", T.ArrayType(_struct(("name", S), ("amount", RAW_MONEY), ("type", S)))),
    ("invoice", _struct(("month", S))),
    ("cost_type", S),
    ("export_time", TS),
)

AWS_LINE_ITEMS = _struct(
    ("line_item_id", L),
    ("usage_start_time", TS),
    ("linked_account_id", S),
    ("service_name", S),
    ("resource_id", S),
    ("cost_center_tag", S),
    ("line_item_type", S),
    ("unblended_cost", RAW_MONEY),
    ("currency_code", S),
    ("loaded_at", TS),
)

AWS_COST_RESPONSES = _struct(
    ("response_id", L),
    ("fetch_id", L),
    ("export_date", D),
    ("page", I),
    ("fetched_at", TS),
    ("body", S),
)

COST_CENTRE_REGISTRY = _struct(("tag", S), ("cost_centre", S), ("owner_team", S), ("updated_at", TS))

FX_RATES = _struct(("rate_date", D), ("currency", S), ("usd_rate", T.DecimalType(14, 8)))

RUN_AUDIT = _struct(("run_date", D), ("pipeline", S), ("status", S), ("warnings", S), ("completed_at", TS))

# Tables the jobs write.
AWS_BILLING = _struct(
    ("export_date", D),
    ("service_name", S),
    ("linked_account_id", S),
    ("cost_center_tag", S),
    ("line_item_unblended_cost", MONEY),
    ("line_item_type", S),
    ("line_item_resource_id", S),
)

GCP_BILLING = _struct(
    ("usage_start_date", D),
    ("service_description", S),
    ("sku_description", S),
    ("project_id", S),
    ("resource_name", S),
    ("cost", MONEY),
    ("credits_amount", MONEY),
    ("label_cost_centre", S),
    ("export_time", TS),
)

STG_BILLING_RAW = _struct(
    ("date", D),
    ("cloud_provider", S),
    ("cost_centre", S),
    ("service_name", S),
    ("cost_usd", MONEY),
    ("committed_cost", MONEY),
    ("on_demand_cost", MONEY),
    ("resource_id", S),
    ("account_id", S),
)

DAILY_SPEND = _struct(
    ("date", D),
    ("cloud_provider", S),
    ("cost_centre", S),
    ("service_name", S),
    ("account_id", S),
    ("total_cost_usd", SUM_MONEY),
    ("committed_usd", SUM_MONEY),
    ("on_demand_usd", SUM_MONEY),
    ("row_count", L),
)

CURRENT_LINE_ITEMS = _struct(
    ("line_item_id", L),
    ("usage_date", D),
    ("usage_start_time", TS),
    ("linked_account_id", S),
    ("service_name", S),
    ("resource_id", S),
    ("cost_center_tag", S),
    ("line_item_type", S),
    ("unblended_cost", RAW_MONEY),
    ("currency_code", S),
    ("loaded_at", TS),
    ("versions", L),
)

RAW_TABLES = {
    "gcp_billing_export": GCP_EXPORT,
    "aws_line_items": AWS_LINE_ITEMS,
    "aws_cost_responses": AWS_COST_RESPONSES,
    "cost_centre_registry": COST_CENTRE_REGISTRY,
    "fx_rates": FX_RATES,
    "run_audit": RUN_AUDIT,
}


def table_path(root: str, name: str) -> str:
    """Where a raw table lives under a data folder: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw input table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a table this library wrote, with its declared schema and column order (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
