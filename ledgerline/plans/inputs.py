"""The shared chain from raw inputs to daily spend, as lazy DataFrames over a data folder.

raw responses ─ land ─► aws_billing ─ map tags ─┐
                                                ├─► stg_billing_raw ─► daily_spend
raw export ─ flatten ─► gcp_billing ─ map tags ─┘

Nothing here writes; the jobs in ``daily_run`` persist the same plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import aws_responses, gcp_export, normalize, spend, staging
from ledgerline.session import prepare
from ledgerline.sources.tables import read_raw

DEFAULT_FIRST_DAY = dt.date(2025, 1, 1)
DEFAULT_LAST_DAY = dt.date(2026, 3, 31)


def aws_landing(spark: SparkSession, root: str) -> DataFrame:
    """``aws_billing`` rows as the response ingest lands them: clean days only, tags not yet mapped."""
    rows, _ = aws_responses.land_responses(read_raw(prepare(spark), root, "aws_cost_responses"))
    return rows


def gcp_landing(spark: SparkSession, root: str, keep_currency: bool = False) -> DataFrame:
    """``gcp_billing`` rows as the export ingest lands them, tags not yet mapped."""
    return gcp_export.flatten_export(read_raw(prepare(spark), root, "gcp_billing_export"), keep_currency)


def normalized_landing(
    spark: SparkSession, root: str, mapping: Mapping[str, str] | None = None, keep_currency: bool = False
) -> tuple[DataFrame, DataFrame]:
    aws = normalize.apply_tag_map(aws_landing(spark, root), "cost_center_tag", mapping)
    gcp = normalize.apply_tag_map(gcp_landing(spark, root, keep_currency), "label_cost_centre", mapping)
    return aws, gcp


def stg_billing_raw(spark: SparkSession, root: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    aws, gcp = normalized_landing(spark, root, mapping)
    return staging.build_staging(aws, gcp)


def daily_spend(
    spark: SparkSession,
    root: str,
    as_of: str | dt.date = spend.DEFAULT_AS_OF,
    months: int = spend.DEFAULT_MONTHS,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    return spend.daily_spend(stg_billing_raw(spark, root, mapping), as_of, months)
