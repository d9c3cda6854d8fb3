"""Runnable jobs: each takes a Spark session and the folder holding the raw input tables, and returns a DataFrame.

Jobs that write (landing, publishing, audit, merges, streams) write into a fresh folder under the session's
checkpoint root and return what they read back, so the returned rows are the stored rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import usage_date
from ledgerline.functions.money import MONEY
from ledgerline.operators import (
    approx,
    aws_responses,
    charges,
    commitment,
    coverage,
    drivers,
    gcp_reports,
    line_items,
    models,
    normalize,
    quality,
    rates,
    reservations,
    resources,
    spend,
    staging,
    statements,
    suggestions,
    volume_shifts,
)
from ledgerline.plans import catch_up, coverage_ledger, daily_run, inputs, line_item_store, morning_runs, period_figures, sinks, tag_history_store
from ledgerline.session import new_work_dir, prepare
from ledgerline.streaming import feeds
from ledgerline.sources import tables
from ledgerline.sources.tables import read_raw

log = logging.getLogger(__name__)

FIRST_DAY = inputs.DEFAULT_FIRST_DAY
LAST_DAY = inputs.DEFAULT_LAST_DAY
AS_OF = spend.DEFAULT_AS_OF
MONTHS = spend.DEFAULT_MONTHS
MONTH_TO_DATE_DAY = dt.date(2026, 3, 31)
FORECAST_DAY = dt.date(2026, 3, 15)
RELOAD_SINCE = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)


def _spend(spark: SparkSession, root: str) -> DataFrame:
    return inputs.daily_spend(spark, root, AS_OF, MONTHS)


# Landing, staging and the flagship -------------------------------------------------------------------------------


def ingest_aws_responses(spark: SparkSession, root: str) -> DataFrame:
    """Land every day of saved AWS responses into ``aws_billing``, day by day and idempotently, tags as landed."""
    wh = daily_run.Warehouse(new_work_dir(prepare(spark), "ingest_aws_responses"))
    params = daily_run.RunParams()
    responses = read_raw(spark, root, "aws_cost_responses")
    bounds = responses.agg(F.min("export_date"), F.max("export_date")).first()
    if bounds[0] is not None:
        params.first_day, params.last_day = bounds[0], bounds[1]
    daily_run.land_aws_days(spark, responses, wh, params, map_tags=False)
    return tables.read_table(spark, wh.aws_billing, tables.AWS_BILLING) if sinks.path_exists(
        spark, wh.aws_billing
    ) else tables.empty(spark, tables.AWS_BILLING)


def ingest_gcp_export(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the nested GCP export into ``gcp_billing``, replacing each usage day, tags as landed."""
    wh = daily_run.Warehouse(new_work_dir(prepare(spark), "ingest_gcp_export"))
    params = daily_run.RunParams()
    export = read_raw(spark, root, "gcp_billing_export")
    bounds = export.agg(F.min("usage_start_time"), F.max("usage_start_time")).first()
    if bounds[0] is not None:
        params.first_day, params.last_day = bounds[0].date(), bounds[1].date()
    daily_run.land_gcp_days(spark, export, wh, params, map_tags=False)
    return tables.read_table(spark, wh.gcp_billing, tables.GCP_BILLING)


def normalize_landing_tags(spark: SparkSession, root: str) -> DataFrame:
    """Land both clouds, report each distinct tag's mapping and row count, then rewrite the tags in place."""
    prepare(spark)
    wh = daily_run.Warehouse(new_work_dir(spark, "normalize_landing_tags"))
    params = daily_run.RunParams()
    responses, export = read_raw(spark, root, "aws_cost_responses"), read_raw(spark, root, "gcp_billing_export")
    bounds = [
        *responses.agg(F.min("export_date"), F.max("export_date")).first(),
        *export.agg(F.min(usage_date("usage_start_time")), F.max(usage_date("usage_start_time"))).first(),
    ]
    if days := [d for d in bounds if d is not None]:
        params.first_day, params.last_day = min(days), max(days)
    daily_run.land_aws_days(spark, responses, wh, params, map_tags=False)
    daily_run.land_gcp_days(spark, export, wh, params, map_tags=False)
    aws, gcp = daily_run.read_landing(spark, wh)
    report_path = wh.path("tag_changes")
    normalize.tag_change_report(aws, gcp).write.parquet(report_path)
    for path, date_col, tag_col, schema in (
        (wh.aws_billing, "export_date", "cost_center_tag", tables.AWS_BILLING),
        (wh.gcp_billing, "usage_start_date", "label_cost_centre", tables.GCP_BILLING),
    ):
        if sinks.path_exists(spark, path):
            daily_run.normalize_landing_days(spark, path, date_col, tag_col, schema, params.first_day, params.last_day)
    return spark.read.parquet(report_path)


def build_stg_billing_raw(spark: SparkSession, root: str) -> DataFrame:
    """The unified staging table, published as a view over the plan."""
    return sinks.as_view(inputs.stg_billing_raw(spark, root), "stg_billing_raw")


def build_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: daily spend over the trailing 13 months, tested and then published as a new version."""
    prepare(spark)
    wh = daily_run.Warehouse(new_work_dir(spark, "build_daily_spend"))
    # Staging is read once: its groups over all dates are written, then windowed into daily spend and counted for
    # the staging tests.
    stg = inputs.stg_billing_raw(spark, root)
    groups_path = wh.path("_spend_groups")
    spend.spend_groups_with_null_costs(stg).write.mode("errorifexists").parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    candidate = spend.rolling_window(groups, AS_OF, MONTHS).select(*tables.DAILY_SPEND.fieldNames())
    folder = sinks.write_version(candidate, wh.daily_spend, "date", ["cloud_provider", "cost_centre"])
    written = tables.read_table(spark, folder, tables.DAILY_SPEND)
    quality.raise_if_blocked(quality.column_tests_from_groups(groups, written).collect())
    sinks.release(spark, folder)
    return sinks.read_published(spark, wh.daily_spend, tables.DAILY_SPEND)


def run_column_tests(spark: SparkSession, root: str) -> DataFrame:
    stg = inputs.stg_billing_raw(spark, root)
    return quality.column_tests(stg, spend.daily_spend(stg, AS_OF, MONTHS))


def check_row_counts_and_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count each run day's landing rows, warn below the minimums and append one audit row per day."""
    aws = inputs.aws_landing(spark, root)
    gcp = inputs.gcp_landing(spark, root)
    counts = quality.landing_counts_by_day(spark, aws, gcp, FIRST_DAY, LAST_DAY)
    path = f"{new_work_dir(spark, 'pipeline_runs')}/pipeline_runs"
    daily_run.append_audit(quality.audit_rows(counts), path)
    return tables.read_table(spark, path, tables.RUN_AUDIT) if sinks.path_exists(spark, path) else tables.empty(spark, tables.RUN_AUDIT)


def daily_billing_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily job over every default day into a fresh warehouse; returns the published daily spend."""
    return daily_run.daily_billing_run(spark, root, new_work_dir(prepare(spark), "daily_billing_run"))


def resume_interrupted_run(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped after staging, then restarted with the same parameters; it resumes at the tests."""
    warehouse = new_work_dir(prepare(spark), "resume_interrupted_run")
    daily_run.daily_billing_run(spark, root, warehouse, until="stage")
    return daily_run.daily_billing_run(spark, root, warehouse)


def _all_days(spark: SparkSession, root: str, line_items: bool = False, **settings) -> daily_run.RunParams:
    """Settings of a run over the default days and any earlier or later ones that the raw tables hold."""
    params = daily_run.RunParams(**settings)
    export_day, usage_day = F.col("export_date"), usage_date("usage_start_time")
    days = {"aws_cost_responses": export_day, "gcp_billing_export": usage_day} | ({"aws_line_items": usage_day} if line_items else {})
    found = [d for name, day in days.items() for d in read_raw(spark, root, name).agg(F.min(day), F.max(day)).first() if d is not None]
    params.first_day, params.last_day = min([params.first_day, *found]), max([params.last_day, *found])
    return params


def registry_billing_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily job with Finance's registry, instead of the fixed map, as the source of cost-centre names."""
    params = _all_days(spark, root, tags=daily_run.MAP_FROM_REGISTRY)
    return daily_run.daily_billing_run(spark, root, new_work_dir(prepare(spark), "registry_billing_run"), params)


def fill_missing_aws_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily job with AWS days that landed no responses filled from line items; returns the filled rows."""
    warehouse = new_work_dir(prepare(spark), "fill_missing_aws_days")
    return catch_up.fill_missing_aws_days(spark, root, warehouse, _all_days(spark, root, line_items=True, tags=daily_run.MAP_IN_STAGING))


def reload_changed_days(spark: SparkSession, root: str) -> DataFrame:
    """A daily run as of 1 March 2026, then a reload of only the days that received more data since."""
    warehouse = new_work_dir(prepare(spark), "reload_changed_days")
    daily_run.daily_billing_run(spark, root, warehouse, _all_days(spark, root, delivered_until=RELOAD_SINCE))
    return catch_up.reload_changed_days(spark, root, warehouse, RELOAD_SINCE)


def replay_morning_runs(spark: SparkSession, root: str) -> DataFrame:
    """The daily job replayed for each default day with what had arrived by its morning, beside the figures of all data."""
    warehouse = new_work_dir(prepare(spark), "replay_morning_runs")
    morning_runs.replay_mornings(spark, root, warehouse)
    return morning_runs.completeness(spark, warehouse, inputs.stg_billing_raw(spark, root))


def landing_row_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_counts_by_day(
        spark, inputs.aws_landing(spark, root), inputs.gcp_landing(spark, root), FIRST_DAY, LAST_DAY
    )


def find_volume_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a landing table's daily rows moved to a lasting new level, over the default days."""
    return volume_shifts.volume_shifts(
        quality.landing_counts_by_day(spark, inputs.aws_landing(spark, root), inputs.gcp_landing(spark, root), FIRST_DAY, LAST_DAY)
    )


def dedup_latest_export(spark: SparkSession, root: str) -> DataFrame:
    return staging.keep_latest_export(inputs.gcp_landing(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.duplicate_report(inputs.gcp_landing(spark, root))


def recover_discarded_gcp_charges(spark: SparkSession, root: str) -> DataFrame:
    """Which discarded GCP rows were charges of their own; these are written to ``lost_gcp_charges`` for review."""
    work = new_work_dir(prepare(spark), "recover_discarded_gcp_charges")
    numbered = charges.distinct_charges(_export(spark, root)).withColumn("charge", F.monotonically_increasing_id())
    reported = charges.with_key_report(numbered)
    reported.write.parquet(f"{work}/gcp_charges")
    found = spark.read.schema(reported.schema).parquet(f"{work}/gcp_charges")
    charges.without_kept(found).write.parquet(f"{work}/lost_gcp_charges")
    return charges.reports(found)


def accrue_late_gcp_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each usage day's expected final GCP cost at the close of February 2026, from how late earlier charges came."""
    return charges.accrue_late_cost(charges.first_deliveries(_export(spark, root)), charges.DEFAULT_CLOSE)


# Reports on daily spend ------------------------------------------------------------------------------------------


def monthly_spend_by_cost_centre(spark: SparkSession, root: str) -> DataFrame:
    return spend.monthly_spend_by_cost_centre(_spend(spark, root))


def month_to_date_spend(spark: SparkSession, root: str) -> DataFrame:
    return spend.month_to_date_spend(_spend(spark, root), MONTH_TO_DATE_DAY)


def spend_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return spend.spend_day_over_day(_spend(spark, root))


def top_services_by_month(spark: SparkSession, root: str) -> DataFrame:
    return spend.top_services_by_month(_spend(spark, root))


def top_accounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return spend.top_accounts_by_month(_spend(spark, root))


def committed_discount_share(spark: SparkSession, root: str) -> DataFrame:
    return spend.committed_discount_share(_spend(spark, root))


def unallocated_spend_trend(spark: SparkSession, root: str) -> DataFrame:
    return spend.unallocated_spend_trend(_spend(spark, root))


def spend_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return spend.spend_rolling_7d(_spend(spark, root))


def spend_anomalies_zscore(spark: SparkSession, root: str) -> DataFrame:
    return spend.spend_anomalies_zscore(_spend(spark, root))


def cross_cloud_cost_centre_pivot(spark: SparkSession, root: str) -> DataFrame:
    return spend.cross_cloud_pivot(_spend(spark, root))


def unmapped_tags_report(spark: SparkSession, root: str) -> DataFrame:
    return spend.unmapped_tags_report(_spend(spark, root))


def chargeback_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's whole spend charged to cost centres, unallocated spend in proportion to their own."""
    return statements.chargeback_statement(_spend(spark, root))


def find_spend_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The combinations of service, account and cost centre that drove each month's rise in spend."""
    return drivers.spend_drivers(_written(drivers.monthly_changes(_spend(prepare(spark), root)), "monthly_changes"))


def resource_figures_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct resources and typical cost for every span of whole months, from stored daily summaries alone."""
    store = f"{new_work_dir(prepare(spark), 'resource_figures')}/daily_summaries"
    stg = _written(inputs.stg_billing_raw(spark, root).select("date", "cloud_provider", "resource_id", "cost_usd"), "staging")
    first, last = stg.agg(F.min("date"), F.max("date")).first()
    period_figures.store_days(stg, store, (first or FIRST_DAY, last or LAST_DAY))
    return period_figures.figures_of_periods(spark, store, period_figures.month_spans(FIRST_DAY, LAST_DAY))


def check_row_growth(spark: SparkSession, root: str) -> DataFrame:
    groups = spend.aggregate_daily_spend(inputs.stg_billing_raw(spark, root))
    return quality.check_row_growth(spark, groups, FIRST_DAY, LAST_DAY, MONTHS)


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage.tag_coverage(inputs.stg_billing_raw(spark, root))


def resource_daily_cost(spark: SparkSession, root: str) -> DataFrame:
    return resources.resource_daily_cost(inputs.stg_billing_raw(spark, root))


def resource_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return resources.resource_first_seen(inputs.stg_billing_raw(spark, root))


def resource_tag_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history after all days were loaded into it; later days are merged by the same call."""
    gcp = inputs.stg_billing_raw(spark, root).where(F.col("cloud_provider") == "GCP")
    store = new_work_dir(spark, "resource_tag_history")
    tag_history_store.update_tag_history(spark, gcp, store)
    return tag_history_store.read_tag_history(spark, store)


# Normalisation through other sources -----------------------------------------------------------------------------


def normalize_from_registry(spark: SparkSession, root: str) -> DataFrame:
    """Map landing tags through Finance's registry, flagging unmapped tags; rejected registry tags are reported."""
    report, rejected = normalize.registry_mapping_report(
        inputs.aws_landing(spark, root), inputs.gcp_landing(spark, root), read_raw(spark, root, "cost_centre_registry")
    )
    for row in rejected.collect():
        log.warning("registry tag %r rejected: conflicting names %s", row["tag"], row["names"])
    return report


def suggest_registry_entries(spark: SparkSession, root: str) -> DataFrame:
    """For landed tags that the registry doesn't map, the cost centres of its most similar tags."""
    registry = read_raw(prepare(spark), root, "cost_centre_registry")
    report, _ = normalize.registry_mapping_report(inputs.aws_landing(spark, root), inputs.gcp_landing(spark, root), registry)
    return suggestions.suggest_cost_centres(report, normalize.registry_lookup(registry)[0])


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return normalize.registry_conflicts(read_raw(spark, root, "cost_centre_registry"))


def normalize_currency(spark: SparkSession, root: str) -> DataFrame:
    return normalize.usd_by_day_and_currency(read_raw(spark, root, "gcp_billing_export"), read_raw(spark, root, "fx_rates"))


def repair_missing_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Days without a rate converted at the last known one; daily spend in USD is published with the filled rates.

    Returns the filled days; those whose last rate is too old stay open and are logged.
    """
    work = new_work_dir(prepare(spark), "repair_missing_fx_rates")
    fx_rates = read_raw(spark, root, "fx_rates")
    filled = rates.filled_gaps(normalize_currency(spark, root), fx_rates)
    filled.write.parquet(f"{work}/filled_rates")
    filled = spark.read.schema(filled.schema).parquet(f"{work}/filled_rates")
    for row in filled.where(F.col("usd_rate").isNull()).groupBy("currency").agg(F.count(F.lit(1)).alias("days"), F.min("usage_date").alias("first")).collect():
        log.warning("no recent %s rate for %d day(s) from %s on; their cost stays unconverted", row["currency"], row["days"], row["first"])
    sinks.publish(_spend_in_usd(spark, root, rates.with_filled_rates(fx_rates, filled)), f"{work}/daily_spend_in_usd")
    return filled


def daily_spend_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend with kept GCP rows converted from their billing currency by the day's rate."""
    return _spend_in_usd(spark, root, read_raw(prepare(spark), root, "fx_rates"))


def _spend_in_usd(spark: SparkSession, root: str, fx_rates: DataFrame) -> DataFrame:
    aws, gcp = inputs.normalized_landing(spark, root, keep_currency=True)
    gcp_rows = staging.stage_gcp_rows(staging.keep_latest_export(gcp))
    rated = normalize.with_usd_rate(gcp_rows, "date", "currency", fx_rates)
    converted = rated.select(
        "date",
        "cloud_provider",
        "cost_centre",
        "service_name",
        *[normalize.to_usd(F.col(c), F.col("usd_rate")).cast(MONEY).alias(c) for c in ("cost_usd", "committed_cost", "on_demand_cost")],
        "resource_id",
        "account_id",
        F.col("usd_rate").isNull().alias("_unconverted"),
    )
    aws_rows = staging.stage_aws(aws).withColumn("_unconverted", F.lit(False))
    window = spend.rolling_window(aws_rows.unionByName(converted), AS_OF, MONTHS)
    return window.groupBy(*spend.SPEND_KEYS).agg(
        F.sum("cost_usd").cast("decimal(38,10)").alias("total_cost_usd"),
        F.sum("committed_cost").cast("decimal(38,10)").alias("committed_usd"),
        F.sum("on_demand_cost").cast("decimal(38,10)").alias("on_demand_usd"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("_unconverted").alias("unconverted_rows"),
    )


# AWS line items and responses ------------------------------------------------------------------------------------


def _current_items(spark: SparkSession, root: str) -> DataFrame:
    return line_items.current_line_items(read_raw(spark, root, "aws_line_items"))


def ingest_aws_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Merge all delivered line items into a fresh current-state table and return it."""
    store = new_work_dir(prepare(spark), "aws_line_items")
    line_item_store.merge_line_items(spark, read_raw(spark, root, "aws_line_items"), store)
    return line_item_store.read_current(spark, store)


def restated_line_items(spark: SparkSession, root: str) -> DataFrame:
    return line_items.restated_line_items(read_raw(spark, root, "aws_line_items"))


def restatement_impact_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per usage day and currency, how much later restatements moved AWS cost away from the first load."""
    return line_items.restatement_impact_by_day(read_raw(spark, root, "aws_line_items"))


def aws_cost_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Current AWS lines per day, account, service and currency, converted to USD by the day's rate."""
    return line_items.cost_in_usd(_current_items(spark, root), read_raw(spark, root, "fx_rates"))


def line_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return line_items.line_type_summary(_current_items(spark, root))


def aws_daily_cost_groups(spark: SparkSession, root: str) -> DataFrame:
    return line_items.daily_cost_groups(_current_items(spark, root))


def sample_line_items(spark: SparkSession, root: str) -> DataFrame:
    return line_items.sample_lines(_current_items(spark, root), 0.01, seed=17)


def aws_responses_vs_line_items(spark: SparkSession, root: str) -> DataFrame:
    groups = line_items.daily_cost_groups(_current_items(spark, root))
    return line_items.responses_vs_line_items(inputs.aws_landing(spark, root), groups)


def _staging_from_line_items(spark: SparkSession, root: str) -> DataFrame:
    _, gcp = inputs.normalized_landing(spark, root)
    return staging.union_providers(line_items.stage_line_items(_current_items(spark, root)), staging.stage_gcp(gcp))


def daily_spend_from_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend with the AWS side built from current line items instead of the cost responses."""
    return spend.daily_spend(_staging_from_line_items(spark, root), AS_OF, MONTHS)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an aggregate that is read more than once."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def explain_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Why each cost centre's bill changed from month to month: resources new, ended, retagged, or with another cost."""
    costs = _written(statements.monthly_resource_cost(_staging_from_line_items(prepare(spark), root)), "resource_cost")
    return statements.explain_monthly_change(costs, *costs.agg(F.min("month"), F.max("month")).first())


def recommend_hourly_commitment(spark: SparkSession, root: str) -> DataFrame:
    """Per AWS service, the hourly spend commitment that would have cost least over the hours on record."""
    hourly = _written(commitment.hourly_usage_spend(_current_items(prepare(spark), root)), "hourly_spend")
    span = F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))
    hours = hourly.agg(span.alias("span")).first()["span"]
    return commitment.recommend_hourly_commitment(hourly, 0 if hours is None else hours // 3600 + 1)


def spread_reservation_fees(spark: SparkSession, root: str) -> DataFrame:
    """AWS reservation fees charged to the accounts and cost centres that used the reserved capacity."""
    return reservations.spread_reservation_fees(_current_items(prepare(spark), root))


def quarantine_aws_responses(spark: SparkSession, root: str) -> DataFrame:
    """Land every good group and append every problem, with its raw text, to an error table; returns the problems."""
    work = new_work_dir(prepare(spark), "quarantine_aws_responses")
    good, bad = aws_responses.quarantine_responses(read_raw(spark, root, "aws_cost_responses"))
    bad.write.mode("append").parquet(f"{work}/aws_response_errors")
    good.write.mode("overwrite").partitionBy("export_date").parquet(f"{work}/aws_billing")
    errors = spark.read.parquet(f"{work}/aws_response_errors")
    return errors.select("response_id", "export_date", "bucket_index", "group_index", "reason")


def flag_provisional(spark: SparkSession, root: str) -> DataFrame:
    """Responses fetched before the provider's data for the day was final (09:00 UTC the next day)."""
    return aws_responses.flag_provisional(read_raw(prepare(spark), root, "aws_cost_responses"))


# Raw GCP export reports ------------------------------------------------------------------------------------------


def _export(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(prepare(spark), root, "gcp_billing_export")


def late_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.late_export_rows(_export(spark, root))


def days_to_reload_for_late_exports(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.days_to_reload(_export(spark, root))


def invoice_month_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.invoice_month_mismatch(_export(spark, root))


def credit_breakdown_by_type(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.credit_breakdown_by_type(_export(spark, root))


def label_key_variants(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.label_key_variants(_export(spark, root))


def project_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.project_monthly_spend(_export(spark, root))


def spend_by_billing_account(spark: SparkSession, root: str) -> DataFrame:
    """GCP charges per billing account, invoice month and currency, for reconciliation against invoices."""
    return gcp_reports.spend_by_billing_account(_export(spark, root))


def unit_cost_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return gcp_reports.unit_cost_by_sku(_export(spark, root))


# Audit table -----------------------------------------------------------------------------------------------------


def check_sla(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_sla(spark, read_raw(prepare(spark), root, "run_audit"), FIRST_DAY, LAST_DAY)


def audit_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_history_summary(spark, read_raw(prepare(spark), root, "run_audit"), FIRST_DAY, LAST_DAY)


# Estimates -------------------------------------------------------------------------------------------------------


def approx_cost_quantiles_by_service(spark: SparkSession, root: str) -> DataFrame:
    return approx.cost_quantiles_by_service(inputs.stg_billing_raw(spark, root))


def approx_export_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.export_lag_percentiles(_export(spark, root))


def approx_daily_active_resources(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_active_resources(_export(spark, root))


def approx_distinct_resources_by_cost_centre(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_resources_by_cost_centre(
        spend.rolling_window(inputs.stg_billing_raw(spark, root), AS_OF, MONTHS)
    )


def approx_top_resources_by_cost(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_resources_by_cost(_export(spark, root))


# Learned views ---------------------------------------------------------------------------------------------------


def infer_cost_centre_untagged(spark: SparkSession, root: str) -> DataFrame:
    gcp = inputs.stg_billing_raw(spark, root).where(F.col("cloud_provider") == "GCP")
    return models.infer_cost_centres(gcp, _export(spark, root))


def forecast_month_end_spend(spark: SparkSession, root: str) -> DataFrame:
    return models.forecast_month_end(_spend(spark, root), FORECAST_DAY)


def spend_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return models.spend_anomaly_model(_spend(spark, root))



# Streams ---------------------------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(prepare(spark), name)
    return work, f"{work}/_checkpoints"


def stream_gcp_export_landing(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_gcp_export_landing")
    feeds.land_gcp_export_stream(spark, tables.table_path(root, "gcp_billing_export"), f"{work}/gcp_billing", ckpt)
    return tables.read_table(spark, f"{work}/gcp_billing", tables.GCP_BILLING)


def stream_latest_export_upsert(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_latest_export_upsert")
    feeds.latest_export_upsert_stream(spark, tables.table_path(root, "gcp_billing_export"), f"{work}/gcp_latest", ckpt)
    return tables.read_table(spark, f"{work}/gcp_latest", tables.GCP_BILLING)


def stream_gcp_daily_cost(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_gcp_daily_cost")
    feeds.gcp_daily_cost_stream(spark, tables.table_path(root, "gcp_billing_export"), f"{work}/gcp_daily_cost", ckpt)
    out = spark.read.parquet(f"{work}/gcp_daily_cost")
    return out.select(*feeds.GCP_DAILY_KEYS, "rows", "cost", "credits_amount")


def stream_aws_line_items_merge(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_aws_line_items_merge")
    feeds.line_items_merge_stream(spark, tables.table_path(root, "aws_line_items"), f"{work}/line_items", ckpt)
    return line_item_store.read_current(spark, f"{work}/line_items")


def stream_late_row_alerts(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_late_row_alerts")
    feeds.late_row_alerts_stream(spark, tables.table_path(root, "gcp_billing_export"), f"{work}/alerts", ckpt)
    return spark.read.parquet(f"{work}/alerts")


def stream_response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_response_quarantine")
    feeds.response_quarantine_stream(spark, tables.table_path(root, "aws_cost_responses"), work, ckpt)
    if not sinks.path_exists(spark, f"{work}/aws_response_errors"):
        return quality_empty_problems(spark)
    errors = spark.read.parquet(f"{work}/aws_response_errors")
    return errors.select("response_id", "export_date", "bucket_index", "group_index", "reason")


def quality_empty_problems(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "response_id bigint, export_date date, bucket_index int, group_index int, reason string"
    )


def stream_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds streamed, with tag coverage published after every batch; returns the last figures."""
    work, ckpt = _stream_dirs(spark, "stream_tag_coverage")
    sources = [tables.table_path(root, name) for name in ("aws_cost_responses", "gcp_billing_export")]
    feeds.tag_coverage_streams(spark, *sources, work, ckpt)
    return coverage_ledger.read_coverage(spark, f"{work}/tag_coverage")
