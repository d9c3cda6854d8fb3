"""Cost-centre normalisation: through the fixed map, through Finance's registry, and currency conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.tags import map_tag, tag_map_sql
from ledgerline.operators.aws_responses import AWS_BILLING_SQL
from ledgerline.operators.gcp_export import GCP_BILLING_SQL

AWS_TAG = ("aws_billing", "cost_center_tag")
GCP_TAG = ("gcp_billing", "label_cost_centre")


def apply_tag_map(df: DataFrame, column: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rewrite one tag column through the map; idempotent because no canonical name is also a key."""
    return df.withColumn(column, map_tag(F.col(column), mapping))


def landing_tags(aws_landing: DataFrame, gcp_landing: DataFrame) -> DataFrame:
    """(table_name, original_tag, rows) for both landing tables; partial aggregation before the shuffle."""
    parts = []
    for df, (table, column) in ((aws_landing, AWS_TAG), (gcp_landing, GCP_TAG)):
        parts.append(
            df.groupBy(F.col(column).alias("original_tag"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "original_tag", "rows")
        )
    return parts[0].unionByName(parts[1])


def tag_change_report(
    aws_landing: DataFrame, gcp_landing: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per landing table and distinct original tag: what the map turns it into and how many rows carry it."""
    return landing_tags(aws_landing, gcp_landing).select(
        "table_name",
        "original_tag",
        map_tag(F.col("original_tag"), mapping).alias("normalized_tag"),
        F.col("rows").cast("long"),
    )


def registry_lookup(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the registry into (usable tag -> cost_centre, rejected tags with their names).

    Entries with a NULL name are ignored; a tag with two or more distinct names is rejected and maps nothing.
    The result has one row per registry tag, so it is as small as the registry.
    """
    named = registry.where(F.col("cost_centre").isNotNull())
    per_tag = named.groupBy("tag").agg(
        F.array_sort(F.collect_set("cost_centre")).alias("names"),
    )
    usable = per_tag.where(F.size("names") == 1).select("tag", F.get(F.col("names"), 0).alias("cost_centre"))
    rejected = per_tag.where(F.size("names") > 1).select("tag", "names")
    return usable, rejected


def registry_mapping_report(
    aws_landing: DataFrame, gcp_landing: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Landing tags mapped through the registry: (report rows, rejected registry tags).

    The tag summary is joined to the registry lookup, both aggregates of bounded size; adaptive execution picks a
    broadcast from their measured sizes.
    """
    usable, rejected = registry_lookup(registry)
    tags = landing_tags(aws_landing, gcp_landing)
    joined = tags.join(usable, tags["original_tag"] == usable["tag"], "left")
    report = joined.select(
        "table_name",
        "original_tag",
        F.coalesce(F.col("cost_centre"), F.col("original_tag")).alias("mapped_tag"),
        F.col("cost_centre").isNotNull().alias("is_mapped"),
        F.col("rows").cast("long"),
    )
    return report, rejected


def map_rows_from_registry(df: DataFrame, column: str, registry: DataFrame) -> DataFrame:
    """Rewrite a tag column through the registry, adding ``is_mapped``; unmatched tags keep their value."""
    usable, _ = registry_lookup(registry)
    usable = usable.withColumnRenamed("tag", "_tag").withColumnRenamed("cost_centre", "_mapped")
    out = df.join(usable, df[column] == usable["_tag"], "left")
    return out.withColumn("is_mapped", F.col("_mapped").isNotNull()).withColumn(
        column, F.coalesce(F.col("_mapped"), F.col(column))
    ).drop("_tag", "_mapped")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registry tags with a problem: conflict, null_name, repeated or near_duplicate, in that order of precedence."""
    per_tag = registry.groupBy("tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("cost_centre").alias("names"),
    )
    folded = F.lower(F.trim(F.col("tag")))
    spellings = per_tag.groupBy(folded.alias("folded")).agg(F.count(F.lit(1)).alias("spellings"))
    out = per_tag.withColumn("folded", folded).join(spellings, "folded", "left")
    out = out.withColumn("has_near", F.col("spellings") >= 2)
    issue = (
        F.when(F.col("names") >= 2, F.lit("conflict"))
        .when(F.col("names") == 0, F.lit("null_name"))
        .when(F.col("entries") >= 2, F.lit("repeated"))
        .when(F.col("has_near"), F.lit("near_duplicate"))
    )
    return (
        out.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("tag", F.col("entries").cast("long"), F.col("names").cast("long"), "issue")
    )


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """One rate per (date, currency): exact repeated rows count once."""
    return fx_rates.select("rate_date", "currency", "usd_rate").dropDuplicates(["rate_date", "currency"])


def with_usd_rate(df: DataFrame, date_col: str, currency_col: str, fx_rates: DataFrame) -> DataFrame:
    """Attach ``usd_rate``: USD is 1 by rule, other currencies take the day's rate, NULL when it is missing.

    Rates are a lookup of one row per day and currency; adaptive execution broadcasts it from its measured size.
    """
    rates = daily_rates(fx_rates).withColumnRenamed("currency", "_ccy").withColumnRenamed("usd_rate", "_rate")
    joined = df.join(
        rates,
        (df[date_col] == rates["rate_date"]) & (df[currency_col] == rates["_ccy"]),
        "left",
    )
    rate = F.when(F.col(currency_col) == F.lit("USD"), F.lit(1).cast("decimal(14,8)")).otherwise(F.col("_rate"))
    return joined.withColumn("usd_rate", rate).drop("rate_date", "_ccy", "_rate")


def to_usd(amount, rate):
    """amount × rate rounded half up to 10 places; NULL when the rate is NULL.

    Billing amounts carry at most six places, so narrowing them to DECIMAL(23,6) is exact and keeps the product
    within 38 digits, where Spark would otherwise round it to fewer places before our own rounding.
    """
    return F.round(amount.cast("decimal(23,6)") * rate.cast("decimal(14,8)"), 10).cast("decimal(38,10)")


def usd_by_day_and_currency(export: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per usage day and billing currency: rows, cost in that currency, the day's rate and the cost in USD.

    The export is aggregated first (map-side partial aggregation), so only one row per day and currency meets the
    rate table.
    """
    per_day = export.groupBy(
        F.to_date("usage_start_time").alias("usage_date"), F.col("currency")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").cast("decimal(28,6)").alias("cost"))
    rated = with_usd_rate(per_day, "usage_date", "currency", fx_rates)
    return rated.select(
        "usage_date",
        "currency",
        F.col("rows").cast("long"),
        "cost",
        "usd_rate",
        to_usd(F.col("cost"), F.col("usd_rate")).alias("cost_usd"),
    )



# Reference SQL (DuckDB dialect) over views gcp_billing_export, fx_rates and cost_centre_registry.
NORMALIZE_CURRENCY_SQL = """
WITH rates AS (SELECT DISTINCT rate_date, currency, usd_rate FROM fx_rates),
per_day AS (SELECT CAST(usage_start_time AS DATE) AS usage_date, currency, count(*) AS rows, sum(cost) AS cost
            FROM gcp_billing_export GROUP BY 1, 2),
rated AS (SELECT p.*, CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(14,8)) ELSE r.usd_rate END AS usd_rate
          FROM per_day p LEFT JOIN rates r ON r.rate_date = p.usage_date AND r.currency = p.currency)
SELECT usage_date, currency, rows, cost, usd_rate,
       round(CAST(cost AS DECIMAL(23,6)) * usd_rate, 10) AS cost_usd
FROM rated
"""

REGISTRY_CONFLICTS_SQL = """
WITH per_tag AS (SELECT tag, count(*) AS entries, count(DISTINCT cost_centre) AS names
                 FROM cost_centre_registry GROUP BY tag),
spellings AS (SELECT lower(trim(tag)) AS folded, count(*) AS spellings FROM per_tag GROUP BY 1),
judged AS (
    SELECT tag, entries, names,
           CASE WHEN names >= 2 THEN 'conflict' WHEN names = 0 THEN 'null_name' WHEN entries >= 2 THEN 'repeated'
                WHEN spellings >= 2 THEN 'near_duplicate' END AS issue
    FROM per_tag JOIN spellings ON spellings.folded = lower(trim(per_tag.tag)))
SELECT * FROM judged WHERE issue IS NOT NULL
"""

_LANDING_TAGS_SQL = f"""
SELECT 'aws_billing' AS table_name, cost_center_tag AS original_tag, count(*) AS rows
FROM ({AWS_BILLING_SQL}) GROUP BY 2
UNION ALL
SELECT 'gcp_billing' AS table_name, label_cost_centre AS original_tag, count(*) AS rows
FROM ({GCP_BILLING_SQL}) GROUP BY 2
"""

TAG_CHANGE_REPORT_SQL = f"""
SELECT table_name, original_tag, {tag_map_sql('original_tag')} AS normalized_tag, rows FROM ({_LANDING_TAGS_SQL})
"""

REGISTRY_MAPPING_SQL = f"""
WITH registry AS (
    SELECT tag, min(cost_centre) AS cost_centre, count(DISTINCT cost_centre) AS names
    FROM cost_centre_registry WHERE cost_centre IS NOT NULL GROUP BY tag)
SELECT t.table_name, t.original_tag,
       CASE WHEN r.names = 1 THEN r.cost_centre ELSE t.original_tag END AS mapped_tag,
       coalesce(r.names = 1, false) AS is_mapped, t.rows
FROM ({_LANDING_TAGS_SQL}) t LEFT JOIN registry r ON r.tag = t.original_tag
"""
