"""What drove a rise in spend: the combinations of service, account and cost centre that carry a good part of it."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import SUM_MONEY, sum_money
from ledgerline.operators.spend import DAILY_SPEND_SQL

FIELDS = ["service_name", "account_id", "cost_centre"]
MIN_SHARE = Decimal("0.1")
_SCOPE = ["month", "cloud_provider"]


def monthly_changes(spend: DataFrame) -> DataFrame:
    """Each group's change of spend from month to month, from the second month on.

    A month's sum counts for that month and against the next one, so groups that are missing in either need no filling in.
    """
    month = month_start(F.col("date"))
    sums = spend.groupBy(month.alias("month"), "cloud_provider", *FIELDS).agg(F.coalesce(sum_money("total_cost_usd"), F.lit(0).cast(SUM_MONEY)).alias("cost"))
    bounds = spend.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    both = F.array(
        F.struct(F.col("month"), F.col("cost").alias("change")),
        F.struct(F.add_months("month", 1).alias("month"), (-F.col("cost")).cast(SUM_MONEY).alias("change")),
    )
    moved = sums.select("cloud_provider", *FIELDS, F.inline(both)).groupBy(*_SCOPE, *FIELDS).agg(sum_money("change").alias("change"))
    return moved.join(F.broadcast(bounds), F.col("month").between(F.add_months("first", 1), F.col("last"))).drop("first", "last")


def _pattern(fields: tuple[str, ...]) -> Column:
    """A pattern that fixes the given columns of a row."""
    return F.struct(F.lit(",".join(fields)).alias("fixed_fields"), *[(F.col(f) if f in fields else F.lit(None).cast("string")).alias(f) for f in FIELDS])


def _pattern_sums(changes: DataFrame, patterns: Column) -> DataFrame:
    """Change and rising part of all patterns that reach their share of the rise by the rising part alone."""
    dealt = changes.select(*_SCOPE, "change", "rise", F.explode(patterns).alias("p"))
    sums = dealt.groupBy(*_SCOPE, "rise", "p").agg(sum_money("change").alias("change"), sum_money(F.greatest("change", F.lit(0))).alias("up"))
    return sums.where(_reaches("up")).select(*_SCOPE, "p.*", "change", "rise")


def _reaches(column: str, share: Decimal = MIN_SHARE) -> Column:
    return (F.col(column) > 0) & (F.col(column).cast("decimal(32,10)") >= F.col("rise").cast("decimal(32,10)") * F.lit(share))


def spend_drivers(changes: DataFrame) -> DataFrame:
    """The most specific patterns whose change is above 0 and at least a tenth of the month's rise, per month and cloud.

    ``changes`` is read twice and should be written. No pattern can change by more than its groups that rise, and a pattern
    with more columns has fewer of them. So at most ten values of each column can be part of any pattern of a month and
    cloud; these are found first, and only rows with two or more of them take part in the search for combinations.
    """
    rise = changes.groupBy(*_SCOPE).agg(sum_money(F.greatest("change", F.lit(0))).alias("rise"))
    changes = changes.join(F.broadcast(rise), _SCOPE)
    singles = _pattern_sums(changes, F.array(*[_pattern((f,)) for f in FIELDS]))
    marked = changes
    for field in FIELDS:
        found = singles.where(F.col("fixed_fields") == field).select(*[F.col(c).alias(f"_{c}") for c in _SCOPE], F.col(field).alias("_value"), F.lit(True).alias(f"_{field}"))
        same = [F.col(c) == F.col(f"_{c}") for c in _SCOPE] + [F.col(field).eqNullSafe(F.col("_value"))]
        marked = marked.join(F.broadcast(found), same, "left").drop(*[f"_{c}" for c in _SCOPE], "_value")
    groups = [g for size in (2, 3) for g in combinations(FIELDS, size)]
    able = [F.when(F.expr(" AND ".join(f"_{f} IS NOT NULL" for f in g)), _pattern(g)) for g in groups]
    larger = _pattern_sums(marked, F.array_compact(F.array(*able)))
    qualified = singles.unionByName(larger).where(_reaches("change"))
    finer = qualified.select([F.col(c).alias(f"_{c}") for c in (*_SCOPE, "fixed_fields", *FIELDS)])
    fixes = {f: F.array_contains(F.split("fixed_fields", ","), f) for f in FIELDS}
    refined = [F.col(c) == F.col(f"_{c}") for c in _SCOPE] + [F.length("_fixed_fields") > F.length("fixed_fields")]
    refined += [~fixes[f] | (F.array_contains(F.split("_fixed_fields", ","), f) & F.col(f).eqNullSafe(F.col(f"_{f}"))) for f in FIELDS]
    return qualified.join(finer, refined, "left_anti").select(*_SCOPE, "fixed_fields", *FIELDS, "change", "rise")


# Reference SQL (DuckDB dialect): every combination, without pruning.
SPEND_DRIVERS_SQL = f"""
WITH sums AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, service_name, account_id, cost_centre,
           coalesce(sum(total_cost_usd), 0) AS cost
    FROM ({DAILY_SPEND_SQL}) GROUP BY ALL),
moved AS (
    SELECT month, cloud_provider, service_name, account_id, cost_centre, cost FROM sums
    UNION ALL SELECT CAST(month + INTERVAL 1 MONTH AS DATE), cloud_provider, service_name, account_id, cost_centre, -cost FROM sums),
changes AS (
    SELECT month, cloud_provider, service_name, account_id, cost_centre, sum(cost) AS change FROM moved
    WHERE month > (SELECT min(month) FROM sums) AND month <= (SELECT max(month) FROM sums) GROUP BY ALL),
rises AS (SELECT month, cloud_provider, sum(greatest(change, 0)) AS rise FROM changes GROUP BY ALL),
patterns AS (
    SELECT month, cloud_provider, service_name, account_id, cost_centre, sum(change) AS change,
           grouping(service_name) = 0 AS s, grouping(account_id) = 0 AS a, grouping(cost_centre) = 0 AS c
    FROM changes GROUP BY month, cloud_provider, CUBE (service_name, account_id, cost_centre)),
good AS (
    SELECT * FROM patterns JOIN rises USING (month, cloud_provider)
    WHERE (s OR a OR c) AND change > 0 AND change >= {MIN_SHARE} * rise)
SELECT month, cloud_provider,
       array_to_string(list_filter([CASE WHEN s THEN 'service_name' END, CASE WHEN a THEN 'account_id' END,
                                    CASE WHEN c THEN 'cost_centre' END], lambda f: f IS NOT NULL), ',') AS fixed_fields,
       service_name, account_id, cost_centre, CAST(change AS DECIMAL(38,10)) AS change, CAST(rise AS DECIMAL(38,10)) AS rise
FROM good g
WHERE NOT EXISTS (
    SELECT 1 FROM good f
    WHERE f.month = g.month AND f.cloud_provider = g.cloud_provider
      AND f.s::INT + f.a::INT + f.c::INT > g.s::INT + g.a::INT + g.c::INT
      AND (NOT g.s OR (f.s AND f.service_name IS NOT DISTINCT FROM g.service_name))
      AND (NOT g.a OR (f.a AND f.account_id IS NOT DISTINCT FROM g.account_id))
      AND (NOT g.c OR (f.c AND f.cost_centre IS NOT DISTINCT FROM g.cost_centre)))
"""
