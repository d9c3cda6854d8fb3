"""Tag coverage kept current from signed changes, without reading the landing tables again.

Each batch of a feed adds one entry to the feed's ledger: per resource, what its rows add to the figures minus what the rows
they supersede had added. The sum of all entries is the figures of staging as it stands. From time to time the sum is kept
as a balance, so that reading the ledger takes as long as there are resources, not batches.

An entry is written before the tables that it is computed from are changed, and never again: a batch that is repeated after
a stop finds its entry and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.functions.money import SUM_MONEY
from ledgerline.operators import coverage
from ledgerline.plans import sinks

ENTRY = T.StructType(
    [T.StructField(c, T.StringType()) for c in coverage.RESOURCE]
    + [T.StructField(c, SUM_MONEY if c in ("cost", "untagged_cost") else T.LongType()) for c in coverage.FIGURES]
)
COVERAGE = T.StructType(
    [T.StructField("cloud_provider", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("resources", "untagged_resources", "rows", "untagged_rows")]
    + [T.StructField(c, SUM_MONEY) for c in ("cost", "untagged_cost")]
    + [T.StructField(c, T.DoubleType()) for c in ("resource_share", "row_share", "cost_share")]
)
BALANCE_EVERY = 50


def _numbered(spark: SparkSession, ledger: str, kind: str) -> list[int]:
    """Numbers of the finished entries or balances of a ledger."""
    names = [n for n in sinks.list_children(spark, ledger) if n.startswith(f"{kind}-")]
    return sorted(int(n.removeprefix(f"{kind}-")) for n in names if sinks.path_exists(spark, f"{ledger}/{n}/_SUCCESS"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Current figures per resource: the last balance and all entries after it."""
    balance = _numbered(spark, ledger, "balance")[-1:]
    entries = [n for n in _numbered(spark, ledger, "entry") if not balance or n > balance[0]]
    folders = [f"{ledger}/balance-{n:012d}" for n in balance] + [f"{ledger}/entry-{n:012d}" for n in entries]
    if not folders:
        return spark.createDataFrame([], ENTRY)
    return coverage.summed(spark.read.schema(ENTRY).parquet(*folders))


def record(ledger: str, batch_id: int, before: DataFrame, after: DataFrame) -> None:
    """Add what a batch changes in staging, given the rows of the days it touches as they were and as they will be."""
    spark, folder = before.sparkSession, f"{ledger}/entry-{batch_id:012d}"
    if sinks.path_exists(spark, f"{folder}/_SUCCESS"):
        return
    coverage.coverage_changes(before, after).select(*ENTRY.fieldNames()).write.mode("overwrite").parquet(folder)
    if batch_id and batch_id % BALANCE_EVERY == 0:
        read_ledger(spark, ledger).select(*ENTRY.fieldNames()).write.mode("overwrite").parquet(f"{ledger}/balance-{batch_id:012d}")


def publish_coverage(spark: SparkSession, ledgers: list[str], table: str) -> None:
    """Publish the coverage of all clouds as their ledgers stand."""
    figures = [read_ledger(spark, ledger) for ledger in ledgers]
    resources = figures[0]
    for more in figures[1:]:
        resources = resources.unionByName(more)
    sinks.publish(coverage.coverage_of_resources(resources).coalesce(1), table)


def read_coverage(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_published(spark, table, COVERAGE)
