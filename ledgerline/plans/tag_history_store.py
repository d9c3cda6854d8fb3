"""A stored type-2 history of GCP resource cost centres, advanced day by day.

Two tables: the history, published version by version, and beside it the cost centre of every resource and day, by day.
Days after the stored ones are merged into the current version of each resource. When a stored day is loaded again, only
the resources that have or had rows on it are recomputed from their stored days. Loading a day twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import resources
from ledgerline.plans import sinks
from ledgerline.sources import tables

HISTORY = T.StructType(
    [
        T.StructField("resource_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("cost_centre", T.StringType()),
        T.StructField("days", T.LongType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
DAY_VALUES = T.StructType([HISTORY["resource_id"], HISTORY["cost_centre"], T.StructField("date", T.DateType())])


def _reloaded(spark: SparkSession, history: DataFrame, stored: DataFrame, new: DataFrame, days: list) -> DataFrame:
    """The history after days that it already covers were loaded again."""
    again = F.col("date").isin(days)
    touched = stored.where(again).select("resource_id").unionByName(new.select("resource_id")).distinct()
    values = stored.where(~again).unionByName(new).join(touched, "resource_id", "left_semi")
    return history.join(touched, "resource_id", "left_anti").unionByName(resources.tag_history_from_days(values))


def update_tag_history(spark: SparkSession, gcp_staging_days: DataFrame, root: str) -> str | None:
    """Bring whole days of GCP staging rows into the stored history; returns the current version's folder.

    The day values are replaced after the history is published: after a stop in between, the same call repairs both.
    """
    day_values = f"{root.rstrip('/')}_days"
    new = resources.daily_tag_values(gcp_staging_days).select(*DAY_VALUES.fieldNames()).checkpoint(eager=True)
    days = sorted(r[0] for r in new.where("date IS NOT NULL").select("date").distinct().collect())
    current = sinks.current_version(spark, root)
    if not days:
        return current
    if current is None:
        history = resources.tag_history_from_days(new)
    else:
        history = sinks.read_published(spark, root, HISTORY)
        last = history.agg(F.max("valid_to")).first()[0]
        if last is None or days[0] > last:
            history = resources.merge_tag_history(history, new)
        else:
            has_days = sinks.path_exists(spark, day_values)
            stored = tables.read_table(spark, day_values, DAY_VALUES) if has_days else tables.empty(spark, DAY_VALUES)
            history = _reloaded(spark, history, stored, new, days)
    folder = sinks.publish(history.select(*HISTORY.fieldNames()), root)
    sinks.replace_days(new, day_values, "date", days)
    return folder


def read_tag_history(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_published(spark, root, HISTORY)
