"""Suggestions for cost-centre tags that the registry doesn't know: the registry tags that differ by a few characters.

Tags are matched through an index of deletions. Two tags that are at most ``k`` edits apart share a text that each of them
becomes by deleting at most ``k`` characters; the same holds for their first characters alone, which keeps the index small
however long tags are. An equi-join on these texts finds the candidates, and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DISTANCE = 2
# Characters at the start of a tag whose deletions are indexed.
INDEXED = 8


def folded(tag: Column) -> Column:
    """Tags compare without outer spaces and without regard to case."""
    return F.lower(F.trim(tag))


def deletions(text: Column, most: int) -> Column:
    """All texts that remain after deleting at most ``most`` of the first characters."""

    def shorter(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda n: F.concat(F.substring(s, F.lit(1), n - 1), F.substring(s, n + 1, F.lit(INDEXED))))

    start = F.array(F.substring(text, 1, INDEXED))
    for _ in range(most):
        start = F.array_distinct(F.concat(start, F.flatten(F.transform(start, shorter))))
    return start


def suggest_cost_centres(report: DataFrame, usable: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each unmapped tag of a registry mapping report, the cost centres of the nearest usable registry tags.

    Tags are folded first, so spellings of one tag share their candidates. A tag too far from every registry tag gives no row.
    """
    landed = report.where(~F.col("is_mapped") & F.col("original_tag").isNotNull()).groupBy("original_tag").agg(F.sum("rows").cast("long").alias("rows"))
    landed = landed.withColumn("folded", folded(F.col("original_tag")))
    known = usable.select(folded(F.col("tag")).alias("known"), F.col("cost_centre").alias("suggested_cost_centre")).distinct()
    asked = landed.select("folded").distinct().select("folded", F.explode(deletions(F.col("folded"), max_distance)).alias("part"))
    index = known.select("known").distinct().select("known", F.explode(deletions(F.col("known"), max_distance)).alias("part"))
    pairs = asked.join(index, "part").select("folded", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("folded", "known", max_distance)).where("distance >= 0")
    nearest = F.min("distance").over(Window.partitionBy("folded"))
    near = near.withColumn("_nearest", nearest).where("distance = _nearest").drop("_nearest")
    found = near.join(known, "known").select("folded", "suggested_cost_centre", "distance").distinct()
    return landed.join(found, "folded").select("original_tag", "suggested_cost_centre", F.col("distance").cast("int").alias("distance"), "rows")
