"""Lasting changes in how many rows a landing table gets a day, found by change-point segmentation.

Instead of a fixed minimum, each table's own history tells what is normal: the series of daily counts is cut into the
stretches of steady level that explain it best, at a price for every cut. Single odd days are no stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A new level lasts at least this many days and differs by at least this factor.
MIN_DAYS = 14
MIN_FACTOR = 1.2

SHIFTS = "table_name string, day date, rows_before double, rows_after double, days_before int, days_after int"


def level_starts(counts: np.ndarray, min_days: int = MIN_DAYS, min_factor: float = MIN_FACTOR) -> list[int]:
    """Where steady stretches of a series of daily counts begin, the first one (0) included.

    Levels are compared by ratio. A running median over about two weeks first removes single days and weekly patterns but
    keeps steps in place. Then the cheapest segmentation is found exactly: squared distance from each stretch's mean, plus
    a price per stretch that covers both a step of the least factor over the fewest days and the noise of the series.
    """
    values = np.log1p(np.asarray(counts, float))
    size = len(values)
    if size < 2 * min_days:
        return [0]
    smooth = pd.Series(values).rolling(min_days + 1, center=True, min_periods=1).median().to_numpy()
    noise = 1.4826 * np.median(np.abs(values - smooth))
    price = min_days * np.log(min_factor) ** 2 / 2 + noise**2 * np.log(size)
    sums, squares = (np.append(0, np.cumsum(v)) for v in (smooth, smooth**2))
    best, last = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0
    for end in range(min_days, size + 1):
        begin = np.append(0, np.arange(min_days, end - min_days + 1)) if end >= 2 * min_days else np.array([0])
        cost = best[begin] + price + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        best[end], last[end] = cost.min(), begin[cost.argmin()]
    starts, at = [], size
    while at:
        at = int(last[at])
        starts.insert(0, at)
    # The median may move a step by a few days; the raw counts tell where it is.
    for n, start in enumerate(starts[1:], 1):
        low, high = starts[n - 1], starts[n + 1] if n + 1 < len(starts) else size
        before, after = np.median(values[low:start]), np.median(values[start:high])
        near = np.arange(max(low + 1, start - min_days // 2), min(high, start + min_days // 2 + 1))
        misfit = [np.abs(values[low:s] - before).sum() + np.abs(values[s:high] - after).sum() for s in near]
        starts[n] = int(near[int(np.argmin(misfit))])
    return starts


def volume_shifts(counts: DataFrame, min_days: int = MIN_DAYS, min_factor: float = MIN_FACTOR) -> DataFrame:
    """Each lasting shift of (table_name, day, rows), every day present: the first day at the new level and the median rows
    a day before and after. A series is as long as the calendar, so one task can hold it. A steady series gives no row."""

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = [*level_starts(series["rows"].to_numpy(), min_days, min_factor), len(series)]
        medians = [series["rows"][a:b].median() for a, b in zip(starts, starts[1:])]
        shifts = [
            (series["table_name"][0], series["day"][starts[n]], medians[n - 1], medians[n], starts[n] - starts[n - 1], starts[n + 1] - starts[n])
            for n in range(1, len(medians))
            if max(medians[n - 1 : n + 1]) + 1 >= min_factor * (min(medians[n - 1 : n + 1]) + 1)
        ]
        return pd.DataFrame(shifts, columns=[field.split()[0] for field in SHIFTS.split(", ")])

    return counts.select("table_name", "day", F.col("rows").cast("double")).groupBy("table_name").applyInPandas(find, SHIFTS)
