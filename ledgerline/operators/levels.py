"""Days on which a category's daily revenue moved to a new level.

A category's series has a point per day with revenue, so the calendar bounds it; series are
split over the tasks by category and each is cut by dynamic programming. Levels are means of
signed logarithms, which weigh a doubling alike in large and small categories.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.summaries import category_trends

SHORTEST_RUN = 28
#: Squared errors below this count as this much.
LEAST_ERROR = 1e-9

LEVELS = "category string, level int, start_date string, end_date string, days long, mean_sales double"


def level_starts(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs of the best cut of a series begin.

    Of all cuts into m runs of at least `shortest` points (one run may be shorter) the best has
    the least n * ln(E / n) + 2 * m * ln(n), E being the sum of squared distances from the
    runs' means. Of equally good cuts it is the one with the fewest runs, then the earliest.
    """
    size = len(values)
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))

    def errors(start: int, ends: np.ndarray) -> np.ndarray:
        """Of runs from `start` to each of the ends."""
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    def one_more(rest: np.ndarray) -> np.ndarray:
        """Least error from each place on with one run more than `rest` has."""
        found = np.full(size + 1, np.inf)
        for start in range(size - 2 * shortest + 1):
            ends = np.arange(start + shortest, size - shortest + 1)
            found[start] = (errors(start, ends) + rest[ends]).min()
        return found

    def cost(error: float, runs: int) -> float:
        return size * np.log(max(error, LEAST_ERROR) / size) + 2 * runs * np.log(size)

    last = np.full(size + 1, np.inf)
    for start in range(size):
        last[start] = errors(start, np.array([size]))[0]
    # with any number of runs the error can't fall below this
    least = last.copy()
    for start in range(size - 2 * shortest, -1, -1):
        ends = np.arange(start + shortest, size - shortest + 1)
        least[start] = min(last[start], (errors(start, ends) + least[ends]).min())
    tables, best, runs = [last], cost(last[0], 1), 1
    while (len(tables) + 1) * shortest <= size and cost(least[0], len(tables) + 1) < best:
        tables.append(one_more(tables[-1]))
        if cost(tables[-1][0], len(tables)) < best:
            best, runs = cost(tables[-1][0], len(tables)), len(tables)
    starts, spent = [0], 0.0
    allowed = max(tables[runs - 1][0], LEAST_ERROR) * (1 + 1e-10)
    for left in range(runs - 1, 0, -1):
        ends = np.arange(starts[-1] + shortest, size - left * shortest + 1)
        own = errors(starts[-1], ends)
        earliest = int(np.argmax(spent + own + tables[left - 1][ends] <= allowed))
        spent += own[earliest]
        starts.append(int(ends[earliest]))
    return starts


def revenue_level_shifts(days: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Per category, the stretches of days between which its daily revenue changed its level.

    Days without an amount are no points. A category with fewer than two times `shortest`
    points has one level.
    """

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date", ignore_index=True)
        sales = series["sales"].to_numpy()
        starts = np.array(level_starts(np.sign(sales) * np.log1p(np.abs(sales)), shortest))
        ends = np.append(starts[1:], len(series))
        return pd.DataFrame({
            "category": series["category"][0], "level": np.arange(1, len(starts) + 1),
            "start_date": series["date"][starts].to_numpy(), "end_date": series["date"][ends - 1].to_numpy(),
            "days": ends - starts, "mean_sales": [sales[a:b].mean() for a, b in zip(starts, ends)],
        })

    points = category_trends(days).where(F.col("date").isNotNull() & F.col("sales").isNotNull())
    return points.select("category", "date", "sales").groupBy("category").applyInPandas(levels, LEVELS)
