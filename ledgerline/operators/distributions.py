"""Distributions behind the charts: box statistics, outliers, histograms, grids.

Exact quantiles are computed without holding a group's values in one task:
rows are first reduced to distinct (category, amount) values with counts, then
a distributed running count over the global order (operators.running) gives each
distinct value its rank interval, and the values at the wanted ranks are
picked by an aggregation. Histogram bounds are scalar subqueries (one row), so
binning stays a narrow projection followed by a partial-then-final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import finite
from ledgerline.operators.running import running_sums
from ledgerline.saved import saved

BINS = 20


def box_values(df: DataFrame) -> DataFrame:
    """Rows a box plot uses: non-null category and a finite amount."""
    return df.where(F.col("category").isNotNull() & finite(F.col("sales_amount")))


def ranked_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group its distinct values with their counts, the ranks they take (_from to _upto) and the group's size n."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sums(counts, [F.col(value).asc()], {"_c": "_upto"}, group=[group])
    sizes = saved(ranked.groupBy(group).agg(F.max("_upto").alias("n")), "group-sizes")
    return ranked.join(sizes, group).withColumn("_from", F.col("_upto") - F.col("_c"))


def exact_quantiles(ranked: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per group of ranked_values: n and, for each name -> p, the linearly interpolated
    p-quantile (position h=(n-1)p between the values at ranks floor(h) and ceil(h))."""
    aggs = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        for side, r in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("_from") <= r) & (r < F.col("_upto"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{name}_{side}"))
    picked = ranked.groupBy(group, "n").agg(*aggs)
    out = [F.col(group), F.col("n")]
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return picked.select(*out)


def _fences(ranked: DataFrame) -> DataFrame:
    """Quartiles and fences per category, written first: Spark then knows how small the
    table is before it plans a join, and never shuffles the other side for it."""
    q = exact_quantiles(ranked, "category", "sales_amount", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return saved(q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr), "fences")


def amount_box_stats(df: DataFrame) -> DataFrame:
    """Per category: n, quartiles, whiskers (1.5 x IQR) and outlier count of amounts."""
    ranked = saved(ranked_values(box_values(df), "category", "sales_amount"), "ranked-amounts")
    x = F.col("sales_amount")
    inside_low = x >= F.col("_lo")
    inside_high = x <= F.col("_hi")
    joined = ranked.select("category", "sales_amount", "_c").join(_fences(ranked), "category")
    stats = joined.groupBy("category", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside_low, x)).alias("_wl"),
        F.max(F.when(inside_high, x)).alias("_wh"),
        F.coalesce(F.sum(F.when(~inside_low | ~inside_high, F.col("_c"))), F.lit(0)).alias("outliers"),
    )
    return stats.select(
        "category",
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh")).alias("whisker_high"),
        F.col("outliers").cast("long").alias("outliers"),
    )


def amount_outliers(df: DataFrame) -> DataFrame:
    """Transactions beyond their category's fences, with normalized days.

    The fences (one row per category) are joined to the rows first and the
    days are normalized only for the outliers that remain.
    """
    from ledgerline.operators.summaries import with_days

    values = box_values(df)
    fences = _fences(ranked_values(values, "category", "sales_amount")).select("category", "_lo", "_hi")
    x = F.col("sales_amount")
    outside = (
        values.join(fences, "category")
        .where((x < F.col("_lo")) | (x > F.col("_hi")))
        .select("product_id", "category", "sales_amount", "quantity", "date")
    )
    return with_days(outside)


def _bounds(values: DataFrame, col: str) -> tuple:
    """lo and hi of a column (widened by 0.5 each way when equal), as one scalar
    subquery: both ends refer to the same subquery, which Spark runs once."""
    b = values.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    same = F.col("lo") == F.col("hi")
    ends = b.select(
        F.struct(
            F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    ).scalar()
    return ends.getField("lo"), ends.getField("hi")


def _bin(x, lo, hi, bins: int = BINS):
    return F.least(F.floor(F.lit(bins) * (x - lo) / (hi - lo)) + 1, F.lit(bins)).cast("long")


def histogram(values: DataFrame, col: str, bins: int = BINS) -> DataFrame:
    """Counts in `bins` equal-width bins between min and max, empty bins included."""
    lo, hi = _bounds(values, col)
    counts = values.groupBy(_bin(F.col(col).cast("double"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    # The bin axis is 1..bins, present only when there is at least one value, and so bounds.
    axis = values.sparkSession.range(1, bins + 1).select(F.col("id").alias("bin")).where(lo.isNotNull())
    width = (hi - lo) / F.lit(bins)
    return (
        axis.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        )
        .orderBy("bin")
    )


def quantity_histogram(df: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(df.where(F.col("quantity").isNotNull()), "quantity", bins)


def amount_histogram(df: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(df.where(finite(F.col("sales_amount"))), "sales_amount", bins)


def scatter_points(df: DataFrame) -> DataFrame:
    """The rows that a plot of quantity against amount can show, with the three columns it needs."""
    drawn = F.col("category").isNotNull() & F.col("quantity").isNotNull() & finite(F.col("sales_amount"))
    return df.where(drawn).select("category", "quantity", "sales_amount")


def quantity_vs_amount(df: DataFrame, bins: int = BINS) -> DataFrame:
    """Counts per (category, quantity bin, amount bin); empty cells absent."""
    used = scatter_points(df)
    qlo, qhi = _bounds(used, "quantity")
    alo, ahi = _bounds(used, "sales_amount")
    return used.groupBy(
        "category",
        _bin(F.col("quantity").cast("double"), qlo, qhi, bins).alias("quantity_bin"),
        _bin(F.col("sales_amount"), alo, ahi, bins).alias("amount_bin"),
    ).agg(F.count(F.lit(1)).alias("transactions"))
