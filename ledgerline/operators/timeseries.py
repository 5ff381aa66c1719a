"""Day-level series: running totals, rolling windows, day-over-day change,
weekday profile, trend lines and a revenue forecast.

All start from one aggregation to one row per day (or per category and day),
so windows and fits run over at most a few thousand rows per series whatever
the size of the transaction table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import add_totals, money_total, money_value, total_difference
from ledgerline.operators.summaries import category_trends
from ledgerline.saved import saved

TREND_ORIGIN = "2023-01-01"


def _per_day(days: DataFrame) -> DataFrame:
    """One row per non-null day: rows and the exact total of their amounts."""
    return (
        days.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("daily_transactions"),
            money_total(F.col("sales_amount")).alias("_sales"),
        )
    )


def _dollars(total: Column) -> Column:
    return F.coalesce(money_value(total), F.lit(0.0))


def cumulative_daily_sales(days: DataFrame) -> DataFrame:
    """Running revenue and row totals by day, in day order.

    The running sums are a window over the per-day table (one row per calendar
    day with sales), which the calendar bounds to a few thousand rows however
    many transactions there are. Revenue stays an exact total until output.
    """
    daily = _per_day(days)
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "daily_transactions",
        _dollars(F.col("_sales")).alias("daily_sales"),
        F.sum("daily_transactions").over(upto).cast("long").alias("cumulative_transactions"),
        _dollars(add_totals(F.col("_sales"), lambda part: part.over(upto))).alias("cumulative_sales"),
    ).orderBy("date")


def rolling_7day_sales(days: DataFrame) -> DataFrame:
    """Per day: revenue and rows over the seven calendar days ending that day.

    A range frame over the day number (days since the epoch) counts calendar
    days, so gaps and days before the data contribute nothing. The frame runs
    over the per-day table (one row per calendar day with sales), which the
    calendar bounds to a few thousand rows however many transactions there are.
    """
    daily = _per_day(days).withColumn("_d", F.unix_date(F.to_date("date")))
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    out = daily.select(
        "date",
        _dollars(F.col("_sales")).alias("daily_sales"),
        _dollars(add_totals(F.col("_sales"), lambda part: part.over(w))).alias("_s7"),
        F.sum("daily_transactions").over(w).alias("transactions_7d"),
    )
    return out.select(
        "date",
        "daily_sales",
        F.col("_s7").alias("sales_7d"),
        F.col("transactions_7d").cast("long"),
        (F.col("_s7") / F.lit(7.0)).alias("avg_daily_sales_7d"),
    ).orderBy("date")


def daily_sales_change(days: DataFrame) -> DataFrame:
    """Per day: revenue against the previous day present, absolute and in percent.

    The lag runs over the per-day table, bounded by the calendar.
    """
    daily = _per_day(days)
    w = Window.orderBy("date")
    prev = daily.select(
        "date",
        "_sales",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("_sales").over(w).alias("_prev"),
    )
    change = money_value(total_difference(F.col("_sales"), F.col("_prev")))
    previous = F.when(F.col("_prev").isNotNull(), _dollars(F.col("_prev")))
    return prev.select(
        "date",
        _dollars(F.col("_sales")).alias("daily_sales"),
        "previous_date",
        previous.alias("previous_sales"),
        change.alias("change"),
        F.when(previous != 0, change * 100.0 / previous).alias("change_pct"),
    ).orderBy("date")


def weekday_profile(days: DataFrame) -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday): trading days, rows, revenue, mean per day."""
    daily = _per_day(days)
    iso = ((F.dayofweek(F.to_date("date")) + 5) % 7 + 1).cast("int")
    return (
        daily.groupBy(iso.alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("daily_transactions").alias("transactions"),
            _dollars(add_totals(F.col("_sales"))).alias("_s"),
        )
        .select(
            "weekday",
            "days",
            F.col("transactions").cast("long"),
            F.col("_s").alias("total_sales"),
            (F.col("_s") / F.col("days")).alias("avg_daily_sales"),
        )
        .orderBy("weekday")
    )


def category_trend_fit(days: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Per category: least-squares line of daily revenue against days since `origin`.

    Built-in regression aggregates (regr_slope, regr_intercept) combine
    partially, so each category's series is never gathered in one place.
    """
    points = category_trends(days).where(F.col("date").isNotNull() & F.col("sales").isNotNull())
    t = F.datediff(F.to_date("date"), F.lit(origin).cast("date")).cast("double")
    pts = points.select("category", t.alias("t"), F.col("sales").alias("y"))
    return pts.groupBy("category").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "t").alias("slope_per_day"),
        F.coalesce(F.regr_intercept("y", "t"), F.when(F.count(F.lit(1)) == 1, F.first("y"))).alias("intercept"),
    ).select(
        "category",
        "days",
        F.when(F.col("days") > 1, F.col("slope_per_day")).alias("slope_per_day"),
        "intercept",
    )


def _category_points(days: DataFrame) -> DataFrame:
    """Daily revenue per category as points (t, y), t in days since 1970, y null without an amount.

    The category is wrapped in a struct, which equals another one that holds null too, so
    that rows without a category stay together in joins.
    """
    daily = category_trends(days).where(F.col("date").isNotNull())
    points = daily.select(F.struct("category").alias("key"), F.unix_date(F.to_date("date")).alias("t"), F.col("sales").alias("y"))
    return saved(points, "category-points")


def daily_revenue_forecast(days: DataFrame, horizon: int = 14, season: int = 7) -> DataFrame:
    """Forecast each category's daily revenue for `horizon` days after the data ends.

    Model: per category, a least-squares linear trend over its daily revenue
    (days without sales count as 0 between its first and last day) plus the
    mean residual of each weekday (a seasonal profile of length `season`). The
    fit is a handful of aggregates per category; the forecast rows are
    generated per category from the fitted coefficients.
    """
    points = _category_points(days)
    end = points.agg(F.max("t")).scalar()
    return _forecast(points.where("y is not null"), end, horizon, season).select(
        "key.category",
        F.date_from_unix_date(F.col("t")).cast("string").alias("date"),
        "forecast_sales",
        "trend_per_day",
    )


def forecast_accuracy(days: DataFrame, held_out: int = 14) -> DataFrame:
    """Per category, how far the forecast of the last `held_out` days would have been off.

    The forecast is made from the days before them alone. Errors are means of absolute
    differences over the days with sales; average_error is that of forecasting the mean
    daily revenue of the history for every day.
    """
    points = _category_points(days)
    cut = (points.agg(F.max("t")).first()[0] or 0) - held_out
    points = points.where("y is not null")
    history = points.where(F.col("t") <= cut)
    ahead = _forecast(history, F.lit(cut), held_out, 7)
    means = history.groupBy("key").agg(F.avg("y").alias("mean"))
    compared = points.where(F.col("t") > cut).join(ahead, ["key", "t"]).join(means, "key")
    return compared.groupBy("key").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("y") - F.col("forecast_sales"))).alias("forecast_error"),
        F.avg(F.abs(F.col("y") - F.col("mean"))).alias("average_error"),
    ).select("key.category", "days", "forecast_error", "average_error")


def _forecast(pts: DataFrame, end: Column, horizon: int, season: int) -> DataFrame:
    """Forecasts for the `horizon` days after day `end`, from points up to then."""
    span = pts.groupBy("key").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    # Fill the days of each category's span with 0 revenue where it had no rows.
    grid = span.select(
        "key", F.explode(F.sequence(F.col("t0"), F.col("t1"))).alias("t")
    )
    full = grid.join(pts, ["key", "t"], "left").select(
        "key", "t", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )
    fit = full.groupBy("key").agg(
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("intercept"),
    )
    resid = full.join(fit, "key").select(
        "key",
        (F.col("t") % season).alias("phase"),
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
    )
    seasonal = resid.groupBy("key", "phase").agg(F.avg("r").alias("seasonal"))
    ahead = fit.select(
        "key",
        "slope",
        "intercept",
        F.explode(F.sequence(end + 1, end + horizon)).alias("t"),
    )
    out = ahead.withColumn("phase", F.col("t") % season).join(seasonal, ["key", "phase"], "left")
    return out.select(
        "key",
        "t",
        (F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias(
            "forecast_sales"
        ),
        F.col("slope").alias("trend_per_day"),
    )
