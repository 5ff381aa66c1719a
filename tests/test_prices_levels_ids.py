"""Earlier prices, revenue drivers, mistyped ids, revenue levels and stored day summaries on small made-up tables."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import day_summaries, levels, prices, product_ids

SALES = "product_id string, category string, sales_amount double, quantity int, date string"


def test_earlier_price_of_a_product(spark):
    rows = [
        ("a", None, 10.0, 2, "2024-01-01"), ("a", None, 2.0, 1, "2024-01-01"), ("a", None, 8.0, 1, "2024-03-01"),
        ("a", None, 8.0, 1, "2024-03-01"), ("a", "x", 1.0, 1, "2024-02-01"), ("a", None, -5.0, 1, "2024-02-02"),
        ("a", None, 5.0, 0, "2024-02-03"), ("a", None, float("inf"), 1, "2024-02-04"), ("a", None, 5.0, 1, None),
    ]
    found = prices.sale_price_changes(spark.createDataFrame(rows, SALES)).collect()
    assert sorted(tuple(r)[1:] for r in found if r.previous_date) == [(None, "2024-03-01", 1, 8.0, "2024-01-01", 4.0, 2.0)] * 2
    assert sorted(r.unit_price for r in found if not r.previous_date) == [1.0, 2.0, 5.0]


def test_days_far_off_the_usual_price(spark):
    day = [f"2024-01-{d:02}" for d in range(1, 31)]
    # a lasting change from 10 to 20, a day with a slipped decimal point, and a clearance day
    rows = [("a", None, (20.0 if i >= 12 else 10.0) * 2, 2, d) for i, d in enumerate(day) if i not in (5, 25)]
    rows += [("a", None, 100.0, 1, day[5]), ("a", None, 20.0, 4, day[25])]
    rows += [("b", "x", price, 1, d) for price, d in zip((1.0, 1.0, 50.0), day)]  # too few days
    rows += [("a", None, 5.0, 0, day[5]), ("a", None, -90.0, 1, day[5]), ("a", None, 5.0, 1, None)]
    rows += [("c", "x", 1e-9, 1, d) for d in day]
    found = sorted(map(tuple, prices.price_outlier_days(spark.createDataFrame(rows, SALES)).collect()), key=lambda r: r[2])
    assert found == [("a", None, day[5], 1, 100.0, 10.0, 10.0, 90.0), ("a", None, day[25], 4, 5.0, 20.0, 0.25, -60.0)]


def test_effects_add_up(spark):
    rows = [("a", "x", 10.0, 2, "2023-12-05"), ("a", "x", 18.0, 3, "2024-01-05"), ("b", "x", 7.0, 1, "2024-01-31"), ("c", "y", 4.0, 0, "2023-12-31")]
    df = spark.createDataFrame(rows + [("d", "z", 1.0, 1, "2023-11-30"), ("d", "z", 1.0, None, "2024-01-01")], SALES)
    found = {r.category: tuple(r)[1:] for r in prices.revenue_change_drivers(df).collect()}
    assert found == {"x": (10.0, 25.0, 3.0, 5.0, 7.0), "y": (4.0, 0.0, 0.0, 0.0, -4.0)}
    assert prices.revenue_change_drivers(df.where("false")).collect() == []


def test_ids_one_character_off(spark):
    ids = ["P004711"] * 3 + ["P004712"] * 2 + ["p004711", "P004711 ", "P04711", "P00471", "P00471\n", "P0047111", "", "P004711\n", "bundle " * 30, None, "004711"]
    df = spark.createDataFrame([(i,) for i in ids], "product_id string")
    found = {r.product_id: (r.transactions, r.candidates, r.likely_product_id) for r in product_ids.mistyped_product_ids(df).collect()}
    one = (1, 1, "P004711")
    assert found == {
        "p004711": one, "P004711 ": one, "P04711": one, "P00471": (1, 2, "P004711"), "P00471\n": (1, 2, "P004711"), "P0047111": one,
        "": (1, 0, None), "P004711\n": one, "bundle " * 30: (1, 0, None), "004711": one,
    }


def best_cut(values, shortest):
    """Try every cut."""
    n, places = len(values), range(shortest, len(values))
    cuts = [(0, *c, n) for m in range(max(1, n // shortest)) for c in itertools.combinations(places, m)]
    cuts = [c for c in cuts if len(c) == 2 or min(np.diff(c)) >= shortest]

    def cost(cut):
        error = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cut, cut[1:]))
        return round(n * math.log(max(error, 1e-9) / n) + 2 * (len(cut) - 1) * math.log(n), 6)

    return list(min(cuts, key=lambda c: (cost(c), len(c), c))[:-1])


def test_levels_are_the_best_of_all_cuts():
    rng = random.Random(4)
    for _ in range(150):
        series = [rng.choice([0, 1, 5]) + rng.choice([0, 0.3]) * rng.random() for _ in range(rng.randint(1, 4)) for _ in [0]]
        values = np.array([v + rng.choice([0, 0, 0.2]) for v in series for _ in range(rng.randint(1, 5))])
        assert levels.level_starts(values, 3) == best_cut(values, 3), values


def test_level_shift_of_a_category(spark):
    days = [(f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", 10.0 if i < 60 else 40.0) for i in range(100)]
    df = spark.createDataFrame([("p", None, v + i % 3, 1, d) for i, (d, v) in enumerate(days)] + [("p", "one", 3.0, 1, "2024-01-01")], SALES)
    found = {(r.category, r.level): (r.start_date, r.end_date, r.days) for r in levels.revenue_level_shifts(df).collect()}
    assert found == {(None, 1): (days[0][0], days[59][0], 60), (None, 2): (days[60][0], days[99][0], 40), ("one", 1): ("2024-01-01", "2024-01-01", 1)}


def _close(found, amounts):
    for value, share in zip((found.q1, found.median, found.q3), (0.25, 0.5, 0.75)):
        below, upto = sum(a < value for a in amounts), sum(a <= value for a in amounts)
        assert value in amounts and below <= (share + 0.01) * len(amounts) and upto >= (share - 0.01) * len(amounts)


def test_ranges_from_stored_days(spark, tmp_path):
    rng = random.Random(8)
    rows = [(f"P{rng.randrange(9000)}", "x", rng.lognormvariate(3, 2), 1, f"2024-01-{rng.randint(1, 30):02d}") for _ in range(30_000)]
    df = spark.createDataFrame(rows + [("", "x", None, 1, "2024-01-05"), (None, "x", float("nan"), 1, "2024-01-05"), ("p", "x", 1.0, 1, None)], SALES)
    table = f"{tmp_path}/days"
    day_summaries.store_day_summaries(df, table)
    before = {d: os.listdir(f"{table}/{d}") for d in os.listdir(table) if "=" in d}
    later = spark.createDataFrame([("new", "x", 5.0, 1, "2024-01-31")], SALES)
    day_summaries.store_day_summaries(later, table)  # a new day leaves the others alone
    assert {d: os.listdir(f"{table}/{d}") for d in before} == before
    stored = day_summaries.read_day_summaries(spark, table)
    asked = spark.createDataFrame([("2023-01-01", "2023-01-02")], "start_date string, end_date string")
    found = {r.start_date: r for r in day_summaries.summarize_ranges(stored, day_summaries.latest_ranges(stored).union(asked)).collect()}
    assert tuple(found["2023-01-01"])[2:] == (0, 0, None, None, None)
    for start, days in (("2024-01-25", 7), ("2024-01-02", 30)):
        own = [r for r in df.union(later).where(F.col("date") >= start).collect()]
        amounts = [r.sales_amount for r in own if r.sales_amount is not None and not math.isnan(r.sales_amount)]
        distinct = len({r.product_id for r in own if r.product_id is not None})
        assert found[start].transactions == len(own) and abs(found[start].distinct_products - distinct) <= math.ceil(0.05 * distinct)
        _close(found[start], amounts)
    assert day_summaries.latest_ranges(stored.where("false")).collect() == []


@pytest.mark.parametrize("amounts", [[None], [float("nan"), None]])
def test_days_without_amounts(spark, tmp_path, amounts):
    day_summaries.store_day_summaries(spark.createDataFrame([("", "x", a, 1, "2024-01-01") for a in amounts], SALES), f"{tmp_path}/days")
    stored = day_summaries.read_day_summaries(spark, f"{tmp_path}/days")
    found = day_summaries.summarize_ranges(stored, day_summaries.latest_ranges(stored, (1,))).first()
    assert tuple(found)[2:] == (len(amounts), 1, None, None, None)
