"""Data-quality reports over the sales table.

They only report: by the project's rules every stored row stays a transaction.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerline.functions.dates import with_normalized_day
from ledgerline.sources.schema import SALES_COLUMNS

_TEXT_COLUMNS = ("product_id", "category", "date")


#: Rows that a task counts copies of. In memory each takes about 170 bytes, many times what it takes in Parquet.
ROWS_PER_TASK = 400_000


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_records(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Full rows (all five columns, nulls equal) that occur more than once, with copies.

    Few rows repeat, so counting them where they are read would hold nearly the whole input in
    memory and save little. They are dealt out by content first, over as many tasks as their
    number asks for. Only where one row has so many copies that they would crowd a task, rows are
    counted where they are read. A first pass over a thousand groups of rows tells both.
    """
    group = F.pmod(F.xxhash64(*SALES_COLUMNS), F.lit(1000))
    sizes = dict(map(tuple, df.groupBy(group).count().collect()))
    total = sum(sizes.values())
    crowded = [g for g, rows in sizes.items() if rows > max(rows_per_task, total / 100)]
    tasks = total // rows_per_task + 1
    if not crowded:
        return _repeated(df.repartition(tasks, *SALES_COLUMNS))
    spread = df.where(~group.isin(crowded)).repartition(tasks, *SALES_COLUMNS)
    return _repeated(spread).unionByName(_repeated(df.where(group.isin(crowded))))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, and for text columns blanks (empty or white space only).

    One aggregation computes every count; the result is unpivoted to one row per
    column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SALES_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"))
        if c in _TEXT_COLUMNS:
            blank = F.col(c).isNotNull() & F.col(c).rlike(r"^\s*$")
            aggs.append(F.count(F.when(blank, F.lit(1))).alias(f"{c}__blanks"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"{c}__blanks"))
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__blanks").alias("blanks"),
                )
                for c in SALES_COLUMNS
            ]
        )
    ).alias("p")
    return wide.select("rows", per_column).select("p.column_name", "rows", "p.nulls", "p.blanks")


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC); Spark has no built-in for it."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def category_variants(df: DataFrame) -> DataFrame:
    """Category texts that differ only in case, surrounding blanks or composition.

    Rows are first reduced to one row per distinct category text (partial
    aggregation), so the Arrow-batched NFC step sees only the distinct texts.
    """
    per_text = df.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    folded = per_text.withColumn("folded", folded_category(F.col("category")))
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
    return folded.join(shared, "folded").select("category", "folded", "transactions")


def date_shape_audit(df: DataFrame) -> DataFrame:
    """Per shape of the stored date text (digits as '9'): rows and how many normalize."""
    shape = F.regexp_replace(F.col("date"), "[0-9]", "9")
    return (
        with_normalized_day(df.select(shape.alias("shape"), F.col("date").alias("_day")), "_day")
        .select("shape", F.col("_day").isNotNull().alias("_ok"))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_ok"), F.lit(1))).alias("readable"))
    )


def product_multi_category(df: DataFrame) -> DataFrame:
    """Products sold under two or more categories, with those categories sorted.

    Two aggregations: (product, category) pairs first, so the hot product
    contributes one row per category rather than its millions of rows, then per
    product; the category arrays are bounded by the number of categories.
    """
    pairs = (
        df.where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("product_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"), F.sum("_n").alias("transactions"))
        .where(F.size("categories") >= 2)
    )


def folded_category(category: Column) -> Column:
    """The folded form of a category text: surrounding white space removed,
    Unicode composed (NFC), lower case."""
    return F.lower(nfc(F.regexp_replace(category, r"^\s+|\s+$", "")))


def folded_category_performance(df: DataFrame) -> DataFrame:
    """category_performance with category variants merged under their folded form.

    The analyses count 'Apparel', ' apparel' and 'APPAREL' as three categories;
    this report adds them up. Rows are first summed per stored category text
    (partial aggregation, exact totals kept in parts),
    so the Arrow-batched folding step sees only the distinct texts; the folded
    groups are then combined.
    """
    from ledgerline.functions.money import add_totals, finite, money_total, money_value

    amt = F.col("sales_amount")
    per_text = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("quantity").cast("long")).alias("_q"),
        F.count("quantity").alias("_nq"),
        money_total(amt).alias("_total"),
        F.count(F.when(finite(amt), F.lit(1))).alias("_na"),
    )
    folded = per_text.withColumn("folded_category", folded_category(F.col("category")))
    total = money_value(add_totals(F.col("_total")))
    out = folded.groupBy("folded_category").agg(
        F.sum("_n").alias("total_transactions"),
        F.sum("_q").alias("total_quantity"),
        total.alias("total_sales"),
        F.try_divide(total, F.sum("_na")).alias("avg_sales_amount"),
        F.try_divide(F.sum("_q").cast("double"), F.sum("_nq")).alias("avg_quantity_per_transaction"),
        F.count(F.lit(1)).alias("variants"),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("folded_category").asc_nulls_last())
