"""Product ids that aren't written as they should be, and the product each most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 'P' and six digits.
LETTER, DIGITS = "P", 6
LENGTH = len(LETTER) + DIGITS
_WELL_FORMED = rf"\A{LETTER}[0-9]{{{DIGITS}}}\z"


def _one_character_off(text: Column) -> Column:
    """Every well-formed id that differs from the text by one character inserted, removed or replaced.

    Only texts one character shorter to one longer than an id have any. Each place of an id
    can only hold its letter or a digit, so there are at most some sixty ids to try.
    """
    allowed = [F.array(F.lit(LETTER)), *[F.array(*[F.lit(str(d)) for d in range(10)])] * DIGITS]

    def rest(place: int) -> Column:
        return F.substring(text, place + 1, LENGTH + 1)

    def put(place: int, skipped: int) -> Column:
        """Each allowed character put at a place, in front of the rest or instead of the character there."""
        return F.transform(allowed[place], lambda c: F.concat(F.substring(text, 1, place), c, rest(place + skipped)))

    inserted, replaced = (F.flatten(F.array(*[put(place, skipped) for place in range(LENGTH)])) for skipped in (0, 1))
    removed = F.array(*[F.concat(F.substring(text, 1, place), rest(place + 1)) for place in range(LENGTH + 1)])
    size = F.char_length(text)
    tried = F.when(size == LENGTH - 1, inserted).when(size == LENGTH, replaced).when(size == LENGTH + 1, removed)
    return F.array_distinct(F.filter(tried, lambda t: t.rlike(_WELL_FORMED)))


def mistyped_product_ids(df: DataFrame) -> DataFrame:
    """Each product_id text that isn't well formed, its rows, and the well-formed ids one character off.

    Texts compare exactly. The likely product is the candidate on the most rows, of equal
    ones the smallest id. Only the few wrong texts are varied; the candidates are then looked
    up among the table's ids, so no pairs of ids are formed.
    """
    counted = df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("transactions"))
    well_formed = F.col("product_id").rlike(_WELL_FORMED)
    known = counted.where(well_formed).select(F.col("product_id").alias("candidate"), F.col("transactions").alias("rows"))
    wrong = counted.where(~well_formed)
    tried = wrong.select("product_id", "transactions", F.explode_outer(_one_character_off(F.col("product_id"))).alias("candidate"))
    best = F.min(F.when(F.col("rows").isNotNull(), F.struct((-F.col("rows")).alias("less"), F.col("candidate").alias("id"))))
    return (
        tried.join(known, "candidate", "left")
        .groupBy("product_id")
        .agg(F.max("transactions").alias("transactions"), F.count("rows").alias("candidates"), best["id"].alias("likely_product_id"))
    )
