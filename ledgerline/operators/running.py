"""Running (prefix) sums over a global order without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the rows are range-partitioned by the order instead: each task's rows are
a contiguous stretch of the order, per-task totals (one row per task and
group) give every task its starting offset, and a window inside each task adds
the local running sum. The sorted, task-tagged rows are checkpointed once so
that both passes see the same tasks even if an executor is lost and the range
bounds would be sampled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

_TASK = "_task"


def running_sums(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, str],
    group: list[str] | None = None,
    freeze: bool = True,
) -> DataFrame:
    """Add, for each `value_col -> out_col` in `sums`, the running sum of value_col
    over `order` (rows up to and including the current one), restarting per
    `group` when given. `order` must be total for the result to be deterministic.
    """
    group = group or []
    tagged = df.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order).withColumn(
        _TASK, F.spark_partition_id()
    )
    if freeze:
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    task_totals = tagged.groupBy(_TASK, *group).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*group).orderBy(_TASK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = task_totals.select(
        _TASK,
        *group,
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    within = Window.partitionBy(_TASK, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(offsets, on=[_TASK, *group], how="inner")
    out = joined
    for c, name in sums.items():
        out = out.withColumn(name, F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop(_TASK, *[f"_o_{c}" for c in sums])
