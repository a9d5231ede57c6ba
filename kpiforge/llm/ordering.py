"""Positions and running values in groups of any size, without a task that holds a whole group."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpointed


def in_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Store the rows sorted into slots: one task's share each, with numbers in ``slot`` that rise with ``keys``."""
    return checkpointed(rows.repartitionByRange(*keys).withColumn("slot", F.spark_partition_id()))


def running(rows: DataFrame, values: list[str], queue: list[str], order: list[str], fold: Callable[[str], Column] = F.sum,
            join: Callable[[Column, Column], Column] = operator.add) -> DataFrame:
    """Fold each value over its own and all earlier rows of the same queue; ``<value>_total`` has the whole queue's.

    Rows stand in the order of ``slot`` and then of ``order``. Slots are folded first and rows only within their slot.
    ``join`` puts two folded parts together.
    """
    slots = rows.groupBy(*queue, "slot").agg(*[fold(value).alias(value) for value in values])
    all_slots = Window.partitionBy(*queue)
    earlier = all_slots.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = slots.select(*queue, "slot", *[fold(value).over(earlier).alias(f"{value}_base") for value in values],
                         *[fold(value).over(all_slots).alias(f"{value}_total") for value in values])
    within = Window.partitionBy(*queue, "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {value: fold(value).over(within) for value in values}
    return (rows.withColumns(own).join(bases, [*queue, "slot"])
            .withColumns({value: F.coalesce(join(F.col(value), F.col(f"{value}_base")), value) for value in values})
            .drop(*[f"{value}_base" for value in values]))
