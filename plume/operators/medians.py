"""Exact medians of groups of any size.

Equal values are counted before anything is ordered, and only the values near the middle of a group are ranked.
So a group that holds a large part of all rows is neither kept in memory nor sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are counted in ranges; this many ranges lie between a value and its double.
RANGES_PER_DOUBLING = 64

# More than the number of a range of the smallest positive doubles, without its sign.
_SMALLEST_RANGE = 1100 * RANGES_PER_DOUBLING


def _range_of(value: Column) -> Column:
    """The number of a value's range, which rises with the value; zero has a range of its own."""
    size = F.floor(F.log2(F.abs(value)) * RANGES_PER_DOUBLING) + _SMALLEST_RANGE
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0).cast("long"))


def exact_medians(rows: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """(*keys, n, median) of the numbers in `value`; the mean of the middle two for an even count.

    Rows with a null key or value do not count.
    """
    usable = rows.dropna(subset=[*keys, value])
    values = usable.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("copies"))
    values = values.withColumn("range", _range_of(F.col("v")))
    ranges = values.groupBy(*keys, "range").agg(F.sum("copies").alias("in_range"))
    ordered = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select(
        *keys,
        "range",
        (F.sum("in_range").over(ordered) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(ordered).alias("through"),
        F.sum("in_range").over(Window.partitionBy(*keys)).alias("n"),
    )
    # The middle ranks, from 1; both are the same for an odd count.
    low, high = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    middle = ranges.filter((F.col("through") >= low) & (F.col("before") < high)).drop("through")
    within = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(middle, [*keys, "range"]).withColumn("through", F.col("before") + F.sum("copies").over(within))

    def at(rank):
        return F.max(F.when((F.col("through") >= rank) & (F.col("through") - F.col("copies") < rank), F.col("v")))

    return ranked.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median"))
