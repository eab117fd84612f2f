"""Exact running positions over a global order without one task seeing all rows.

Rows carry a ``bucket`` whose order agrees with the order of their keys. Rows
and weights are summed per bucket first; the small table of bucket totals gives
every bucket its offset, and a window inside each bucket does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, within: list[str], bucket: str, order: list[Column | str],
                   weight: Column | None = None) -> DataFrame:
    """Add ``row_before`` and, for a weight, ``weight_before``: what precedes a row in its group.

    ``within`` names the columns of the group and may be empty. They and
    ``bucket`` must not be null.
    """
    weight = F.lit(0) if weight is None else weight
    keys = [*within, bucket]
    totals = df.groupBy(*keys).agg(F.count("*").alias("_n"), F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w0"))
    inside = Window.partitionBy(*keys).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumns({"_r": F.row_number().over(inside) - 1,
                            "_v": F.coalesce(F.sum(weight).over(before), F.lit(0))})
            .join(offsets, keys)
            .withColumns({"row_before": F.col("_n0") + F.col("_r"), "weight_before": F.col("_w0") + F.col("_v")})
            .drop("_n0", "_w0", "_r", "_v"))
