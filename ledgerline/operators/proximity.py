"""Time-proximity operators over one client's operations.

``flag_other_city_nearby`` answers, for every candidate row, whether the same
group holds a row in a different city no more than ``within_us`` away. It
partitions by group and a span of time, so a client with a large share of all
operations is spread over many tasks. A row near the edge of its span is copied
into the next one, so every row meets all rows within reach. In order of time,
the nearest earlier row of another city is the one before the unbroken run of
the row's own city; the nearest later one follows it. So one pass in each
direction gives the exact answer, however many rows lie within reach.

``near_other_city`` returns only the rows for which the answer is yes. Most rows have
no other row of their group within reach at all. One look at both neighbours in time
finds them, and only the rest go through the passes above.

``trailing_window_lists`` collects the rows of the trailing interval
``[t - within_us, t]``. It partitions by (group, bucket) and copies each row
once into the following bucket as a halo, so every frame is complete inside
one partition while a hot group is still split by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import HOUR_US, epoch_micros


# Length of a span of time, in multiples of the reach: longer spans need fewer copies.
SPAN_REACHES = 6


def _bucket(us: F.Column, width: int) -> F.Column:
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def flag_other_city_nearby(rows: DataFrame, group_cols: list[str], ts_col: str, city_col: str,
                           candidate_col: str, flag_col: str = "other_city_nearby",
                           within_us: int = HOUR_US) -> DataFrame:
    """Candidate rows with ``flag_col``: a different-city row of the group lies within reach.

    ``rows`` holds every row that may be a partner (its city non-null); the
    boolean ``candidate_col`` marks rows to answer for. Returns the candidate
    rows with all their columns and the flag.
    """
    return _flag_by_neighbours(_in_spans(rows, ts_col, within_us), rows.columns, list(group_cols), city_col,
                               candidate_col, flag_col, within_us)


def near_other_city(rows: DataFrame, group_cols: list[str], ts_col: str, city_col: str, candidate_col: str,
                    within_us: int = HOUR_US) -> DataFrame:
    """The candidate rows that have a different-city row of their group within reach."""
    g, us = list(group_cols), F.col("_us")
    by_time = Window.partitionBy(*g, "_b").orderBy(us.asc(), F.col(city_col).asc())
    gaps = (_in_spans(rows.dropna(subset=g), ts_col, within_us)
            .withColumns({"_past": us - F.lag(us).over(by_time), "_next": F.lead(us).over(by_time) - us}))
    close = gaps.where((F.col("_past") <= within_us) | (F.col("_next") <= within_us)).drop("_past", "_next")
    return (_flag_by_neighbours(close, rows.columns, g, city_col, candidate_col, "_flag", within_us)
            .where("_flag").drop("_flag"))


def _in_spans(rows: DataFrame, ts_col: str, within_us: int) -> DataFrame:
    """Rows with their time ``_us``, its span ``_home``, and a copy for each span ``_b`` within reach."""
    us, span = F.col("_us"), SPAN_REACHES * within_us
    based = rows.withColumn("_us", epoch_micros(ts_col)).withColumn("_home", _bucket(us, span))
    spans = F.array_distinct(F.array(_bucket(us - within_us, span), F.col("_home"), _bucket(us + within_us, span)))
    return based.withColumn("_b", F.explode(spans))


def _flag_by_neighbours(marked: DataFrame, columns: list[str], g: list[str], city_col: str, candidate_col: str,
                        flag_col: str, within_us: int) -> DataFrame:
    us, city = F.col("_us"), F.col(city_col)
    in_span = Window.partitionBy(*g, "_b")
    for side, order in (("_before", [us.asc(), city.asc()]), ("_after", [us.desc(), city.desc()])):
        by_time = in_span.orderBy(*order)
        marked = marked.withColumn("_step", F.when(F.lag(city).over(by_time) != city, F.lag(us).over(by_time)))
        marked = marked.withColumn(side, F.last("_step", ignorenulls=True).over(
            by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    near = (us - F.col("_before") <= within_us) | (F.col("_after") - us <= within_us)
    for c in g:
        near = near & F.col(c).isNotNull()
    return (marked.where(F.col(candidate_col) & F.col("_b").eqNullSafe(F.col("_home")))
            .select(*columns, F.coalesce(near, F.lit(False)).alias(flag_col)))


def trailing_window_lists(rows: DataFrame, group_cols: list[str], ts_col: str,
                          candidate_col: str, collect: dict[str, str],
                          within_us: int = HOUR_US) -> DataFrame:
    """Candidate rows with lists of the group's values over ``[t - within_us, t]``.

    ``collect`` maps an output column to the input column whose values are
    listed (duplicates kept, unordered). Both ends of the interval are
    included, so equal times are in every frame.
    """
    g = list(group_cols)
    based = (rows.withColumn("_us", epoch_micros(ts_col))
             .withColumn("_home", _bucket(F.col("_us"), within_us)))
    # Every row lives in its own bucket and, as a halo, in the next one.
    copies = based.withColumn("_b", F.explode(F.array(F.col("_home"), F.col("_home") + 1)))
    w = (Window.partitionBy(*g, "_b").orderBy("_us")
         .rangeBetween(-within_us, Window.currentRow))
    listed = copies
    for out, src in collect.items():
        listed = listed.withColumn(out, F.collect_list(src).over(w))
    result = listed.where((F.col("_b") == F.col("_home")) & F.col(candidate_col))
    return result.select(*rows.columns, *collect.keys())
