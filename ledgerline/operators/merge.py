"""Type 1 dimension merge and insert-only fact append, as DataFrame plans.

Parquet has no MERGE; a merge here computes the dimension's next state as a
new DataFrame, which the caller writes to a new partition (the previous one
stays readable until the write succeeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import changed


class EmptySourceError(RuntimeError):
    """A full or live-key source came back empty; merging would delete everything."""


def refuse_empty(source: DataFrame, what: str) -> None:
    if source.isEmpty():
        raise EmptySourceError(f"{what} is empty; refusing to delete the whole dimension")


def scd1_merge(target: DataFrame, source: DataFrame, key: str, payload: list[str],
               staged_col: str | None = None) -> DataFrame:
    """Next state of a type 1 dimension.

    ``target`` holds the dimension (key, payload, create_dt, update_dt).
    ``source`` holds every live key of the source; rows with ``staged_col``
    true (all rows when it is None) also carry a staged payload, create_dt and
    update_dt. In one full outer join on the key:

    * a staged key absent from the target is inserted with its audit columns;
    * a staged key present in the target takes the staged payload and
      update_dt, keeping create_dt, when any payload column differs (null
      versus value differs); otherwise the target row stays as it is;
    * a target key absent from the source is deleted;
    * a live, unstaged key keeps its target row, or stays missing.
    """
    cols = [key, *payload, "create_dt", "update_dt"]
    src = source.select(
        F.col(key).alias("_k"),
        (F.col(staged_col) if staged_col else F.lit(True)).alias("_staged"),
        *[F.col(c).alias(f"s_{c}") for c in cols[1:]])
    tgt = target.select(F.col(key).alias("_tk"), F.lit(True).alias("_in_t"),
                        *[F.col(c).alias(f"t_{c}") for c in cols[1:]])
    j = tgt.join(src, F.col("_tk") == F.col("_k"), "full_outer")
    diff = F.lit(False)
    for c in payload:
        diff = diff | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_k").isNotNull()
    staged = in_s & F.coalesce(F.col("_staged"), F.lit(False))
    take_source = staged & (~in_t | diff)
    keep = in_s & (in_t | staged)
    out = j.where(keep).select(
        F.coalesce(F.col("_tk"), F.col("_k")).alias(key),
        *[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in payload],
        F.when(in_t, F.col("t_create_dt")).otherwise(F.col("s_create_dt")).alias("create_dt"),
        F.when(take_source, F.col("s_update_dt")).otherwise(F.col("t_update_dt")).alias("update_dt"),
    )
    return out


def merge_change_kind(target: DataFrame, source: DataFrame, key: str,
                      payload: list[str]) -> DataFrame:
    """Classify every key of either side: insert, update, same or delete."""
    s = source.select(key, *payload).alias("s")
    t = target.select(key, *payload).alias("t")
    j = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "full_outer")
    kind = (F.when(F.col(f"t.{key}").isNull(), F.lit("insert"))
            .when(F.col(f"s.{key}").isNull(), F.lit("delete"))
            .when(changed("s", "t", payload), F.lit("update"))
            .otherwise(F.lit("same")))
    return j.select(F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key), kind.alias("change"))


def append_unseen(history_keys: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key the fact has never loaded (first version wins).

    History keys are first narrowed to the batch's keys with a semi join, so
    the anti join meets only the small overlap, not all of history.
    """
    batch_keys = batch.select(key).distinct()
    seen = history_keys.select(key).join(batch_keys, key, "left_semi")
    return batch.join(seen, key, "left_anti")


def upsert(fact: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Fact rows replaced by the batch's version of the same key, batch rows added."""
    return fact.join(batch.select(key), key, "left_anti").unionByName(batch)
