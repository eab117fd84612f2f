"""Generic data-quality operators: duplicate keys, lengths, orphans, versions.

Each returns the violating rows, so a load can quarantine them and go on
with the clean rows, or refuse to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline.session import stored_set


def versioned_rows(rows: DataFrame, group_cols: list[str], key: str,
                   out: str = "_versions") -> DataFrame:
    """Distinct rows with ``n_copies`` and ``out``: how many different rows share their key.

    Exact copies are combined map-side first (a partial aggregate over whole
    rows), the per-key count of different rows is a second partial
    aggregate, and it is joined back on the key, where adaptive execution
    can split a hot key. Null keys get 1.
    """
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    counts = (distinct.where(F.col(key).isNotNull())
              .groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias(out)))
    return (distinct.join(counts, [*group_cols, key], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(1)))
            .select(*cols, "n_copies", out))


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Hashes (``_hash``) of the keys that occur in more than one row.

    Keys that share a hash count as repeated; that costs work, never a result.
    """
    return stored_set(rows.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_hash"))
                      .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "repeated-keys")


def mark_sole_rows(rows: DataFrame, key: str, repeated: DataFrame, out: str = "sole") -> DataFrame:
    """Adds boolean ``out``: no other row has this row's key. False for null keys."""
    marked = rows.withColumn("_key_hash", F.xxhash64(key)).join(
        repeated.withColumn("_again", F.lit(True)), F.col("_key_hash") == F.col("_hash"), "left")
    return (marked.withColumn(out, F.col("_again").isNull() & F.col(key).isNotNull())
            .drop("_key_hash", "_hash", "_again"))


def with_versions(rows: DataFrame, group_cols: list[str], key: str,
                  out: str = "n_versions") -> DataFrame:
    """Distinct rows with ``n_copies`` and the number of different rows sharing their key."""
    return versioned_rows(rows, group_cols, key, out)


def duplicate_keys(rows: DataFrame, group_cols: list[str], key: str) -> DataFrame:
    """Keys occurring in more than one row per group, with row and distinct-row counts.

    ``n_rows`` counts exact repeats; ``n_distinct`` counts distinct whole rows.
    Null keys are ignored. Two partial aggregates: whole rows, then keys.
    """
    distinct = (rows.where(F.col(key).isNotNull())
                .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c")))
    per_key = distinct.groupBy(*group_cols, key).agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1)


def over_length(rows: DataFrame, limits: dict[str, int], key: str,
                extras: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per (row, column) whose value exceeds its limit, with the counted length.

    ``extras`` are named columns carried in front of ``key_value``.
    """
    extras = extras or {}
    items = F.array(*[
        F.when(LF.over_limit(c, n), F.struct(F.lit(c).alias("column"),
                                             LF.text_length(c).cast("int").alias("length")))
        for c, n in limits.items()])
    return (rows.select(*[v.alias(k) for k, v in extras.items()], F.col(key).alias("key_value"),
                        F.explode(items).alias("_v"))
            .where(F.col("_v").isNotNull())
            .select(*extras.keys(), "key_value", "_v.column", "_v.length"))


def orphans(child: DataFrame, parent: DataFrame, child_ref: F.Column,
            parent_key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent key (exact text)."""
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
    return (child.withColumn("_ref", child_ref).where(F.col("_ref").isNotNull())
            .join(keys, F.col("_ref") == F.col("_pk"), "left_anti").drop("_ref"))


def flag_known(child: DataFrame, parent: DataFrame, child_ref: F.Column, parent_key: str,
               out: str) -> DataFrame:
    """Adds boolean ``out``: the reference matches a parent key (false for null references)."""
    keys = (parent.where(F.col(parent_key).isNotNull())
            .select(F.col(parent_key).alias(f"_{out}_k")).distinct()
            .withColumn(f"_{out}_ok", F.lit(True)))
    joined = child.withColumn(f"_{out}_ref", child_ref).join(
        keys, F.col(f"_{out}_ref") == F.col(f"_{out}_k"), "left")
    return (joined.withColumn(out, F.coalesce(F.col(f"_{out}_ok"), F.lit(False)))
            .drop(f"_{out}_ref", f"_{out}_k", f"_{out}_ok"))


def any_null(columns: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def any_over(limits: dict[str, int]) -> F.Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | LF.over_limit(c, n)
    return cond
