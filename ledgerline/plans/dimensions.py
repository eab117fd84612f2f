"""Dimension loads: clients, accounts and cards from source tables, terminals from snapshots.

Table feeds extract rows created or changed strictly after the feed's
watermark, validate them, and merge them as type 1 (overwrite, no history);
keys that left the source are deleted. Terminal snapshots are full: each one
is the live key set of its date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators import quality as Q
from ledgerline.operators.histories import Batches, absences, free_when_unused, merged_versions
from ledgerline.operators.merge import merge_change_kind, refuse_empty, scd1_merge
from ledgerline.session import materialize
from ledgerline.sources.incremental import extract_changes
from ledgerline.sources.tables import BankTables

CLIENT_PAYLOAD = S.DIM_CLIENTS.payload
CLIENT_COLUMNS = S.DIM_CLIENTS.names
TERMINAL_PAYLOAD = S.DIM_TERMINALS.payload
TERMINAL_COLUMNS = S.DIM_TERMINALS.names


@dataclass
class DimensionLoad:
    """Outcome of one dimension load: next state, rejected staged rows, new watermark."""

    dimension: DataFrame
    rejected: DataFrame
    watermark: DataFrame  # one row: table_name, max_update_dt


def watermark_row(spark: SparkSession, feed: str, staged: DataFrame,
                  previous: str | dt.datetime) -> DataFrame:
    """The feed's next watermark: the largest staged update_dt, or the previous one."""
    prev = LF.ts_lit(previous)
    return (staged.agg(F.max("update_dt").alias("_m"))
            .select(F.lit(feed).alias("table_name"),
                    F.coalesce(F.col("_m"), prev).alias("max_update_dt")))


# --------------------------------------------------------------------------- clients


def client_diff_frame(source: DataFrame, target: DataFrame) -> DataFrame:
    return merge_change_kind(target, source, "client_id", CLIENT_PAYLOAD)


def client_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every client key as insert, update, same or delete against the dimension."""
    t = BankTables(spark, data_dir)
    return client_diff_frame(t.clients, t.warehouse_clients)


def extract_changed_clients(spark: SparkSession, data_dir: str,
                            watermark: str = "2025-06-10 00:00:00") -> DataFrame:
    """Source clients created or changed strictly after the watermark."""
    return extract_changes(BankTables(spark, data_dir).clients, watermark).select(*CLIENT_COLUMNS)


def scd1_merge_clients_frame(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full resync: every source row is staged, no validation, vanished keys deleted."""
    staged = source.withColumn("update_dt", F.coalesce("update_dt", "create_dt"))
    return scd1_merge(target, staged, "client_id", CLIENT_PAYLOAD)


def scd1_merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full resync of the source clients into the prior client dimension."""
    t = BankTables(spark, data_dir)
    refuse_empty(t.clients, "bank_clients")
    return scd1_merge_clients_frame(t.clients, t.warehouse_clients).select(*CLIENT_COLUMNS)


def load_clients_frame(source: DataFrame, target: DataFrame, watermark: str) -> DimensionLoad:
    """Incremental client load: extract after the watermark, validate, merge, delete."""
    spark = source.sparkSession
    limits = S.DIM_CLIENTS.max_length
    required = [c for c in CLIENT_COLUMNS if c != "passport_valid_to"]
    w = LF.ts_lit(watermark)
    is_changed = (F.col("update_dt") > w) | (F.col("update_dt").isNull() & (F.col("create_dt") > w))
    reasons = LF.sorted_reasons(("missing", Q.any_null(required)),
                                ("too_long", Q.any_over(limits)))
    rows = (source.withColumn("_changed", F.coalesce(is_changed, F.lit(False)))
            .withColumn("update_dt", F.coalesce("update_dt", "create_dt"))
            .withColumn("reasons", reasons))
    # Only trailing spaces are ever cut: other over-long values are rejected. Keys stay as they are.
    fitted = rows.select(
        *[F.when(F.size("reasons") == 0, LF.fit_length(c, limits[c])).otherwise(F.col(c)).alias(c)
          if c in limits and c != "client_id" else F.col(c) for c in CLIENT_COLUMNS],
        (F.col("_changed") & (F.size("reasons") == 0)).alias("_staged"),
        "_changed", "reasons")
    dimension = scd1_merge(target, fitted, "client_id", CLIENT_PAYLOAD, "_staged")
    rejected = (fitted.where(F.col("_changed") & (F.size("reasons") > 0))
                .select("client_id", "reasons"))
    staged = fitted.where("_changed")
    return DimensionLoad(dimension.select(*CLIENT_COLUMNS), rejected,
                         watermark_row(spark, S.FEED_CLIENTS, staged, watermark))


# --------------------------------------------------------------------------- accounts, cards


def empty_like(spark: SparkSession, spec: S.TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.struct())


def load_accounts_frame(accounts: DataFrame, clients: DataFrame, target: DataFrame,
                        watermark: str = S.INITIAL_WATERMARK) -> DimensionLoad:
    """Incremental account load: rename, validate against clients, merge."""
    spark = accounts.sparkSession
    staged = extract_changes(accounts, watermark)
    live = accounts.select(F.col("account").alias("account_num"))
    checked = Q.flag_known(staged, clients, F.col("client"), "client_id", "_client_ok")
    reasons = LF.sorted_reasons(
        ("missing", Q.any_null(["valid_to", "client"])),
        ("too_long", Q.any_over({"account": 20, "client": 10})),
        ("orphan", F.col("client").isNotNull() & ~F.col("_client_ok")))
    checked = checked.withColumn("reasons", reasons).withColumnRenamed("account", "account_num")
    passing = checked.where(F.size("reasons") == 0).select(*S.DIM_ACCOUNTS.names)
    source = (live.join(passing.withColumn("_staged", F.lit(True)), "account_num", "left")
              .fillna({"_staged": False}))
    dim = scd1_merge(target, source, "account_num", S.DIM_ACCOUNTS.payload, "_staged")
    rejected = checked.where(F.size("reasons") > 0).select("account_num", "reasons")
    return DimensionLoad(dim.select(*S.DIM_ACCOUNTS.names), rejected,
                         watermark_row(spark, S.FEED_ACCOUNTS, checked, watermark))


def load_cards_frame(cards: DataFrame, accounts: DataFrame, target: DataFrame,
                     watermark: str = S.INITIAL_WATERMARK) -> DimensionLoad:
    """Incremental card load: rename, validate against accounts, merge."""
    spark = cards.sparkSession
    staged = extract_changes(cards, watermark)
    live = cards.select("card_num")
    checked = Q.flag_known(staged, accounts, F.col("account"), "account", "_acc_ok")
    reasons = LF.sorted_reasons(
        ("missing", Q.any_null(["account"])),
        ("too_long", Q.any_over({"card_num": 20, "account": 20})),
        ("orphan", F.col("account").isNotNull() & ~F.col("_acc_ok")))
    checked = checked.withColumn("reasons", reasons).withColumnRenamed("account", "account_num")
    passing = checked.where(F.size("reasons") == 0).select(*S.DIM_CARDS.names)
    source = (live.join(passing.withColumn("_staged", F.lit(True)), "card_num", "left")
              .fillna({"_staged": False}))
    dim = scd1_merge(target, source, "card_num", S.DIM_CARDS.payload, "_staged")
    rejected = checked.where(F.size("reasons") > 0).select("card_num", "reasons")
    return DimensionLoad(dim.select(*S.DIM_CARDS.names), rejected,
                         watermark_row(spark, S.FEED_CARDS, checked, watermark))


# --------------------------------------------------------------------------- terminals


def terminal_day_states(snapshots: DataFrame) -> DataFrame:
    """Per (file_dt, terminal_id): whether the id passes, and its values when it does.

    Exact repeats count once; an id with two different rows, a null or an
    over-long value fails, but is still present (so it is not deleted).
    """
    cols = ["file_dt", *S.TERMINAL_SHEET_COLUMNS]
    rows = Q.with_versions(snapshots.select(*cols).where(F.col("terminal_id").isNotNull()),
                           ["file_dt"], "terminal_id")
    ok = (~Q.any_null(list(S.TERMINAL_SHEET_COLUMNS)) & ~Q.any_over(S.DIM_TERMINALS.max_length)
          & (F.col("n_versions") == 1))
    return (rows.groupBy("file_dt", "terminal_id")
            .agg(F.max(ok).alias("passing"),
                 F.max(F.when(ok, F.struct(*TERMINAL_PAYLOAD))).alias("_vals")))


def merge_terminal_snapshot(dimension: DataFrame, snapshot: DataFrame,
                            file_dt: str | dt.date) -> DataFrame:
    """One daily snapshot merged into the terminal dimension (type 1 with deletes)."""
    d = LF.as_date(file_dt)
    states = terminal_day_states(snapshot.where(F.col("file_dt") == LF.date_lit(d)))
    stamp = LF.ts_lit(d)
    source = states.select("terminal_id", F.col("passing").alias("_staged"),
                           *[F.col(f"_vals.{c}").alias(c) for c in TERMINAL_PAYLOAD],
                           stamp.alias("create_dt"), stamp.alias("update_dt"))
    return scd1_merge(dimension, source, "terminal_id", TERMINAL_PAYLOAD, "_staged").select(
        *TERMINAL_COLUMNS)


def terminal_history_frame(snapshots: DataFrame) -> DataFrame:
    """The terminal dimension as it stands after every snapshot date, in one pass.

    Applying the daily snapshots in order is a per-terminal scan over at most
    one row per date, so it is expressed as windows partitioned by terminal
    id: a gap in presence starts a new membership segment (the id was
    deleted), membership starts at the segment's first passing row, values
    follow the latest passing row, and update_dt is the latest date whose
    passing values differ from the previous ones.
    """
    states = terminal_day_states(snapshots)
    dates = snapshots.select("file_dt").distinct()
    ranked_dates = dates.withColumn("_di", F.row_number().over(Window.orderBy("file_dt")))
    s = states.join(F.broadcast(ranked_dates), "file_dt")
    by_id = Window.partitionBy("terminal_id").orderBy("_di")
    s = s.withColumn("_gap", F.coalesce(F.col("_di") - F.lag("_di").over(by_id) != 1, F.lit(True)))
    s = s.withColumn("_seg", F.sum(F.col("_gap").cast("int")).over(
        by_id.rowsBetween(Window.unboundedPreceding, 0)))
    seg = Window.partitionBy("terminal_id", "_seg").orderBy("_di")
    upto = seg.rowsBetween(Window.unboundedPreceding, 0)
    before = seg.rowsBetween(Window.unboundedPreceding, -1)
    s = (s.withColumn("_start", F.min(F.when(F.col("passing"), F.col("file_dt"))).over(upto))
         .withColumn("_cur", F.last("_vals", ignorenulls=True).over(upto))
         .withColumn("_prev", F.last("_vals", ignorenulls=True).over(before)))
    changed_here = F.col("passing") & ~F.col("_vals").eqNullSafe(F.col("_prev"))
    s = s.withColumn("_upd", F.max(F.when(changed_here, F.col("file_dt"))).over(upto))
    return s.where(F.col("_start").isNotNull()).select(
        "file_dt", "terminal_id", *[F.col(f"_cur.{c}").alias(c) for c in TERMINAL_PAYLOAD],
        LF.midnight("_start").alias("create_dt"), LF.midnight("_upd").alias("update_dt"))


def terminal_versions(snapshots: DataFrame, before: DataFrame, used: DataFrame,
                      batches: Batches) -> DataFrame:
    """Terminal versions after merging each date's snapshot.

    A terminal missing from a snapshot is deleted, unless a line of an earlier
    file names it. Dates without a snapshot change nothing.
    """
    key, payload = "terminal_id", S.DIM_TERMINALS.payload
    rows = snapshots.where(batches.number("file_dt") > 0)
    dates = tuple(sorted(r[0] for r in rows.select("file_dt").distinct().collect()))
    old = before.select(F.lit(0).alias("batch"), *S.DIM_TERMINALS.names)
    no_deletes = before.select(key, F.lit(0).alias("batch")).limit(0)
    if not dates:
        return merged_versions(old, no_deletes, key, payload, batches.last)
    states = materialize(terminal_day_states(rows), "terminal-states")
    files = Batches(dates)
    present = states.select(key, files.number("file_dt").alias("batch")).unionByName(old.select(key, "batch"))
    run_number = partial(F.element_at, F.array(*[F.lit(batches.dates.index(d) + 1) for d in dates]))
    missing = absences(present, key, files.last).select(
        key, run_number(F.col("since")).alias("since"), run_number(F.col("until")).alias("until"))
    deletes = (free_when_unused(missing, used, key).where("free <= until")
               .select(key, F.col("free").alias("batch")))
    staged = states.where("passing").select(
        batches.number("file_dt").alias("batch"), key, *[F.col(f"_vals.{c}").alias(c) for c in payload],
        LF.midnight("file_dt").alias("create_dt"), LF.midnight("file_dt").alias("update_dt"))
    return merged_versions(staged.unionByName(old), deletes, key, payload, batches.last)


def terminal_diff_frame(snapshots: DataFrame, first_date: str = "2025-06-01") -> DataFrame:
    """Daily change set: each snapshot against the previous day's.

    Ids with two different rows on either day are set aside before the
    comparison, so the full outer join pairs at most one row per side.
    """
    cols = ["file_dt", *S.TERMINAL_SHEET_COLUMNS]
    rows = Q.with_versions(snapshots.select(*cols).where(F.col("terminal_id").isNotNull()),
                           ["file_dt"], "terminal_id")
    single = rows.where(F.col("n_versions") == 1)
    cur = single.select(*cols, F.lit(True).alias("_cur"))
    prev = single.select(F.date_add("file_dt", 1).alias("file_dt"), "terminal_id",
                         *[F.col(c).alias(f"p_{c}") for c in TERMINAL_PAYLOAD],
                         F.lit(True).alias("_prev"))
    ambiguous = rows.where(F.col("n_versions") > 1).select("file_dt", "terminal_id")
    ambiguous = ambiguous.unionByName(
        ambiguous.select(F.date_add("file_dt", 1).alias("file_dt"), "terminal_id")).distinct()
    dates = snapshots.select("file_dt").distinct().where(F.col("file_dt") > LF.date_lit(first_date))
    j = (cur.join(prev, ["file_dt", "terminal_id"], "full_outer")
         .join(F.broadcast(dates), "file_dt")
         .join(ambiguous, ["file_dt", "terminal_id"], "left_anti"))
    diff = F.lit(False)
    for c in TERMINAL_PAYLOAD:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"p_{c}"))
    change = (F.when(F.col("_prev").isNull(), F.lit("insert"))
              .when(F.col("_cur").isNull(), F.lit("delete"))
              .when(diff, F.lit("update")))
    return (j.select("file_dt", "terminal_id", change.alias("change"))
            .where(F.col("change").isNotNull()))


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily change set of terminals, derived by comparing consecutive snapshots."""
    return terminal_diff_frame(BankTables(spark, data_dir).terminals)
