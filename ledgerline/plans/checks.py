"""Data-quality jobs over the source tables and the daily files.

Warehouse constraints (primary keys, required values, column lengths,
foreign keys, referenced deletes) are checked as queries that return the
violating rows, and each feed's rows can be quarantined with every reason
they fail, so clean rows can still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators import quality as Q
from ledgerline.plans.transactions import rejected_lines_frame, unknown_card_set, unknown_terminal_set
from ledgerline.session import in_parallel, scratch_folder
from ledgerline.sources.tables import BankTables

TERMINAL_COLUMNS = ["file_dt", *S.TERMINAL_SHEET_COLUMNS]
BLACKLIST_COLUMNS = ["file_dt", "entry_date", "passport"]
CLIENT_LIMITS = S.DIM_CLIENTS.max_length
TERMINAL_LIMITS = S.DIM_TERMINALS.max_length
# Limits checked on source accounts and cards (their key and reference columns).
ACCOUNT_LIMITS = {"account": 20, "client": 10}
CARD_LIMITS = {"card_num": 20, "account": 20}
BLACKLIST_LIMITS = {"passport": 15}
TRANSACTION_LIMITS = {"trans_id": 11, "oper_type": 10, "oper_result": 10, "terminal": 6}


def _write_quarantine(spark: SparkSession, rows: DataFrame, path: str | None,
                      partition_by: str | None = None) -> DataFrame:
    """Store rejected rows, by default in a new shared folder, and return them as stored."""
    path = path or scratch_folder(spark, "quarantine")
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # Without rejected rows there is no file to take the schema from.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# --------------------------------------------------------------------------- keys


def primary_key_frame(t: BankTables) -> DataFrame:
    """Keys occurring more than once within one daily file of each file feed."""
    parts = [
        (S.FEED_TERMINALS, t.terminals, "terminal_id"),
        (S.FEED_BLACKLIST, t.blacklist, "passport"),
        (S.FEED_TRANSACTIONS, t.transactions, "trans_id"),
    ]
    out = None
    for feed, rows, key in parts:
        dup = Q.duplicate_keys(rows, ["file_dt"], key).select(
            F.lit(feed).alias("feed"), "file_dt", F.col(key).alias("key_value"), "n_rows",
            "n_distinct")
        out = dup if out is None else out.unionByName(dup)
    return out


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that occur more than once within one daily file of each file feed."""
    return primary_key_frame(BankTables(spark, data_dir))


# --------------------------------------------------------------------------- lengths


def max_length_frame(t: BankTables) -> DataFrame:
    """Text values longer than the warehouse column allows, per table, file date and key."""
    null_date = F.lit(None).cast("date")
    clients = Q.over_length(t.clients, CLIENT_LIMITS, "client_id",
                            {"table_name": F.lit(S.BANK_CLIENTS), "file_dt": null_date})
    terms = Q.over_length(t.terminals, TERMINAL_LIMITS, "terminal_id",
                          {"table_name": F.lit(S.TERMINAL_SNAPSHOTS), "file_dt": F.col("file_dt")})
    lines = Q.over_length(t.transactions, TRANSACTION_LIMITS, "trans_id",
                          {"table_name": F.lit(S.CARD_TRANSACTIONS), "file_dt": F.col("file_dt")})
    both = clients.unionByName(terms).unionByName(lines)
    return (both.groupBy("table_name", "file_dt", "key_value", "column")
            .agg(F.max("length").alias("length")))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than the warehouse column allows."""
    return max_length_frame(BankTables(spark, data_dir))


# --------------------------------------------------------------------------- references


def foreign_keys_frame(t: BankTables) -> DataFrame:
    """Rows whose reference to a card, account, client or terminal has no match.

    Of the transaction lines' references, those without a match are found first. This
    small set comes to the lines, so a card with many lines never gathers them in one task.
    """
    null_date = F.lit(None).cast("date")
    acc = Q.orphans(t.accounts, t.clients, F.col("client"), "client_id").select(
        F.lit("account_client").alias("relation"), null_date.alias("file_dt"),
        F.col("account").alias("child_key"), F.col("client").alias("missing_value"))
    crd = Q.orphans(t.cards, t.accounts, F.col("account"), "account").select(
        F.lit("card_account").alias("relation"), null_date.alias("file_dt"),
        F.col("card_num").alias("child_key"), F.col("account").alias("missing_value"))
    unknown_cards, unknown_terminals = in_parallel(
        lambda: unknown_card_set(t.transactions, t.cards), lambda: unknown_terminal_set(t.transactions, t.terminals))
    tx_card = t.transactions.join(unknown_cards, LF.pad_card("card_num") == F.col("_card")).select(
        F.lit("transaction_card").alias("relation"), "file_dt",
        F.col("trans_id").alias("child_key"), F.col("card_num").alias("missing_value"))
    tx_term = (t.transactions
               .join(unknown_terminals, (F.col("file_dt") == F.col("_on")) & (F.col("terminal") == F.col("_term")))
               .select(F.lit("transaction_terminal").alias("relation"), "file_dt",
                       F.col("trans_id").alias("child_key"),
                       F.col("terminal").alias("missing_value")))
    return acc.unionByName(crd).unionByName(tx_card).unionByName(tx_term).distinct()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference to a parent card, account, client or terminal has no match."""
    return foreign_keys_frame(BankTables(spark, data_dir))


def referenced_deletes_frame(t: BankTables, first_date: str = "2025-06-01") -> DataFrame:
    """Terminals a snapshot drops although loaded transaction lines still refer to them.

    Dropped ids come from an anti-join of each day's ids with the previous
    day's; the referencing lines are first counted per (terminal, file date),
    so the range condition ``file_dt <= D`` runs on a small aggregate.
    """
    ids = t.terminals.where(F.col("terminal_id").isNotNull()).select("file_dt", "terminal_id").distinct()
    dates = t.terminals.select("file_dt").distinct()
    prev = ids.select(F.date_add("file_dt", 1).alias("file_dt"), "terminal_id")
    dropped = (prev.join(dates, "file_dt")
               .where(F.col("file_dt") > LF.date_lit(first_date))
               .join(ids, ["file_dt", "terminal_id"], "left_anti"))
    per_day = (t.transactions.where(F.col("terminal").isNotNull())
               .groupBy(F.col("terminal").alias("terminal_id"), F.col("file_dt").alias("line_dt"))
               .agg(F.count(F.lit(1)).alias("_n")))
    joined = dropped.join(per_day, "terminal_id").where(F.col("line_dt") <= F.col("file_dt"))
    return joined.groupBy("file_dt", "terminal_id").agg(F.sum("_n").alias("n_lines"))


def check_referenced_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals a day's snapshot drops although transactions still refer to them."""
    return referenced_deletes_frame(BankTables(spark, data_dir))


# --------------------------------------------------------------------------- quarantines


def terminal_rejects_frame(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows failing the terminal dimension's checks, with every reason."""
    rows = Q.with_versions(snapshots.select(*TERMINAL_COLUMNS), ["file_dt"], "terminal_id")
    reasons = LF.sorted_reasons(
        ("missing", Q.any_null(TERMINAL_COLUMNS)),
        ("too_long", Q.any_over(TERMINAL_LIMITS)),
        ("conflict", F.col("terminal_id").isNotNull() & (F.col("n_versions") > 1)),
    )
    return (rows.select(*TERMINAL_COLUMNS, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def validate_terminal_snapshots(spark: SparkSession, data_dir: str,
                                quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine of terminal snapshot rows failing the dimension's checks."""
    rejects = terminal_rejects_frame(BankTables(spark, data_dir).terminals)
    return _write_quarantine(spark, rejects, quarantine_dir, "file_dt")


def blacklist_rejects_frame(blacklist: DataFrame) -> DataFrame:
    """Distinct blacklist rows the blacklist fact would reject, with every reason."""
    rows = Q.with_versions(blacklist.select(*BLACKLIST_COLUMNS), ["file_dt"], "passport")
    reasons = LF.sorted_reasons(
        ("missing", Q.any_null(["passport", "entry_date"])),
        ("too_long", Q.any_over(BLACKLIST_LIMITS)),
        ("conflict", F.col("passport").isNotNull() & (F.col("n_versions") > 1)),
    )
    return (rows.select(*BLACKLIST_COLUMNS, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def validate_blacklist_files(spark: SparkSession, data_dir: str,
                             quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine of blacklist file rows the blacklist fact would reject."""
    rejects = blacklist_rejects_frame(BankTables(spark, data_dir).blacklist)
    return _write_quarantine(spark, rejects, quarantine_dir, "file_dt")


def client_rejects_frame(clients: DataFrame) -> DataFrame:
    """Source clients the client dimension would reject, with every reason."""
    required = [c for c in S.DIM_CLIENTS.names if c not in ("passport_valid_to", "update_dt")]
    reasons = LF.sorted_reasons(
        ("missing", Q.any_null(required)),
        ("too_long", Q.any_over(CLIENT_LIMITS)),
        ("update_before_create", F.coalesce(F.col("update_dt") < F.col("create_dt"), F.lit(False))),
    )
    return clients.select("client_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def validate_client_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source clients the client dimension would reject, with every reason."""
    return client_rejects_frame(BankTables(spark, data_dir).clients)


def account_card_rejects_frame(t: BankTables) -> DataFrame:
    """Source accounts and cards their dimensions would reject, with every reason."""
    acc = Q.flag_known(t.accounts, t.clients, F.col("client"), "client_id", "_known")
    acc_reasons = LF.sorted_reasons(
        ("missing", Q.any_null(["valid_to", "client", "create_dt"])),
        ("too_long", Q.any_over(ACCOUNT_LIMITS)),
        ("orphan", F.col("client").isNotNull() & ~F.col("_known")),
    )
    accounts = acc.select(F.lit(S.BANK_ACCOUNTS).alias("table_name"),
                          F.col("account").alias("key_value"), acc_reasons.alias("reasons"))
    crd = Q.flag_known(t.cards, t.accounts, F.col("account"), "account", "_known")
    crd_reasons = LF.sorted_reasons(
        ("missing", Q.any_null(["account", "create_dt"])),
        ("too_long", Q.any_over(CARD_LIMITS)),
        ("orphan", F.col("account").isNotNull() & ~F.col("_known")),
    )
    cards = crd.select(F.lit(S.BANK_CARDS).alias("table_name"),
                       F.col("card_num").alias("key_value"), crd_reasons.alias("reasons"))
    return accounts.unionByName(cards).where(F.size("reasons") > 0)


def validate_account_card_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source accounts and cards their dimensions would reject, with every reason."""
    return account_card_rejects_frame(BankTables(spark, data_dir))


def validate_transaction_files(spark: SparkSession, data_dir: str,
                               quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine of transaction lines failing any load check, with every reason."""
    t = BankTables(spark, data_dir)
    rejects = rejected_lines_frame(t.transactions, t.cards, t.terminals)
    return _write_quarantine(spark, rejects, quarantine_dir, "file_dt")
