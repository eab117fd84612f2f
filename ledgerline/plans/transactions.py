"""Transaction lines: validation, the insert-only fact, and line profiles.

A transaction file line passes when every field is present, its amount parses,
its text fits the fact's columns, its padded card and its terminal exist, and
no other, different line of the same file carries its ``trans_id``. The fact
keeps each operation's first passing version.

Plan shape: most lines refer to known cards and terminals and are the only ones
of their operation. So the exceptions are found first, from a few columns:
references without a match, and operations with several lines. These small sets
come to the lines, and lines without an exception are never shuffled. Of the
others, exact copies are combined map-side before any shuffle by key, the number
of different lines per (file, operation) comes from a partial aggregate joined
back, and the first version per operation is a partial ``min`` over a struct: no
step gathers one key's rows in one task, however many copies or versions it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.quality import mark_sole_rows, repeated_keys, versioned_rows
from ledgerline.session import in_parallel, stored_set
from ledgerline.sources.tables import BankTables

LINE_COLUMNS = ["file_dt", *S.TRANSACTION_TEXT_COLUMNS]
REQUIRED_FIELDS = list(S.TRANSACTION_TEXT_COLUMNS)
# Limits checked on file lines, in characters without trailing spaces.
LINE_LIMITS = {"trans_id": 11, "oper_type": 10, "oper_result": 10, "terminal": 6}
FACT_COLUMNS = ["trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                "terminal", "load_dt"]


def snapshot_terminal_ids(snapshots: DataFrame) -> DataFrame:
    """Distinct (file_dt, terminal_id) pairs present in each day's snapshot."""
    return (snapshots.where(F.col("terminal_id").isNotNull())
            .select("file_dt", "terminal_id").distinct())


def card_keys(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("card_num").isNotNull()).select("card_num").distinct()


def distinct_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Distinct lines with ``n_copies``, ``_versions`` and ``sole``: the operation has no other line.

    ``sole`` is constant in either part, so that a step on one of them doesn't read the other.
    """
    marked = mark_sole_rows(lines, "trans_id", repeated)
    one = F.lit(1).cast("bigint")
    alone = marked.where("sole").withColumns({"n_copies": one, "_versions": one, "sole": F.lit(True)})
    others = versioned_rows(marked.where("not sole").drop("sole"), ["file_dt"], "trans_id")
    return alone.unionByName(others.withColumn("sole", F.lit(False)))


def judged_lines_frame(distinct: DataFrame) -> DataFrame:
    """Distinct lines with ``n_copies``, ``sole`` and sorted reason codes.

    ``distinct`` has the result of ``distinct_lines`` and says of each line whether its
    card and its terminal are known (``card_ok``, ``terminal_ok``).
    """
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in LINE_LIMITS.items():
        too_long = too_long | LF.over_limit(c, n)
    reasons = LF.sorted_reasons(
        ("missing", missing),
        ("bad_amount", F.col("amount").isNotNull() & LF.parse_amount("amount").isNull()),
        ("too_long", too_long),
        ("unknown_card", F.col("card_num").isNotNull() & ~F.col("card_ok")),
        ("unknown_terminal", F.col("terminal").isNotNull() & ~F.col("terminal_ok")),
        ("duplicate_key", F.col("trans_id").isNotNull() & (F.col("_versions") > 1)),
    )
    return distinct.select(*LINE_COLUMNS, "n_copies", "sole", reasons.alias("reasons"))


def mark_known(lines: DataFrame, unknown_cards: DataFrame, unknown_terminals: DataFrame,
               date: str = "file_dt") -> DataFrame:
    """Adds ``card_ok`` and ``terminal_ok`` from the sets of references without a match.

    The sets have the columns ``_card``, and ``_on`` (the value of ``date``) and ``_term``;
    cards may have ``_on`` as well, where they come and go.
    """
    cards = unknown_cards.withColumnsRenamed({"_on": "_card_on"}).withColumn("_no_card", F.lit(True))
    on_card = LF.pad_card("card_num") == F.col("_card")
    if "_card_on" in cards.columns:
        on_card = on_card & (F.col(date) == F.col("_card_on"))
    terminals = unknown_terminals.withColumn("_no_term", F.lit(True))
    return (lines.join(cards, on_card, "left")
            .join(terminals, (F.col(date) == F.col("_on")) & (F.col("terminal") == F.col("_term")), "left")
            .select(*lines.columns, F.col("_no_card").isNull().alias("card_ok"),
                    F.col("_no_term").isNull().alias("terminal_ok")))


def unknown_card_set(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """The padded card numbers (``_card``) that lines name and no card has."""
    used = lines.select(LF.pad_card("card_num").alias("_card")).where("_card is not null").distinct()
    return stored_set(used.join(card_keys(cards), F.col("_card") == F.col("card_num"), "left_anti"), "unknown-cards")


def unknown_terminal_set(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The terminals (``_term``) that lines name and their file date's (``_on``) snapshot lacks."""
    used = (lines.where("terminal is not null")
            .select(F.col("file_dt").alias("_on"), F.col("terminal").alias("_term")).distinct())
    return stored_set(used.join(snapshot_terminal_ids(snapshots), (F.col("_on") == F.col("file_dt"))
                                & (F.col("_term") == F.col("terminal_id")), "left_anti"), "unknown-terminals")


def checked_lines_frame(lines: DataFrame, cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct transaction lines with ``n_copies`` and sorted reason codes.

    Codes: missing, bad_amount, too_long, unknown_card, unknown_terminal,
    duplicate_key. A passing line has an empty ``reasons`` array. ``sole`` marks the
    lines whose operation has no other line.
    """
    lines = lines.select(*LINE_COLUMNS)
    unknown_cards, unknown_terminals, repeated = in_parallel(
        lambda: unknown_card_set(lines, cards), lambda: unknown_terminal_set(lines, snapshots),
        lambda: repeated_keys(lines, "trans_id"))
    return judged_lines_frame(mark_known(distinct_lines(lines, repeated), unknown_cards, unknown_terminals))


def rejected_lines_frame(lines: DataFrame, cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct failing lines with every reason (the quarantine table)."""
    return (checked_lines_frame(lines, cards, snapshots)
            .where(F.size("reasons") > 0)
            .select(*LINE_COLUMNS, "reasons"))


def passing_lines(checked: DataFrame) -> DataFrame:
    """Checked lines without a reason against them, typed for the fact (padded card, decimal amount)."""
    return (checked.where(F.size("reasons") == 0)
            .select("file_dt", "trans_id", "trans_date", LF.pad_card("card_num").alias("card_num"),
                    "oper_type", LF.parse_amount("amount").alias("amt"), "oper_result",
                    "terminal", "sole"))


def passing_lines_frame(lines: DataFrame, cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct passing lines, typed for the fact."""
    return passing_lines(checked_lines_frame(lines, cards, snapshots)).drop("sole")


def first_versions(rows: DataFrame, key: str, order_col: str, keep: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    A partial (map-side) min over a struct, so repeated keys are combined
    before the shuffle and no key's rows are gathered in one place.
    """
    payload = [c for c in keep if c not in (key, order_col)]
    picked = rows.groupBy(key).agg(F.min(F.struct(order_col, *payload)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order_col, *payload]])


def latest_versions(rows: DataFrame) -> DataFrame:
    """Each operation as the latest file gave it: a partial maximum, led by the file date."""
    values = [c for c in FACT_COLUMNS if c not in ("trans_id", "load_dt")]
    latest = (rows.where("not sole").groupBy("trans_id").agg(F.max(F.struct("load_dt", *values)).alias("v"))
              .select("trans_id", "v.*"))
    return rows.where("sole").select(*FACT_COLUMNS).unionByName(latest.select(*FACT_COLUMNS))


def first_passing_lines(checked: DataFrame) -> DataFrame:
    """Fact rows from checked lines: each operation as the earliest file gave it where it passes."""
    passing = passing_lines(checked)
    columns = [c for c in passing.columns if c != "sole"]
    first = passing.where("sole").select(*columns).unionByName(
        first_versions(passing.where("not sole"), "trans_id", "file_dt", columns))
    return first.withColumnRenamed("file_dt", "load_dt").select(*FACT_COLUMNS)


def transactions_fact_frame(lines: DataFrame, cards: DataFrame, snapshots: DataFrame,
                            through: str | dt.date | None = None) -> DataFrame:
    """The insert-only transaction fact after loading every file dated through ``through``.

    Loading files in date order and inserting unseen keys is the same as taking,
    per ``trans_id``, its passing line from the earliest file where it passes.
    """
    if through is not None:
        lines = lines.where(F.col("file_dt") <= LF.date_lit(through))
    return first_passing_lines(checked_lines_frame(lines, cards, snapshots))


# --------------------------------------------------------------------------- jobs


def parse_amounts_frame(lines: DataFrame) -> DataFrame:
    return lines.select("file_dt", "trans_id", "amount", LF.parse_amount("amount").alias("amt"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's amount as given and as ``decimal(18,2)`` (null when it cannot be cast)."""
    return parse_amounts_frame(BankTables(spark, data_dir).transactions)


def transaction_value_issues_frame(lines: DataFrame) -> DataFrame:
    """Distinct (file_dt, trans_id, column, reason) for missing or uncastable values."""
    issues = F.array(
        *[F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"),
                                             F.lit("missing").alias("reason")))
          for c in REQUIRED_FIELDS],
        F.when(F.col("amount").isNotNull() & LF.parse_amount("amount").isNull(),
               F.struct(F.lit("amount").alias("column"), F.lit("uncastable").alias("reason"))),
    )
    exploded = (lines.select("file_dt", "trans_id", F.explode(issues).alias("issue"))
                .where(F.col("issue").isNotNull()))
    return (exploded.select("file_dt", "trans_id", F.col("issue.column").alias("column"),
                            F.col("issue.reason").alias("reason"))
            .distinct())


def check_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a missing required value or an amount that cannot be cast."""
    return transaction_value_issues_frame(BankTables(spark, data_dir).transactions)


def resent_transactions_frame(lines: DataFrame) -> DataFrame:
    """Operations sent in more than one file, and whether later copies changed values.

    Changed means the lines, compared on every column but ``file_dt``, are not
    all identical; comparing the smallest and largest whole line decides that
    with one partial aggregate.
    """
    body = F.struct(*[F.col(c) for c in S.TRANSACTION_TEXT_COLUMNS])
    agg = (lines.where(F.col("trans_id").isNotNull())
           .groupBy("trans_id")
           .agg(F.count_distinct("file_dt").alias("n_files"),
                F.min("file_dt").alias("first_file_dt"),
                F.max("file_dt").alias("last_file_dt"),
                F.min(body).alias("_lo"), F.max(body).alias("_hi")))
    return (agg.where(F.col("n_files") > 1)
            .select("trans_id", "n_files", "first_file_dt", "last_file_dt",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed")))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations sent in more than one daily file."""
    return resent_transactions_frame(BankTables(spark, data_dir).transactions)


def late_transactions_frame(lines: DataFrame) -> DataFrame:
    """Operations whose first file is dated after their own date."""
    first = first_versions(
        lines.where(F.col("trans_id").isNotNull() & F.col("trans_date").isNotNull()),
        "trans_id", "file_dt", ["trans_id", "file_dt", "trans_date"])
    return (first.where(F.col("file_dt") > F.to_date("trans_date"))
            .select("trans_id", "trans_date", F.col("file_dt").alias("first_file_dt"),
                    F.datediff("file_dt", F.to_date("trans_date")).alias("days_late")))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations that first arrived in a file dated after their own date."""
    return late_transactions_frame(BankTables(spark, data_dir).transactions)


def upsert_fact_frame(lines: DataFrame) -> DataFrame:
    """Transaction fact in which each operation holds its latest file's values.

    A file with different lines for one operation gives it no values; other files
    still do. The latest version per ``trans_id`` is a partial max over a struct
    led by ``file_dt``; earlier versions never reach the output.
    """
    named = lines.where(F.col("trans_id").isNotNull()).select(*LINE_COLUMNS)
    rows = distinct_lines(named, repeated_keys(named, "trans_id")).where("_versions = 1").select(
        "trans_id", "trans_date", LF.pad_card("card_num").alias("card_num"), "oper_type",
        LF.parse_amount("amount").alias("amt"), "oper_result", "terminal",
        F.col("file_dt").alias("load_dt"), "sole")
    return latest_versions(rows)


def fact_upsert_transactions(spark: SparkSession, data_dir: str,
                             fact_dir: str | None = None) -> DataFrame:
    """Upsert of all transaction files, latest file winning; optionally stored."""
    fact = upsert_fact_frame(BankTables(spark, data_dir).transactions)
    if fact_dir is None:
        return fact
    fact.write.mode("overwrite").partitionBy("load_dt").parquet(fact_dir)
    return spark.read.parquet(fact_dir).select(
        "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal",
        "load_dt")


def reconciliation_frame(lines: DataFrame, cards: DataFrame, snapshots: DataFrame,
                         through: str | dt.date | None = None) -> DataFrame:
    """Per file: lines read, lines quarantined, operations loaded and already known.

    Every file has a row; those after ``through`` have loaded nothing yet.
    """
    checked = checked_lines_frame(lines, cards, snapshots)
    passes = F.size("reasons") == 0
    entered = passes if through is None else passes & (F.col("file_dt") <= LF.date_lit(through))
    per_line = (checked.groupBy("file_dt")
                .agg(F.sum("n_copies").alias("n_lines"),
                     F.sum(F.when(~passes, F.col("n_copies")).otherwise(0)).alias("n_rejected"),
                     F.count_if(entered & F.col("sole")).alias("n_sole")))
    passing = checked.where(entered & ~F.col("sole")).select("file_dt", "trans_id").distinct()
    first = passing.groupBy("trans_id").agg(F.min("file_dt").alias("load_dt"))
    per_id = passing.join(first, "trans_id")
    loaded = (per_id.groupBy("file_dt")
              .agg(F.sum(F.when(F.col("file_dt") == F.col("load_dt"), 1).otherwise(0))
                   .alias("n_loaded"),
                   F.sum(F.when(F.col("file_dt") > F.col("load_dt"), 1).otherwise(0))
                   .alias("n_known")))
    return (per_line.join(loaded, "file_dt", "left")
            .select("file_dt", "n_lines", "n_rejected",
                    (F.col("n_sole") + F.coalesce("n_loaded", F.lit(0))).cast("bigint").alias("n_loaded"),
                    F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known")))


def load_reconciliation(spark: SparkSession, data_dir: str,
                        through: str = "2025-06-28") -> DataFrame:
    """Per transaction file: lines read, quarantined, newly loaded and already known."""
    t = BankTables(spark, data_dir)
    return reconciliation_frame(t.transactions, t.cards, t.terminals, through)
