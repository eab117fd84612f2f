"""Fraud rules and the fraud report.

Three rules report a date ``D``'s transactions:

* passport: the owner's passport expired before ``D`` (a null expiry never
  expires) or is on the loaded blacklist;
* contract: the account's contract ended before ``D`` (its last day is still
  valid; a null end never reports);
* multi-city: the same client has another operation, on any card, in a
  different city no more than one hour away, dated no later than ``D``.

Transactions come from the insert-only fact as loaded through ``D``; owners
are the source card, account and client tables as given. The owner chain is
joined on the dimension side first (cards -> accounts -> clients, plus the
blacklist), so the transaction side is shuffled once, on the card number.

All-days forms evaluate every report date in one pass: a transaction takes
part in the report of its own date and, as a look-back partner within the
last hour of the previous day, in the next date's report; each report date
uses the transactions loaded by then and its own terminal snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.proximity import near_other_city, trailing_window_lists
from ledgerline.plans.transactions import transactions_fact_frame
from ledgerline.session import materialize
from ledgerline.sources.partitions import replace_partitions
from ledgerline.sources.tables import BankTables

REPORT_COLUMNS = S.REPORT_FRAUD.names
PERIOD_START = "2025-06-01"
PERIOD_END = "2025-06-28"


# --------------------------------------------------------------------------- inputs


def owners_frame(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card with its account, contract end and owning client.

    Inner joins on exact text: a card without a full owner chain is dropped.
    """
    acc = accounts.select(F.col("account").alias("account_num"), "valid_to",
                          F.col("client").alias("client_id"))
    cl = clients.select("client_id", "passport_num", "passport_valid_to",
                        LF.full_name().alias("fio"), "phone")
    return (cards.select("card_num", F.col("account").alias("account_num"))
            .join(acc, "account_num").join(cl, "client_id"))


def blacklist_first_seen(blacklist: DataFrame, through: str | dt.date | None = None) -> DataFrame:
    """Each blacklisted passport (exact text) with the first file date listing it."""
    rows = blacklist.where(F.col("passport").isNotNull())
    if through is not None:
        rows = rows.where(F.col("file_dt") <= LF.date_lit(through))
    return rows.groupBy("passport").agg(F.min("file_dt").alias("bl_first_dt"))


def owners_with_blacklist(t: BankTables, through: str | dt.date | None = None) -> DataFrame:
    """Owners with ``bl_first_dt``: when their passport first appeared on the blacklist."""
    bl = blacklist_first_seen(t.blacklist, through)
    return (owners_frame(t.cards, t.accounts, t.clients)
            .join(bl, F.col("passport_num") == F.col("passport"), "left").drop("passport"))


def terminal_cities(snapshots: DataFrame) -> DataFrame:
    """Distinct (file_dt, terminal_id, terminal_city) with a known city."""
    return (snapshots.where(F.col("terminal_id").isNotNull() & F.col("terminal_city").isNotNull())
            .select("file_dt", "terminal_id", "terminal_city").distinct())


def report_rows(df: DataFrame, label: str | F.Column, report_dt: str | F.Column) -> DataFrame:
    """The six report columns of flagged transaction rows."""
    lab = F.lit(label) if isinstance(label, str) else label
    rd = F.col(report_dt) if isinstance(report_dt, str) else report_dt
    return df.select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                     "fio", "phone", lab.alias("event_type"), rd.cast("date").alias("report_dt"))


def window_fact(t: BankTables, d: dt.date) -> DataFrame:
    """Fact rows that can matter for report date ``d``: loaded through ``d``.

    Only operations with a line dated ``d - 1`` or ``d`` can be reported or
    be a partner, so the fact is built from every line of those operations
    alone (a semi join on their ids). Keeping all their lines, whatever date
    each carries, leaves first versions and per-file conflicts exact, and
    the rest of the history is never validated.
    """
    lines = t.transactions.where(F.col("file_dt") <= LF.date_lit(d))
    lo = LF.ts_lit(d - dt.timedelta(days=1))
    hi = LF.ts_lit(d + dt.timedelta(days=1))
    ids = (lines.where((F.col("trans_date") >= lo) & (F.col("trans_date") < hi)
                       & F.col("trans_id").isNotNull())
           .select("trans_id").distinct())
    return transactions_fact_frame(lines.join(ids, "trans_id", "left_semi"), t.cards,
                                   t.terminals, d)


def enriched_transactions(t: BankTables, through: str | dt.date, blacklist_through=None,
                          fact: DataFrame | None = None) -> DataFrame:
    """Loaded transactions with their owner and blacklist date (inner on the owner chain)."""
    if fact is None:
        fact = window_fact(t, LF.as_date(through))
    owners = owners_with_blacklist(t, blacklist_through)
    return fact.join(owners, "card_num")


# --------------------------------------------------------------------------- one date


def _day_window(df: DataFrame, d: dt.date, lookback: bool) -> DataFrame:
    lo = dt.datetime.combine(d, dt.time()) - (dt.timedelta(hours=1) if lookback else dt.timedelta())
    hi = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)
    return df.where((F.col("trans_date") >= LF.ts_lit(lo)) & (F.col("trans_date") < LF.ts_lit(hi)))


def passport_rule_frame(t: BankTables, report_dt: str, fact: DataFrame | None = None,
                        whole_blacklist: bool = False) -> DataFrame:
    """Passport rule for one date; the blacklist counts files through the date,
    or every row with ``whole_blacklist`` (restated reports)."""
    d = LF.as_date(report_dt)
    rows = _day_window(enriched_transactions(t, d, None if whole_blacklist else d, fact), d,
                       lookback=False)
    flagged = rows.where((F.col("passport_valid_to") < LF.date_lit(d))
                         | F.col("bl_first_dt").isNotNull())
    return report_rows(flagged, S.LABEL_PASSPORT, LF.date_lit(d))


def contract_rule_frame(t: BankTables, report_dt: str, fact: DataFrame | None = None) -> DataFrame:
    d = LF.as_date(report_dt)
    rows = _day_window(enriched_transactions(t, d, d, fact), d, lookback=False)
    return report_rows(rows.where(F.col("valid_to") < LF.date_lit(d)), S.LABEL_CONTRACT,
                       LF.date_lit(d))


def city_candidates_for_day(t: BankTables, d: dt.date, fact: DataFrame | None = None) -> DataFrame:
    """Transactions of ``[D - 1 hour, D + 1 day)`` with owner and D's terminal city."""
    rows = _day_window(enriched_transactions(t, d, d, fact), d, lookback=True)
    cities = terminal_cities(t.terminals).where(F.col("file_dt") == LF.date_lit(d))
    return (rows.join(cities.select(F.col("terminal_id").alias("terminal"), "terminal_city"),
                      "terminal")
            .withColumn("report_dt", LF.date_lit(d))
            .withColumn("is_home", F.to_date("trans_date") == LF.date_lit(d)))


def multi_city_rule_frame(t: BankTables, report_dt: str, fact: DataFrame | None = None) -> DataFrame:
    d = LF.as_date(report_dt)
    rows = city_candidates_for_day(t, d, fact)
    if fact is None:
        rows = materialize(rows, "city-rows")
    flagged = near_other_city(rows, ["client_id"], "trans_date", "terminal_city", "is_home")
    return report_rows(flagged, S.LABEL_MULTI_CITY, LF.date_lit(d))


def fraud_passport(spark: SparkSession, data_dir: str, report_dt: str = "2025-06-15") -> DataFrame:
    """A date's transactions by clients with an expired or blacklisted passport."""
    return passport_rule_frame(BankTables(spark, data_dir), report_dt)


def fraud_contract(spark: SparkSession, data_dir: str, report_dt: str = "2025-06-15") -> DataFrame:
    """A date's transactions on an account whose contract ended before that date."""
    return contract_rule_frame(BankTables(spark, data_dir), report_dt)


def fraud_multi_city(spark: SparkSession, data_dir: str, report_dt: str = "2025-06-15") -> DataFrame:
    """A date's transactions within an hour of the same client's operation in another city."""
    return multi_city_rule_frame(BankTables(spark, data_dir), report_dt)


def day_report_frame(t: BankTables, report_dt: str, fact: DataFrame | None = None,
                     whole_blacklist: bool = False) -> DataFrame:
    """All three rules for one date, duplicates kept.

    The transaction fact (loaded through the date) is built once, or given,
    and shared by the three rules.
    """
    d = LF.as_date(report_dt)
    if fact is None:
        fact = materialize(window_fact(t, d), "day-fact")
    return (passport_rule_frame(t, d.isoformat(), fact, whole_blacklist)
            .unionByName(contract_rule_frame(t, d.isoformat(), fact))
            .unionByName(multi_city_rule_frame(t, d.isoformat(), fact)))


def write_report_partition(report: DataFrame, report_root: str, report_dt: str | dt.date) -> str:
    """Replace the report partition ``report_dt=D`` with the given rows.

    A static overwrite of exactly that partition's folder: a rerun never
    duplicates rows, an empty result leaves an empty partition, and other
    dates stay untouched.
    """
    d = LF.as_date(report_dt)
    path = f"{report_root.rstrip('/')}/report_dt={d.isoformat()}"
    (report.where(F.col("report_dt") == LF.date_lit(d)).drop("report_dt")
     .write.mode("overwrite").parquet(path))
    return path


def store_reports(report: DataFrame, report_root: str, dates: list[dt.date]) -> None:
    """Replace the report partitions of the given dates, large dates in several files.

    A date without rows gets an empty partition, which replaces an earlier one.
    """
    replace_partitions(report, report_root, "report_dt", dates)


def read_report(spark: SparkSession, report_root: str) -> DataFrame:
    return (spark.read.option("basePath", report_root).parquet(report_root)
            .select(*REPORT_COLUMNS))


def fraud_report(spark: SparkSession, data_dir: str, report_dt: str = "2025-06-15",
                 report_root: str | None = None) -> DataFrame:
    """Build one date's fraud report and store it as that date's partition."""
    from ledgerline.session import scratch_folder

    root = report_root or scratch_folder(spark, "rep_fraud")
    write_report_partition(day_report_frame(BankTables(spark, data_dir), report_dt), root, report_dt)
    d = LF.as_date(report_dt)
    return read_report(spark, root).where(F.col("report_dt") == LF.date_lit(d))


# --------------------------------------------------------------------------- all dates


def _report_dates(start: str, end: str) -> tuple[dt.date, dt.date]:
    return LF.as_date(start), LF.as_date(end)


def all_days_enriched(t: BankTables, start: str = PERIOD_START, end: str = PERIOD_END,
                      restated: bool = False) -> DataFrame:
    """Fact rows (through ``end``) with owner, blacklist date and ``trans_dt``.

    Every rule and both sides of the multi-city operator read these rows, so
    they are written once as Parquet to the session's shared folder
    (reliable, columnar for the readers, and the fact build's lineage is cut
    there).
    """
    s, e = _report_dates(start, end)
    fact = transactions_fact_frame(t.transactions, t.cards, t.terminals, e)
    return materialize(enriched_transactions(t, e, None, fact.drop("oper_type", "amt", "oper_result"))
                       .drop("account_num").withColumn("trans_dt", F.to_date("trans_date")), "enriched")


def _home_rows(rows: DataFrame, s: dt.date, e: dt.date, restated: bool) -> DataFrame:
    """Rows reported for their own date: in the period and (daily) loaded by then."""
    rows = rows.where((F.col("trans_dt") >= LF.date_lit(s)) & (F.col("trans_dt") <= LF.date_lit(e)))
    if not restated:
        rows = rows.where(F.col("load_dt") <= F.col("trans_dt"))
    return rows.withColumn("report_dt", F.col("trans_dt"))


def passport_all_days(rows: DataFrame, s, e, restated: bool) -> DataFrame:
    home = _home_rows(rows, s, e, restated)
    listed = (F.col("bl_first_dt").isNotNull() if restated
              else F.col("bl_first_dt") <= F.col("report_dt"))
    flagged = home.where((F.col("passport_valid_to") < F.col("report_dt")) | listed)
    return flagged


def contract_all_days(rows: DataFrame, s, e, restated: bool) -> DataFrame:
    home = _home_rows(rows, s, e, restated)
    return home.where(F.col("valid_to") < F.col("report_dt"))


def city_candidates_all_days(rows: DataFrame, snapshots: DataFrame, s, e,
                             restated: bool) -> DataFrame:
    """Per report date D: D's transactions plus the last hour of D - 1, with D's cities."""
    # Offset 0: the operation's own date; offset 1: the next date, for
    # operations in the last hour of their day (look-back partners).
    off = F.col("_off")
    both = (rows.withColumn("_off", F.explode(F.array(F.lit(0), F.lit(1))))
            .where((off == 0) | (F.col("trans_date") >= (
                LF.midnight(F.date_add("trans_dt", 1)) - F.expr("INTERVAL 1 HOUR"))))
            .withColumn("report_dt", F.date_add("trans_dt", off))
            .withColumn("is_home", off == 0).drop("_off")
            .where((F.col("report_dt") >= LF.date_lit(s)) & (F.col("report_dt") <= LF.date_lit(e))))
    if not restated:
        both = both.where(F.col("load_dt") <= F.col("report_dt"))
    cities = terminal_cities(snapshots).select(
        F.col("file_dt").alias("report_dt"), F.col("terminal_id").alias("terminal"), "terminal_city")
    return both.join(cities, ["report_dt", "terminal"])


def owner_id() -> F.Column:
    """A number for the client's reported values, to carry instead of them."""
    values = ["client_id", "passport_num", "fio", "phone"]
    return F.xxhash64(*[x for c in values for x in (F.col(c), F.col(c).isNull())])


def multi_city_all_days(rows: DataFrame, snapshots: DataFrame, s, e, restated: bool) -> DataFrame:
    """Flagged operations: trans_id, trans_date, report_dt and ``owner``.

    Every operation is moved to its client's others here, so it carries only what
    the rule needs; ``with_owner_values`` adds the client's values to the flagged ones.
    """
    narrow = rows.select("trans_id", "trans_date", "trans_dt", "load_dt", "terminal", "client_id",
                         owner_id().alias("owner"))
    cands = city_candidates_all_days(narrow, snapshots, s, e, restated).select(
        "trans_id", "trans_date", "report_dt", "client_id", "owner", "terminal_city", "is_home")
    flagged = near_other_city(cands, ["report_dt", "client_id"], "trans_date", "terminal_city", "is_home")
    return flagged.select("trans_id", "trans_date", "report_dt", "owner")


def with_owner_values(flagged: DataFrame, rows: DataFrame) -> DataFrame:
    """Flagged operations with passport, name and phone of their owner among ``rows``."""
    owners = rows.select(owner_id().alias("owner"), "passport_num", "fio", "phone").distinct()
    return flagged.join(owners, "owner")


def all_days_report_frame(t: BankTables, start: str = PERIOD_START, end: str = PERIOD_END,
                          restated: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Every date's report in one pass: passport, contract and multi-city rows."""
    s, e = _report_dates(start, end)
    if rows is None:
        rows = all_days_enriched(t, start, end, restated)
    return (report_rows(passport_all_days(rows, s, e, restated), S.LABEL_PASSPORT, "report_dt")
            .unionByName(report_rows(contract_all_days(rows, s, e, restated), S.LABEL_CONTRACT,
                                     "report_dt"))
            .unionByName(report_rows(
                with_owner_values(multi_city_all_days(rows, t.terminals, s, e, restated), rows),
                S.LABEL_MULTI_CITY, "report_dt")))


def fraud_multi_city_all_days(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                              end: str = PERIOD_END) -> DataFrame:
    """The multi-city rule for every file date in one pass, split by client and hour."""
    t = BankTables(spark, data_dir)
    s, e = _report_dates(start, end)
    rows = all_days_enriched(t, start, end)
    flagged = multi_city_all_days(rows, t.terminals, s, e, False)
    return report_rows(with_owner_values(flagged, rows), S.LABEL_MULTI_CITY, "report_dt")


def fraud_report_all_days(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                          end: str = PERIOD_END, report_root: str | None = None) -> DataFrame:
    """The report of every file date, as if each date had been loaded and reported in turn.

    Written as one partition per report date.
    """
    from ledgerline.session import scratch_folder

    report = all_days_report_frame(BankTables(spark, data_dir), start, end)
    root = report_root or scratch_folder(spark, "rep_fraud")
    store_reports(report, root, LF.date_range(start, end))
    s, e = _report_dates(start, end)
    return read_report(spark, root).where(
        (F.col("report_dt") >= LF.date_lit(s)) & (F.col("report_dt") <= LF.date_lit(e)))


def fraud_report_restated(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                          end: str = PERIOD_END) -> DataFrame:
    """Every date's report with all files loaded, so late transactions count for their date."""
    return all_days_report_frame(BankTables(spark, data_dir), start, end, restated=True)


def fraud_report_summary(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END) -> DataFrame:
    """Report rows and distinct passports per report date and rule."""
    report = all_days_report_frame(BankTables(spark, data_dir), start, end)
    return (report.groupBy("report_dt", "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("passport").alias("n_passports")))


def fraud_rule_overlap(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                       end: str = PERIOD_END) -> DataFrame:
    """Transactions that two or three rules report on their report date."""
    t = BankTables(spark, data_dir)
    s, e = _report_dates(start, end)
    rows = all_days_enriched(t, start, end)

    def marks(df: DataFrame, rule: str) -> DataFrame:
        return df.select("trans_id", "report_dt", F.lit(rule).alias("rule"))

    marked = (marks(passport_all_days(rows, s, e, False), "passport")
              .unionByName(marks(contract_all_days(rows, s, e, False), "contract"))
              .unionByName(marks(multi_city_all_days(rows, t.terminals, s, e, False), "city")))
    agg = marked.groupBy("trans_id", "report_dt").agg(
        F.max(F.col("rule") == "passport").alias("passport_rule"),
        F.max(F.col("rule") == "contract").alias("contract_rule"),
        F.max(F.col("rule") == "city").alias("city_rule"))
    n = (F.col("passport_rule").cast("int") + F.col("contract_rule").cast("int")
         + F.col("city_rule").cast("int"))
    return agg.withColumn("n_rules", n).where(F.col("n_rules") >= 2)


def multiset_difference(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` minus rows of ``right`` as multisets (null equals null).

    Counts per distinct row on both sides, then each surplus row is repeated
    ``k - j`` times with ``explode(array_repeat)``; no row-number shuffle.
    """
    lc = left.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k"))
    rc = right.groupBy(*columns).agg(F.count(F.lit(1)).alias("_j"))
    cond = None
    for c in columns:
        e = lc[c].eqNullSafe(rc[c])
        cond = e if cond is None else cond & e
    joined = lc.join(rc, cond, "left").select(*[lc[c] for c in columns],
                                               (lc["_k"] - F.coalesce(rc["_j"], F.lit(0))).alias("_d"))
    return (joined.where(F.col("_d") > 0)
            .withColumn("_r", F.explode(F.array_repeat(F.lit(1), F.col("_d").cast("int"))))
            .select(*columns))


def late_fraud_events(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END) -> DataFrame:
    """Report rows the daily reports missed because inputs arrived in later files.

    More operations and more blacklist entries only add rows to a report. So a row
    is missed if its operation arrived late or, for the passport, if only a later
    blacklist lists it. For the city rule, late partners count too, and the flagged
    operations of both reports are compared.
    """
    t = BankTables(spark, data_dir)
    s, e = _report_dates(start, end)
    rows = all_days_enriched(t, start, end)
    came_late = F.col("load_dt") > F.col("trans_dt")
    expired = F.coalesce(F.col("passport_valid_to") < F.col("report_dt"), F.lit(False))
    passport = passport_all_days(rows, s, e, True).where(
        came_late | (~expired & ~F.coalesce(F.col("bl_first_dt") <= F.col("report_dt"), F.lit(False))))
    contract = contract_all_days(rows, s, e, True).where(came_late)
    city = multiset_difference(multi_city_all_days(rows, t.terminals, s, e, True),
                               multi_city_all_days(rows, t.terminals, s, e, False),
                               ["owner", "trans_date", "report_dt"])
    return (report_rows(passport, S.LABEL_PASSPORT, "report_dt")
            .unionByName(report_rows(contract, S.LABEL_CONTRACT, "report_dt"))
            .unionByName(report_rows(with_owner_values(city, rows), S.LABEL_MULTI_CITY, "report_dt")))


# --------------------------------------------------------------------------- profiles


def trailing_hour_cities(spark: SparkSession, data_dir: str,
                         report_dt: str = "2025-06-15") -> DataFrame:
    """For each transaction of a date: cities and ids of the client's trailing hour."""
    t = BankTables(spark, data_dir)
    d = LF.as_date(report_dt)
    rows = city_candidates_for_day(t, d)
    listed = trailing_window_lists(rows, ["client_id"], "trans_date", "is_home",
                                   {"cities": "terminal_city", "trans_ids": "trans_id"})
    return listed.select("trans_id", "client_id", F.array_sort("cities").alias("cities"),
                         F.array_sort("trans_ids").alias("trans_ids"))


def enrich_transactions(spark: SparkSession, data_dir: str, through: str = PERIOD_END) -> DataFrame:
    """Every loaded transaction with its account, client, passport and terminal city.

    Left joins along the owner chain: a missing link leaves that column and
    the ones after it null.
    """
    t = BankTables(spark, data_dir)
    fact = transactions_fact_frame(t.transactions, t.cards, t.terminals, through)
    cards = t.cards.select(F.col("card_num").alias("_card"), F.col("account").alias("account_num"))
    accounts = t.accounts.select(F.col("account").alias("_acc"), F.col("client").alias("client_id"))
    clients = t.clients.select(F.col("client_id").alias("_cl"), "passport_num")
    cities = terminal_cities(t.terminals).select(
        F.col("file_dt").alias("_fd"), F.col("terminal_id").alias("_term"), "terminal_city")
    owner = (cards.join(accounts, F.col("account_num") == F.col("_acc"), "left")
             .join(clients, F.col("client_id") == F.col("_cl"), "left")
             .select("_card", "account_num", "client_id", "passport_num"))
    out = (fact.select("trans_id", "trans_date", "card_num", "terminal", "load_dt")
           .join(owner, F.col("card_num") == F.col("_card"), "left")
           .join(cities, (F.col("load_dt") == F.col("_fd")) & (F.col("terminal") == F.col("_term")),
                 "left"))
    return out.select("trans_id", "trans_date", "card_num", "terminal", "load_dt", "account_num",
                      "client_id", "passport_num", "terminal_city")


def report_for_dates(t: BankTables, fact: DataFrame, dates: list[dt.date], restated: bool = False,
                     rules: tuple[str, ...] = ("passport", "contract", "city")) -> DataFrame:
    """The chosen rules for the given report dates in one pass over a stored fact.

    ``fact`` carries ``load_dt`` and holds at least the operations dated on,
    or the day before, each report date.
    """
    s, e = min(dates), max(dates)
    rows = materialize(enriched_transactions(t, e, None, fact)
                       .withColumn("trans_dt", F.to_date("trans_date")), "enriched")
    flagged = {
        "passport": lambda: report_rows(passport_all_days(rows, s, e, restated), S.LABEL_PASSPORT, "report_dt"),
        "contract": lambda: report_rows(contract_all_days(rows, s, e, restated), S.LABEL_CONTRACT, "report_dt"),
        "city": lambda: report_rows(with_owner_values(multi_city_all_days(rows, t.terminals, s, e, restated), rows),
                                    S.LABEL_MULTI_CITY, "report_dt"),
    }
    return reduce(DataFrame.unionByName, [flagged[rule]() for rule in rules]).where(F.col("report_dt").isin(*dates))
