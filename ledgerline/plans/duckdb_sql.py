"""DuckDB statements that state what the jobs return, for comparison tests.

Each constant is one SQL statement over views named after the input tables
(``bank_clients``, ``card_transactions``, ...). They are written as plainly
as possible — self-joins and ``EXISTS`` instead of the bucketed plans the
Spark jobs use — so that they check the jobs rather than restate them.
"""

from __future__ import annotations

# Checks a transaction line must pass, given a line alias ``l``.
_LINE_PASSES = """
    l.trans_id IS NOT NULL AND l.trans_date IS NOT NULL AND l.amount IS NOT NULL
    AND l.card_num IS NOT NULL AND l.oper_type IS NOT NULL AND l.oper_result IS NOT NULL
    AND l.terminal IS NOT NULL
    AND regexp_full_match(replace(l.amount, ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?')
    AND length(rtrim(l.trans_id, ' ')) <= 11 AND length(rtrim(l.oper_type, ' ')) <= 10
    AND length(rtrim(l.oper_result, ' ')) <= 10 AND length(rtrim(l.terminal, ' ')) <= 6
    AND EXISTS (SELECT 1 FROM bank_cards c WHERE c.card_num = l.card_num || ' ')
    AND EXISTS (SELECT 1 FROM terminal_snapshots s
                WHERE s.file_dt = l.file_dt AND s.terminal_id = l.terminal)
    AND NOT EXISTS (SELECT 1 FROM card_transactions o
                    WHERE o.file_dt = l.file_dt AND o.trans_id = l.trans_id
                      AND (o.trans_date IS DISTINCT FROM l.trans_date
                           OR o.amount IS DISTINCT FROM l.amount
                           OR o.card_num IS DISTINCT FROM l.card_num
                           OR o.oper_type IS DISTINCT FROM l.oper_type
                           OR o.oper_result IS DISTINCT FROM l.oper_result
                           OR o.terminal IS DISTINCT FROM l.terminal))
"""


def fact_cte(through: str) -> str:
    """CTE ``fact``: the insert-only transaction fact loaded through a date."""
    return f"""
passing AS (
    SELECT DISTINCT l.* FROM card_transactions l
    WHERE l.file_dt <= DATE '{through}' AND {_LINE_PASSES}
),
first_file AS (SELECT trans_id, min(file_dt) AS load_dt FROM passing GROUP BY trans_id),
fact AS (
    SELECT p.trans_id, p.trans_date, p.card_num || ' ' AS card_num, p.oper_type,
           CAST(replace(p.amount, ',', '.') AS DECIMAL(18,2)) AS amt, p.oper_result,
           p.terminal, p.file_dt AS load_dt
    FROM passing p JOIN first_file f ON f.trans_id = p.trans_id AND f.load_dt = p.file_dt
)"""


# Who answers for a card, and until when.
_HOLDERS = """(
        SELECT card_num, client_id, passport_num, passport_valid_to, phone, valid_to AS contract_end,
               concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
               last_name IS NULL OR first_name IS NULL OR patronymic IS NULL AS nameless
        FROM bank_clients
        JOIN (SELECT account, client AS client_id, valid_to FROM bank_accounts) USING (client_id)
        JOIN (SELECT account, card_num FROM bank_cards) USING (account)) AS holder"""


def _flagged(d: str, rule: str, label: str, condition: str, daily: bool, ids: bool) -> str:
    """Operations dated ``d`` that meet a condition: as report rows, or as ids with the rule's name."""
    shown = (f"op.trans_id, DATE '{d}' AS report_dt, '{rule}' AS rule" if ids else
             f"""op.trans_date AS event_dt, holder.passport_num AS passport,
           CASE WHEN NOT holder.nameless THEN holder.fio END AS fio, holder.phone,
           '{label}' AS event_type, DATE '{d}' AS report_dt""")
    loaded = f"op.load_dt <= DATE '{d}'" if daily else "true"
    return f"""
    SELECT {shown}
    FROM {_HOLDERS} JOIN fact AS op USING (card_num)
    WHERE date_trunc('day', op.trans_date) = DATE '{d}' AND {loaded} AND ({condition})"""


def passport_rule_sql(d: str, blacklist_through: str | None = None, daily: bool = True,
                      ids: bool = False) -> str:
    return _flagged(d, "passport", "Заблокированный или просроченный паспорт", f"""
        holder.passport_valid_to < DATE '{d}' OR holder.passport_num IN (
            SELECT passport FROM blacklist_files WHERE file_dt <= DATE '{blacklist_through or d}')""", daily, ids)


def contract_rule_sql(d: str, daily: bool = True, ids: bool = False) -> str:
    return _flagged(d, "contract", "Недействующий договор", f"holder.contract_end < DATE '{d}'", daily, ids)


def city_rule_sql(d: str, daily: bool = True, ids: bool = False) -> str:
    cities = f"""(SELECT DISTINCT terminal_id AS terminal, terminal_city FROM terminal_snapshots
                  WHERE file_dt = DATE '{d}' AND terminal_city IS NOT NULL)"""
    loaded = f"load_dt <= DATE '{d}'" if daily else "true"
    return _flagged(d, "city", "Совершение операций в разных городах за короткое время", f"""
        op.trans_id IN (
            WITH placed AS (
                SELECT trans_id, trans_date, client_id, terminal_city
                FROM fact JOIN {_HOLDERS} USING (card_num) JOIN {cities} USING (terminal)
                WHERE {loaded} AND trans_date < DATE '{d}' + INTERVAL 1 DAY
                  AND trans_date >= DATE '{d}' - INTERVAL 1 HOUR)
            SELECT one.trans_id FROM placed AS one JOIN placed AS two USING (client_id)
            WHERE one.terminal_city <> two.terminal_city
              AND abs(epoch_us(one.trans_date) - epoch_us(two.trans_date)) <= 3600000000)""", daily, ids)


def with_fact(through: str, body: str) -> str:
    return f"WITH {fact_cte(through)}\n{body}"


D_MID = "2025-06-15"
D_END = "2025-06-28"

# A date's transactions by owners with an expired or blacklisted passport.
FRAUD_PASSPORT_SQL = with_fact(D_MID, passport_rule_sql(D_MID))
# A date's transactions on an account whose contract has ended.
FRAUD_CONTRACT_SQL = with_fact(D_MID, contract_rule_sql(D_MID))
# A date's transactions with a different-city operation of the client within an hour.
FRAUD_MULTI_CITY_SQL = with_fact(D_MID, city_rule_sql(D_MID))
# All three rules for one date.
FRAUD_REPORT_SQL = with_fact(D_MID, " UNION ALL ".join(
    [passport_rule_sql(D_MID), contract_rule_sql(D_MID), city_rule_sql(D_MID)]))

# The transaction fact after loading every file through the end of the period.
TRANSACTIONS_FACT_SQL = with_fact(D_END, "SELECT * FROM fact")


# The same files where operations sent again replace what was loaded.
CORRECTED_TRANSACTIONS_SQL = with_fact(D_END, """
SELECT trans_id, trans_date, card_num || ' ', oper_type, CAST(replace(amount, ',', '.') AS DECIMAL(18,2)),
       oper_result, terminal, file_dt
FROM passing QUALIFY file_dt = max(file_dt) OVER (PARTITION BY trans_id)
""")


def all_days_sql(rule_sqls) -> str:
    return with_fact(D_END, " UNION ALL ".join(rule_sqls))


def period_dates() -> list[str]:
    import datetime as dt

    start = dt.date(2025, 6, 1)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(28)]


# Every date's multi-city rows, each date with its own loaded transactions and snapshot.
FRAUD_MULTI_CITY_ALL_DAYS_SQL = all_days_sql([city_rule_sql(d) for d in period_dates()])
# Every date's full report as the daily runs build it.
FRAUD_REPORT_ALL_DAYS_SQL = all_days_sql(
    [r for d in period_dates()
     for r in (passport_rule_sql(d), contract_rule_sql(d), city_rule_sql(d))])
# Every date's full report with all files loaded.
FRAUD_REPORT_RESTATED_SQL = all_days_sql(
    [r for d in period_dates()
     for r in (passport_rule_sql(d, blacklist_through=D_END, daily=False),
               contract_rule_sql(d, daily=False), city_rule_sql(d, daily=False))])


# --------------------------------------------------------------------------- checks

_PLAIN = "regexp_full_match(replace({c}, ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?')"

# Keys occurring more than once within one daily file of each file feed.
CHECK_PRIMARY_KEY_SQL = """
WITH r AS (
    SELECT 'terminals' AS feed, file_dt, terminal_id AS key_value, terminal_type AS a,
           terminal_city AS b, terminal_address AS c, NULL AS d, NULL AS e, NULL AS f
    FROM terminal_snapshots WHERE terminal_id IS NOT NULL
    UNION ALL
    SELECT 'passport_blacklist', file_dt, passport, CAST(entry_date AS VARCHAR), NULL, NULL,
           NULL, NULL, NULL
    FROM blacklist_files WHERE passport IS NOT NULL
    UNION ALL
    SELECT 'transactions', file_dt, trans_id, CAST(trans_date AS VARCHAR), amount, card_num,
           oper_type, oper_result, terminal
    FROM card_transactions WHERE trans_id IS NOT NULL
),
n AS (SELECT feed, file_dt, key_value, count(*) AS n_rows FROM r
      GROUP BY feed, file_dt, key_value HAVING count(*) > 1),
d AS (SELECT feed, file_dt, key_value, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM r) GROUP BY feed, file_dt, key_value)
SELECT n.feed, n.file_dt, n.key_value, n.n_rows, d.n_distinct
FROM n JOIN d ON n.feed = d.feed AND n.file_dt = d.file_dt AND n.key_value = d.key_value
"""

# Missing required values and uncastable amounts of transaction lines.
CHECK_TRANSACTION_VALUES_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    [f"SELECT file_dt, trans_id, '{c}' AS \"column\", 'missing' AS reason "
     f"FROM card_transactions WHERE {c} IS NULL"
     for c in ("trans_id", "trans_date", "amount", "card_num", "oper_type", "oper_result",
               "terminal")]
    + ["SELECT file_dt, trans_id, 'amount', 'uncastable' FROM card_transactions "
       "WHERE amount IS NOT NULL AND NOT " + _PLAIN.format(c="amount")]) + ")"


def _too_long(table: str, key: str, limits: dict[str, int], file_dt: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {file_dt} AS file_dt, {key} AS key_value, "
        f"'{c}' AS \"column\", CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length "
        f"FROM {table} WHERE length(rtrim({c}, ' ')) > {n}" for c, n in limits.items())


# Text values longer than the warehouse column allows.
CHECK_MAX_LENGTH_SQL = (
    "SELECT table_name, file_dt, key_value, \"column\", max(length) AS length FROM ("
    + _too_long("bank_clients", "client_id",
                {"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20,
                 "passport_num": 15, "phone": 16}, "CAST(NULL AS DATE)")
    + " UNION ALL "
    + _too_long("terminal_snapshots", "terminal_id",
                {"terminal_id": 6, "terminal_type": 3, "terminal_city": 25,
                 "terminal_address": 60}, "file_dt")
    + " UNION ALL "
    + _too_long("card_transactions", "trans_id",
                {"trans_id": 11, "oper_type": 10, "oper_result": 10, "terminal": 6}, "file_dt")
    + ") GROUP BY ALL")

# References with no parent row.
CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'account_client' AS relation, CAST(NULL AS DATE) AS file_dt, a.account AS child_key,
           a.client AS missing_value
    FROM bank_accounts a
    WHERE a.client IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
    UNION ALL
    SELECT 'card_account', NULL, k.card_num, k.account FROM bank_cards k
    WHERE k.account IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = k.account)
    UNION ALL
    SELECT 'transaction_card', t.file_dt, t.trans_id, t.card_num FROM card_transactions t
    WHERE t.card_num IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_cards k WHERE k.card_num = t.card_num || ' ')
    UNION ALL
    SELECT 'transaction_terminal', t.file_dt, t.trans_id, t.terminal FROM card_transactions t
    WHERE t.terminal IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM terminal_snapshots s
                      WHERE s.file_dt = t.file_dt AND s.terminal_id = t.terminal)
)
"""

# Terminals a snapshot drops while loaded lines still refer to them.
CHECK_REFERENCED_DELETES_SQL = """
WITH ids AS (SELECT DISTINCT file_dt, terminal_id FROM terminal_snapshots
             WHERE terminal_id IS NOT NULL),
dropped AS (
    SELECT d.file_dt, p.terminal_id
    FROM (SELECT DISTINCT file_dt FROM terminal_snapshots WHERE file_dt > DATE '2025-06-01') d
    JOIN ids p ON p.file_dt = d.file_dt - INTERVAL 1 DAY
    WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.file_dt = d.file_dt
                      AND c.terminal_id = p.terminal_id)
)
SELECT d.file_dt, d.terminal_id, count(*) AS n_lines
FROM dropped d JOIN card_transactions t ON t.terminal = d.terminal_id AND t.file_dt <= d.file_dt
GROUP BY d.file_dt, d.terminal_id
"""


def _reasons(*pairs: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in pairs)
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


_TX_LINE_REASONS = _reasons(
    ("missing", "l.trans_id IS NULL OR l.trans_date IS NULL OR l.amount IS NULL OR "
                "l.card_num IS NULL OR l.oper_type IS NULL OR l.oper_result IS NULL OR "
                "l.terminal IS NULL"),
    ("bad_amount", "l.amount IS NOT NULL AND NOT " + _PLAIN.format(c="l.amount")),
    ("too_long", "length(rtrim(l.trans_id, ' ')) > 11 OR length(rtrim(l.oper_type, ' ')) > 10 "
                 "OR length(rtrim(l.oper_result, ' ')) > 10 OR length(rtrim(l.terminal, ' ')) > 6"),
    ("unknown_card", "l.card_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_cards c "
                     "WHERE c.card_num = l.card_num || ' ')"),
    ("unknown_terminal", "l.terminal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
                         "terminal_snapshots s WHERE s.file_dt = l.file_dt AND "
                         "s.terminal_id = l.terminal)"),
    ("duplicate_key", "l.trans_id IS NOT NULL AND (SELECT count(*) FROM (SELECT DISTINCT * "
                      "FROM card_transactions o WHERE o.file_dt = l.file_dt AND "
                      "o.trans_id = l.trans_id)) > 1"),
)

# Distinct transaction lines failing a load check, with every reason.
VALIDATE_TRANSACTION_FILES_SQL = f"""
SELECT * FROM (SELECT l.*, {_TX_LINE_REASONS} AS reasons
               FROM (SELECT DISTINCT * FROM card_transactions) l)
WHERE len(reasons) > 0
"""

# Distinct terminal snapshot rows failing the dimension's checks.
VALIDATE_TERMINAL_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM terminal_snapshots),
v AS (SELECT d.*, count(*) OVER (PARTITION BY file_dt, terminal_id) AS n FROM d)
SELECT * FROM (
  SELECT file_dt, terminal_id, terminal_type, terminal_city, terminal_address, """ + _reasons(
    ("missing", "file_dt IS NULL OR terminal_id IS NULL OR terminal_type IS NULL OR "
                "terminal_city IS NULL OR terminal_address IS NULL"),
    ("too_long", "length(rtrim(terminal_id, ' ')) > 6 OR length(rtrim(terminal_type, ' ')) > 3 "
                 "OR length(rtrim(terminal_city, ' ')) > 25 "
                 "OR length(rtrim(terminal_address, ' ')) > 60"),
    ("conflict", "terminal_id IS NOT NULL AND n > 1")) + """ AS reasons FROM v)
WHERE len(reasons) > 0
"""

# Distinct blacklist rows the blacklist fact would reject.
VALIDATE_BLACKLIST_FILES_SQL = """
WITH d AS (SELECT DISTINCT file_dt, entry_date, passport FROM blacklist_files),
v AS (SELECT d.*, count(*) OVER (PARTITION BY file_dt, passport) AS n FROM d)
SELECT * FROM (SELECT file_dt, entry_date, passport, """ + _reasons(
    ("missing", "passport IS NULL OR entry_date IS NULL"),
    ("too_long", "length(rtrim(passport, ' ')) > 15"),
    ("conflict", "passport IS NOT NULL AND n > 1")) + """ AS reasons FROM v)
WHERE len(reasons) > 0
"""

# Source clients the client dimension would reject.
VALIDATE_CLIENT_SOURCE_SQL = """
SELECT * FROM (SELECT client_id, """ + _reasons(
    ("missing", "client_id IS NULL OR last_name IS NULL OR first_name IS NULL OR "
                "patronymic IS NULL OR date_of_birth IS NULL OR passport_num IS NULL OR "
                "phone IS NULL OR create_dt IS NULL"),
    ("too_long", "length(rtrim(client_id, ' ')) > 10 OR length(rtrim(last_name, ' ')) > 20 OR "
                 "length(rtrim(first_name, ' ')) > 20 OR length(rtrim(patronymic, ' ')) > 20 OR "
                 "length(rtrim(passport_num, ' ')) > 15 OR length(rtrim(phone, ' ')) > 16"),
    ("update_before_create", "update_dt < create_dt")) + """ AS reasons FROM bank_clients)
WHERE len(reasons) > 0
"""

# Source accounts and cards their dimensions would reject.
VALIDATE_ACCOUNT_CARD_SOURCES_SQL = """
SELECT * FROM (
  SELECT 'bank_accounts' AS table_name, account AS key_value, """ + _reasons(
    ("missing", "valid_to IS NULL OR client IS NULL OR create_dt IS NULL"),
    ("too_long", "length(rtrim(account, ' ')) > 20 OR length(rtrim(client, ' ')) > 10"),
    ("orphan", "client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c "
               "WHERE c.client_id = a.client)")) + """ AS reasons FROM bank_accounts a
  UNION ALL
  SELECT 'bank_cards', card_num, """ + _reasons(
    ("missing", "account IS NULL OR create_dt IS NULL"),
    ("too_long", "length(rtrim(card_num, ' ')) > 20 OR length(rtrim(account, ' ')) > 20"),
    ("orphan", "account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts a2 "
               "WHERE a2.account = k.account)")) + """ FROM bank_cards k)
WHERE len(reasons) > 0
"""

# --------------------------------------------------------------------------- profiles

# Passport numbers held by more than one source client.
SHARED_PASSPORTS_SQL = """
SELECT passport_num, count(*) AS n_clients, list_sort(list(client_id)) AS client_ids
FROM bank_clients WHERE passport_num IS NOT NULL
GROUP BY passport_num HAVING count(*) >= 2
"""

# Passports whose entry date changes between blacklist files.
BLACKLIST_RESENT_ENTRIES_SQL = """
WITH r AS (SELECT * FROM blacklist_files WHERE passport IS NOT NULL AND entry_date IS NOT NULL),
b AS (SELECT passport, min(file_dt) AS f0, max(file_dt) AS f1,
             count(DISTINCT entry_date) AS n_dates FROM r GROUP BY passport)
SELECT b.passport,
       (SELECT min(entry_date) FROM r WHERE r.passport = b.passport AND r.file_dt = b.f0)
           AS first_entry_date,
       (SELECT max(entry_date) FROM r WHERE r.passport = b.passport AND r.file_dt = b.f1)
           AS last_entry_date,
       b.n_dates
FROM b WHERE b.n_dates > 1
"""

# Operations sent in more than one file, and whether later copies changed.
RESENT_TRANSACTIONS_SQL = """
WITH r AS (SELECT * FROM card_transactions WHERE trans_id IS NOT NULL),
v AS (SELECT trans_id, count(*) AS n_versions
      FROM (SELECT DISTINCT trans_id, trans_date, amount, card_num, oper_type, oper_result,
                            terminal FROM r) GROUP BY trans_id)
SELECT r.trans_id, count(DISTINCT r.file_dt) AS n_files, min(r.file_dt) AS first_file_dt,
       max(r.file_dt) AS last_file_dt, any_value(v.n_versions) > 1 AS changed
FROM r JOIN v ON v.trans_id = r.trans_id
GROUP BY r.trans_id HAVING count(DISTINCT r.file_dt) > 1
"""

# Operations whose first file is dated after their own date.
LATE_TRANSACTIONS_SQL = """
WITH r AS (SELECT * FROM card_transactions WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL),
f AS (SELECT trans_id, min(file_dt) AS first_file_dt FROM r GROUP BY trans_id),
t AS (SELECT f.trans_id, f.first_file_dt, min(r.trans_date) AS trans_date
      FROM f JOIN r ON r.trans_id = f.trans_id AND r.file_dt = f.first_file_dt
      GROUP BY f.trans_id, f.first_file_dt)
SELECT trans_id, trans_date, first_file_dt,
       CAST(first_file_dt - CAST(trans_date AS DATE) AS INTEGER) AS days_late
FROM t WHERE first_file_dt > CAST(trans_date AS DATE)
"""

# Daily change set of terminals between consecutive snapshots.
TERMINAL_SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM terminal_snapshots WHERE terminal_id IS NOT NULL),
n AS (SELECT file_dt, terminal_id, count(*) AS n FROM d GROUP BY file_dt, terminal_id),
dates AS (SELECT DISTINCT file_dt FROM terminal_snapshots WHERE file_dt > DATE '2025-06-01'),
cur AS (SELECT d.* FROM d JOIN dates ON dates.file_dt = d.file_dt),
prev AS (SELECT d.file_dt + 1 AS file_dt, d.terminal_id, d.terminal_type, d.terminal_city,
                d.terminal_address
         FROM d JOIN dates ON dates.file_dt = d.file_dt + 1),
ids AS (SELECT file_dt, terminal_id FROM cur UNION SELECT file_dt, terminal_id FROM prev),
clean AS (SELECT i.* FROM ids i
          WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.terminal_id = i.terminal_id AND n.n > 1
                            AND (n.file_dt = i.file_dt OR n.file_dt = i.file_dt - 1)))
SELECT i.file_dt, i.terminal_id,
       CASE WHEN p.terminal_id IS NULL THEN 'insert' WHEN c.terminal_id IS NULL THEN 'delete'
            ELSE 'update' END AS change
FROM clean i
LEFT JOIN cur c ON c.file_dt = i.file_dt AND c.terminal_id = i.terminal_id
LEFT JOIN prev p ON p.file_dt = i.file_dt AND p.terminal_id = i.terminal_id
WHERE p.terminal_id IS NULL OR c.terminal_id IS NULL
   OR c.terminal_type IS DISTINCT FROM p.terminal_type
   OR c.terminal_city IS DISTINCT FROM p.terminal_city
   OR c.terminal_address IS DISTINCT FROM p.terminal_address
"""

# --------------------------------------------------------------------------- dimensions

_CLIENT_PAYLOAD = ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                   "passport_valid_to", "phone")
_CLIENT_DIFF = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in _CLIENT_PAYLOAD)

# Every client key classified against the prior dimension.
CLIENT_SOURCE_DIFF_SQL = f"""
SELECT coalesce(s.client_id, t.client_id) AS client_id,
       CASE WHEN t.client_id IS NULL THEN 'insert' WHEN s.client_id IS NULL THEN 'delete'
            WHEN {_CLIENT_DIFF} THEN 'update' ELSE 'same' END AS change
FROM bank_clients s FULL OUTER JOIN warehouse_clients t ON s.client_id = t.client_id
"""

# Source clients created or changed strictly after the watermark.
EXTRACT_CHANGED_CLIENTS_SQL = """
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
       passport_valid_to, phone, create_dt, coalesce(update_dt, create_dt) AS update_dt
FROM bank_clients
WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-06-10 00:00:00'
"""


def _client_merge_sql(staged: str) -> str:
    sides = ", ".join(f"s.{c} AS s_{c}, t.{c} AS t_{c}"
                      for c in (*_CLIENT_PAYLOAD, "create_dt", "update_dt"))
    picks = ", ".join(f"CASE WHEN take THEN s_{c} ELSE t_{c} END AS {c}" for c in _CLIENT_PAYLOAD)
    return f"""
WITH s AS ({staged}),
j AS (SELECT coalesce(t.client_id, s.client_id) AS client_id, t.client_id AS t_id,
             (s.client_id IS NOT NULL AND (t.client_id IS NULL OR {_CLIENT_DIFF})) AS take,
             {sides}
      FROM s FULL OUTER JOIN warehouse_clients t ON s.client_id = t.client_id)
SELECT client_id, {picks},
       CASE WHEN t_id IS NOT NULL THEN t_create_dt ELSE s_create_dt END AS create_dt,
       CASE WHEN take THEN s_update_dt ELSE t_update_dt END AS update_dt
FROM j WHERE client_id IN (SELECT client_id FROM bank_clients)
"""


# Full resync of the source clients merged into the prior dimension.
SCD1_MERGE_CLIENTS_SQL = _client_merge_sql(
    "SELECT * REPLACE (coalesce(update_dt, create_dt) AS update_dt) FROM bank_clients")

_CLIENT_LIMITS = {"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20,
                  "passport_num": 15, "phone": 16}
_FITTED = ", ".join(
    f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) ELSE {c} END AS {c}"
    for c, n in _CLIENT_LIMITS.items())

# One incremental run of the client dimension (watermark 2025-06-01).
LOAD_CLIENTS_INCREMENTAL_SQL = _client_merge_sql(f"""
    SELECT * REPLACE ({_FITTED}, coalesce(update_dt, create_dt) AS update_dt)
    FROM bank_clients
    WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-06-01 00:00:00'
      AND client_id IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL
      AND patronymic IS NOT NULL AND date_of_birth IS NOT NULL AND passport_num IS NOT NULL
      AND phone IS NOT NULL AND create_dt IS NOT NULL
      AND {" AND ".join(f"length(rtrim({c}, ' ')) <= {n}" for c, n in _CLIENT_LIMITS.items())}""")

# First load of the account dimension into an empty warehouse.
LOAD_ACCOUNTS_INCREMENTAL_SQL = """
SELECT account AS account_num, valid_to, client, create_dt,
       coalesce(update_dt, create_dt) AS update_dt
FROM bank_accounts a
WHERE valid_to IS NOT NULL AND length(rtrim(account, ' ')) <= 20
  AND length(rtrim(client, ' ')) <= 10
  AND EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
"""

# First load of the card dimension into an empty warehouse.
LOAD_CARDS_INCREMENTAL_SQL = """
SELECT card_num, account AS account_num, create_dt, coalesce(update_dt, create_dt) AS update_dt
FROM bank_cards k
WHERE length(rtrim(card_num, ' ')) <= 20 AND length(rtrim(account, ' ')) <= 20
  AND EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = k.account)
"""

# --------------------------------------------------------------------------- facts

# The blacklist fact after loading every file through the end of the period.
LOAD_BLACKLIST_FACT_SQL = """
WITH ok AS (SELECT * FROM blacklist_files
            WHERE file_dt <= DATE '2025-06-28' AND passport IS NOT NULL
              AND entry_date IS NOT NULL AND length(rtrim(passport, ' ')) <= 15),
f AS (SELECT passport, min(file_dt) AS load_dt FROM ok GROUP BY passport)
SELECT f.passport AS passport_num, min(ok.entry_date) AS entry_dt, f.load_dt
FROM f JOIN ok ON ok.passport = f.passport AND ok.file_dt = f.load_dt
GROUP BY f.passport, f.load_dt
"""

# Every line's amount as text and as a decimal.
PARSE_AMOUNTS_SQL = f"""
SELECT file_dt, trans_id, amount,
       CASE WHEN {_PLAIN.format(c="amount")}
            THEN CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amt
FROM card_transactions
"""

# Fact in which every operation holds its latest file's values; files with different lines for it don't count.
FACT_UPSERT_TRANSACTIONS_SQL = f"""
WITH line AS (SELECT DISTINCT * FROM card_transactions WHERE trans_id IS NOT NULL),
clear AS (SELECT trans_id, file_dt FROM line GROUP BY trans_id, file_dt HAVING count(*) = 1),
latest AS (SELECT trans_id, max(file_dt) AS file_dt FROM clear GROUP BY trans_id)
SELECT trans_id, trans_date, card_num || ' ' AS card_num, oper_type,
       CASE WHEN {_PLAIN.format(c="amount")}
            THEN CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amt,
       oper_result, terminal, file_dt AS load_dt
FROM line JOIN latest USING (trans_id, file_dt)
"""

# Each feed's watermark after running 2025-06-15.
ADVANCE_WATERMARKS_SQL = """
SELECT 'clients' AS table_name, coalesce(max(coalesce(update_dt, create_dt))
       FILTER (WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-06-10 00:00:00'),
       TIMESTAMP '2025-06-10 00:00:00') AS max_update_dt FROM bank_clients
UNION ALL
SELECT 'accounts', coalesce(max(coalesce(update_dt, create_dt))
       FILTER (WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-06-10 00:00:00'),
       TIMESTAMP '2025-06-10 00:00:00') FROM bank_accounts
UNION ALL
SELECT 'cards', coalesce(max(coalesce(update_dt, create_dt))
       FILTER (WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-06-10 00:00:00'),
       TIMESTAMP '2025-06-10 00:00:00') FROM bank_cards
UNION ALL
SELECT 'terminals', CASE WHEN EXISTS (SELECT 1 FROM terminal_snapshots
       WHERE file_dt = DATE '2025-06-15') THEN TIMESTAMP '2025-06-15 00:00:00'
       ELSE TIMESTAMP '2025-06-14 00:00:00' END
UNION ALL
SELECT 'passport_blacklist', CASE WHEN EXISTS (SELECT 1 FROM blacklist_files
       WHERE file_dt = DATE '2025-06-15') THEN TIMESTAMP '2025-06-15 00:00:00'
       ELSE TIMESTAMP '2025-06-14 00:00:00' END
UNION ALL
SELECT 'transactions', CASE WHEN EXISTS (SELECT 1 FROM card_transactions
       WHERE file_dt = DATE '2025-06-15') THEN TIMESTAMP '2025-06-15 00:00:00'
       ELSE TIMESTAMP '2025-06-14 00:00:00' END
"""

# Per transaction file: lines, quarantined lines, newly loaded and known operations.
LOAD_RECONCILIATION_SQL = with_fact(D_END, f"""
, checked AS (SELECT l.*, {_TX_LINE_REASONS} AS reasons FROM card_transactions l),
per_file AS (SELECT file_dt, count(*) AS n_lines,
                    count(*) FILTER (WHERE len(reasons) > 0) AS n_rejected
             FROM checked GROUP BY file_dt),
ok_ids AS (SELECT DISTINCT file_dt, trans_id FROM checked WHERE len(reasons) = 0)
SELECT p.file_dt, p.n_lines, p.n_rejected,
       (SELECT count(*) FROM fact WHERE fact.load_dt = p.file_dt) AS n_loaded,
       (SELECT count(*) FROM ok_ids o JOIN fact ON fact.trans_id = o.trans_id
        WHERE o.file_dt = p.file_dt AND fact.load_dt < p.file_dt) AS n_known
FROM per_file p
""")

# --------------------------------------------------------------------------- reports

# Every loaded transaction with account, client, passport and terminal city.
ENRICH_TRANSACTIONS_SQL = with_fact(D_END, """
SELECT f.trans_id, f.trans_date, f.card_num, f.terminal, f.load_dt,
       k.account AS account_num, a.client AS client_id, c.passport_num, s.terminal_city
FROM fact f
LEFT JOIN bank_cards k ON k.card_num = f.card_num
LEFT JOIN bank_accounts a ON a.account = k.account
LEFT JOIN bank_clients c ON c.client_id = a.client
LEFT JOIN (SELECT DISTINCT file_dt, terminal_id, terminal_city FROM terminal_snapshots
           WHERE terminal_city IS NOT NULL) s
  ON s.file_dt = f.load_dt AND s.terminal_id = f.terminal
""")

_CITY_ROWS = """
    SELECT tr.trans_id, tr.trans_date, a.client AS client_id, s.terminal_city
    FROM fact tr
    JOIN bank_cards k ON k.card_num = tr.card_num
    JOIN bank_accounts a ON a.account = k.account
    JOIN bank_clients c ON c.client_id = a.client
    JOIN (SELECT DISTINCT terminal_id, terminal_city FROM terminal_snapshots
          WHERE file_dt = DATE '2025-06-15' AND terminal_city IS NOT NULL) s
      ON s.terminal_id = tr.terminal
    WHERE tr.trans_date >= TIMESTAMP '2025-06-14 23:00:00'
      AND tr.trans_date < TIMESTAMP '2025-06-16 00:00:00'"""

# Cities and ids of each transaction's trailing hour, per client.
TRAILING_HOUR_CITIES_SQL = with_fact(D_MID, f"""
, r AS ({_CITY_ROWS})
SELECT x.trans_id, x.client_id, list_sort(list(y.terminal_city)) AS cities,
       list_sort(list(y.trans_id)) AS trans_ids
FROM r x JOIN r y ON y.client_id = x.client_id
  AND y.trans_date BETWEEN x.trans_date - INTERVAL 1 HOUR AND x.trans_date
WHERE CAST(x.trans_date AS DATE) = DATE '2025-06-15'
GROUP BY x.trans_id, x.client_id
""")

# Report rows and distinct passports per report date and rule.
FRAUD_REPORT_SUMMARY_SQL = f"""
SELECT report_dt, event_type, count(*) AS n_events, count(DISTINCT passport) AS n_passports
FROM ({FRAUD_REPORT_ALL_DAYS_SQL}) GROUP BY report_dt, event_type
"""

# Rows the daily reports missed because inputs arrived in later files.
LATE_FRAUD_EVENTS_SQL = f"""
SELECT * FROM ({FRAUD_REPORT_RESTATED_SQL})
EXCEPT ALL
SELECT * FROM ({FRAUD_REPORT_ALL_DAYS_SQL})
"""


def _rule_ids_sql(d: str) -> str:
    """Ids flagged by each rule on date d, from the same rule text as the report."""
    return " UNION ALL ".join(rule(d, ids=True) for rule in (passport_rule_sql, contract_rule_sql, city_rule_sql))


# Transactions two or three rules report on their report date.
FRAUD_RULE_OVERLAP_SQL = with_fact(D_END, f"""
, m AS ({" UNION ALL ".join(_rule_ids_sql(d) for d in period_dates())})
SELECT trans_id, report_dt, bool_or(rule = 'passport') AS passport_rule,
       bool_or(rule = 'contract') AS contract_rule, bool_or(rule = 'city') AS city_rule,
       CAST(count(DISTINCT rule) AS INTEGER) AS n_rules
FROM m GROUP BY trans_id, report_dt HAVING count(DISTINCT rule) >= 2
""")

# Clients in components of two or more, linked by a shared passport or phone.
LINKED_CLIENT_GROUPS_SQL = """
WITH RECURSIVE edges AS (
    SELECT a.client_id AS src, b.client_id AS dst FROM bank_clients a JOIN bank_clients b
      ON (a.passport_num = b.passport_num OR a.phone = b.phone) AND a.client_id <> b.client_id
),
reach(src, dst) AS (
    SELECT client_id, client_id FROM bank_clients
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
)
SELECT src AS client_id, min(dst) AS group_id, count(*) AS group_size
FROM reach GROUP BY src HAVING count(*) >= 2
"""

# The transaction fact over the stored dimensions: a line passes if its card and terminal are there after its own date.
STORED_FACT_SQL = """
WITH line AS (SELECT DISTINCT * FROM card_transactions),
passing AS (
    SELECT * REPLACE (card_num || ' ' AS card_num, TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18, 2)) AS amount)
    FROM line
    WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL AND oper_result IS NOT NULL
      AND regexp_full_match(replace(amount, ',', '.'), '[+-]?[0-9]+([.][0-9]+)?')
      AND length(rtrim(trans_id, ' ')) <= 11 AND length(rtrim(oper_type, ' ')) <= 10
      AND length(rtrim(oper_result, ' ')) <= 10 AND length(rtrim(terminal, ' ')) <= 6
      AND (SELECT count(*) FROM line other WHERE other.file_dt = line.file_dt AND other.trans_id = line.trans_id) = 1
      AND EXISTS (SELECT 1 FROM dim_cards d WHERE d.snapshot_dt = file_dt AND d.card_num = line.card_num || ' ')
      AND EXISTS (SELECT 1 FROM dim_terminals d WHERE d.snapshot_dt = file_dt AND d.terminal_id = terminal))
SELECT trans_id, trans_date, card_num, oper_type, amount AS amt, oper_result, terminal, file_dt AS load_dt
FROM passing QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt) = 1
"""

# Every date's report over the stored warehouse, with owners and cities as they stood after that date.
STORED_REPORT_SQL = """
WITH day AS (SELECT DISTINCT snapshot_dt AS d FROM dim_clients),
seen AS (
    SELECT day.d, f.trans_id, f.trans_date, c.client_id, c.passport_num, c.passport_valid_to, c.phone, a.valid_to,
           c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, t.terminal_city
    FROM day
    JOIN fact_transactions f ON f.load_dt <= day.d AND f.trans_date >= day.d - INTERVAL 1 HOUR AND f.trans_date < day.d + INTERVAL 1 DAY
    JOIN dim_cards k ON k.snapshot_dt = day.d AND k.card_num = f.card_num
    JOIN dim_accounts a ON a.snapshot_dt = day.d AND a.account_num = k.account_num
    JOIN dim_clients c ON c.snapshot_dt = day.d AND c.client_id = a.client
    JOIN dim_terminals t ON t.snapshot_dt = day.d AND t.terminal_id = f.terminal),
found AS (
    SELECT *, 'Заблокированный или просроченный паспорт' AS event_type FROM seen
    WHERE passport_valid_to < d OR passport_num IN (SELECT passport_num FROM fact_passport_blacklist b WHERE b.load_dt <= d)
    UNION ALL
    SELECT *, 'Недействующий договор' FROM seen WHERE valid_to < d
    UNION ALL
    SELECT *, 'Совершение операций в разных городах за короткое время' FROM seen x
    WHERE EXISTS (SELECT 1 FROM seen y WHERE y.d = x.d AND y.client_id = x.client_id AND y.terminal_city <> x.terminal_city
                  AND y.trans_date BETWEEN x.trans_date - INTERVAL 1 HOUR AND x.trans_date + INTERVAL 1 HOUR))
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type, d AS report_dt
FROM found WHERE CAST(trans_date AS DATE) = d
"""
