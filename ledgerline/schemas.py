"""Table specifications of the warehouse: columns, keys and length limits.

Column limits are the ``varchar(n)`` sizes of the warehouse tables; a value
longer than its limit (trailing spaces not counted) is rejected by the loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(18, 2)

# Source table names as the loaders receive them.
BANK_CLIENTS = "bank_clients"
BANK_ACCOUNTS = "bank_accounts"
BANK_CARDS = "bank_cards"
WAREHOUSE_CLIENTS = "warehouse_clients"
TERMINAL_SNAPSHOTS = "terminal_snapshots"
BLACKLIST_FILES = "blacklist_files"
CARD_TRANSACTIONS = "card_transactions"

# Feed names used for watermarks, skips and check output.
FEED_CLIENTS = "clients"
FEED_ACCOUNTS = "accounts"
FEED_CARDS = "cards"
FEED_TERMINALS = "terminals"
FEED_BLACKLIST = "passport_blacklist"
FEED_TRANSACTIONS = "transactions"
TABLE_FEEDS = (FEED_CLIENTS, FEED_ACCOUNTS, FEED_CARDS)
FILE_FEEDS = (FEED_TERMINALS, FEED_BLACKLIST, FEED_TRANSACTIONS)
ALL_FEEDS = TABLE_FEEDS + FILE_FEEDS

# Initial watermark of every feed: nothing has been loaded yet.
INITIAL_WATERMARK = "1800-01-01 00:00:00"

AUDIT_COLUMNS = ("create_dt", "update_dt")


@dataclass(frozen=True)
class TableSpec:
    """Columns, key and limits of one warehouse table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def payload(self) -> list[str]:
        return [c for c in self.names if c not in self.key and c not in AUDIT_COLUMNS]

    @property
    def required(self) -> list[str]:
        return [c for c in self.names if c not in self.nullable]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, c in self.nullable) for c, t in self.columns])


DIM_CLIENTS = TableSpec(
    name="dim_clients",
    columns=(("client_id", STRING), ("last_name", STRING), ("first_name", STRING),
             ("patronymic", STRING), ("date_of_birth", DATE), ("passport_num", STRING),
             ("passport_valid_to", DATE), ("phone", STRING), ("create_dt", TS),
             ("update_dt", TS)),
    key=("client_id",),
    # varchar sizes of the client dimension
    max_length={"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20,
                "passport_num": 15, "phone": 16},
    nullable=("passport_valid_to", "update_dt"),
)

DIM_ACCOUNTS = TableSpec(
    name="dim_accounts",
    columns=(("account_num", STRING), ("valid_to", DATE), ("client", STRING),
             ("create_dt", TS), ("update_dt", TS)),
    key=("account_num",),
    # varchar sizes of the account dimension
    max_length={"account_num": 20, "client": 10},
    nullable=("update_dt",),
)

DIM_CARDS = TableSpec(
    name="dim_cards",
    columns=(("card_num", STRING), ("account_num", STRING), ("create_dt", TS),
             ("update_dt", TS)),
    key=("card_num",),
    # varchar sizes of the card dimension
    max_length={"card_num": 20, "account_num": 20},
    nullable=("update_dt",),
)

DIM_TERMINALS = TableSpec(
    name="dim_terminals",
    columns=(("terminal_id", STRING), ("terminal_type", STRING), ("terminal_city", STRING),
             ("terminal_address", STRING), ("create_dt", TS), ("update_dt", TS)),
    key=("terminal_id",),
    # varchar sizes of the terminal dimension
    max_length={"terminal_id": 6, "terminal_type": 3, "terminal_city": 25,
                "terminal_address": 60},
    nullable=("update_dt",),
)

FACT_TRANSACTIONS = TableSpec(
    name="fact_transactions",
    columns=(("trans_id", STRING), ("trans_date", TS), ("card_num", STRING),
             ("oper_type", STRING), ("amt", AMOUNT), ("oper_result", STRING),
             ("terminal", STRING), ("load_dt", DATE)),
    key=("trans_id",),
    # varchar sizes of the transaction fact
    max_length={"trans_id": 11, "card_num": 20, "oper_type": 10, "oper_result": 10,
                "terminal": 6},
)

FACT_BLACKLIST = TableSpec(
    name="fact_passport_blacklist",
    columns=(("passport_num", STRING), ("entry_dt", DATE), ("load_dt", DATE)),
    key=("passport_num",),
    # varchar size of the blacklist fact
    max_length={"passport_num": 15},
)

REPORT_FRAUD = TableSpec(
    name="rep_fraud",
    columns=(("event_dt", TS), ("passport", STRING), ("fio", STRING), ("phone", STRING),
             ("event_type", STRING), ("report_dt", DATE)),
    key=(),
    nullable=("passport", "fio", "phone"),
)

WATERMARKS = TableSpec(
    name="meta_watermarks",
    columns=(("table_name", STRING), ("max_update_dt", TS)),
    key=("table_name",),
)

# Column names of the daily transaction text files, in file order.
TRANSACTION_TEXT_COLUMNS = ("trans_id", "trans_date", "amount", "card_num", "oper_type",
                            "oper_result", "terminal")
TRANSACTION_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, STRING, True) for c in TRANSACTION_TEXT_COLUMNS])

# Column names of the terminal workbook sheet, in sheet order.
TERMINAL_SHEET_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")

# Name stems, sheet names and extensions of the daily files.
TRANSACTIONS_FILE_STEM = "transactions"
TERMINALS_FILE_STEM = "terminals"
BLACKLIST_FILE_STEM = "passport_blacklist"
TERMINALS_SHEET = "terminals"
BLACKLIST_SHEET = "blacklist"

# Fraud report labels, stored verbatim in event_type:
# blocked or expired passport; inactive contract; operations in different
# cities within a short time.
LABEL_PASSPORT = "Заблокированный или просроченный паспорт"
LABEL_CONTRACT = "Недействующий договор"
LABEL_MULTI_CITY = "Совершение операций в разных городах за короткое время"
