"""Column expressions shared by the loaders, checks and reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import AMOUNT

# A plain decimal number: optional sign, digits, optionally a dot and digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Microseconds in one hour and one day.
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dotted_amount(amount: str | Column) -> Column:
    """The amount text with every decimal comma replaced by a dot."""
    return F.replace(col(amount), F.lit(","), F.lit("."))


def is_plain_decimal(text: str | Column) -> Column:
    """True when the text is a plain decimal number; null text gives null."""
    return col(text).rlike(PLAIN_DECIMAL)


def parse_amount(amount: str | Column) -> Column:
    """Decimal-comma text to ``decimal(18,2)``; null when not a plain number.

    Nothing but commas is rewritten, so ``1 046,40`` and ``1.046,40`` stay
    invalid. A third decimal rounds half away from zero.
    """
    dotted = dotted_amount(amount)
    return F.when(is_plain_decimal(dotted), dotted.try_cast(AMOUNT)).cast(AMOUNT)


def pad_card(card_num: str | Column) -> Column:
    """The file's card number with the one trailing space the card table stores."""
    return F.concat(col(card_num), F.lit(" "))


def full_name(last: str | Column = "last_name", first: str | Column = "first_name",
              patronymic: str | Column = "patronymic") -> Column:
    """Last name, first name and patronymic joined by single spaces; null if any is null."""
    return F.concat(col(last), F.lit(" "), col(first), F.lit(" "), col(patronymic))


def text_length(c: str | Column) -> Column:
    """Length in characters after removing trailing spaces."""
    return F.char_length(F.rtrim(col(c)))


def over_limit(c: str | Column, limit: int) -> Column:
    """True when a non-null value is longer than ``limit`` (trailing spaces not counted)."""
    return F.coalesce(text_length(c) > F.lit(limit), F.lit(False))


def fit_length(c: str | Column, limit: int) -> Column:
    """A value whose excess trailing spaces are cut to ``limit`` characters."""
    value = col(c)
    return F.when(F.char_length(value) > limit, F.substring(value, 1, limit)).otherwise(value)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), col(ts))


def date_lit(d: str | _dt.date) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def ts_lit(t: str | _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal, parsed from text so no time zone applies."""
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    elif isinstance(t, _dt.date) and not isinstance(t, _dt.datetime):
        t = _dt.datetime(t.year, t.month, t.day)
    return F.lit(t.isoformat(sep=" ")).cast(T.TimestampNTZType())


def midnight(d: str | Column) -> Column:
    """A date at 00:00 as a zone-less timestamp."""
    return col(d).cast(T.TimestampNTZType())


def changed(left: str, right: str, columns: list[str]) -> Column:
    """True when any column differs between two aliased sides; null versus value differs."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def sorted_reasons(*flags: tuple[str, Column]) -> Column:
    """A sorted array of the distinct reason codes whose condition holds.

    Built from ``concat_ws`` (which skips nulls), ``split`` and
    ``sort_array`` so it stays in generated code; codes contain no commas.
    """
    codes = sorted({code for code, _ in flags})
    conds = {}
    for code, cond in flags:
        conds[code] = cond if code not in conds else conds[code] | cond
    joined = F.concat_ws(",", *[F.when(conds[c], F.lit(c)) for c in codes])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(
        F.sort_array(F.split(joined, ",")))


def as_date(d: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def date_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
