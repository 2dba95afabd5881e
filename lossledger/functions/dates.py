"""Extract and validate dates from image date stamps, post timestamps and file headers."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.columns import bind_once

CONFLICT_START = date(2022, 2, 24)
DEFAULT_AS_OF = date(2022, 12, 31)

# Date patterns for image stamps, posts ('Jun 3, 2022') and headers ('03 Jun 2022').
# In the stamp pattern, \W means any character except a Unicode letter, a Unicode number or an underscore.
STAMP_PATTERN = r"[0-9]{1,2}\W[0-9]{1,2}\W(?:[0-9]{4}|[0-9]{2})|(?:[0-9]{2}|[0-9]{4})\W[0-9]{1,2}\W[0-9]{1,2}"
POST_PATTERN = r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}"
HEADER_PATTERN = r"[0-9]{1,2} [A-Za-z]{3} [0-9]{4}"

# Valid date separators. The colon is excluded because it indicates a time of day.
STAMP_SEPARATORS = "-/."

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"


class FieldOrders(NamedTuple):
    """Year/month/day field orders to try when parsing a date stamp, highest priority first.

    Which list applies depends on whether the first field has four digits and, if not, on whether
    the middle field could be a month.
    """

    after_full_year: tuple[str, ...] = ("ydm", "ymd")
    around_month: tuple[str, ...] = ("dmy", "ymd", "ydm", "mdy")
    around_day: tuple[str, ...] = ("mdy",)


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of valid loss dates.

    An ambiguous stamp is parsed with the first of ``orders`` that yields a date in range, so ``3/7/2022``
    is 7 March until the window includes 3 July. The end date is therefore a parameter and is never taken
    from the system clock.
    """

    as_of: date = DEFAULT_AS_OF
    start: date = CONFLICT_START
    orders: FieldOrders = FieldOrders()

    def __post_init__(self) -> None:
        if self.as_of < self.start:
            raise ValueError(
                f"as_of {self.as_of} lies before the first valid day, {self.start}"
            )

    def contains(self, date_col: Column) -> Column:
        """Return whether a date is within the window, or null if the date is null."""
        return date_col.between(date_literal(self.start), date_literal(self.as_of))

    def keep(self, date_col: Column) -> Column:
        """Return the date if it is within the window, otherwise null."""
        return bind_once(date_col, lambda value: F.when(self.contains(value), value))


def date_literal(value: date) -> Column:
    """Build a date literal that is unaffected by time zone conversion between Python and the JVM."""
    return F.lit(value.isoformat()).cast("date")


def extract_stamp_token(text: Column | str) -> Column:
    """Extract the first date-like sequence of three numbers, or null if there is none."""
    return F.regexp_substr(text, F.lit(STAMP_PATTERN.replace(r"\W", r"[^\p{L}\p{N}_]")))


def parse_stamp_candidates(token: Column | str, window: DateWindow) -> Column:
    """Return all valid dates within the window that a token could represent, highest priority first."""

    def parse_candidates(fields: Column) -> Column:
        def parse_with_order(order: Column) -> Column:
            year, month, day = (
                F.element_at(fields, F.instr(order, part)) for part in "ymd"
            )
            century = F.when(F.length(year) <= 2, 2000).otherwise(0)
            return _try_make_date(
                year.cast("int") + century, month.cast("int"), day.cast("int")
            )

        orders = (
            F.when(F.size(fields) != 3, None)
            .when(F.length(fields[0]) == 4, F.lit(list(window.orders.after_full_year)))
            .when(fields[1].cast("int") <= 12, F.lit(list(window.orders.around_month)))
            .otherwise(F.lit(list(window.orders.around_day)))
        )
        return F.filter(
            F.transform(orders, parse_with_order),
            lambda candidate: window.contains(candidate),
        )

    return bind_once(
        F.regexp_extract_all(token, F.lit(f"[^{re.escape(STAMP_SEPARATORS)}]+"), 0),
        parse_candidates,
    )


def parse_stamp_date(token: Column | str, window: DateWindow) -> Column:
    """Return the highest-priority valid date for a token, or null if there is none."""
    return F.get(parse_stamp_candidates(token, window), 0)


def parse_stamp_date_local(text: str, window: DateWindow) -> date | None:
    """Pure-Python version of :func:`parse_stamp_date` for raw text, used within a task to decide whether to retry OCR."""
    match = re.search(STAMP_PATTERN, text)
    fields = re.split(f"[{re.escape(STAMP_SEPARATORS)}]", match[0]) if match else []
    if len(fields) != 3:
        return None
    fallback_orders = (
        window.orders.around_month if int(fields[1]) <= 12 else window.orders.around_day
    )
    for order in (
        window.orders.after_full_year if len(fields[0]) == 4 else fallback_orders
    ):
        year, month, day = (fields[order.index(part)] for part in "ymd")
        with suppress(ValueError):
            candidate = date(
                int(year) + (2000 if len(year) <= 2 else 0), int(month), int(day)
            )
            if window.start <= candidate <= window.as_of:
                return candidate
    return None


def parse_post_date(timestamp_text: Column | str) -> Column:
    """Parse the first date formatted like ``Jun 3, 2022``. Return null if it is missing or invalid."""
    return _parse_named_month_date(timestamp_text, POST_PATTERN, "mdy")


def header_date(last_modified: Column | str) -> Column:
    """Parse the date of a Last-Modified header, ignoring time and time zone. Return null if it is missing or invalid."""
    return _parse_named_month_date(last_modified, HEADER_PATTERN, "dmy")


def _parse_named_month_date(text: Column | str, pattern: str, order: str) -> Column:
    def parse_fields(fields: Column) -> Column:
        year, month, day = (fields[order.index(part)] for part in "ymd")
        month_number = F.array_position(F.split(F.lit(MONTHS), " "), F.lower(month))
        parsed_date = _try_make_date(
            year.cast("int"), month_number.cast("int"), day.cast("int")
        )
        return F.when(F.size(fields) == 3, parsed_date)

    return bind_once(
        F.split(F.translate(F.regexp_extract(text, pattern, 0), ",", ""), " "),
        parse_fields,
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or null if it is invalid. The range check avoids the cost of an internally caught exception."""
    zero = F.lit(0)
    is_in_range = (year > 0) & month.between(1, 12) & day.between(1, 31)
    return F.when(
        is_in_range,
        F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"),
    )
