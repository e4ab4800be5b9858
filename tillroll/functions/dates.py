"""Helpers for calendar months and for load dates, which users and schedulers pass as YYYYMMDD."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, trunc, when

from tillroll.errors import InvalidArgumentError

# Used when a scheduled load does not specify a date.
DEFAULT_LOAD_DATE = "20250616"

_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"


def parse_load_date(text: str) -> date:
    """Parse a YYYYMMDD argument. Raises `InvalidArgumentError` if it is not a valid date in that format."""
    if not re.fullmatch(_COMPACT_DATE_PATTERN, text):
        raise InvalidArgumentError(f"expected a date as YYYYMMDD, got {text!r}")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise InvalidArgumentError(f"{text!r} is not a day of the calendar") from error


def compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD column like `parse_load_date`, but return null for invalid values."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"\A{_COMPACT_DATE_PATTERN}\z"), iso_date.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
