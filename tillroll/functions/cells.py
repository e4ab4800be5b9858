"""Parse the string values of CSV and JSON exports into typed values.

Spark's casts alone are too lenient (they accept padding, exponents and `2025-6-1`), so each value is validated
against the export's format first. Functions that take a field read the string column with the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tillroll.errors import InvalidArgumentError
from tillroll.model import Field

# Missing-value tokens that DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER = r"[+-]?[0-9]+"
NUMBER_PATTERN = rf"{INTEGER}(?:\.[0-9]+)?"
ISO_DATE_FORMAT = "yyyy-MM-dd"
DATE_PREFIX_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def _present_sql(col_name: str) -> str:
    return f"{col_name} NOT IN ({', '.join(map(repr, MISSING_TOKENS))})"


def _number_sql(col_name: str) -> str:
    return rf"{col_name} RLIKE r'\A{NUMBER_PATTERN}\z'"


def _typed_sql(field: Field) -> str:
    col_name = field.name
    if field.type == "string":
        return col_name
    if field.type == "date":
        return rf"CASE WHEN {col_name} RLIKE r'\A{DATE_PREFIX_PATTERN}' THEN try_cast(left({col_name}, 10) AS date) END"
    digits = (
        col_name
        if field.type.startswith("decimal")
        else f"substring_index({col_name}, '.', 1)"
    )
    return (
        f"CASE WHEN {_number_sql(col_name)} THEN try_cast({digits} AS {field.type}) END"
    )


def _malformed_sql(field: Field) -> str:
    return (
        f"coalesce(({_typed_sql(field)}) IS NULL AND {_present_sql(field.name)}, false)"
    )


def missing_to_null(col_name: str) -> Column:
    """Replace missing-value tokens in a string column with null."""
    return expr(f"CASE WHEN {_present_sql(col_name)} THEN {col_name} END AS {col_name}")


def as_iso_date(col_name: str, date_format: str) -> Column:
    """Convert date strings from `date_format` to yyyy-MM-dd so that `typed_cell` can parse them.

    The format must contain `yyyy`, `MM` and `dd` once each, optionally separated by any of `-/._` or spaces. Each
    matches exactly that many digits. A non-missing value that does not match is malformed, even if it is an ISO date.
    """
    parts = ISO_DATE_FORMAT.split("-")
    if sorted(re.findall("y+|M+|d+|[^-/._ ]", date_format)) != sorted(parts):
        raise InvalidArgumentError(
            f"expected a date format of yyyy, MM and dd, got {date_format!r}"
        )
    pattern = re.sub("[yMd]", "[0-9]", date_format.replace(".", "[.]"))
    parts_sql = ", ".join(
        f"substr({col_name}, {date_format.index(part) + 1}, {len(part)})"
        for part in parts
    )
    return expr(
        rf"CASE WHEN {col_name} RLIKE r'\A{pattern}(?:[ T]|\z)' THEN concat_ws('-', {parts_sql}) "
        f"WHEN {_present_sql(col_name)} THEN 'not a date' END"
    )


def is_number(col_name: str) -> Column:
    """Check whether the entire string consists of an optional sign, ASCII digits and an optional fractional part."""
    return expr(_number_sql(col_name))


def is_integer(col_name: str) -> Column:
    """Check whether the string is a signed 64-bit integer written without a fractional part."""
    return expr(
        rf"{col_name} RLIKE r'\A{INTEGER}\z' AND try_cast({col_name} AS bigint) IS NOT NULL"
    )


def typed_cell(field: Field) -> Column:
    """Cast the value to the field's type, returning null if it cannot be parsed.

    Integers are truncated, monetary amounts round half away from zero, and dates drop their time component.
    """
    return expr(f"{_typed_sql(field)} AS {field.name}")


def is_malformed(field: Field) -> Column:
    """Check whether `typed_cell` fails to parse a value that is neither null nor a missing-value token."""
    return expr(_malformed_sql(field))


def malformed_cells(fields: Iterable[Field]) -> Column:
    """Return the names of the row's malformed fields, or null if there are none."""
    conditions = {
        field.name: _malformed_sql(field) for field in fields if field.type != "string"
    }
    names_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return expr(
        f"CASE WHEN {' OR '.join(conditions.values())} THEN array_compact(array({names_sql})) END"
    )


def cell_problem(field: Field) -> Column:
    """Return the error code of a malformed value (`bad_date`, `not_a_number` or `out_of_range`), otherwise null."""
    number_error_sql = f"if({_number_sql(field.name)}, 'out_of_range', 'not_a_number')"
    return when(
        is_malformed(field),
        expr("'bad_date'" if field.type == "date" else number_error_sql),
    )
