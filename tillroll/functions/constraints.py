"""Column-level warehouse constraints. Each expression reads the column with the same name as its field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillroll.model import Field


def _too_long_sql(field: Field) -> str:
    # Check the byte length first: it needs no scan of the string and short-circuits for almost every value.
    col_name, limit = field.name, field.max_length
    return f"octet_length({col_name}) > {limit} AND length(rtrim({col_name})) > {limit}"


def violation_conditions(field: Field) -> dict[str, str]:
    """Map each rule that applies to the field to the SQL condition that detects a violation."""
    col_name, conditions = field.name, {}
    if field.required:
        conditions["not_null"] = f"{col_name} IS NULL"
    if field.max_length:
        conditions["too_long"] = _too_long_sql(field)
    if field.domain:
        conditions["not_in_domain"] = (
            f"{col_name} NOT IN ({', '.join(map(repr, field.domain))})"
        )
    if field.positive:
        conditions["not_positive"] = f"{col_name} <= 0"
    return conditions


def violated_rule(field: Field, malformed_col: str | None = None) -> Column:
    """Return the first rule that the value violates, or null if it is valid.

    `malformed_col` names an array column listing the fields whose source values could not be parsed.
    """
    conditions = violation_conditions(field)
    if malformed_col and field.type != "string":
        conditions = {
            "malformed": f"array_contains({malformed_col}, '{field.name}')"
        } | conditions
    branches = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in conditions.items()
    )
    return expr(f"CASE {branches} END" if branches else "CAST(NULL AS string)")


def trim_excess_padding(field: Field) -> Column:
    """Trim trailing spaces beyond the field's maximum length. Values that would still be too long are unchanged."""
    col_name, limit = field.name, field.max_length
    is_overpadded = (
        f"octet_length({col_name}) > {limit} AND length(rtrim({col_name})) <= {limit}"
    )
    return expr(f"if({is_overpadded}, left({col_name}, {limit}), {col_name})")
