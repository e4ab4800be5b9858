"""Read and write JSON Lines datasets, and parse JSON array payloads from scheduled tasks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode_outer,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from tillroll.functions.cells import typed_cell
from tillroll.model import EXPORT_COLUMNS, EXPORT_FIELDS
from tillroll.operators.ranking import with_position
from tillroll.runtime.sizing import repartition_if_small

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The end sentinel is random so that a payload cannot forge it.
_END_SENTINEL = uuid4().hex
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_VALUE = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?!\s*:)'


def write_json_records(df: DataFrame, target: str) -> None:
    """Write one JSON object per row to a new directory, with explicit nulls and exact decimals."""
    df.write.json(target, ignoreNullFields=False)


def read_json_records(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read JSON with an explicit schema, so a size such as `08` stays a string. Malformed lines fail the read."""
    return spark.read.schema(schema).json(location, mode="FAILFAST")


def read_json_lines(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read records like `read_json_records`, appending each raw line as a `json_text` column."""
    lines = spark.read.text(location).withColumn(
        "record", from_json("value", schema, {"mode": "FAILFAST"})
    )
    return lines.selectExpr("record.*", "value AS json_text")


def read_payload_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each JSON array file as one payload, with its `json_text` and a 1-based `payload_id` in file name order."""
    files = spark.read.text(location, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name", "value"
    )
    return with_position(files, ["file_name"]).selectExpr(
        "position AS payload_id", "value AS json_text"
    )


def _parse_json_array(json_column: str) -> Column:
    """Parse a payload with all export columns as strings. Return null unless it is one complete array of objects."""
    # Spark converts fractional numbers to strings via a double, which would turn the size 38.50
    # into 38.5 and round long ids. Quoting numbers first preserves their original text.
    quoted_json = regexp_replace(json_column, _NEXT_NUMBER_VALUE, '$1"$2"')
    # `from_json` would also accept a bare object or trailing content. Wrapping the payload in an outer
    # array, with a sentinel as the second element, requires it to be exactly one array.
    wrapped_json = concat(
        lit("["), quoted_json, lit(f', [{{"item_id": "{_END_SENTINEL}"}}]]')
    )
    fields_ddl = ", ".join(f"{column}: string" for column in EXPORT_COLUMNS)
    outer_array = from_json(
        wrapped_json, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        objects = get(parsed, 0)
        sentinel = get(get(parsed, 1), 0)["item_id"]
        return when(
            (size(parsed) == 2)
            & (sentinel == _END_SENTINEL)
            & ~exists(objects, isnull),
            objects,
        )

    return transform(array(outer_array), unwrap_if_valid)[0]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each `json_text` into one typed export row per object, with its `payload_id` and 1-based `position`.

    A payload that is null, truncated or not an array of objects produces one row with position 0, `corrupt` set
    and null values. Values are cast like CSV fields, except that no string is treated as a null marker.
    """
    objects = _parse_json_array("json_text")
    parsed = repartition_if_small(payloads, "payload_id").select(
        "payload_id", explode_outer(array(objects)).alias("objects")
    )
    records = parsed.select(
        "payload_id",
        isnull("objects").alias("corrupt"),
        posexplode_outer("objects").alias("index", "record"),
    )
    return (
        records.where("corrupt OR index IS NOT NULL")
        .selectExpr(
            "payload_id", "coalesce(index + 1, 0) AS position", "record.*", "corrupt"
        )
        .select("payload_id", "position", *map(typed_cell, EXPORT_FIELDS), "corrupt")
    )
