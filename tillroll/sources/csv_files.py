"""Read CSV files as numbered records: `line_no`, `file_name` and the unparsed `csv_text`.

Spark's CSV reader is unsuitable for storefront exports. It applies one file's header to all files, and
multiline mode reads each file in a single task. Instead, files are read as splittable text and the few
multiline records are reassembled afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.operators.joins import join_parent
from tillroll.operators.ranking import with_position, with_running_totals
from tillroll.runtime.scratch import materialize
from tillroll.sources.tables import SCHEMAS

# Matches an opening quote and the text after it, excluding the closing quote.
QUOTED_TEXT = r'"(?:[^"]++|"")*+'

# Matches text that ends inside a quoted field when parsed from the start of a record.
ENDS_INSIDE_QUOTES = rf'\A(?:(?:{QUOTED_TEXT}"|(?!"))[^,]*+,)*+{QUOTED_TEXT}\z'

_SPLIT_KEYS = ["file_name", "split_start"]
_END_STATES = ["from_outside", "from_inside"]


def is_record_table(location: str) -> bool:
    """Return whether the location is a Parquet table of already numbered records rather than CSV files."""
    return location.rstrip("/").endswith(".parquet")


def read_csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Read records from a CSV file, directory or glob at any Hadoop URI, or from a record table."""
    if is_record_table(location):
        return spark.read.schema(SCHEMAS["export_csv"]).parquet(location)
    return records_from_lines(read_text_lines(spark.read, location))


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read physical lines along with their source file and split offset."""
    return reader.text(location, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS csv_text",
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble lines into records, skipping blank lines. Each record takes the `line_no` of its first line.

    `lines` must come directly from `read_text_lines`, with the read order preserved.
    """
    # The counter depends on how splits are packed into tasks, so materialize it before use.
    indexed_lines = materialize(
        _with_end_states(lines).withColumn("counter", monotonically_increasing_id())
    )
    records = _with_line_numbers(indexed_lines)
    if not indexed_lines.where("from_outside").isEmpty():
        records = _join_multiline_records(records)
    strip_cr_expr = r"if(endswith(csv_text, '\r'), left(csv_text, length(csv_text) - 1), csv_text) AS csv_text"
    return records.selectExpr("line_no", "file_name", strip_cr_expr).where(
        "csv_text != ''"
    )


def _with_end_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes for both starting states: `from_outside` and `from_inside` quotes."""
    text = col("csv_text")
    return lines.withColumns(
        {
            "from_outside": text.contains('"') & text.rlike(ENDS_INSIDE_QUOTES),
            "from_inside": ~text.contains('"')
            | concat(lit('"'), text).rlike(ENDS_INSIDE_QUOTES),
        }
    )


def _join_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    multiline_index = materialize(_find_multiline_record_lines(numbered_lines))
    sorted_texts = array_sort(collect_list(struct("line_no", "csv_text")))["csv_text"]
    multiline_records = (
        numbered_lines.join(multiline_index, "line_no")
        .groupBy(col("first_line").alias("line_no"), "file_name")
        .agg(array_join(sorted_texts, "\n").alias("csv_text"))
    )
    single_lines = numbered_lines.join(multiline_index, "line_no", "left_anti").select(
        *multiline_records.columns
    )
    return single_lines.unionByName(multiline_records)


def _with_line_numbers(indexed_lines: DataFrame) -> DataFrame:
    """Number lines from 1 across all files in name order by adding each split's offset to its local counter."""
    sizes = indexed_lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n_lines"), F.max("counter").alias("last_counter")
    )
    offsets = with_running_totals(sizes, _SPLIT_KEYS, last_line=col("n_lines")).select(
        *_SPLIT_KEYS, expr("last_line - last_counter AS line_offset")
    )
    columns = [*_SPLIT_KEYS, "csv_text", *_END_STATES]
    joined = join_parent(
        indexed_lines.select("counter", *columns), materialize(offsets), _SPLIT_KEYS
    )
    return joined.selectExpr("counter + line_offset AS line_no", *columns)


def _find_multiline_record_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return `line_no` and `first_line` for every line in a multiline record of any length.

    Each line's actual end state is computed by a prefix scan, first over the lines of each split and then over the
    splits of each file. A quote left unclosed at the end of a file does not merge any lines, and its line is read as
    a corrupt record.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    transitions = numbered_lines.where("from_outside OR NOT from_inside").select(
        "line_no", *_SPLIT_KEYS, *_END_STATES
    )
    line_states = materialize(_prefix_scan_states(transitions, split_window))
    split_states = line_states.groupBy(*_SPLIT_KEYS).agg(
        *(max_by(state, "line_no").alias(state) for state in _END_STATES)
    )
    start_states = _prefix_scan_states(split_states, file_window).select(
        *_SPLIT_KEYS, lag("from_outside", 1, False).over(file_window).alias("start")
    )
    boundaries = (
        line_states.join(start_states, _SPLIT_KEYS)
        .withColumn("inside", expr("if(start, from_inside, from_outside)"))
        .withColumn("before", coalesce(lag("inside").over(split_window), "start"))
        .where("inside != before")
        .select("file_name", "line_no")
    )
    return (
        with_position(boundaries, ["line_no"], within=["file_name"])
        .groupBy("file_name", expr("(position - 1) div 2"))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .select(
            explode(sequence("first_line", "last_line")).alias("line_no"), "first_line"
        )
    )


def _prefix_scan_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition's two end states with the cumulative result of all transitions up to and including it.

    A transition preserves, toggles or sets the state, so only the last set and the toggles after it affect the result.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_parity = transitions.withColumn(
        "odd",
        expr("count_if(from_outside AND NOT from_inside)").over(running_window) % 2
        == 1,
    )
    last_set = expr(
        "last(if(from_outside = from_inside, from_outside != odd, NULL), true)"
    ).over(running_window)
    return (
        with_parity.withColumn("last_set", last_set)
        .withColumns(
            {
                "from_outside": expr("coalesce(last_set, false) != odd"),
                "from_inside": expr("coalesce(last_set, true) != odd"),
            }
        )
        .select(*transitions.columns)
    )
