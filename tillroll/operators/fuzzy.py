"""An exact edit-distance join that avoids a cross join (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein


def fuzzy_join(
    texts: DataFrame, known_texts: DataFrame, group_by: Sequence[str], max_distance: int
) -> DataFrame:
    """Match `text` to each `known_text` in its `group_by` group within `max_distance` edits, adding `distance`.

    Each known text is split into `max_distance + 1` segments. At least one appears unchanged in any matching text,
    shifted by at most `max_distance` positions, so an equi-join on segments finds all candidates.
    """
    n_segments = max_distance + 1
    offsets = f"sequence(-{max_distance}, {max_distance})"

    def explode_segments(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "piece_no", expr(f"explode(sequence(0, {max_distance}))")
        ).withColumns(
            {
                "start": expr(f"known_length * piece_no div {n_segments}"),
                "stop": expr(f"known_length * (piece_no + 1) div {n_segments}"),
            }
        )

    join_keys = [*group_by, "known_length", "piece_no"]
    distinct_known = known_texts.select(*group_by, "known_text").distinct()
    index = explode_segments(
        distinct_known.withColumn("known_length", length("known_text"))
    ).selectExpr(
        *join_keys, "substr(known_text, start + 1, stop - start) AS piece", "known_text"
    )
    length_diffs = (
        texts.select(*group_by, "text")
        .distinct()
        .withColumn("longer_by", expr(f"explode({offsets})"))
    )
    probes = (
        explode_segments(
            length_diffs.withColumn("known_length", expr("length(text) - longer_by"))
        )
        .withColumn("shift", expr(f"explode({offsets})"))
        .where(
            f"start + shift >= 0 AND abs(shift) + abs(longer_by - shift) <= {max_distance}"
        )
        .selectExpr(
            *join_keys, "substr(text, start + shift + 1, stop - start) AS piece", "text"
        )
    )
    # Force a sort-merge join: Spark estimates sizes from the source files and would broadcast segments 100x larger.
    return (
        probes.join(index.hint("merge"), [*join_keys, "piece"])
        .select(
            *group_by,
            "text",
            "known_text",
            levenshtein("text", "known_text").alias("distance"),
        )
        .where(col("distance") <= max_distance)
        .distinct()
    )
