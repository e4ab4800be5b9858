"""Cluster sets by exact Jaccard similarity, computed as a block-sparse product of their incidence matrix with itself.

The caller supplies blocking keys such that candidate pairs share a key. Identical sets are deduplicated, and the rows
are partitioned into blocks of bounded size that colocate similar sets. Each task multiplies one tile: a block with
itself, or the rows of two blocks that share a key. It returns a spanning forest and link counts rather than pairs, so a
large cluster of near-duplicates is spread over many tiles and never needs to be capped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    mode,
    pmod,
    size,
    when,
    xxhash64,
)

from tillroll.llm.arrays import RaggedArray, mix, concat_ranges
from tillroll.llm.chunks import Chunks, KeyCounts
from tillroll.llm.components import local_components, smallest_reachable
from tillroll.llm.overlaps import overlap_counts
from tillroll.llm.parcels import serialize_columns, deserialize_columns
from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize, releasing_shuffles

# Target block size in set members, or in rows when the sets are small.
BLOCK_MEMBERS = 1 << 18
BLOCK_ROWS = 512

SET_COLUMNS = (
    "size bigint, signature binary, home bigint, members binary, keys array<bigint>"
)


def build_set_columns(
    sets: RaggedArray, members: RaggedArray, keys: RaggedArray
) -> dict[str, pa.Array | np.ndarray]:
    """Build the `SET_COLUMNS` for sets of hashes. `members` may omit hashes that occur in only one set."""
    checksums = np.column_stack(
        (
            sets.reduce(np.add),
            RaggedArray(mix(sets.values), sets.offsets).reduce(np.add),
        )
    )
    return {
        "size": sets.sizes,
        "signature": RaggedArray(
            checksums.ravel(), 2 * np.arange(len(checksums) + 1)
        ).to_binary(),
        "home": members.reduce(np.minimum).view(np.int64),
        "members": members.to_binary(),
        "keys": keys.to_lists(),
    }


def prefix_filter(
    sets: RaggedArray, sizes: np.ndarray, frequencies: np.ndarray, min_percent: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return each set's shared members and their rarest-first prefix. Both are empty if the set cannot match.

    `sizes` includes members that were omitted from `sets` because they occur in no other set.
    """
    is_shared = frequencies > 1
    min_overlap = -(-sizes * min_percent // 100)
    prefix_lengths = sets.count(is_shared) - min_overlap + 1
    keep_mask = is_shared & np.repeat(prefix_lengths > 0, sets.sizes)
    members = sets.where(keep_mask)
    # The sort is stable and members are ascending, so all sets use the same order: by frequency, then by hash.
    rarest_first = RaggedArray(
        members.values[np.lexsort((frequencies[keep_mask], members.owners))],
        members.offsets,
    )
    return members, rarest_first.where(
        concat_ranges(0, members.sizes) < np.repeat(prefix_lengths, members.sizes)
    )


def cluster_similar_sets(
    sets: DataFrame, min_percent: int, count_links: bool
) -> DataFrame:
    """Add `component`, the smallest id in the connected component, to materialized sets (`id` and `SET_COLUMNS`).

    Distinct sets must have distinct ids. Two sets are linked if their Jaccard similarity is at least `min_percent`
    percent; a set without keys is never linked.

    `count_links` also adds `n_links`, which requires multiplying every tile of a near-duplicate cluster. Otherwise,
    tiles within an already known component are skipped, making the cost roughly linear in the cluster size.
    """
    with releasing_shuffles(sets.sparkSession):
        distinct = materialize(
            sets.where(size("keys") > 0)
            .groupBy("signature")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                *(
                    first(name).alias(name)
                    for name in ("size", "home", "members", "keys")
                ),
            )
        )
        clustered_df = (_with_link_counts if count_links else _with_components)(
            distinct, min_percent
        )
        assignments = materialize(
            clustered_df.select(
                "signature", "component", *["n_links"] * count_links
            ).hint("rebalance")
        )
    joined_df = join_parent(
        sets.drop("home", "members", "keys"), assignments, "signature", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "id")).fillna(
        0, ["n_links"] * count_links
    )


def _with_link_counts(distinct: DataFrame, min_percent: int) -> DataFrame:
    forest = _compare_blocks(
        _assign_blocks(distinct), lambda key_blocks: key_blocks, min_percent
    )
    counts = forest.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    n_links = coalesce("n_others", lit(0)) + col("copies") - 1
    return (
        _join_components(distinct, forest)
        .join(counts, "id", "left")
        .withColumn("n_links", n_links)
    )


def _with_components(distinct: DataFrame, min_percent: int) -> DataFrame:
    """Add `component` in two passes: compare blocks with each key's lowest block, then compare across components.

    Variants of a text that fall below the threshold stay in separate components, and their shared keys would cause an
    all-pairs comparison. The second pass therefore uses prefix filtering to skip pairs that cannot match.
    """
    key_window = Window.partitionBy("key")

    def select_lowest_blocks(key_blocks: DataFrame) -> DataFrame:
        return key_blocks.withColumn("lowest", F.min("block").over(key_window)).where(
            "block = lowest"
        )

    def select_minority_blocks(key_blocks: DataFrame) -> DataFrame:
        """For each key, select the blocks with rows outside the most common component of its single-component blocks."""
        modal_component = mode("sole_home", deterministic=True).over(key_window)
        return key_blocks.withColumn("usual", modal_component).where(
            "(sole_home = usual) IS NOT TRUE"
        )

    blocks = _assign_blocks(distinct)
    forest = _compare_blocks(blocks, select_lowest_blocks, min_percent)
    labelled_df = _join_components(blocks, forest)
    postings = labelled_df.select(
        "id", "block", "component", explode("keys").alias("key")
    )
    unresolved_keys = materialize(
        postings.groupBy("key", "block")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .groupBy("key")
        .agg(expr("count(*) > 2 AND min(low) < max(high) AS open"))
        .where("open")
        .select("key")
        .hint("rebalance")
    )
    if unresolved_keys.isEmpty():
        return labelled_df
    unresolved_postings = join_parent(
        distinct.select("id", explode("keys").alias("key")),
        unresolved_keys,
        "key",
        "left_semi",
    )
    unresolved_sets = labelled_df.join(
        unresolved_postings.select("id").distinct(), "id"
    ).selectExpr("id", "signature", "size", "copies", "component AS home", "members")
    component_blocks = _assign_blocks(
        _with_prefix_keys(materialize(unresolved_sets), min_percent)
    )
    return _join_components(
        distinct,
        forest.unionByName(
            _compare_blocks(
                component_blocks, select_minority_blocks, min_percent, rarest_first=True
            )
        ),
    )


def _with_prefix_keys(df: DataFrame, min_percent: int) -> DataFrame:
    """Compute `members` and `keys` with `prefix_filter`, dropping rows that cannot match another row of `df`."""
    passthrough_columns = [name for name in df.columns if name != "members"]

    def add_prefix_keys(chunk: pa.Table, counts: KeyCounts) -> pa.Table:
        sets = _decode_members(chunk)
        members, keys = prefix_filter(
            sets, chunk["size"].to_numpy(), counts(sets.values), min_percent
        )
        columns = {name: chunk[name] for name in passthrough_columns} | {
            "members": members.to_binary(),
            "keys": keys.to_lists(),
        }
        return pa.table(columns).filter(keys.sizes > 0)

    schema = f"{df.select(*passthrough_columns).schema.toDDL()}, members binary, keys array<bigint>"
    chunks = Chunks(df, "id", "members")
    keyed_df = chunks.with_key_counts(
        lambda chunk: _decode_members(chunk).values, add_prefix_keys, schema
    )
    return materialize(keyed_df.hint("rebalance"))


def _decode_members(table: pa.Table) -> RaggedArray:
    raw = RaggedArray.of_bytes(table["members"])
    return RaggedArray(raw.values.view(np.uint64), raw.offsets // 8)


def _join_components(distinct: DataFrame, forest: DataFrame) -> DataFrame:
    components = smallest_reachable(forest.select("id", "root").where("id != root"))
    return distinct.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _assign_blocks(distinct: DataFrame) -> DataFrame:
    """Add `block` by hashing `home`. Oversized `home` groups are salted across several dedicated blocks."""
    weight = greatest(col("size"), lit(BLOCK_MEMBERS // BLOCK_ROWS))
    n_blocks = math.ceil((distinct.agg(F.sum(weight)).first()[0] or 1) / BLOCK_MEMBERS)
    skewed_groups = (
        distinct.groupBy("home")
        .agg(ceil(F.sum(weight) / BLOCK_MEMBERS).alias("n_own"))
        .where("n_own > 1")
    )
    salted_block = xxhash64("home", pmod(xxhash64("signature"), "n_own"))
    block = when(
        col("n_own").isNull(), pmod(xxhash64("home"), lit(n_blocks))
    ).otherwise(salted_block)
    joined_df = join_parent(
        distinct, materialize(skewed_groups.hint("rebalance")), "home", "left"
    )
    return joined_df.withColumn("block", block).drop("n_own")


def _compare_blocks(
    blocks: DataFrame,
    select_probes: Callable[[DataFrame], DataFrame],
    min_percent: int,
    rarest_first: bool = False,
) -> DataFrame:
    """Return the tile-local `root` and `n_links` (including duplicates) for each linked `id` in each tile.

    Each block is compared with itself. For each key, the blocks chosen by `select_probes` are compared with all other
    blocks with that key, unless set sizes rule out a match. For keys from `prefix_filter`, `rarest_first` tightens the
    bound by positional filtering: sets share no member before their first common key (Xiao, Wang, Lin and Yu, 2008).
    """
    max_overlap = (
        f"(size * {min_percent} + 99) div 100 + n_keys - 1 - pos"
        if rarest_first
        else "size"
    )
    max_match_size = f"{100 + min_percent} * ({max_overlap}) div {min_percent} - size"
    postings = blocks.withColumn("n_keys", size("keys")).selectExpr(
        "posexplode(keys) AS (pos, key)", "n_keys", "block", "size", "home"
    )
    key_blocks = postings.groupBy("key", "block").agg(
        F.min("size").alias("least"),
        F.max(expr(max_match_size)).alias("reach"),
        when(F.min("home") == F.max("home"), F.min("home")).alias("sole_home"),
    )
    is_candidate = expr(
        "count(*) OVER (PARTITION BY key) > 1 AND reach >= min(least) OVER (PARTITION BY key)"
    )
    key_blocks = materialize(
        key_blocks.withColumn("can_meet", is_candidate).where("can_meet")
    )
    other_blocks = key_blocks.selectExpr(
        "key", "block AS other", "least AS other_least", "reach AS other_reach"
    )
    requests = (
        select_probes(key_blocks)
        .join(other_blocks, "key")
        .where("block != other AND reach >= other_least AND other_reach >= least")
        .selectExpr("stack(2, block, other, other, block) AS (asked, other)", "key")
        .groupBy("asked", "other")
        .agg(collect_set("key").alias("keys"))
    )
    block_rows = blocks.select("block", "id", "size", "copies", "members", "keys")
    cogrouped = block_rows.groupBy("block").cogroup(requests.groupBy("asked"))

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _tile_forest(
            [deserialize_columns(side) for side in tile["side"].to_pylist()],
            min_percent,
        )

    tiles = cogrouped.applyInArrow(
        _build_tile_inputs, "low bigint, high bigint, side binary"
    )
    # Tiles are small on disk but expensive to multiply, so set the partition count to stop AQE coalescing them.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_tiles = tiles.repartition(n_partitions, "low", "high").groupBy(
        "low", "high"
    )
    return materialize(
        grouped_tiles.applyInArrow(
            multiply_tile, "id bigint, root bigint, n_links bigint"
        ).hint("rebalance")
    )


def _build_tile_inputs(block: pa.Table, requests: pa.Table) -> pa.Table:
    """Serialize a block's side of each tile: all rows for its self-comparison, otherwise rows with a requested key."""
    block_id = block["block"][0].as_py()
    members = _decode_members(block)
    keys = RaggedArray.of_lists(block["keys"])
    scalar_columns = [block[name].to_numpy() for name in ("id", "size", "copies")]
    key_order = np.argsort(keys.values)
    sorted_keys = keys.values[key_order]
    key_rows = keys.owners[key_order]

    rows_by_block = {block_id: np.arange(len(block))}
    for other_id, requested_keys in zip(
        requests["other"].to_pylist(), requests["keys"]
    ):
        starts, ends = (
            np.searchsorted(sorted_keys, requested_keys.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows_by_block[other_id] = np.unique(
            key_rows[concat_ranges(starts, ends - starts)]
        )
    return pa.table(
        {
            "low": [min(block_id, other_id) for other_id in rows_by_block],
            "high": [max(block_id, other_id) for other_id in rows_by_block],
            "side": [
                serialize_columns(
                    [*(column[rows] for column in scalar_columns), *members.take(rows)]
                )
                for rows in rows_by_block.values()
            ],
        }
    )


def _tile_forest(sides: list[list[np.ndarray]], min_percent: int) -> pa.Table:
    (_, left_sizes, _, *left), (_, right_sizes, _, *right) = sides[0], sides[-1]
    # Jaccard similarity >= p is equivalent to overlap >= p / (1 + p) * (left size + right size).
    threshold = min_percent * np.add.outer(left_sizes, right_sizes)
    is_linked = (100 + min_percent) * overlap_counts(
        RaggedArray(*left), RaggedArray(*right)
    ) >= threshold
    src, dst = np.nonzero(is_linked if len(sides) == 2 else np.triu(is_linked, 1))

    ids, _, copies = (np.concatenate([side[i] for side in sides]) for i in range(3))
    dst += len(ids) - len(right_sizes)
    n_links = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    forest = pa.table(
        {
            "id": ids,
            "root": ids[local_components(src, dst, len(ids))],
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)
