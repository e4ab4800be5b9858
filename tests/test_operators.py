"""Compare the generic operators with brute-force results, using both small-input and large-input query plans."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from functools import cache
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array

from tests.support.plans import count_scans, physical_plans, sum_shuffle_metric
from tests.support.tables import row_multiset
from tillroll.model import MONEY_TYPE
from tillroll.operators import dependencies
from tillroll.operators.components import connected_components
from tillroll.operators.dependencies import measure_key_dependencies
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.fuzzy import fuzzy_join
from tillroll.operators.itemsets import Baskets
from tillroll.operators.joins import join_parent
from tillroll.operators.merge import ID_BLOCK_BITS, prune_to_batch_keys, upsert
from tillroll.operators.profiling import money_histogram
from tillroll.operators.ranking import with_running_totals


def test_get_first_rows_preserves_nulls(frame):
    df = frame(
        [(1, 2, 1, "later day"), (1, 1, 9, None), (1, 1, 10, "later")],
        "id int, day int, n int, text string",
    )
    first_rows_df = get_first_rows(
        df.repartition(3), ["id"], ["n", "text"], ["day", "n"], n_rows=F.count("*")
    )
    assert row_multiset(first_rows_df) == {(1, 9, None, 3): 1}


def test_upsert_overwrites_update_columns_even_with_null(frame):
    schema = "id int, name string, country string"
    stored_df = frame([(1, "a", "x"), (2, "b", None), (3, "c", "x")], schema)
    updates_df = frame([(1, None, "y"), (2, "b", "y"), (4, None, None)], schema)
    assert sorted(row_multiset(upsert(stored_df, updates_df, "id", ["name"]))) == [
        (1, None, "x", "updated"),
        (2, "b", None, "unchanged"),
        (3, "c", "x", "unchanged"),
        (4, None, None, "inserted"),
    ]


def test_prunes_large_table_to_batch_key_ranges(spark, frame):
    stored_df = spark.range(-5_000_000, 5_000_000)
    matching_ids = {-4_000_000, 4_999_998, 4_999_999}
    retained_ids = {
        key
        for (key,) in prune_to_batch_keys(
            stored_df, frame(zip([*matching_ids, 7_000_000]), "id bigint"), "id"
        ).collect()
    }
    assert matching_ids <= retained_ids
    assert len(retained_ids) <= 2 * 2**ID_BLOCK_BITS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, large_plans, how):
    child_df = frame(
        [(i, [7, 8, None, i][i % 4]) for i in range(400)], "row_id int, key int"
    )
    parent_df = frame(
        [(key, str(key)) for key in [*range(1, 200, 2), 2**32 + 8]],
        "key bigint, name string",
    )
    assert row_multiset(join_parent(child_df, parent_df, "key", how)) == row_multiset(
        child_df.join(parent_df, "key", how)
    )


def test_running_totals_span_range_partitions(frame, either_plan):
    rng = Random(1)
    groups = {
        name: [rng.randint(-9, 9) for _ in range(size)]
        for name, size in {"a": 1, "b": 500, "c": 40}.items()
    }
    rows = [
        (name, -index, value)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = frame(rng.sample(rows, len(rows)), "name string, turn int, value int")
    totals_df = with_running_totals(df, [desc("turn")], ["name"], so_far=col("value"))
    assert row_multiset(totals_df, "name", "turn", "so_far") == Counter(
        (name, -index, total)
        for name, values in groups.items()
        for index, total in enumerate(accumulate(values))
    )


def test_connected_components_handles_long_chains_stars_and_cycles(frame, either_plan):
    nodes = Random(1).sample(range(-(2**40), 2**40), 404)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:403]
    singleton = nodes[403:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
        singleton * 2,
    ]
    components_df = connected_components(frame(edges, "one bigint, other bigint"))
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == sorted(
        map(sorted, (chain, star, cycle, singleton))
    )


def test_key_dependencies_match_hand_computed_values(frame, either_plan):
    amounts = [
        (1, "0.10"),
        (1, "0.10"),
        (1, "0.11"),
        (2, "0.10"),
        (2, None),
        (3, None),
        (None, "0.12"),
    ]
    rows = [(key, price and Decimal(price), "x") for key, price in amounts]
    df = frame(rows, f"id int, price {MONEY_TYPE}, text string")
    assert sorted(row_multiset(measure_key_dependencies(df, ["id"], df.columns))) == [
        ("id", "price", 4, 2, 1, 1, False),
        ("id", "text", 6, 3, 0, 0, True),
    ]


def test_key_dependencies_match_brute_force_on_skewed_keys(
    frame, either_plan, monkeypatch
):
    monkeypatch.setattr(dependencies, "MAX_GATHERED_ROWS", 20)
    rng, columns = Random(5), ["id", "text", "number"]
    texts = ["a", "A", "a ", "", None]
    numbers = [0, 1, 2, None]
    rows = [
        (int(rng.paretovariate(0.5)), rng.choice(texts), rng.choice(numbers))
        for _ in range(600)
    ]

    def compute_expected(key: int, column: int) -> tuple:
        pairs = Counter(
            (row[key], row[column])
            for row in rows
            if None not in (row[key], row[column])
        )
        groups = [
            [n for (k, _), n in pairs.items() if k == key_value]
            for key_value in {k for k, _ in pairs}
        ]
        n_violating_keys = sum(len(counts) > 1 for counts in groups)
        n_violating_rows = pairs.total() - sum(map(max, groups))
        return (
            columns[key],
            columns[column],
            pairs.total(),
            len(groups),
            n_violating_keys,
            n_violating_rows,
            n_violating_keys == 0,
        )

    result_df = measure_key_dependencies(
        frame(rows, "id bigint, text string, number int"), columns[:2], columns
    )
    assert row_multiset(result_df) == Counter(
        compute_expected(key, column)
        for key in range(2)
        for column in range(3)
        if key != column
    )


def test_key_dependencies_shuffle_rows_not_cells(spark, frame):
    columns = ["id", *(f"value_{i}" for i in range(12))]
    df = frame(
        [(i // 3, *[i] * 12) for i in range(3000)],
        ", ".join(f"{column} int" for column in columns),
    )
    plans = physical_plans(spark, lambda: measure_key_dependencies(df, ["id"], columns))
    assert sum_shuffle_metric(plans, "shuffleRecordsWritten") < 2 * 3000


def test_key_columns_share_scans_without_shuffle_amplification(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(dependencies, "MAX_GATHERED_ROWS", 100)
    line_ids = range(3000)
    rows = [
        (i, i // 2 if i < 700 else i, max(i // 3, 250), max(i // 5, 120), "web")
        for i in line_ids
    ]
    df = frame(rows, "line int, item int, buyer int, product int, channel string")
    plans = physical_plans(
        spark, lambda: measure_key_dependencies(df, df.columns, df.columns)
    )
    # One scan computes counts, two group the rows of non-skewed keys and two redistribute the hot keys.
    assert count_scans(plans)[df.inputFiles()[0]] == 5
    collect_list_plans = [plan for plan in plans if "collect_list" in plan.toString()]
    assert max(
        sum_shuffle_metric([plan], "shuffleRecordsWritten")
        for plan in collect_list_plans
    ) < 1.1 * len(line_ids)


def test_equal_values_in_different_key_columns_do_not_collide(
    frame, either_plan, monkeypatch
):
    duplicate_rows = [(1, "1", 1), (1, "01", 2), (None, "", 1), (None, None, None)] * 2
    df = frame(
        [*duplicate_rows, (8, None, None), (9, None, None)],
        "id int, text string, count int",
    )
    for hot_key_threshold in (1, 100):
        monkeypatch.setattr(dependencies, "MAX_GATHERED_ROWS", hot_key_threshold)
        assert sorted(
            row_multiset(measure_key_dependencies(df, df.columns, ["text", "count"]))
        ) == [
            ("count", "text", 6, 2, 1, 2, False),
            ("id", "count", 4, 1, 1, 2, False),
            ("id", "text", 4, 1, 1, 2, False),
            ("text", "count", 6, 3, 0, 0, True),
        ]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_unique_keys_satisfy_all_dependencies(frame, either_plan, n_rows):
    df = frame([(i, "x") for i in range(n_rows)], "id int, text string")
    assert list(row_multiset(measure_key_dependencies(df, ["id"], df.columns))) == [
        ("id", "text", n_rows, n_rows, 0, 0, True)
    ]


def test_narrow_key_range_of_large_export_prunes_stored_keys(spark):
    batch_df = spark.range(20_000_000).where("id BETWEEN 70 AND 90")
    assert prune_to_batch_keys(spark.range(5_000_000), batch_df, "id").count() == 21


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_join_matches_brute_force(frame, max_distance):
    rng = Random(max_distance)
    texts, known_texts = (
        {"".join(rng.choices("aé🧵", k=rng.randint(0, 8))) for _ in range(80)}
        for _ in range(2)
    )
    matches_df = fuzzy_join(
        frame(zip(texts), "text string"),
        frame(zip(known_texts), "known_text string"),
        [],
        max_distance,
    )
    distances = [
        (text, known_text, edit_distance(text, known_text))
        for text in texts
        for known_text in known_texts
    ]
    assert row_multiset(matches_df) == Counter(
        pair for pair in distances if pair[2] <= max_distance
    )


@pytest.mark.parametrize("listed_size", [1, 4, 256])
def test_frequent_itemsets_match_brute_force(frame, listed_size):
    rng = Random(1)
    baskets = [
        rng.choices(range(12), k=rng.choice([1, 2, 3, 4, 8])) for _ in range(40)
    ] + [list(range(12))]
    items_df = frame(
        [(i, item) for i, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    support = Counter(
        subset
        for items in baskets
        for size in range(1, 13)
        for subset in combinations(sorted(set(items)), size)
    )
    frequent = {
        subset for subset, count in support.items() if count >= 4 and len(subset) > 1
    }

    miner = Baskets.of(items_df, min_baskets=4, listed_size=listed_size)

    pairs = [
        (*pair, support[pair], support[pair[:1]], support[pair[1:]])
        for pair in frequent
        if len(pair) == 2
    ]
    assert row_multiset(miner.frequent_pairs()) == Counter(pairs)
    assert sorted(map(tuple, miner.frequent_sets().collect())) == sorted(
        (
            list(subset),
            support[subset],
            not any(set(subset) < set(other) for other in frequent),
        )
        for subset in frequent
    )


def test_oversized_basket_is_counted_without_pair_explosion(frame):
    oversized_basket = [(0, item) for item in range(200_000)]
    items_df = frame(
        [
            *oversized_basket,
            *(
                (1 + copy + item // 2 * 2, item)
                for _, item in oversized_basket
                for copy in range(2)
            ),
        ],
        "basket int, item int",
    )
    pairs_df = Baskets.of(items_df, min_baskets=3).frequent_pairs()
    assert row_multiset(
        pairs_df.groupBy(expr("item_b - item_a"), "n_both").count()
    ) == {(1, 3, 100_000): 1}


@pytest.mark.parametrize(
    ("prices", "bins"),
    [
        (
            ["0.00", "0.10", "0.29", "0.30"],
            [(0, 0.0, 0.1, 1), (1, 0.1, 0.2, 1), (2, 0.2, 0.3, 2)],
        ),
        (["7.00", "7.00"], [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)]),
    ],
)
def test_histogram_assigns_boundary_price_to_upper_bin(frame, prices, bins):
    histogram_df = money_histogram(
        frame(zip(map(Decimal, prices)), f"price {MONEY_TYPE}"), "price", len(bins)
    )
    assert sorted(row_multiset(histogram_df)) == bins
