"""Exact frequent itemset mining with joins and aggregations, for baskets of any size.

MLlib's FP-growth needs each basket in one row and every frequent item in one process. Here a basket has one
row per item, so a single basket can contain the whole catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillroll.operators.joins import join_parent
from tillroll.operators.reshape import union_all
from tillroll.runtime.scratch import materialize
from tillroll.runtime.session import run_concurrently

# Pairs are enumerated directly for baskets up to this size. Larger baskets are only probed for candidate pairs.
MAX_COLLECTED_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining itemsets with a minimum support count of `min_baskets`.

    `members` holds distinct (`basket`, `item`) rows, and `frequent_items` the `n_baskets` of each frequent `item`.
    """

    members: DataFrame
    frequent_items: DataFrame
    large_baskets: DataFrame | None
    min_baskets: int
    listed_size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        min_baskets: int,
        listed_size: int = MAX_COLLECTED_BASKET_SIZE,
    ) -> Baskets:
        """Build baskets from two id columns, basket and item. `listed_size` affects performance, never the result."""
        members = materialize(df.toDF("basket", "item").dropna().distinct())
        items = (
            members.groupBy("item")
            .agg(count("*").alias("n_baskets"))
            .where(f"n_baskets >= {min_baskets}")
        )
        large_baskets = (
            members.groupBy("basket")
            .agg(count("*").alias("basket_size"))
            .where(f"basket_size > {listed_size}")
        )
        items, large_baskets = run_concurrently(
            df.sparkSession, materialize, [items, large_baskets]
        )
        return cls(
            members,
            items,
            None if large_baskets.isEmpty() else large_baskets,
            min_baskets,
            listed_size,
        )

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair `item_a` < `item_b` with the support counts `n_both`, `n_a` and `n_b`."""
        counts = (
            self._pair_occurrences()
            .groupBy("rarer.item", "commoner.item")
            .agg(count("*"), F.max("rarer.n_baskets"), F.max("commoner.n_baskets"))
        )
        frequent = counts.toDF("one", "other", "n_both", "n_one", "n_other").where(
            f"n_both >= {self.min_baskets}"
        )
        return frequent.selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "n_both",
            "if(one < other, n_one, n_other) AS n_a",
            "if(one < other, n_other, n_one) AS n_b",
        )

    def frequent_sets(self) -> DataFrame:
        """Return each frequent itemset of two or more sorted `items`, with `n_baskets` and a `maximal` flag.

        Itemsets grow by one item per iteration, as in Eclat (Zaki, 2000): two frequent itemsets that differ only in
        their last item are combined in each basket that contains both. Ordering items by ascending support keeps
        these prefix groups small.
        """
        occurrences = self._pair_occurrences().selectExpr(
            "basket", "array(rarer.item) AS stem", "commoner.item AS tip"
        )
        levels = []
        while True:
            counts = occurrences.groupBy("stem", "tip").agg(
                count("*").alias("n_baskets")
            )
            frequent = materialize(counts.where(f"n_baskets >= {self.min_baskets}"))
            levels.append(
                frequent.selectExpr(
                    "sort_array(array_append(stem, tip)) AS items", "n_baskets"
                )
            )
            # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
            if frequent.count() < len(levels) + 2:
                return _with_maximal_flag(union_all(levels))
            frequent_occurrences = materialize(
                join_parent(occurrences, frequent, ["stem", "tip"])
            )
            occurrences = self._grown(frequent_occurrences, pairs=levels[0])

    def _grown(self, occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
        """Extend itemset occurrences by one item, pruning candidates whose last two items are not a frequent pair.

        Only a large basket can contain many itemsets with the same prefix (`stem`). Such groups are split into
        tiles that run in separate tasks.
        """
        group_keys = ["basket", "stem"]
        tiled = occurrences.withColumn("n_tiles", lit(1))
        if self.large_baskets is not None:
            tile_counts = (
                occurrences.groupBy(*group_keys)
                .agg(expr(f"count(*) div {self.listed_size} AS n_tiles"))
                .where("n_tiles > 1")
            )
            tiled = join_parent(
                occurrences, materialize(tile_counts), group_keys, "left"
            ).fillna(1, ["n_tiles"])
        extensions = tiled.selectExpr(
            *group_keys,
            "explode(sequence(0, n_tiles - 1)) AS tile",
            "tip AS next_tip",
            "n_baskets AS next_baskets",
        )
        candidates = (
            tiled.withColumn("tile", expr("pmod(xxhash64(tip), n_tiles)"))
            .join(extensions, [*group_keys, "tile"])
            .where(
                "n_baskets < next_baskets OR n_baskets = next_baskets AND tip < next_tip"
            )
            .withColumn("items", expr("sort_array(array(tip, next_tip))"))
        )
        return join_parent(
            candidates, pairs.select("items"), "items", "left_semi"
        ).selectExpr("basket", "array_append(stem, tip) AS stem", "next_tip AS tip")

    def _pair_occurrences(self) -> DataFrame:
        """Return (`basket`, `rarer`, `commoner`) for every occurrence of a frequent pair; may include other pairs."""
        members = join_parent(self.members, self.frequent_items, "item").select(
            "basket", "item", struct("n_baskets", "item").alias("member")
        )
        if self.large_baskets is None:
            return _generate_basket_pairs(members)
        small_basket_pairs = _generate_basket_pairs(
            join_parent(
                members,
                self.large_baskets,
                "basket",
                "left_anti",
                keys_from=self.members,
            )
        )
        large_basket_items = materialize(
            join_parent(members, self.large_baskets, "basket", keys_from=self.members)
        )
        candidates = (
            small_basket_pairs.drop("basket")
            .unionByName(self._pairs_of_large_baskets_alone(large_basket_items))
            .distinct()
        )
        large_basket_pairs = candidates.join(
            large_basket_items.selectExpr("basket", "member AS rarer"), "rarer"
        ).join(
            large_basket_items.selectExpr("basket", "member AS commoner"),
            ["basket", "commoner"],
            "left_semi",
        )
        return small_basket_pairs.unionByName(large_basket_pairs)

    def _pairs_of_large_baskets_alone(self, large_basket_items: DataFrame) -> DataFrame:
        """Return a superset of the pairs that reach minimum support in the large baskets alone.

        Such a pair shares at least `min_baskets` large baskets, so it still shares one after excluding each item's
        `min_baskets - 1` largest (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The largest baskets
        therefore generate no candidates, and the rest are split into tiles that run in separate tasks.
        """
        size_rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("basket_size"), "basket")
        )
        excluded = large_basket_items.withColumn("place", size_rank).where(
            f"place < {self.min_baskets}"
        )
        filtered = large_basket_items.join(
            excluded.select("basket", "item"), ["basket", "item"], "left_anti"
        ).withColumn("n_tiles", expr(f"basket_size div {self.listed_size}"))
        left = filtered.selectExpr(
            "basket", "pmod(xxhash64(item), n_tiles) AS tile", "member AS rarer"
        )
        right = filtered.selectExpr(
            "basket", "explode(sequence(0, n_tiles - 1)) AS tile", "member AS commoner"
        )
        return (
            left.join(right, ["basket", "tile"])
            .where("rarer < commoner")
            .select("rarer", "commoner")
        )


def _generate_basket_pairs(members: DataFrame) -> DataFrame:
    """Generate all item pairs in each basket. Baskets must be small enough to collect into one row."""
    baskets = members.groupBy("basket").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return baskets.selectExpr(
        "basket", "members", "posexplode(members) AS (index, rarer)"
    ).selectExpr(
        "basket",
        "rarer",
        "explode(slice(members, index + 2, size(members))) AS commoner",
    )


def _with_maximal_flag(itemsets: DataFrame) -> DataFrame:
    """Flag itemsets with no frequent superset as `maximal`.

    Every subset of a frequent itemset is frequent, so it is enough to check supersets with one more item.
    """
    subsets = itemsets.where("size(items) > 2").selectExpr(
        "explode(transform(items, item -> array_remove(items, item)))"
    )
    non_maximal = subsets.toDF("items").distinct().withColumn("maximal", lit(False))
    return itemsets.join(non_maximal, "items", "left").fillna(True, ["maximal"])
