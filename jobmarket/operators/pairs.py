"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.partitions import repartition_by_key, num_partitions_for_rows
from jobmarket.operators.ranking import top_per_key
from jobmarket.sources.storage import checkpoint

MAX_SHORT_BASKET = 200
PAIRS_PER_TASK = 2_000_000


def frequent_pairs(
    basket_items: DataFrame, min_count: int, max_short_basket: int = MAX_SHORT_BASKET
) -> DataFrame:
    """Return ``(item_a, item_b, n, n_baskets)`` for pairs in at least ``min_count`` baskets.

    ``item_a`` is the smaller item, and ``n_baskets`` is the total basket count. ``basket_items``
    must hold distinct ``(basket, item)`` rows and is read several times.

    Infrequent items are pruned first. Pairs in short baskets are then counted map-side, at a
    bounded cost per row. Expanding a long basket into pairs is quadratic in its size, so long
    baskets are probed for the candidate pairs instead.
    """
    basket_sizes = checkpoint(
        basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    )
    size = F.col("size")
    n_items_and_pairs = F.when(size <= max_short_basket, size * (size + 1) / 2)
    n_baskets, n_expanded_rows = basket_sizes.agg(
        F.count("*"), F.sum(n_items_and_pairs)
    ).first()
    width = num_partitions_for_rows(
        basket_items.sparkSession, n_expanded_rows or 0, PAIRS_PER_TASK
    )
    long_baskets = broadcast_if_small(basket_sizes.where(size > max_short_basket))
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(F.col("count") >= min_count)
        .select("item")
    )
    basket_items = basket_items.join(broadcast_if_small(frequent_items), "item", "semi")

    counts = _count_in_short_baskets(
        basket_items.join(long_baskets, "basket", "anti"), width
    )
    if not long_baskets.isEmpty():
        long_basket_items = checkpoint(basket_items.join(long_baskets, "basket"))
        long_candidates = _generate_long_basket_candidates(
            long_basket_items, min_count, max_short_basket
        )
        candidates = checkpoint(
            _merge_pair_counts(counts, long_candidates.withColumn("n", F.lit(0)))
        )
        probes = plan_probes(candidates, long_basket_items, min_count, max_short_basket)
        matches = probes.join(long_basket_items, ["basket", "item"], "semi")
        counts = _merge_pair_counts(
            candidates, matches.select("item_a", "item_b", F.lit(1).alias("n"))
        )
    return counts.where(F.col("n") >= min_count).withColumn(
        "n_baskets", F.lit(n_baskets)
    )


def plan_probes(
    pairs: DataFrame, basket_items: DataFrame, min_count: int, block_size: int
) -> DataFrame:
    """For each pair, return the baskets of its rarer item and the other ``item`` to probe for.

    A pair is pruned if its partial count ``n`` cannot reach ``min_count`` even if every probe
    matches. A frequent item therefore adds no cost by itself, and when both items are frequent
    the baskets are hashed into blocks to avoid skew.
    """
    item_counts = broadcast_if_small(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    )
    for side in "ab":
        side_counts = item_counts.select("item", F.struct("baskets", "item")).toDF(
            f"item_{side}", side
        )
        pairs = pairs.join(side_counts, f"item_{side}")
    rarer = F.least("a", "b")
    other = F.greatest("a", "b")
    pair_blocks = pairs.where(F.col("n") + rarer["baskets"] >= min_count).select(
        "item_a",
        "item_b",
        other["item"].alias("item"),
        rarer["item"].alias("rarer"),
        F.explode(
            F.sequence(F.lit(0), F.ceil(rarer["baskets"] / block_size) - 1)
        ).alias("block"),
    )
    basket_blocks = basket_items.join(item_counts, "item").select(
        "basket",
        F.col("item").alias("rarer"),
        F.pmod(F.xxhash64("basket"), F.ceil(F.col("baskets") / block_size)).alias(
            "block"
        ),
    )
    join_keys = ["rarer", "block"]
    return (
        repartition_by_key(pair_blocks, *join_keys)
        .join(basket_blocks.hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _count_in_short_baskets(basket_items: DataFrame, width: int) -> DataFrame:
    """Count the item pairs in short baskets, using ``width`` partitions.

    A task holds every pair it generates, so ``width`` must scale with pairs rather than items.
    """
    by_basket = basket_items.repartition(width, "basket").groupBy("basket")
    baskets = by_basket.agg(F.sort_array(F.collect_list("item")).alias("items"))
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("place", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("n"))
    )


def _generate_long_basket_candidates(
    basket_items: DataFrame, min_count: int, block_size: int
) -> DataFrame:
    """Generate candidate pairs that may be frequent without occurring in any short basket.

    Such a pair occurs in at least ``min_count`` long baskets, so it still occurs in one after each
    item is removed from its ``min_count - 1`` longest (prefix filtering). That empties the few very
    large baskets. The rest are self-joined in blocks, so that no task processes a whole basket.
    """
    longest_per_item = top_per_key(
        basket_items, ["item"], [F.desc("size"), "basket"], min_count - 1
    )
    remaining_items = basket_items.join(longest_per_item, ["basket", "item"], "anti")
    n_blocks = F.ceil(F.col("size") / block_size)
    salted_items = remaining_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), n_blocks).alias("block"),
        F.col("item").alias("item_a"),
    )
    replicated_items = remaining_items.select(
        "basket",
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
        F.col("item").alias("item_b"),
    )
    join_keys = ["basket", "block"]
    pairs = repartition_by_key(salted_items, *join_keys).join(
        replicated_items.hint("merge"), join_keys
    )
    return pairs.where(F.col("item_a") < F.col("item_b")).select("item_a", "item_b")


def _merge_pair_counts(counts: DataFrame, other_counts: DataFrame) -> DataFrame:
    return (
        counts.unionByName(other_counts)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("n"))
    )
