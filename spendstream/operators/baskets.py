"""Products bought together: pairs, counts of pairs, and the graph that baskets form.

Pairs are generated without one task per basket.

A basket (one user's distinct products on one day) with k products yields
k(k-1)/2 pairs. Generating them with a self-join on the basket key puts all
of a big basket's pairs in one task. Instead each basket's products are
hashed into b blocks, with b growing with the basket's size; a product is
copied once per block of its partner, and the join runs on
``(basket, block_a, block_b)``, so a big basket's pairs are spread over
b x b tasks. Small baskets use a single block and cost nothing extra.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.session import cut_lineage

# Products per block before a basket is split further, and the largest split.
BLOCK_SIZE = 256
MAX_BLOCKS = 64

# A buyer with a basket of more products is counted in cells (see ``count_pairs``), of about so many pairs each.
LARGE_BASKET = 64
PAIRS_PER_CELL = 1_000_000


def basket_pairs(items: DataFrame, basket: list[str], item: str) -> DataFrame:
    """Every unordered pair of distinct items within each basket.

    ``items`` holds distinct ``(basket..., item)`` rows. Output:
    ``basket..., item_a, item_b`` with ``item_a < item_b``, one row per
    basket and pair.
    """
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.least(F.lit(MAX_BLOCKS), F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(BLOCK_SIZE)))).cast("int")
    sized = items.join(sizes.withColumn("_b", blocks).drop("_n"), basket)
    sized = sized.withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_b")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    left = sized.select(*basket, F.col(item).alias("item_a"), F.col("_blk").alias("_ba"), every_block.alias("_bb"))
    right = sized.select(
        *[F.col(c).alias(f"_r_{c}") for c in basket],
        F.col(item).alias("item_b"),
        F.col("_blk").alias("_bb2"),
        every_block.alias("_ba2"),
    )
    cond = [F.col(c) == F.col(f"_r_{c}") for c in basket] + [
        F.col("_ba") == F.col("_ba2"),
        F.col("_bb") == F.col("_bb2"),
    ]
    joined = left.join(right, cond).where(F.col("item_a") < F.col("item_b"))
    return joined.select(*basket, "item_a", "item_b")


def basket_groups(items: DataFrame, basket: list[str], item: str) -> DataFrame:
    """The graph of items that share baskets, as ``group, node, weight`` for :func:`graphs.weighted_pagerank`.

    ``items`` holds distinct ``(basket..., item)`` rows. A basket is a group of
    its items, so the graph takes one row per item and basket, however many
    pairs there are. Baskets of two items are often alike: they become one
    group for each pair, weighted by their number.
    """
    items = cut_lineage(items)
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n"))
    # The ids are written before they are joined: counted anew, they could differ.
    larger = cut_lineage(sizes.where("_n > 2").select(*basket, F.monotonically_increasing_id().alias("group")))
    alike = basket_pairs(items.join(sizes.where("_n = 2"), basket, "left_semi"), basket, item)
    pairs = cut_lineage(
        alike.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("group", -1 - F.monotonically_increasing_id())
    )
    return items.join(larger, basket).select("group", F.col(item).alias("node"), F.lit(1.0).alias("weight")).unionByName(
        pairs.select("group", F.explode(F.array("item_a", "item_b")).alias("node"), "weight")
    )


def count_pairs(items: DataFrame, buyer: str, day: str, item: str) -> DataFrame:
    """Per pair of items in at least one basket: ``item_a, item_b, baskets, users``, with ``item_a < item_b``.

    ``items`` holds distinct ``(buyer, day, item)`` rows; a basket is what one
    buyer took on one day. Pairs from small baskets are shuffled and added up.
    Those from large baskets would outgrow the input by far, so they are never
    moved: items are hashed into blocks, each two blocks form a cell, and a
    cell receives the items of its blocks, basket by basket, and counts their
    pairs in memory. There are more cells the more pairs there are.
    """
    items = cut_lineage(items)
    sizes = items.groupBy(buyer, day).agg(F.count(F.lit(1)).alias("_n"))
    buyers = sizes.groupBy(buyer).agg(F.max("_n").alias("_most"), F.sum(F.col("_n") * (F.col("_n") - 1) / 2).alias("_pairs"))
    busy = buyers.where(F.col("_most") > LARGE_BASKET).select(buyer)
    per_buyer = basket_pairs(items.join(busy, buyer, "left_anti"), [buyer, day], item).groupBy("item_a", "item_b", buyer).agg(
        F.count(F.lit(1)).alias("_baskets")
    )
    small = per_buyer.groupBy("item_a", "item_b").agg(F.sum("_baskets").alias("baskets"), F.count(F.lit(1)).alias("users"))
    most, pairs = buyers.agg(F.max("_most"), F.sum("_pairs")).first()
    if (most or 0) <= LARGE_BASKET:
        return small

    blocks = ceil(sqrt(2 * pairs / PAIRS_PER_CELL))
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    cell = lambda a, b: (F.least(a, b) * blocks + F.greatest(a, b)).alias("_cell")
    parts = items.join(busy, buyer, "left_semi").groupBy(buyer, day, block(item).alias("_block")).agg(
        F.collect_list(item).alias("_items")
    )
    others = parts.select(buyer, day, F.col("_block").alias("_other"), F.col("_items").alias("_others"))
    large = parts.join(others, [buyer, day]).where("_block <= _other").select(
        cell(F.col("_block"), F.col("_other")), F.col(buyer).alias("_buyer"), "_items", "_others",
        (F.col("_block") == F.col("_other")).alias("_same"),
    )
    in_cells = small.select(cell(block("item_a"), block("item_b")), "*")
    schema = items.select(F.col(item).alias("item_a"), F.col(item).alias("item_b"), F.lit(0).cast("long").alias("baskets"), F.lit(0).cast("long").alias("users")).schema
    return in_cells.groupBy("_cell").cogroup(large.groupBy("_cell")).applyInArrow(_count_cell, schema)


def _count_cell(small: pa.Table, large: pa.Table) -> pa.Table:
    """Add the pairs of a cell's large baskets to those already counted."""
    lists = [large[c].combine_chunks() for c in ("_items", "_others")]
    texts = [pc.list_flatten(x) for x in lists] + [small[c].combine_chunks() for c in ("item_a", "item_b")]
    names = pc.unique(pa.chunked_array(texts))
    names = names.take(pc.sort_indices(names))
    items, others, item_a, item_b = (pc.index_in(x, value_set=names).to_numpy(zero_copy_only=False).astype(np.int64) for x in texts)
    n = len(names)
    starts = [np.cumsum(pc.list_value_length(x).to_numpy(zero_copy_only=False))[:-1] for x in lists]
    baskets = list(zip(np.split(items, starts[0]), np.split(others, starts[1]), large["_same"].to_pylist())) if len(large) else []

    def pairs(a: np.ndarray, b: np.ndarray, same: bool) -> np.ndarray:
        codes = np.minimum.outer(a, b) * n + np.maximum.outer(a, b)
        return codes[np.less.outer(a, b)] if same else codes.ravel()

    by_buyer: dict[str, list[int]] = {}
    for i, buyer in enumerate(large["_buyer"].to_pylist()):
        by_buyer.setdefault(buyer, []).append(i)
    counted = [(item_a * n + item_b, small["baskets"].to_numpy(), small["users"].to_numpy())]
    for rows in by_buyer.values():
        codes, times = np.unique(np.concatenate([pairs(*baskets[i]) for i in rows]), return_counts=True)
        counted.append((codes, times, np.ones_like(times)))
        if sum(len(c[0]) for c in counted[1:]) > PAIRS_PER_CELL:
            counted = [_add_up(counted)]
    codes, times, users = _add_up(counted)
    columns = [names.take(pa.array(codes // n)), names.take(pa.array(codes % n)), pa.array(times), pa.array(users)]
    return pa.table(columns, names=["item_a", "item_b", "baskets", "users"])


def _add_up(counted: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Baskets and users of equal pairs, summed."""
    codes, *counts = (np.concatenate(x) for x in zip(*counted))
    if len(codes) == 0:
        return codes, *counts
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], *(np.add.reduceat(c[order], first) for c in counts)
