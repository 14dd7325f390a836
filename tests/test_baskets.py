"""Counts of pairs in baskets against a plain count. All purchases are made up."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from spendstream.operators import baskets


@pytest.mark.parametrize("large,cell", [(64, 1_000_000), (5, 300), (5, 1_000_000), (1, 20)])
def test_pairs_are_counted_once_for_each_basket_and_user(spark, monkeypatch, large, cell):
    monkeypatch.setattr(baskets, "LARGE_BASKET", large)
    monkeypatch.setattr(baskets, "PAIRS_PER_CELL", cell)
    r = np.random.default_rng(3)
    rows = {(f"u{u}", d, f"p{p}") for u in range(30) for d in range(4) for p in r.integers(0, 50, 40 if u < 3 else r.integers(1, 5))}
    by_basket = defaultdict(set)
    for user, day, product in rows:
        by_basket[user, day].add(product)
    times, users = Counter(), defaultdict(set)
    for (user, _), products in by_basket.items():
        for pair in combinations(sorted(products), 2):
            times[pair] += 1
            users[pair].add(user)
    frame = spark.createDataFrame(sorted(rows), "user string, day int, product string")
    found = baskets.count_pairs(frame, "user", "day", "product").collect()
    assert sorted(map(tuple, found)) == sorted((*pair, n, len(users[pair])) for pair, n in times.items())


def test_pairs_of_large_baskets_are_not_shuffled(spark):
    frame = spark.range(2_000).selectExpr("'u' user", "1 day", "cast(id as string) product")
    counted = baskets.count_pairs(frame, "user", "day", "product")
    assert counted.count() == 2_000 * 1_999 // 2
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
