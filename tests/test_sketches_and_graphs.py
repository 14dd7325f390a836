"""Approximate reports against exact answers, graph jobs against brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spendstream.operators.graphs import weighted_pagerank
from spendstream.plans import approx_reports as A
from spendstream.plans import graph_jobs as G
from spendstream.plans.sales_reports import co_purchased_products, priced
from spendstream.plans.tables import accepted_transactions, user_rows


def test_distinct_buyers_estimate_within_bounds(spark, tables_medium):
    est = A.distinct_buyers_daily_approx(spark, tables_medium).toPandas()
    rows = priced(spark, tables_medium)
    day = F.to_date(F.coalesce(F.col("ts"), F.col("timestamp")))
    exact = rows.groupBy(day.alias("day"), "category").agg(F.count_distinct("userId").alias("n")).toPandas()
    merged = est.merge(exact, on=["day", "category"], how="outer")
    assert len(merged) == len(est) == len(exact)
    small = merged[merged.n < 100]
    assert (small.buyers_estimate == small.n).all()
    assert ((merged.buyers_estimate - merged.n).abs() <= 0.05 * merged.n).all()


def _rank_ok(values: np.ndarray, v: float, q: float, eps: float) -> bool:
    """v's rank range (values below it, values at or below it) meets the allowed band.

    With ties a value covers a range of ranks; the band is met if the range
    overlaps it.
    """
    n = len(values)
    v32 = np.float32(v)
    below, at_or_below = int((values < v32).sum()), int((values <= v32).sum())
    return at_or_below >= (q - eps) * n and below <= (q + eps) * n and bool(np.isin(v32, values))


def test_price_quantiles_rank_error(spark, tables_medium):
    got = A.total_price_quantiles_approx(spark, tables_medium).toPandas()
    rows = priced(spark, tables_medium).where(F.col("totalPrice").isNotNull()).select("category", "totalPrice")
    data = rows.toPandas()
    for rec in got.itertuples():
        vals = data[data.category.isna()] if rec.category is None else data[data.category == rec.category]
        values = vals.totalPrice.to_numpy(dtype=np.float32)
        assert rec.n == len(values)
        for q, v in ((0.5, rec.p50), (0.9, rec.p90), (0.99, rec.p99)):
            assert _rank_ok(values, v, q, 0.01), (rec.category, q, v)


def test_heavy_hitters_exact_threshold(spark, tables_medium):
    got = A.heavy_hitter_products_approx(spark, tables_medium).toPandas()
    tx = accepted_transactions(spark, tables_medium).where(F.col("product_id").isNotNull())
    pdf = tx.select(F.to_date("timestamp").alias("day"), "product_id").toPandas()
    counts = pdf.groupby(["day", "product_id"]).size().rename("c").reset_index()
    totals = pdf.groupby("day").size().rename("t").reset_index()
    full = counts.merge(totals, on="day")
    must = full[full.c >= 0.01 * full.t]
    keys = set(zip(got.day, got.product_id))
    assert set(zip(must.day, must.product_id)) <= keys
    merged = got.merge(full, on=["day", "product_id"])
    assert (merged.c >= 0.005 * merged.t).all()
    assert ((merged.estimated_count - merged.c).abs() <= 0.001 * merged.t).all()
    assert (merged.day_rows == merged.t).all()


def test_message_lag_quantiles(spark, tables_medium):
    got = A.message_lag_quantiles_approx(spark, tables_medium).toPandas()
    tx = accepted_transactions(spark, tables_medium).where(F.col("time").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("time")) / 1e6
    pdf = tx.select("partition", delay.alias("d")).toPandas()
    for rec in got.itertuples():
        values = pdf[pdf.partition == rec.partition].d.to_numpy()
        assert rec.n == len(values)
        assert rec.max_delay == values.max()
        for q, v in ((0.5, rec.p50), (0.99, rec.p99), (0.999, rec.p999)):
            below, at_or_below = (values < v).sum(), (values <= v).sum()
            assert at_or_below >= (q - 0.001) * len(values) and below <= (q + 0.001) * len(values)


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_shared_email_groups_match_union_find(spark, tables_medium):
    got = G.shared_email_groups(spark, tables_medium).toPandas()
    rows = user_rows(spark, tables_medium).select("customer_id", "mail").toPandas()
    rows = rows[rows.customer_id.notna() & rows.mail.notna()]
    rows["m"] = rows.mail.str.strip().str.lower()
    rows = rows[rows.m != ""]
    uf = UnionFind()
    for _, grp in rows.groupby("m"):
        ids = sorted(set(grp.customer_id))
        for other in ids[1:]:
            uf.union(ids[0], other)
    comps = {}
    for node in list(uf.parent):
        comps.setdefault(uf.find(node), []).append(node)
    expected = {n: (min(m), len(m)) for m in comps.values() if len(m) > 1 for n in m}
    actual = {r.customer_id: (r.group_id, r.group_size) for r in got.itertuples()}
    assert actual == expected


def test_buyer_product_components_match_union_find(spark, tables_medium):
    got = G.buyer_product_components(spark, tables_medium).toPandas()
    tx = accepted_transactions(spark, tables_medium).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    pdf = tx.select("user_id", "product_id").distinct().toPandas()
    uf = UnionFind()
    for u, p in zip(pdf.user_id, pdf.product_id):
        uf.union(("u", u), ("p", p))
    members = {}
    for node in list(uf.parent):
        members.setdefault(uf.find(node), []).append(node)
    expected = {}
    for m in members.values():
        products = sorted(x[1] for x in m if x[0] == "p")
        users = [x[1] for x in m if x[0] == "u"]
        for u in users:
            expected[u] = (products[0], len(users), len(products))
    actual = {r.user_id: (r.component, r.component_users, r.component_products) for r in got.itertuples()}
    assert actual == expected


def test_pagerank_is_the_fixed_point(spark, tables_medium):
    got = G.product_copurchase_rank(spark, tables_medium).toPandas()
    pairs = co_purchased_products(spark, tables_medium).toPandas()
    nodes = sorted(set(pairs.product_a) | set(pairs.product_b))
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in zip(pairs.product_a, pairs.product_b, pairs.baskets):
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    transition = w / w.sum(axis=1, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * transition.T @ r
    ranks = pd.Series(got["rank"].to_numpy(), index=got.productId)
    assert len(ranks) == n
    assert abs(ranks.sum() - 1.0) < 1e-9
    for p, i in index.items():
        assert abs(ranks[p] - r[i]) < 1e-9


def test_pagerank_never_lists_the_links_of_a_large_group(spark):
    # 20,000 nodes in one group have 200 million links.
    groups = spark.range(20_000).select(F.lit(0).alias("group"), F.col("id").alias("node"), F.lit(1.0).alias("weight"))
    pair = spark.createDataFrame([(1, 0, 3.0), (1, 20_000, 3.0)], "group int, node long, weight double")
    ranks = {r.node: r["rank"] for r in weighted_pagerank(groups.union(pair)).collect()}
    n, hub, leaf, rest = 20_001, ranks[0], ranks[20_000], ranks[1]
    assert len(ranks) == n and abs(sum(ranks.values()) - 1) < 1e-9
    assert abs(leaf - (0.15 / n + 0.85 * hub * 3 / 20_002)) < 1e-11
    assert abs(rest - (0.15 / n + 0.85 * (hub / 20_002 + 19_998 * rest / 19_999))) < 1e-11
