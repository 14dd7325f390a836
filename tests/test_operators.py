"""Operators on small made-up rows and on forced code paths."""

import datetime as dt

import numpy as np

from reference_check import compare
from spendstream.plans import sales_reports
from spendstream.operators import enrich
from spendstream.operators.joins import join_dimension
from spendstream.plans import enrichment_jobs as E
from spendstream.plans.tables import accepted_transactions, product_rows, user_rows


def test_salted_shuffle_join_equals_reference(spark, tables_medium):
    """With broadcasting disabled the joins shuffle and salt hot keys; results must not change."""
    tx = accepted_transactions(spark, tables_medium)
    users, products = user_rows(spark, tables_medium), product_rows(spark, tables_medium)
    joined = enrich.enrich_join(tx, users, products, max_broadcast_rows=0).select(*E.ENRICHED_COLUMNS)
    compare(joined, E.ENRICH_JOIN_SQL, tables_medium)
    looked_up = enrich.enrich_lookup(tx, users, products, max_broadcast_rows=0)
    compare(looked_up.select("partition", "offset", *E.ENRICHED_COLUMNS), E.ENRICH_LOOKUP_SQL, tables_medium)


def _rows(spark, totals, user="u1"):
    # Made-up enriched rows for one user, one second apart.
    start = dt.datetime(2026, 1, 1)
    data = [(0, i, start + dt.timedelta(seconds=i), user, float(v)) for i, v in enumerate(totals)]
    return spark.createDataFrame(data, "partition int, offset bigint, timestamp timestamp, userId string, totalPrice float")


def test_line_total_is_32_bit(spark):
    from pyspark.sql import functions as F

    from spendstream.functions.pricing import line_total

    row = spark.range(1).select(line_total(F.lit(6), F.lit(2.99).cast("float")).alias("t")).first()
    assert np.float32(row.t) == np.float32(6) * np.float32(2.99)


def _plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_sliding_windows_are_made_after_the_last_grouping(spark, tables_medium):
    plan = _plan(sales_reports.user_spend_sliding_24h(spark, tables_medium))
    assert "explode(sequence(" in plan and plan.index("explode(sequence(") < plan.index("Aggregate [")


def test_scores_price_the_purchases_once(spark, tables_medium, monkeypatch):
    written = []
    cut = sales_reports.cut_lineage
    monkeypatch.setattr(sales_reports, "cut_lineage", lambda rows: written.append(rows) or cut(rows))
    plan = sales_reports.rfm_scores(spark, tables_medium)._jdf.queryExecution().optimizedPlan().toString()
    assert len(written) == 1 and "product_id" not in plan


def test_facts_of_a_shuffled_join_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    facts = spark.range(600).selectExpr("id % 3 k", "id").mapInArrow(count, "k long, id long")
    dim = spark.range(3).selectExpr("id d", "id * 10 v")
    assert join_dimension(facts, dim, "k", "d", row_id=["id"], max_broadcast_rows=0).count() == 600
    assert computed.value == 600


def test_fields_are_converted_once(spark, tables_small):
    plan = accepted_transactions(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("gettimestamp" in step for step in plan.splitlines()) == 1
