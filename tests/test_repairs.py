"""Jobs that mend what late files and repeated messages did."""

from datetime import datetime

from spendstream.plans import enrichment_jobs, sql_script, topic_jobs


def _rows(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()))


def test_repaired_purchases_are_those_the_lookup_lost(spark, tables_odd):
    repaired = enrichment_jobs.repair_lost_enrichments(spark, tables_odd)
    lost = topic_jobs.lost_lookup_transactions(spark, tables_odd)
    expected = _rows(lost.selectExpr("partition", "offset", "greatest(user_arrival, product_arrival) at"), "partition", "offset", "at")
    assert expected and _rows(repaired, "partition", "offset", "available_at") == expected
    found = enrichment_jobs.enrich_lookup(spark, tables_odd).select("partition", "offset")
    joined = enrichment_jobs.enrich_join_rows(spark, tables_odd).select("partition", "offset").distinct()
    assert _rows(found.unionAll(repaired.select("partition", "offset")), "*") == _rows(joined, "*")


def test_sql_session_registers_and_counts_its_tables(spark, tables_odd):
    sizes = {r.answer: r.rows for r in sql_script.sql_session(spark, tables_odd).collect()}
    assert len(sizes) == 7
    assert sizes["transactions"] == spark.sql("select * from transactions").count()
    assert sizes["transactions of one user"] == spark.sql("select * from transactions where user_id = 1000").count()
