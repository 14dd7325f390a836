"""Values at the edge of what messages and files may hold, with answers written by hand."""

from collections import Counter

from pyspark.sql import functions as F

from spendstream.functions import codecs
from spendstream.functions.text_keys import decimal_int32
from spendstream.operators.graphs import connected_components
from spendstream.operators.rankings import count_strictly_worse
from spendstream.plans.dimension_jobs import _CANONICAL_ID
from spendstream.plans.tables import accepted_transactions
from spendstream.schemas import ENVELOPE, USER_CSV
from spendstream.sources.dimension_files import read_csv_folder
from spendstream.sources.topics import kafka_options


def test_integer_text_keeps_long_padded_ids(spark):
    cases = {"0" * 38 + "42": 42, "\t7 ": 7, "-0012": -12, "2147483648": None, "9" * 60: None, "1.0": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", decimal_int32(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_quoted_csv_text(spark, tmp_path):
    (tmp_path / "users.csv").write_text('1,"a ""b"" c",x@example.com\n')
    row = read_csv_folder(spark, str(tmp_path), USER_CSV).first()
    assert row[1] == 'a "b" c'


def test_chain_longer_than_any_round_limit(spark):
    chain = spark.range(700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = connected_components(chain)
    assert labels.count() == 701
    assert [r.label for r in labels.select("label").distinct().collect()] == [0]


def test_missing_value_ranks_worst(spark):
    rows = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 5.0)], "id string, spend double")
    worse = count_strictly_worse(rows, "spend", "id", True, "worse").collect()
    assert {r.id: r.worse for r in worse} == {"a": 0, "b": 1, "c": 2}


def _topic(spark, *values):
    return spark.createDataFrame([(None, v.encode(), "transactions", 0, i, None) for i, v in enumerate(values)], ENVELOPE)


def test_numbers_keep_the_text_they_were_written_with(spark):
    numbers = ["1000.0", "7.50", "1" * 44, "12", "1e3", "-3"]
    rows = codecs.decode_transactions(_topic(spark, *[f'{{"id": "\\"user_id\\": 5", "user_id" : {n}}}' for n in numbers])).collect()
    assert [r.user_id for r in sorted(rows, key=lambda r: r.offset)] == numbers


def test_text_around_a_message_rejects_it(spark):
    good, message = ['{"id":"d"}', ' {"id":"d"} '], '{"id":"d"}'
    bad = [message + tail for tail in (" trailing", "]", ",1", message, "," + message, "] x", ",0] x")] + ["", "[]", "[" + message + "]"]
    topic = _topic(spark, *good, *bad)
    assert {r.offset for r in codecs.decode_transactions(topic).collect()} == {0, 1}
    assert {r.reason for r in codecs.quarantine_transactions(topic).collect()} == {"bad_json"}


def test_a_line_end_behind_a_time_rejects_the_message(spark):
    times = ["2026-01-07T18:02:11.431Z", "2026-01-07T18:02:11.431Z\\n", "2026-01-07T18:02:11.431Z\\u2028"]
    topic = _topic(spark, *[f'{{"time": "{t}"}}' for t in times])
    assert [r.offset for r in codecs.decode_transactions(topic).collect()] == [0]
    enriched = _topic(spark, *[f'{{"ts": "{t}"}}' for t in times])
    assert [r.offset for r in codecs.decode_enriched(enriched).collect()] == [0]
    assert {r.reason for r in codecs.quarantine_enriched(enriched).collect()} == {"bad_time"}


def test_a_line_end_behind_an_id_is_a_problem(spark):
    ids = spark.createDataFrame([("17",), ("17\n",), ("017",), ("17 ",)], "id string")
    assert [r.id for r in ids.where(F.col("id").rlike(_CANONICAL_ID)).collect()] == ["17"]


def test_encoded_purchases_decode_to_themselves(spark, tables_odd):
    rows = accepted_transactions(spark, tables_odd)
    position = ["partition", "offset"]
    messages = codecs.encode_transactions(rows, keep=position).withColumn("value", F.col("value").cast("binary"))
    fields = [*position, "time", "id", "user_id", "product_id", "amount"]
    again, before = (Counter(map(tuple, r.select(*fields).collect())) for r in (codecs.decode_transactions(messages), rows))
    assert again == before and before
    names = F.regexp_extract_all(F.col("value").cast("string"), F.lit(r'"(time|id|user_id|product_id|amount)":'), F.lit(1))
    assert [r.n for r in messages.select(names.alias("n")).limit(1).collect()] == [["time", "id", "user_id", "product_id", "amount"]]


def test_credentials_are_escaped():
    # Made-up credentials.
    options = kafka_options("broker:9092", "transactions", "us\\er", 'pa"ss\\')
    assert options["kafka.sasl.jaas.config"].endswith(r'required username="us\\er" password="pa\"ss\\";')
