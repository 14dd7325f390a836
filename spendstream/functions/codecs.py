"""Decoding and encoding whole topics of JSON messages.

Decoding classifies every message: accepted messages become typed rows, the
rest go to a quarantine with the first reason that applies. Encoding turns
rows back into envelopes exactly as the jobs' serializers write them (field
order, nulls written out, 32-bit floats as their shortest decimal text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstream.functions import json_fields as J
from spendstream.schemas import (
    ENVELOPE_COLUMNS,
    ENRICHED_FIELDS,
    ENRICHED_TEXT_FIELDS,
    ENRICHED_TIME_FORMAT,
    TOPIC_ENRICHED,
    TOPIC_LOYALTY,
    TOPIC_TRANSACTIONS,
    TRANSACTION_FIELDS,
    TRANSACTION_TIME_FORMAT,
)
from spendstream.sources.topics import distinct_messages

# Required text layouts: milliseconds always present, literal T, UTC marker, and nothing behind it (``$`` would let a line end pass).
TRANSACTION_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ENRICHED_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|\+0000)\z"

# Quarantine reasons, in the order they are tested.
REASONS = ["null_value", "bad_json", "unknown_field", "bad_amount", "bad_time", "bad_field"]

ENVELOPE_POSITION = ["partition", "offset", "timestamp"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]


def _value_text(value: Column) -> Column:
    """The value bytes as text; invalid UTF-8 becomes null (not JSON)."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _first_reason(null_value: Column, bad_json: Column, checks: list[tuple[str, Column]]) -> Column:
    expr = F.when(null_value, F.lit("null_value")).when(bad_json, F.lit("bad_json"))
    for reason, failed in checks:
        expr = expr.when(failed, F.lit(reason))
    return expr


def _parsed(topic: DataFrame, fields: list[str]) -> DataFrame:
    """Stage 1 and 2 of decoding: the value parsed once, then each field's JSON type.

    Keeping these as their own projections lets every later expression refer
    to them by name instead of re-deriving them, which keeps the generated
    code small.
    """
    text = _value_text(F.col("value"))
    staged = topic.select(*ENVELOPE_COLUMNS, text.alias("_text")).withColumn("_all", J.parse_with_length(F.col("_text")))
    staged = staged.withColumn("_v", J.only_value(F.col("_all"), F.col("_text"))).drop("_all")
    return staged.select(
        "*",
        J.is_object(F.col("_v")).alias("_is_object"),
        *[J.field_type(F.col("_v"), name).alias(f"_t_{name}") for name in fields],
        _once(),
    )


def _once() -> Column:
    """``_task``, which makes Spark compute the columns beside it once.

    The task id is non-deterministic, and Catalyst pushes no filter through a
    projection holding such a column. So the accept/reject filter (see
    ``accepted``) reads the columns computed there, where it would otherwise
    parse and convert the fields a second time.
    """
    return F.spark_partition_id().alias("_task")


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _field_text(name: str) -> Column:
    return J.field_text(F.col("_v"), _t(name), name, F.col("_text"))


def accepted(classified: DataFrame) -> DataFrame:
    """Messages without a rejection reason."""
    return classified.where(F.col("reason").isNull() & (F.col("_task") >= 0))


def rejected(classified: DataFrame) -> DataFrame:
    """Messages with a rejection reason."""
    return classified.where(F.col("reason").isNotNull() & (F.col("_task") >= 0))


def classify_transactions(topic: DataFrame) -> DataFrame:
    """Every transaction message with its decoded fields and a ``reason``.

    ``reason`` is null for accepted messages. Fields follow the lenient rules:
    ids from a JSON string (kept exactly) or a number (its text); ``amount``
    from an integer, a number with a fraction (truncated) or a string holding
    an integer, within 32 bits; ``time`` only in the layout
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``. An unknown field rejects the message.
    """
    v = F.col("_v")
    amount, amount_ok = J.lenient_integer(v, _t("amount"), "amount", J.INT32_MIN, J.INT32_MAX)
    time, time_ok = J.timestamp_field(v, _t("time"), "time", TRANSACTION_TIME_REGEX, TRANSACTION_TIME_FORMAT)
    ids_ok = F.lit(True)
    for name in ("id", "user_id", "product_id"):
        ids_ok = ids_ok & J.text_field_ok(_t(name))
    decoded = _parsed(topic, TRANSACTION_FIELDS).select(
        *ENVELOPE_COLUMNS,
        _once(),
        "_is_object",
        J.unknown_fields(F.col("_text"), TRANSACTION_FIELDS).alias("_unknown"),
        amount.alias("amount"),
        amount_ok.alias("_amount_ok"),
        time.alias("time"),
        time_ok.alias("_time_ok"),
        ids_ok.alias("_ids_ok"),
        *[_field_text(name).alias(name) for name in ("id", "user_id", "product_id")],
    )
    reason = _first_reason(
        F.col("value").isNull(),
        ~F.col("_is_object"),
        [
            ("unknown_field", F.col("_unknown")),
            ("bad_amount", ~F.col("_amount_ok")),
            ("bad_time", ~F.col("_time_ok")),
            ("bad_field", ~F.col("_ids_ok")),
        ],
    )
    return decoded.select(
        *ENVELOPE_COLUMNS, "_task", reason.alias("reason"), "time", "id", "user_id", "product_id", "amount"
    )


DECODED_TRANSACTION_COLUMNS = ENVELOPE_POSITION + ["time", "id", "user_id", "product_id", "amount"]


def decode_transactions(topic: DataFrame) -> DataFrame:
    """Accepted transaction messages as typed rows, one per (partition, offset)."""
    return distinct_messages(accepted(classify_transactions(topic)).select(*DECODED_TRANSACTION_COLUMNS))


def quarantine_transactions(topic: DataFrame) -> DataFrame:
    """Rejected transaction messages with position, value and reason."""
    return distinct_messages(rejected(classify_transactions(topic)).select(*QUARANTINE_COLUMNS))


def classify_enriched(topic: DataFrame) -> DataFrame:
    """Every enriched message with its decoded fields and a ``reason``.

    Text fields take a JSON string or a number's text; ``ts`` must be
    ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by ``Z`` or ``+0000`` (both UTC);
    prices are 32-bit floats and read as 0.0 when absent or null.
    """
    v = F.col("_v")
    amount, amount_ok = J.lenient_integer(v, _t("amount"), "amount", J.INT32_MIN, J.INT32_MAX)
    ts, ts_ok = J.timestamp_field(
        v, _t("ts"), "ts", ENRICHED_TIME_REGEX, "yyyy-MM-dd'T'HH:mm:ss.SSS", parsed_length=23
    )
    unit_price, unit_ok = J.float_field(v, _t("unitPrice"), "unitPrice")
    total_price, total_ok = J.float_field(v, _t("totalPrice"), "totalPrice")
    texts_ok = F.lit(True)
    for name in ENRICHED_TEXT_FIELDS:
        texts_ok = texts_ok & J.text_field_ok(_t(name))
    decoded = _parsed(topic, ENRICHED_FIELDS).select(
        *ENVELOPE_COLUMNS,
        _once(),
        "_is_object",
        J.unknown_fields(F.col("_text"), ENRICHED_FIELDS).alias("_unknown"),
        ts.alias("ts"),
        ts_ok.alias("_ts_ok"),
        *[_field_text(name).alias(name) for name in ENRICHED_TEXT_FIELDS],
        amount.alias("amount"),
        amount_ok.alias("_amount_ok"),
        unit_price.alias("unitPrice"),
        total_price.alias("totalPrice"),
        (texts_ok & unit_ok & total_ok).alias("_fields_ok"),
    )
    reason = _first_reason(
        F.col("value").isNull(),
        ~F.col("_is_object"),
        [
            ("unknown_field", F.col("_unknown")),
            ("bad_amount", ~F.col("_amount_ok")),
            ("bad_time", ~F.col("_ts_ok")),
            ("bad_field", ~F.col("_fields_ok")),
        ],
    )
    return decoded.select(*ENVELOPE_COLUMNS, "_task", reason.alias("reason"), *ENRICHED_FIELDS)


DECODED_ENRICHED_COLUMNS = ENVELOPE_POSITION + ENRICHED_FIELDS


def decode_enriched(topic: DataFrame) -> DataFrame:
    """Accepted enriched messages as typed rows, one per (partition, offset)."""
    return distinct_messages(accepted(classify_enriched(topic)).select(*DECODED_ENRICHED_COLUMNS))


def quarantine_enriched(topic: DataFrame) -> DataFrame:
    return distinct_messages(rejected(classify_enriched(topic)).select(*QUARANTINE_COLUMNS))


def decode_sql_transactions(topic: DataFrame, distinct: bool = True) -> DataFrame:
    """Transaction messages typed by the SQL script's table schema.

    Only JSON objects are read (null values and broken JSON are skipped);
    unknown fields are ignored. ``id`` and ``time`` keep their text (a
    number gives its text); ``user_id`` and ``product_id`` become 32-bit and
    ``amount`` 64-bit integers, null when missing or not representable. The
    message's position and time are kept for ordering.
    """
    v = F.col("_v")
    user_id, _ = J.lenient_integer(v, _t("user_id"), "user_id", J.INT32_MIN, J.INT32_MAX)
    product_id, _ = J.lenient_integer(v, _t("product_id"), "product_id", J.INT32_MIN, J.INT32_MAX)
    amount, _ = J.lenient_integer(v, _t("amount"), "amount", J.INT64_MIN, J.INT64_MAX, as_type="bigint")
    rows = _parsed(topic, TRANSACTION_FIELDS).where(F.col("_is_object") & (F.col("_task") >= 0)).select(
        *ENVELOPE_POSITION,
        F.when(J.text_field_ok(_t("id")), _field_text("id")).alias("id"),
        user_id.alias("user_id"),
        amount.alias("amount"),
        product_id.alias("product_id"),
        F.when(J.text_field_ok(_t("time")), _field_text("time")).alias("time"),
    )
    return distinct_messages(rows) if distinct else rows


# ---------------------------------------------------------------- encoding

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def enriched_time_text(ts: Column) -> Column:
    """Event time as the enriched serializer writes it: ``...SSS+0000`` in UTC."""
    return F.date_format(ts, ENRICHED_TIME_FORMAT)


def transaction_time_text(ts: Column) -> Column:
    """Event time as the transaction serializer writes it: ``...SSSZ`` literally."""
    return F.date_format(ts, TRANSACTION_TIME_FORMAT)


def _message(value: Column, topic: str, timestamp: Column) -> list[Column]:
    return [
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        timestamp.alias("timestamp"),
    ]


def encode_enriched(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enriched rows as ``enrichedTransactions`` messages.

    The JSON object has the fields in serializer order with nulls written out;
    floats are written as the shortest decimal that reads back to the same
    32-bit value. The key is null and the message time is the event time.
    ``keep`` names row columns carried alongside (such as the source position).
    """
    payload = F.struct(
        enriched_time_text(F.col("ts")).alias("ts"),
        *[F.col(c) for c in ENRICHED_FIELDS[1:]],
    )
    value = F.to_json(payload, _JSON_OPTIONS)
    return rows.select(*(keep or []), *_message(value, TOPIC_ENRICHED, F.col("ts")))


def encode_transactions(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Transaction rows as ``transactions`` messages, as the record serializer writes them.

    Ids are JSON strings, ``amount`` a JSON integer, ``time`` has a literal
    ``Z``. The message time is the event time, or the source message's time
    when the event time is missing.
    """
    payload = F.struct(
        transaction_time_text(F.col("time")).alias("time"),
        F.col("id"),
        F.col("user_id"),
        F.col("product_id"),
        F.col("amount"),
    )
    value = F.to_json(payload, _JSON_OPTIONS)
    stamp = F.coalesce(F.col("time"), F.col("timestamp"))
    return rows.select(*(keep or []), *_message(value, TOPIC_TRANSACTIONS, stamp))


def encode_loyalty(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Loyalty rows as ``loyaltyLevels`` messages stamped with processing time."""
    value = F.to_json(F.struct("user_id", "sum", "level"), _JSON_OPTIONS)
    return rows.select(*(keep or []), *_message(value, TOPIC_LOYALTY, F.current_timestamp()))
