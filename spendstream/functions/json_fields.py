"""Column expressions that read one field of a JSON message leniently.

A message value is parsed once into a VARIANT; each field is then read with
its JSON type in hand, which is what the lenient rules need (a user id may
arrive as a JSON string or number, an amount as a string holding an integer or
as a number with a fraction). All of this stays inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse_with_length(value_text: Column) -> Column:
    """An array of the message and the length of its text as a VARIANT, or null when it is not valid JSON.

    The parser stops after the first value, so text behind a message would go
    unnoticed. Here it shows: the length is then missing or not the second element.
    """
    length = F.length(value_text).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), value_text, F.lit(","), length, F.lit("]")))


def only_value(parsed: Column, value_text: Column) -> Column:
    """The message in the result of :func:`parse_with_length`, or null if other text followed it."""
    alone = (F.try_variant_get(parsed, "$[1]", "int") == F.length(value_text)) & F.try_variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def field_type(variant: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for an explicit null, or null when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def is_absent_or_null(type_name: Column) -> Column:
    return type_name.isNull() | (type_name == "VOID")


def is_number(type_name: Column) -> Column:
    return type_name.rlike(_NUMBER_TYPE)


def field_text(variant: Column, t: Column, name: str, value_text: Column) -> Column:
    """A string field's text, or a number as the message writes it; null for anything else.

    A VARIANT keeps a number's value, not its digits (``7.50``, or more than 38 of
    them), so these come from the message's text. A quote inside a string is
    escaped there, so the pattern finds names of fields only.
    """
    path = f"$.{name}"
    written = F.regexp_extract(value_text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == F.try_variant_get(variant, path, "double")
    text = F.try_variant_get(variant, path, "string")
    return F.when(is_number(t) & (t != "BIGINT") & same, written).otherwise(text)


def text_field_ok(type_name: Column) -> Column:
    """A text field decodes from a JSON string, a number, or null/absence."""
    return is_absent_or_null(type_name) | (type_name == "STRING") | is_number(type_name)


def integer_text(text: Column) -> Column:
    """Text as a whole number, or null if it is none or has more than 38 digits.

    White space around it, a sign, and any number of leading zeros are allowed.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    digits = F.regexp_replace(trimmed, r"^([+-]?)0+(?=[0-9])", "$1")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("decimal(38,0)"))


def lenient_integer(
    variant: Column, t: Column, name: str, low: int, high: int, as_type: str = "int"
) -> tuple[Column, Column]:
    """Read an integer field the way a lenient JSON binder does.

    ``t`` is the field's JSON type (:func:`field_type`). Accepts a JSON
    integer, a number with a fraction (truncated toward zero: 6.7 gives 6) or
    a string holding an integer after trimming (``"6"`` gives 6). Returns
    ``(value, ok)``; ``ok`` is false when the field is present but cannot be
    read or falls outside ``[low, high]``.
    """
    path = f"$.{name}"
    as_double = F.try_variant_get(variant, path, "double")
    exact = as_double.try_cast("decimal(38,9)")
    truncated = F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact))
    text = F.try_variant_get(variant, path, "string")
    whole = (
        F.when(t.rlike(_INTEGER_TYPE), F.try_variant_get(variant, path, "decimal(38,0)"))
        .when(is_number(t), truncated.cast("decimal(38,0)"))
        .when((t == "STRING") & text.isNotNull(), integer_text(text))
    )
    # Nearly all messages hold a plain integer, which needs no decimals.
    plain = F.try_variant_get(variant, path, "bigint")
    value = F.when(t == "BIGINT", F.when(plain.between(low, high), plain.cast(as_type))).otherwise(
        F.when(whole.between(low, high), whole.cast(as_type))
    )
    ok = is_absent_or_null(t) | value.isNotNull()
    return value, ok


def timestamp_field(
    variant: Column, t: Column, name: str, layout_regex: str, pattern: str, parsed_length: int | None = None
) -> tuple[Column, Column]:
    """Read a timestamp written as text in one exact layout, as UTC.

    The text must match ``layout_regex``; its first ``parsed_length``
    characters (all of it by default) are parsed with ``pattern``. Returns
    ``(value, ok)``; ``ok`` is false when the field is present and is not a
    string in the layout, or names an impossible date.
    """
    text = F.try_variant_get(variant, f"$.{name}", "string")
    parsed_text = F.substring(text, 1, parsed_length) if parsed_length else text
    parsed = F.when((t == "STRING") & text.rlike(layout_regex), F.try_to_timestamp(parsed_text, F.lit(pattern)))
    ok = is_absent_or_null(t) | parsed.isNotNull()
    return parsed, ok


def float_field(variant: Column, t: Column, name: str) -> tuple[Column, Column]:
    """Read a 32-bit float; absent or null reads as 0.0.

    The number's decimal text is rounded straight to 32 bits (never through a
    64-bit double), as a JSON binder filling a ``float`` does.
    """
    text = F.try_variant_get(variant, f"$.{name}", "string")
    number_text = F.when(is_number(t), text).when(
        (t == "STRING") & F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        F.trim(text),
    )
    value = F.when(is_absent_or_null(t), F.lit(0.0).cast("float")).otherwise(number_text.try_cast("float"))
    ok = is_absent_or_null(t) | value.isNotNull()
    return value, ok


def unknown_fields(value_text: Column, allowed: list[str]) -> Column:
    """True when the object has a field outside ``allowed``."""
    keys = F.json_object_keys(value_text)
    allowed_array = F.array(*[F.lit(a) for a in allowed])
    return F.coalesce(F.size(F.array_except(keys, allowed_array)) > 0, F.lit(False))
