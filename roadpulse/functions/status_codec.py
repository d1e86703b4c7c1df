"""Decoding of status payloads: loosely typed JSON documents sent by cars.

A payload is stored only when it is one complete JSON object. It is parsed
once into Spark's VARIANT type (a binary JSON encoding), and every attribute
is read from that value with path lookups, all inside the JVM.

Two details need care:

- The JSON parser stops after the first complete value, so a document with
  trailing text would pass. The payload is therefore parsed inside a
  two-element array whose second element is a sentinel string; a payload that
  is not exactly one value breaks the array or shifts the sentinel.
- VARIANT normalises numbers (``12.50`` becomes ``12.5``). Where the text of
  a number as written matters, all numbers are put in quotes before the
  members are read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL = "~roadpulse~end-of-payload~"

# Typed status attributes: name -> Spark type of the stored column.
STATUS_ATTRIBUTES = {
    "tire_fl": T.IntegerType(),
    "tire_fr": T.IntegerType(),
    "tire_rl": T.IntegerType(),
    "tire_rr": T.IntegerType(),
    "light_head": T.StringType(),
    "light_brake": T.StringType(),
    "light_turn": T.StringType(),
    "engine": T.StringType(),
    "brake_pad_pct": T.IntegerType(),
    "battery_v": T.DecimalType(5, 2),
    "fuel_pct": T.IntegerType(),
    "dtc": T.ArrayType(T.StringType()),
    "note": T.StringType(),
}

# Everything up to the next number of a JSON text, passing whole strings, and that number.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:' + _JSON_STRING + r'[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_variant(payload) -> Column:
    """The payload parsed inside ``[payload, SENTINEL]``; null when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(',"' + SENTINEL + '"]')))


def document(wrapped: Column) -> Column:
    """The payload's JSON object as VARIANT, or null when the payload is not one object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    complete = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(complete, first)


def with_document(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` plus ``_doc``: the payload's JSON object as VARIANT, or null.

    The payload is parsed exactly once per row: the wrapped parse is its own
    projection, and the document is emitted through a one-row generator so
    that filters on it (accepted / rejected) are not pushed below the parse
    and re-evaluated per reference.
    """
    # A member name given twice is still a complete object; its last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = df.columns
    wrapped = df.select(*cols, wrapped_variant(payload).alias("_wrapped"))
    return wrapped.select(*cols, F.inline(F.array(F.struct(
        document(F.col("_wrapped")).alias("_doc")))))


def reject_reason(payload, doc: Column) -> Column:
    """'empty' for a null or empty payload, 'malformed' for any other non-object, else null."""
    p = _col(payload)
    return (F.when(p.isNull() | (p == ""), F.lit("empty"))
            .when(doc.isNull(), F.lit("malformed")))


def members(doc: Column) -> Column:
    """The document's top-level members as ``map<string, variant>`` (JSON null kept)."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def member_texts(payload) -> Column:
    """``map<string,string>`` of a JSON object's own members, numbers as written.

    Strings are unquoted. Numbers inside arrays and nested objects come out in quotes.
    """
    quoted = F.regexp_replace(_col(payload), _NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, "map<string,string>")


def attribute_texts(payload, doc: Column) -> Column:
    """``map<string,string>`` of the document's non-null members as text.

    Strings are unquoted, numbers as written in the payload, arrays and
    objects compact JSON; members that are JSON null are left out.
    """
    texts = F.try_variant_get(doc, "$", "map<string,string>")
    merged = F.map_zip_with(
        texts, member_texts(payload),
        lambda k, text, raw: F.when(text.isNotNull() & raw.rlike(_NUMBER_TEXT), raw).otherwise(text))
    return F.map_filter(merged, lambda k, v: v.isNotNull())


def typed_attribute(doc: Column, name: str, spark_type: T.DataType) -> Column:
    """One status attribute read as its column type; null when missing or unreadable.

    Integers accept a JSON integer or a string holding one ("32") but not a
    fraction; decimals accept any number or numeric string that fits; text
    columns take the value's text unchanged; arrays keep payload order.
    """
    path = f"$.{name}"
    type_name = spark_type.simpleString()
    if isinstance(spark_type, T.IntegerType):
        text = F.try_variant_get(doc, path, "string")
        return F.when(text.rlike(_INTEGER_TEXT), F.try_variant_get(doc, path, type_name))
    if isinstance(spark_type, T.DecimalType):
        text = F.try_variant_get(doc, path, "string")
        return F.when(text.rlike(_NUMBER_TEXT), F.try_variant_get(doc, path, type_name))
    return F.try_variant_get(doc, path, type_name)


def typed_attributes(doc: Column) -> list[Column]:
    """All typed status attribute columns, in declared order."""
    return [typed_attribute(doc, n, t).alias(n) for n, t in STATUS_ATTRIBUTES.items()]
