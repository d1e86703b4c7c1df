"""Encoding and decoding of driving feed messages.

A message value is one JSON object with the members of a reading, or one CSV record of five fields,
``reading_id,event_time,vehicle_id,area_id,speed_kmh``. A field may be
enclosed in double quotes (inner quotes doubled); an empty field is null.

Decoding is strict and entirely JVM-side: one possessive regular expression
checks the record's shape (exactly five well-formed fields), ``from_csv``
splits it, and each field is validated against its own pattern before it is
cast, so no value is silently trimmed, rounded or coerced. Every message
gets a ``reason``: null when accepted, otherwise one of the REJECT_* codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.status_codec import member_texts, with_document
from roadpulse.functions.timecols import format_utc_iso, parse_utc_iso
from roadpulse.schemas import READING_FIELDS, SPEED

REJECT_MALFORMED = "malformed"
REJECT_MISSING_REQUIRED = "missing_required"
REJECT_NEGATIVE_SPEED = "negative_speed"

# One CSV field: quoted (with doubled inner quotes) or bare (no comma, quote or line break).
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"\r\n]*+)'
RECORD_PATTERN = "^" + ",".join([_FIELD] * len(READING_FIELDS)) + r"\z"
_CSV_SCHEMA = ", ".join(f"_f{i} STRING" for i in range(len(READING_FIELDS)))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_ID_TEXT = r"^-?[0-9]+\z"
# A plain decimal with up to two fraction digits; the cast checks that it fits decimal(7,2).
_SPEED_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _typed(texts: dict[str, Column]) -> dict[str, Column]:
    return {
        "reading_id": F.when(texts["reading_id"].rlike(_ID_TEXT),
                             texts["reading_id"].try_cast("long")),
        "event_time": parse_utc_iso(texts["event_time"]),
        "vehicle_id": texts["vehicle_id"],
        "area_id": texts["area_id"],
        "speed_kmh": F.when(texts["speed_kmh"].rlike(_SPEED_TEXT),
                            texts["speed_kmh"].try_cast(SPEED)),
    }


def _reason(shape_ok: Column, texts: dict[str, Column], typed: dict[str, Column]) -> Column:
    parses = (
        (texts["reading_id"].isNull() | typed["reading_id"].isNotNull())
        & (texts["event_time"].isNull() | typed["event_time"].isNotNull())
        & (texts["speed_kmh"].isNull() | typed["speed_kmh"].isNotNull())
    )
    missing = (texts["reading_id"].isNull() | texts["event_time"].isNull()
               | texts["vehicle_id"].isNull())
    return (F.when(~F.coalesce(shape_ok, F.lit(False)), F.lit(REJECT_MALFORMED))
            .when(~parses, F.lit(REJECT_MALFORMED))
            .when(missing, F.lit(REJECT_MISSING_REQUIRED))
            .when(typed["speed_kmh"] < 0, F.lit(REJECT_NEGATIVE_SPEED)))


def decode_messages(messages: DataFrame, value_col: str = "msg_value",
                    keep: tuple[str, ...] = ("msg_offset", "msg_key", "msg_value",
                                             "publish_time")) -> DataFrame:
    """Messages with their decoded reading fields and a ``reason`` column.

    ``reason`` is null for an accepted message, else the first failing
    check's code: the record's shape, then each field's syntax and calendar
    validity (``malformed``), then the required fields
    (``missing_required``), then the speed's sign (``negative_speed``).

    Decoding runs in three steps: split, type, classify. The split emits its
    result through a one-row generator, which filters on ``reason`` cannot be
    pushed below; such filters then work on the split fields instead of
    re-parsing the message for every reference, and stay small enough for
    whole-stage code generation. It works on batch and streaming DataFrames.
    """
    v = F.col(value_col)
    kept = [c for c in keep if c in messages.columns and c != value_col]
    if value_col in keep:
        kept.append(value_col)
    shape_ok = v.isNotNull() & (v != "") & v.rlike(RECORD_PATTERN)
    split = messages.select(
        *kept, F.inline(F.array(F.struct(
            shape_ok.alias("_shape_ok"),
            F.from_csv(v, _CSV_SCHEMA, _CSV_OPTIONS).alias("_parts")))))
    return _classified(split.select(*kept, "_shape_ok", *[
        F.nullif(F.col("_parts")[f"_f{i}"], F.lit("")).alias(f"_t_{n}")
        for i, n in enumerate(READING_FIELDS)]), kept)


def decode_json_messages(messages: DataFrame, value_col: str = "msg_value",
                         keep: tuple[str, ...] = ("msg_offset", "msg_key", "msg_value",
                                                  "publish_time")) -> DataFrame:
    """``decode_messages`` for messages that are one JSON object with a reading's members.

    Members pass the same checks as the fields of a CSV record. A number counts as the text
    written, a missing, null or empty member as null; other members are ignored.
    """
    kept = [c for c in keep if c in messages.columns]
    parsed = with_document(messages.select(*dict.fromkeys([*kept, value_col])), value_col)
    split = parsed.select(*kept, F.inline(F.array(F.struct(
        F.col("_doc").isNotNull().alias("_shape_ok"), member_texts(value_col).alias("_members")))))
    return _classified(split.select(*kept, "_shape_ok", *[
        F.nullif(F.try_element_at("_members", F.lit(n)), F.lit("")).alias(f"_t_{n}")
        for n in READING_FIELDS]), kept)


def _classified(texts: DataFrame, kept: list[str]) -> DataFrame:
    """Typed reading fields and the reason for rejection, from the fields' texts."""
    text_cols = {n: F.col(f"_t_{n}") for n in READING_FIELDS}
    typed = texts.select(
        *kept, "_shape_ok", *text_cols.values(),
        *[c.alias(n) for n, c in _typed(text_cols).items()])
    typed_cols = {n: F.col(n) for n in READING_FIELDS}
    return typed.select(
        *kept, *READING_FIELDS,
        _reason(F.col("_shape_ok"), text_cols, typed_cols).alias("reason"))


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Accepted messages as typed readings (the five reading fields)."""
    return decoded.where(F.col("reason").isNull()).select(*READING_FIELDS)


def csv_field(c) -> Column:
    """A text field for a CSV record: quoted (inner quotes doubled) only when needed."""
    t = _col(c)
    needs_quotes = t.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(t, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(t), F.lit(""))


def encode_reading() -> Column:
    """The CSV message value of a reading; ``decode_messages`` gives the reading back."""
    return F.concat_ws(
        ",",
        F.coalesce(F.col("reading_id").cast("string"), F.lit("")),
        F.coalesce(format_utc_iso("event_time"), F.lit("")),
        csv_field("vehicle_id"),
        csv_field("area_id"),
        F.coalesce(F.col("speed_kmh").cast(SPEED).cast("string"), F.lit("")),
    )


def encode_reading_json() -> Column:
    """A reading as one JSON object; null fields are left out, event_time is UTC text."""
    return F.to_json(F.struct(
        "reading_id", format_utc_iso("event_time").alias("event_time"), "vehicle_id", "area_id",
        F.col("speed_kmh").cast(SPEED).alias("speed_kmh")), {"ignoreNullFields": "true"})
