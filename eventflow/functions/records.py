"""Broker record payloads: UTF-8 decoding and validation of tick JSON objects.

Decoding follows the JVM's UTF-8 decoder: each maximal ill-formed byte sequence becomes one
U+FFFD, so bytes 61 FF 62 read as 'a', U+FFFD, 'b'. Validation runs on Spark's VARIANT
type, which keeps a JSON value's own type: 7 is an integer, "7" a string, 7.0 a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a tick record is rejected, in the order the checks run.
REJECT_REASONS = ("null_value", "bad_utf8", "bad_json", "bad_uuid", "bad_value", "bad_ts",
                  "bad_action")

DEFAULT_ACTION = "click"
UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"
TS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?\\z"
JSON_SPACE = "[ \\t\\n\\r]*"
# Faults with one clear reading: an integer in quotes, and a date-time with the day first.
QUOTED_INTEGER = "^-?(0|[1-9][0-9]*)\\z"
DAY_FIRST = "^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\\z"


def decode_utf8(raw: Column) -> Column:
    """Bytes as UTF-8 text, malformed sequences replaced; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def _type_of(v: Column) -> Column:
    """The JSON type of a variant: BIGINT, STRING, DECIMAL(..), DOUBLE, BOOLEAN, VOID (JSON
    null), OBJECT<..>, ARRAY<..>; null when the field is absent."""
    return F.schema_of_variant(v)


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def tick_document(raw: Column) -> Column:
    """The JSON in a record as a variant; null if it is none."""
    return F.try_parse_json(raw.cast("string"))


def parse_tick_record(raw: Column, mend: bool = False, doc: Column | None = None) -> Column:
    """Struct of ``reason`` (null when valid, else the first failing check) and the tick
    fields ``uuid`` (lower case), ``value``, ``ts`` and ``action``. With ``mend``, a value in
    quotes is read as the integer it holds, and ``dd/MM/yyyy HH:mm:ss`` as a date-time.

    The checks look at the parsed JSON many times. ``doc`` can name a column that holds it (see
    ``tick_document``), so that a record is parsed once."""
    text = raw.cast("string")
    doc = tick_document(raw) if doc is None else doc
    one_object = (_type_of(doc).startswith("OBJECT<")
                  & text.rlike("^" + JSON_SPACE + "\\{")
                  & text.rlike("\\}" + JSON_SPACE + "\\z")
                  & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1))

    uuid_v = _field(doc, "uuid")
    uuid_t = _type_of(uuid_v)
    uuid_s = F.try_variant_get(uuid_v, "$", "string")
    uuid_missing = uuid_v.isNull() | (uuid_t == "VOID")
    uuid_ok = uuid_missing | ((uuid_t == "STRING") & uuid_s.rlike(UUID_PATTERN))

    value_v = _field(doc, "value")
    value_l = F.try_variant_get(value_v, "$", "bigint")
    value_t = _type_of(value_v)
    integer = value_t == "BIGINT"
    if mend:
        value_s = F.try_variant_get(value_v, "$", "string")
        quoted = (value_t == "STRING") & value_s.rlike(QUOTED_INTEGER)
        integer, value_l = integer | quoted, F.when(quoted, value_s.try_cast("bigint")).otherwise(value_l)
    value_ok = (integer
                & value_l.between(-(2 ** 31), 2 ** 31 - 1))

    ts_v = _field(doc, "ts")
    ts_s = F.try_variant_get(ts_v, "$", "string")
    if mend:
        ts_s = F.regexp_replace(ts_s, DAY_FIRST, "$3-$2-$1T$4")
    shaped = (_type_of(ts_v) == "STRING") & ts_s.rlike(TS_PATTERN)
    ts = F.when(shaped, ts_s.try_cast("timestamp_ntz"))
    ts_ok = ts.isNotNull()

    action_v = _field(doc, "action")
    action_t = _type_of(action_v)
    action_ok = action_v.isNull() | action_t.isin("VOID", "STRING")
    action = F.when(action_t == "STRING", F.try_variant_get(action_v, "$", "string")) \
        .otherwise(F.lit(DEFAULT_ACTION))

    reason = (F.when(raw.isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
              .when(~F.coalesce(one_object, F.lit(False)), F.lit("bad_json"))
              .when(~F.coalesce(uuid_ok, F.lit(False)), F.lit("bad_uuid"))
              .when(~F.coalesce(value_ok, F.lit(False)), F.lit("bad_value"))
              .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_ts"))
              .when(~F.coalesce(action_ok, F.lit(False)), F.lit("bad_action")))
    valid = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(valid & ~uuid_missing, F.lower(uuid_s)).alias("uuid"),
        F.when(valid, value_l.try_cast("int")).alias("value"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, action).alias("action"))
