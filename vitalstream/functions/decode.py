"""Decoding of device topic messages.

A message ``value`` is UTF-8 JSON with case-sensitive keys.  Whole-number fields
(``Patient ID``, heart rate, both blood pressures, respiration rate) decode only
from JSON integers; temperature and SpO2 from any JSON number, ``NaN`` included.
A field of the wrong type becomes null and leaves the others intact.  Null, empty
or unparsable payloads decode to a row of nulls.  Unknown keys are ignored.

The JSON is parsed once per row (``inline(array(from_json(...)))`` keeps the
optimizer from copying the parse into every filter that reads a field).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.functions.times import parse_device_time

# JSON key of each field, its warehouse column and its type.
DEVICE_JSON_FIELDS = (
    ("Patient ID", "patient_id", T.LongType()),
    ("Heart Rate", "heart_rate", T.IntegerType()),
    ("Systolic BP", "systolic_bp", T.IntegerType()),
    ("Diastolic BP", "diastolic_bp", T.IntegerType()),
    ("Temperature", "temperature", T.DoubleType()),
    ("Respiration Rate", "respiration_rate", T.IntegerType()),
    ("SpO2", "spo2", T.DoubleType()),
)
DATETIME_KEY = "Datetime"
CORRUPT_FIELD = "_corrupt_record"

TYPED_SCHEMA = T.StructType(
    [T.StructField(key, dtype) for key, _, dtype in DEVICE_JSON_FIELDS]
    + [T.StructField(DATETIME_KEY, T.StringType())]
)
# Every key as text, plus the unparsable record: tells absent, null and mistyped apart.
RAW_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for key, _, _ in DEVICE_JSON_FIELDS]
    + [T.StructField(DATETIME_KEY, T.StringType()), T.StructField(CORRUPT_FIELD, T.StringType())]
)

READING_COLUMNS = (
    "patient_id", "heart_rate", "systolic_bp", "diastolic_bp", "temperature",
    "respiration_rate", "spo2", "date_time",
)

REASON_CORRUPT = "corrupt"
REASON_NO_ID = "no_id"
REASON_TYPE = "type"


def single_json_value(text: Column) -> Column:
    """``text``, or null where other text or a second value follows a JSON object.

    The parser stops at the end of the first object.  As the only element of an array
    the text must be one value; that parse is needed only where something follows a
    closing brace.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.when(~text.rlike(r"\}\s*[^\s]") | alone, text)


def _payload(value: Column) -> Column:
    return single_json_value(value.cast("string"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                    with_text: bool = False) -> DataFrame:
    """Typed readings under warehouse names, one row per message.

    ``keep`` names message columns carried through (partition, offset, broker
    time...).  ``date_time`` is the UTC instant of the device time.  With
    ``with_text`` the raw ``Datetime`` text is kept as ``device_text``.
    """
    parsed = messages.select(
        *keep,
        F.inline(F.array(F.struct(F.from_json(_payload(F.col("value")), TYPED_SCHEMA).alias("j")))),
    )
    fields = [F.col("j").getField(key).alias(column) for key, column, _ in DEVICE_JSON_FIELDS]
    text = F.col("j").getField(DATETIME_KEY)
    out = parsed.select(*keep, *fields, parse_device_time(text).alias("date_time"), text.alias("device_text"))
    if not with_text:
        out = out.drop("device_text")
    return out


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Decoded readings plus ``reason``: why a message belongs in quarantine, else null.

    Reasons, first match wins: ``corrupt`` (null, empty or not a JSON object),
    ``no_id`` (no usable ``Patient ID``), ``type`` (a present key held a value of
    the wrong type; an explicit JSON null is not a type error).
    """
    payload = _payload(F.col("value"))
    parsed = messages.select(
        *keep,
        F.inline(F.array(F.struct(
            F.from_json(payload, TYPED_SCHEMA).alias("j"),
            F.from_json(payload, RAW_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_FIELD}).alias("r"),
            payload.rlike('"' + DATETIME_KEY + r'"\s*:\s*"').alias("datetime_is_text"),
        ))),
    )
    j, r = F.col("j"), F.col("r")
    corrupt = r.isNull() | r.getField(CORRUPT_FIELD).isNotNull()
    mistyped = [
        r.getField(key).isNotNull() & j.getField(key).isNull()
        for key, _, _ in DEVICE_JSON_FIELDS
    ]
    # Datetime is text: a number, boolean or object there is a type error too.
    mistyped.append(
        r.getField(DATETIME_KEY).isNotNull() & ~F.col("datetime_is_text")
    )
    any_mistyped = mistyped[0]
    for m in mistyped[1:]:
        any_mistyped = any_mistyped | m
    reason = (
        F.when(corrupt, F.lit(REASON_CORRUPT))
        .when(j.getField("Patient ID").isNull(), F.lit(REASON_NO_ID))
        .when(any_mistyped, F.lit(REASON_TYPE))
    )
    fields = [F.when(~corrupt, j.getField(key)).alias(column) for key, column, _ in DEVICE_JSON_FIELDS]
    text = F.when(~corrupt, j.getField(DATETIME_KEY))
    return parsed.select(
        *keep, *fields, parse_device_time(text).alias("date_time"), text.alias("device_text"), reason.alias("reason")
    )
