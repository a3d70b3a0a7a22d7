"""Line-delimited GeoJSON address features and one-line addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.functions.decode import single_json_value
from vitalstream.functions.text import one_line_address

CORRUPT_FIELD = "_corrupt_record"
FEATURE_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("number", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])


def _parsed(lines: DataFrame) -> DataFrame:
    parsed = lines.select(
        "line_no", "line",
        F.inline(F.array(F.struct(
            F.from_json(single_json_value(F.col("line")), FEATURE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_FIELD}).alias("f")))),
    )
    ok = F.col("f").isNotNull() & F.col(f"f.{CORRUPT_FIELD}").isNull()
    return parsed.withColumn("_ok", ok)


def parse_features(lines: DataFrame) -> DataFrame:
    """One row per line that parses as a JSON object: the properties number, street and
    postcode as text (a JSON number keeps its decimal text); missing gives null."""
    parsed = _parsed(lines).filter("_ok")
    return parsed.select(
        "line_no",
        F.col("f.properties.number").alias("number"),
        F.col("f.properties.street").alias("street"),
        F.col("f.properties.postcode").alias("postcode"),
    )


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are empty or not a JSON object, for the report."""
    return _parsed(lines).filter(~F.col("_ok")).select("line_no", "line")


def consolidate(features: DataFrame) -> DataFrame:
    """``<number> <street>, <postcode>`` per feature; missing parts as empty text."""
    return features.select("line_no", one_line_address(F.col("number"), F.col("street"), F.col("postcode")).alias("address"))
