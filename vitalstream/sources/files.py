"""File readers: threshold rules and patients as CSV, GeoJSON as JSON lines.

CSV files are read with a declared schema and a header line; fields are bound by
position, inner quotes are doubled (``escape='"'``) and blanks are kept, so text
such as addresses with commas, quotes and leading-zero postcodes survives a
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.functions.profiles import Profile
from vitalstream.operators.rules import RULE_COLUMNS

RULES_CSV_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("normal_low_val", T.DoubleType()),
    T.StructField("normal_high_val", T.DoubleType()),
])

PATIENTS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()), T.StructField("patient_name", T.StringType()),
    T.StructField("phone_number", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("admitted_ward", T.IntegerType()), T.StructField("address", T.StringType()),
])

CSV_TEXT = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_rules_csv(spark: SparkSession, path: str, profile: Profile, labels: dict[str, str] | None = None) -> DataFrame:
    """A ``Metric,Normal_low_val,Normal_high_val`` CSV (with header) as rules of one feed.

    Rule ids follow the file order; labels default to the metric names.  The
    table is small and cached, as every micro-batch reads it.
    """
    rows = spark.read.options(**CSV_TEXT).schema(RULES_CSV_SCHEMA).csv(path)
    label = F.col("metric")
    for metric, text in (labels or {}).items():
        label = F.when(F.col("metric") == F.lit(metric), F.lit(text)).otherwise(label)
    numbered = rows.withColumn("rule_id", (F.monotonically_increasing_id() + 1).cast("int"))
    return numbered.select(
        "rule_id", F.lit(profile.rule_set).alias("rule_set"), "metric", label.alias("label"),
        "normal_low_val", "normal_high_val",
    ).cache()


def read_patients_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The patient CSV (with header) typed; ``columns`` keeps only the named ones."""
    from vitalstream.sinks.warehouse import EMPTY_MARKER, restore_empty_text

    df = restore_empty_text(spark.read.options(**CSV_TEXT, emptyValue=EMPTY_MARKER).schema(PATIENTS_SCHEMA).csv(path))
    return df.select(*columns) if columns else df


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A line-delimited JSON file as ``(line_no, line)``, numbered 1.. in file order.

    The file is read in parallel splits; a line's position comes from its split's
    start offset and its order within the split, turned into a dense index.
    """
    from vitalstream.operators.positions import dense_index

    text = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_seq"),
    )
    indexed = dense_index(text, [F.col("_file"), F.col("_start"), F.col("_seq")])
    return indexed.select((F.col("position") + 1).alias("line_no"), "line")


def inline_rule_rows(rules: dict[str, tuple[float, float]], profile: Profile) -> list[tuple]:
    """Rows of ``RULE_COLUMNS`` from ``{metric: (low, high)}``, in the given order."""
    return [
        (i + 1, profile.rule_set, metric, metric, float(low), float(high))
        for i, (metric, (low, high)) in enumerate(rules.items())
    ]


def inline_rules(spark: SparkSession, rules: dict[str, tuple[float, float]], profile: Profile) -> DataFrame:
    """A rule table from configuration, e.g. ``{"Heart Rate": (50, 100), ...}``."""
    schema = T.StructType([
        T.StructField("rule_id", T.IntegerType()), T.StructField("rule_set", T.StringType()),
        T.StructField("metric", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("normal_low_val", T.DoubleType()), T.StructField("normal_high_val", T.DoubleType()),
    ])
    return spark.createDataFrame(inline_rule_rows(rules, profile), schema).select(*RULE_COLUMNS)
