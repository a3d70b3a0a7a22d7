"""Attaching patient details to alerts.

Two semantics, one per feed:

* ``enrich_left``: a left equi-join; an id present k times in the dimension gives
  k rows, an unknown id one row with null details.
* ``enrich_first_match``: details of one patient row per id (both fields from the
  same row), so alerts are never multiplied.

The join strategy is Spark's: the dimension is broadcast when its estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run
time by adaptive execution), otherwise both sides are shuffled on the id, and adaptive
skew handling splits a hot patient's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATIENT_DETAILS = ("patient_name", "phone_number", "age", "admitted_ward", "address")


def dealt_anew(grouped: DataFrame) -> DataFrame:
    """``grouped``, an aggregate, spread anew over the partitions.

    Spark splits a hot key of a join only if both sides are shuffled for that join; an
    aggregate on the same key would be joined where it lies.
    """
    return grouped.hint("rebalance")


def enrich_left(alerts: DataFrame, patients: DataFrame, details: tuple[str, ...] = PATIENT_DETAILS) -> DataFrame:
    """Alerts left-joined to every patients row with an equal ``patient_id``."""
    return alerts.join(patients.select("patient_id", *details), "patient_id", "left")


def first_match_details(patients: DataFrame, details: tuple[str, ...] = ("patient_name", "address")) -> DataFrame:
    """One row per patient id: the details of one of its rows (the least, as a tuple).

    A grouped ``min`` over a struct aggregates map-side first, so a repeated id
    costs one row per task before the shuffle.
    """
    picked = patients.groupBy("patient_id").agg(F.min(F.struct(*details)).alias("_d"))
    return picked.select("patient_id", *[F.col("_d").getField(c).alias(c) for c in details])


def enrich_first_match(alerts: DataFrame, patients: DataFrame,
                       details: tuple[str, ...] = ("patient_name", "address")) -> DataFrame:
    """Alerts with the details of one matching patient row; no match gives nulls."""
    return alerts.join(dealt_anew(first_match_details(patients, details)), "patient_id", "left")
