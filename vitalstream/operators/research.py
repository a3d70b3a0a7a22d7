"""Readings for outside research, from which no patient can be recognised.

Identifiers become keyed digests, dates become seconds since the patient's first reading,
and age and ward are given only as far as enough patients share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.profiles import METRIC_COLUMNS
from vitalstream.functions.times import utc_instant
from vitalstream.operators.enrich import dealt_anew
from vitalstream.operators.history import cut_lineage

LEAST_PATIENTS = 10


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``text`` as lowercase hex.

    The key stands in the query plan, so plans and event logs of the job are as secret as the key.
    """
    if len(secret) > 64:
        raise ValueError("the secret has at most 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shared_attributes(patients: DataFrame, least: int = LEAST_PATIENTS) -> DataFrame:
    """``patients`` (one row each) with ``age_band`` and ``admitted_ward`` blanked until ``least`` patients share what is left.

    A patient keeps both if enough share the pair, else the band if enough of the others
    share it, else neither; if too few are left with neither, these are left out.
    """
    pair, band = ["age_band", "admitted_ward"], ["age_band"]

    def common(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(*keys, F.lit(True).alias(flag))

    known = patients.dropna(subset=pair)
    marked = patients.join(common(known, pair, "_pair"), pair, "left")
    marked = marked.join(common(marked.where("_pair is null").dropna(subset=band), band, "_band"), band, "left")
    # One row that says how many patients keep neither.
    rest = marked.where("_pair is null and _band is null").agg(F.count(F.lit(1)).alias("_rest")).withColumn("_one", F.lit(1))
    found = marked.withColumn("_one", F.lit(1)).join(F.broadcast(rest), "_one").where(F.coalesce("_pair", "_band", F.col("_rest") >= least))
    return found.withColumns({
        "age_band": F.when(F.coalesce("_pair", "_band"), F.col("age_band")),
        "admitted_ward": F.when(F.col("_pair"), F.col("admitted_ward")),
    }).select(*patients.columns)


def anonymous_readings(readings: DataFrame, patients: DataFrame, secret: bytes, least: int = LEAST_PATIENTS) -> DataFrame:
    """(subject_id, age_band, admitted_ward, seconds_in, six vitals): one row per reading of a patient who may be shown.

    Readings without a patient id are left out, repeated ones stay.  Of a repeated patient
    row the lowest age and ward count.  Rows are laid out by subject and time, since the
    order of a join would give away the order of the patient ids.
    """
    timed = readings.where("patient_id is not null").withColumn("_at", F.unix_micros(utc_instant(F.col("date_time"))))
    details = patients.groupBy("patient_id").agg((F.floor(F.min("age") / 10) * 10).cast("int").alias("age_band"), F.min("admitted_ward").alias("admitted_ward"))
    subjects = cut_lineage(timed.groupBy("patient_id").agg(F.min("_at").alias("_first")).join(details, "patient_id", "left"))
    shown = shared_attributes(subjects, least).withColumn("subject_id", keyed_digest(F.col("patient_id").cast("string"), secret))
    rows = timed.join(dealt_anew(shown), "patient_id").withColumn("seconds_in", F.floor((F.col("_at") - F.col("_first")) / 1_000_000))
    vitals = [c for c in readings.columns if c in METRIC_COLUMNS]
    out = rows.select("subject_id", "age_band", "admitted_ward", "seconds_in", *vitals)
    return out.repartitionByRange("subject_id", "seconds_in").sortWithinPartitions("subject_id", "seconds_in")
