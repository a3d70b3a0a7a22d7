"""Named queries over patient details and GeoJSON addresses: parsing, one-line
addresses, exact-size sampling, positional joins, CSV export and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import tables
from vitalstream.operators.addresses import consolidate, parse_features, unparsable_lines
from vitalstream.operators.history import non_null_counts
from vitalstream.operators.positions import dense_index, sample_exact, zip_by_position
from vitalstream.plans.common import table
from vitalstream.session import new_work_dir
from vitalstream.sinks.warehouse import PATIENTS_DDL, _schema, export_csv, read_csv

SEED = 42
PATIENT_COLUMNS = ["patient_id", "patient_name", "phone_number", "age", "admitted_ward", "address"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.ADDRESS_LINES)


def parse_address_features(spark: SparkSession, folder: str) -> DataFrame:
    """Number, street and postcode of every GeoJSON line that parses as an object."""
    return parse_features(_lines(spark, folder))


def unparsable_address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Empty or broken GeoJSON lines, for the report."""
    return unparsable_lines(_lines(spark, folder))


def consolidate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """``<number> <street>, <postcode>`` for each parsed feature."""
    return consolidate(parse_features(_lines(spark, folder)))


def _indexed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return dense_index(consolidate_addresses(spark, folder), [F.col("line_no")])


def sample_addresses_exact(spark: SparkSession, folder: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Exactly n consolidated addresses drawn with replacement (n defaults to the patient rows)."""
    if n is None:
        n = table(spark, folder, tables.PATIENTS).count()
    picked = sample_exact(_indexed_addresses(spark, folder), n, seed)
    return picked.select("sample_no", "line_no", "address")


def _patient_order() -> list:
    return [F.col(c).asc_nulls_last() for c in ["patient_id", "patient_name", "phone_number", "age", "admitted_ward"]]


def _drawn_addresses(spark: SparkSession, folder: str, positions: DataFrame, seed: int) -> DataFrame:
    """One address per position, drawn as ``sample_exact`` draws sample number = position."""
    addresses = _indexed_addresses(spark, folder)
    m = addresses.agg(F.count(F.lit(1)).alias("_m")).withColumn("_one", F.lit(1))
    draws = positions.select(F.col("position").alias("sample_no")).withColumn("_one", F.lit(1)).join(
        F.broadcast(m), "_one"
    )
    picked = draws.select("sample_no", F.pmod(F.xxhash64(F.lit(seed), F.col("sample_no")), F.col("_m")).alias("position"))
    return picked.join(addresses, "position").select(F.col("sample_no").alias("position"), "address")


def zip_details_addresses(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The k-th patient (by id, then details) gets the k-th sampled address."""
    patients = dense_index(table(spark, folder, tables.PATIENTS), _patient_order())
    drawn = _drawn_addresses(spark, folder, patients.select("position"), seed)
    return zip_by_position(patients.select("position", "patient_id", "patient_name"), drawn).select(
        "position", "patient_id", "patient_name", "address"
    )


def export_patient_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The patient table exported as headed CSV, read back from the files."""
    out = new_work_dir(spark, "patients-csv")
    export_csv(table(spark, folder, tables.PATIENTS).select(*PATIENT_COLUMNS), f"{out}/patients")
    return read_csv(spark, f"{out}/patients", _schema(PATIENTS_DDL))


def read_patient_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Patients written as CSV (quoted where needed, inner quotes doubled) and read back typed."""
    return export_patient_csv(spark, folder)


def patient_roster_build(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Patients with an address drawn per patient from the GeoJSON file, exported as headed CSV.

    The job also writes the unparsable-line report and the non-null summary of
    the roster next to the export; it returns the roster read back from the CSV.
    """
    out = new_work_dir(spark, "roster")
    patients = dense_index(table(spark, folder, tables.PATIENTS), _patient_order())
    drawn = _drawn_addresses(spark, folder, patients.select("position"), seed)
    roster = patients.drop("address").join(drawn, "position", "left").select(*PATIENT_COLUMNS)
    export_csv(roster, f"{out}/roster")
    unparsable_address_lines(spark, folder).write.parquet(f"{out}/unparsable_lines")
    back = read_csv(spark, f"{out}/roster", _schema(PATIENTS_DDL))
    non_null_counts(back).write.parquet(f"{out}/summary")
    return back
