"""The warehouse: three tables created if missing, bulk loads and streamed inserts.

Tables (Parquet, in a catalog database at a given location):

* ``patient_vitals`` (patient_id, six metrics, date_time)
* ``patients`` (patient_id, name, phone, age, ward, address)
* ``alerts`` (patient_id, alert_metric, value, threshold_range, alert_timestamp
  defaulting to the load time)

Bulk loads read a headed CSV dataset by position with ``FAILFAST``, so a row of
the wrong width or type fails the load, and append every row as is.

``LiveWarehouse`` keeps the first and the last of these tables where streams write too.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.times import wall_time
from vitalstream.operators.alerts import alert_records
from vitalstream.operators.history import dealt_by, usable
from vitalstream.operators.rules import bounded_broadcast
from vitalstream.sinks.batches import BatchTable

PATIENT_VITALS_DDL = (
    "patient_id BIGINT, heart_rate INT, systolic_bp INT, diastolic_bp INT, temperature DOUBLE, "
    "respiration_rate INT, spo2 DOUBLE, date_time TIMESTAMP_NTZ"
)
PATIENTS_DDL = (
    "patient_id BIGINT, patient_name STRING, phone_number STRING, age INT, admitted_ward INT, address STRING"
)
ALERTS_DDL = (
    "patient_id BIGINT, alert_metric STRING, value DOUBLE, threshold_range STRING, "
    "alert_timestamp TIMESTAMP_NTZ DEFAULT localtimestamp()"
)
TABLES = {"patient_vitals": PATIENT_VITALS_DDL, "patients": PATIENTS_DDL, "alerts": ALERTS_DDL}

# CSV options that keep text exactly: inner quotes doubled, blanks kept, null apart from empty text.
CSV_WRITE = {
    "header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Spark reads a quoted empty field and an unquoted one alike as null; reading quoted
# empty text as a marker first keeps empty text apart from null.
EMPTY_MARKER = "\u0001"
CSV_READ = {**CSV_WRITE, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turns the empty-text marker of a CSV read back into empty text."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)) for c in text})


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(re.sub(r"\s+DEFAULT\s+[^,]+", "", ddl))


class Warehouse:
    """A catalog database of the three tables at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database, self.location = spark, database, location.rstrip("/")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure_tables(self) -> None:
        """Creates the database and each table only if missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for table, ddl in TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet "
                f"LOCATION '{self.location}/{table}'"
            )

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def bulk_load_csv(self, path: str, table: str) -> None:
        """Appends a headed CSV dataset by position; a malformed row fails the load."""
        rows = self.spark.read.options(**CSV_READ).schema(_schema(TABLES[table])).csv(path)
        restore_empty_text(rows).write.insertInto(self.name(table))

    def load(self, df: DataFrame, table: str) -> None:
        """Appends a DataFrame by position."""
        df.write.insertInto(self.name(table))


def export_csv(df: DataFrame, path: str) -> None:
    """Writes a headed CSV dataset (one file per task) that ``bulk_load_csv`` reads back exactly."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return restore_empty_text(spark.read.options(**{**CSV_READ, "mode": "PERMISSIVE"}).schema(schema).csv(path))


class LiveWarehouse:
    """``patient_vitals`` and ``alerts`` in one set of tables that bulk loads and streams both write.

    Every load and every micro-batch is stored once, however often it is tried: a load is
    known by its name, a micro-batch by its id.  The tables are laid out by ``day``, so that
    a dashboard of a few days reads only those.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = {
            name: BatchTable(f"{self.root}/{name}", schema=_schema(f"{TABLES[name]}, day DATE"), partition_by=("day",))
            for name in ("patient_vitals", "alerts")
        }

    def insert(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Adds the rows of one micro-batch; ``rows`` has the table's columns."""
        schema = _schema(TABLES[table])
        time = schema.names[-1]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).withColumn("day", F.to_date(time))
        # Rows of a day go to few files; a large day is split over tasks.
        self.tables[table].write(rows.hint("rebalance", "day"), batch_id)

    def load(self, table: str, rows: DataFrame, name: str) -> None:
        """Adds a bulk load; loading under the same ``name`` again changes nothing."""
        self.insert(table, rows, -1 - (zlib.crc32(name.encode()) & 0x7FFFFFFF))  # micro-batches count from 0 up

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self.tables[name].read(spark).drop("batch_id")

    def dashboard(self, spark: SparkSession, rules: DataFrame) -> DataFrame:
        """(patient_id, metric, day, readings, mean_value, alerts): one row per patient, metric and day with a value or an alert.

        ``metric`` is the label of the device rule; stored alert labels match it in any case
        and with outer blanks, and others are kept without them.
        """
        labels = {r["column"]: r.label for r in rules.groupBy("column").agg(F.min("label").alias("label")).collect()}  # six at most
        labels = {column: labels.get(column, metric) for metric, column in DEVICE.fields}
        vitals = self.table(spark, "patient_vitals").select("patient_id", "day", *[usable(F.col(c)).alias(c) for c in labels])
        written = F.trim("alert_metric")
        metric = F.coalesce(*[F.when(F.lower(written) == label.lower(), F.lit(label)) for label in labels.values()], written)
        alerts = self.table(spark, "alerts").select("patient_id", "day", metric.alias("metric"), F.lit(1).alias("alert"))
        rows = dealt_by(vitals.unionByName(alerts, allowMissingColumns=True).where("patient_id is not null and day is not null"), "patient_id", "day")
        # A patient's day is one row of all values, and one for each metric with alerts.
        daily = rows.groupBy("patient_id", "day", "metric").agg(
            F.count("alert").alias("alerts"), *[F.struct(F.count(c).alias("readings"), F.avg(c).alias("mean_value")).alias(c) for c in labels])
        none = F.lit(0).cast("bigint")
        values = [F.struct(F.lit(label).alias("metric"), f"{c}.readings", f"{c}.mean_value", none.alias("alerts")) for c, label in labels.items()]
        named = F.struct("metric", none.alias("readings"), F.lit(None).cast("double").alias("mean_value"), "alerts")
        parts = daily.select("patient_id", "day", F.inline(F.array(*values, named))).where("readings > 0 or alerts > 0")
        return parts.groupBy("patient_id", "metric", "day").agg(
            F.sum("readings").alias("readings"), F.max("mean_value").alias("mean_value"), F.sum("alerts").alias("alerts"))


class WarehouseInserter:
    """``foreachBatch`` handler: readings with a patient id into ``patient_vitals``, alert records into ``alerts``.

    ``patient_vitals.date_time`` is the device wall time, as in the loaded history.
    ``alert_time`` is the alerts' time, by default when the broker received the message,
    in device wall time.
    """

    def __init__(self, rules: DataFrame, warehouse: LiveWarehouse, alert_time: Column | None = None):
        self.rules, self.warehouse = bounded_broadcast(rules), warehouse
        self.alert_time = wall_time(F.col("broker_ts")) if alert_time is None else alert_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, keep=("msg_partition", "msg_offset", "broker_ts")).persist()
        try:
            vitals = decoded.filter(F.col("patient_id").isNotNull())
            self.warehouse.insert("patient_vitals", vitals.withColumn("date_time", wall_time(F.col("date_time"))), batch_id)
            alerts = alert_records(decoded, self.rules, DEVICE, ["patient_id", "broker_ts"], broadcast_rules=False)
            self.warehouse.insert("alerts", alerts.withColumn("alert_timestamp", self.alert_time), batch_id)
        finally:
            decoded.unpersist()
