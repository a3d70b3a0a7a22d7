"""Named streaming queries over the device topic.

The topic is read as a stream from its first record: here the folder of
topic-dump tables, limited to the ``device_messages`` dataset.  Every job writes
its sinks and checkpoint to a new folder under the session's shared folder and
returns what its sinks hold after the stream is drained.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalstream import tables
from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.times import utc_wall
from vitalstream.operators.alerts import alert_records
from vitalstream.operators.rules import bounded_broadcast
from vitalstream.session import new_work_dir
from vitalstream.sinks.batches import BatchTable
from vitalstream.sinks.outbox import deliver, folder_publisher
from vitalstream.sinks.warehouse import LiveWarehouse, WarehouseInserter
from vitalstream.sources.topic import read_folder_topic
from vitalstream.streaming import stateful
from vitalstream.streaming.cooldown import AlertCooldown
from vitalstream.streaming.device_monitor import DeviceMonitor, MonitorTables, batch_counts, run_monitor
from vitalstream.streaming.revisions import DailyVitals
from vitalstream.streaming.runner import drain, run_continuously, stop_when_idle
from vitalstream.plans.common import DEVICE_KEY, detected_at, device_rules, table

# Files of the topic taken per micro-batch: bounded batches however large the backlog.
FILES_PER_TRIGGER = 64
# Watermark delay of the windowed aggregate: devices send up to two days late and some
# clocks run hours ahead.  Later messages correct the windows already closed.
WINDOW_LATENESS = "3 days"

ALERT_LOG_COLUMNS = ["msg_partition", "msg_offset", "patient_id", "alert_metric", "value", "threshold_range",
                     "alert_timestamp"]


def device_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    # A pattern, since a plain path to one file is not accepted as a stream; it matches the
    # table as one file and as a folder of part files.
    path = f"{folder.rstrip('/')}/{tables.DEVICE_MESSAGES}.parque[t]"
    return read_folder_topic(spark, path, max_files_per_trigger=files_per_trigger)


def _monitor(spark: SparkSession, folder: str, out: MonitorTables, **kwargs) -> DeviceMonitor:
    return DeviceMonitor(spark, device_rules(spark, folder), lambda: table(spark, folder, tables.PATIENTS), out,
                         detected_at=detected_at(), **kwargs)


def _run(spark: SparkSession, folder: str, label: str, **kwargs) -> MonitorTables:
    out = MonitorTables(new_work_dir(spark, label))
    monitor = _monitor(spark, folder, out, **kwargs)
    query = run_monitor(device_stream(spark, folder), monitor)
    if not any(p.numInputRows for p in query.recentProgress):  # an empty topic gives tables without rows
        monitor(table(spark, folder, tables.DEVICE_MESSAGES).limit(0), 0)
    return out


def device_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive, quarantine, flags, alert log and outbox from the device stream; returns the alert log."""
    out = _run(spark, folder, "device-monitor")
    return out["alert_log"].read(spark).select(*ALERT_LOG_COLUMNS)


class _FailOnce:
    """Raises once, after the named sink of the named batch: a crash between two sinks."""

    def __init__(self, sink: str, batch_id: int):
        self.sink, self.batch_id, self.fired = sink, batch_id, False

    def __call__(self, sink: str, batch_id: int) -> None:
        if not self.fired and sink == self.sink and batch_id == self.batch_id:
            self.fired = True
            raise RuntimeError(f"stopped after sink {sink} of batch {batch_id}")


def device_monitor_restart(spark: SparkSession, folder: str, fail_after: str = "flagged") -> DataFrame:
    """Crashes the monitor between two sinks of its first batch, restarts it from the
    checkpoint and drains; returns the stored alert log, which loses and doubles nothing."""
    out = MonitorTables(new_work_dir(spark, "device-restart"))
    try:
        run_monitor(device_stream(spark, folder), _monitor(spark, folder, out, after_sink=_FailOnce(fail_after, 0)))
    except (StreamingQueryException, RuntimeError) as error:
        if "stopped after sink" not in str(error):
            raise
    run_monitor(device_stream(spark, folder), _monitor(spark, folder, out))
    return out["alert_log"].read(spark).select(*ALERT_LOG_COLUMNS)


def archive_device_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded reading appended to the CSV archive under the batch that carried it."""
    out = _run(spark, folder, "device-archive", sinks=("archive",))
    rows = out["archive"].read(spark)
    return rows.select("msg_partition", "msg_offset", "batch_id", "patient_id", "heart_rate", "systolic_bp",
                       "diastolic_bp", "temperature", "respiration_rate", "spo2", "date_time")


def append_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative alert log: the stored history followed by each batch's new alert records."""
    out = _run(spark, folder, "alert-log", sinks=("alert_log",))
    history = table(spark, folder, tables.ALERT_HISTORY)
    new = out["alert_log"].read(spark).select(
        "patient_id", "alert_metric", "value", "threshold_range", utc_wall(F.col("alert_timestamp")).alias("alert_timestamp")
    )
    return history.select(*new.columns).unionByName(new)


def fan_out_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch id, the rows the archive, the alert log and the outbox received from one decode."""
    out = _run(spark, folder, "fan-out", sinks=("archive", "alert_log", "outbox"))
    return batch_counts(spark, out)


def alert_outbox_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows with stable ids, delivered once; a second delivery run sends nothing new."""
    out = _run(spark, folder, "outbox", sinks=("outbox",))
    delivered = BatchTable(f"{out.root}/delivered")
    publisher = folder_publisher(f"{out.root}/sent")
    outbox = out["outbox"].read(spark).select("alert_id", "patient_id", "message")
    deliver(spark, outbox, delivered, publisher)
    deliver(spark, outbox, delivered, publisher)
    return outbox


def alert_cooldown_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that doctors are notified of: one per patient and metric in fifteen minutes, with the number held back before it."""
    job = AlertCooldown(spark, device_rules(spark, folder), table(spark, folder, tables.PATIENTS), new_work_dir(spark, "alert-cooldown"))
    job.run(device_stream(spark, folder))
    return job.sent().select("msg_partition", "msg_offset", "alert_metric", "patient_id", "value", "broker_ts", "held_back")


def stream_enrich_fresh_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records enriched with patient details re-read in every micro-batch."""
    out = _run(spark, folder, "fresh-patients", sinks=("enriched",), reload_patients=True)
    return out["enriched"].read(spark).select("msg_partition", "msg_offset", "alert_metric", "patient_id",
                                              "patient_name", "address", "batch_id")


def _insert_all(spark: SparkSession, folder: str, inserter: WarehouseInserter) -> None:
    drain(device_stream(spark, folder).writeStream.foreachBatch(inserter), f"{inserter.warehouse.root}/_checkpoint")


def warehouse_insert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch's readings and alert records inserted into the warehouse; returns the alerts rows."""
    warehouse = LiveWarehouse(new_work_dir(spark, "warehouse-stream"))
    _insert_all(spark, folder, WarehouseInserter(device_rules(spark, folder), warehouse, utc_wall(detected_at())))
    return warehouse.table(spark, "alerts").drop("day")


def live_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """History and streamed device data in one set of warehouse tables; returns the patient dashboard over both."""
    warehouse, rules = LiveWarehouse(new_work_dir(spark, "live-warehouse")), device_rules(spark, folder)
    warehouse.load("patient_vitals", table(spark, folder, tables.NIGHT_READINGS), "night readings")
    warehouse.load("alerts", table(spark, folder, tables.ALERT_HISTORY), "alert history")
    _insert_all(spark, folder, WarehouseInserter(rules, warehouse))
    path = f"{warehouse.root}/dashboard"
    warehouse.dashboard(spark, rules).write.parquet(path)
    return spark.read.parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a file sink has stored; a sink that never got a batch has no folder and no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _decoded_stream(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(device_stream(spark, folder), keep=(*DEVICE_KEY, "broker_ts"))


def continuous_device_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert check as a continuously running query, stopped once the topic is drained."""
    root = new_work_dir(spark, "continuous-alerts")
    rules = bounded_broadcast(device_rules(spark, folder))
    alerts = alert_records(_decoded_stream(spark, folder), rules, DEVICE, [*DEVICE_KEY, "patient_id"], detected_at(),
                           broadcast_rules=False).drop("rule_id")
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/alerts")
    stop_when_idle(run_continuously(writer, f"{root}/_checkpoint", interval="1 second"))
    return stored_rows(spark, f"{root}/alerts", alerts.schema).select(*ALERT_LOG_COLUMNS)


def windowed_vitals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute per-patient aggregates by device time, with a watermark on device time; late messages correct closed windows."""
    root, keep = new_work_dir(spark, "windowed-vitals"), (*DEVICE_KEY, "broker_ts")

    def windows(messages: DataFrame) -> DataFrame:
        return stateful.windowed_vitals(decode_messages(messages, keep=keep), WINDOW_LATENESS)

    stored = table(spark, folder, tables.DEVICE_MESSAGES)
    out = BatchTable(f"{root}/windows", schema=windows(stored).schema)
    return stateful.settled_windows(spark, windows, device_stream(spark, folder), stored, "5 minutes", out, f"{root}/_checkpoint", ["patient_id", "window_start"])


def daily_vitals_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's daily vitals as published when a date ended, and again for every day that late messages changed."""
    job = DailyVitals(spark, new_work_dir(spark, "daily-vitals"))
    job.take_in(device_stream(spark, folder))
    job.publish()
    return job.published()


def running_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running alert counts per patient and metric, updated every micro-batch."""
    root = new_work_dir(spark, "running-counts")
    rules = bounded_broadcast(device_rules(spark, folder))
    alerts = alert_records(_decoded_stream(spark, folder), rules, DEVICE, [*DEVICE_KEY, "patient_id", "date_time"],
                           detected_at(), broadcast_rules=False)
    counts = stateful.running_counts(alerts)
    out = BatchTable(f"{root}/counts", schema=counts.schema)
    stateful.drain_updates(counts, out, f"{root}/_checkpoint")
    return stateful.latest_rows(spark, out, ["patient_id", "alert_metric"])


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The device stream without producer retries (same bytes within ten minutes on the broker)."""
    root, stored = new_work_dir(spark, "stream-dedup"), table(spark, folder, tables.DEVICE_MESSAGES)
    out = BatchTable(f"{root}/copies", schema=stateful.payload_copies(stored).schema)
    copies = stateful.settled_windows(spark, stateful.payload_copies, device_stream(spark, folder), stored, "10 minutes", out, f"{root}/_checkpoint", ["payload", "window_start"])
    return stateful.first_copies(copies)
