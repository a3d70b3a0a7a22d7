"""Notification outbox delivery.

Alerts are first written to an outbox table with a stable ``alert_id``.  A
separate delivery run sends the outbox rows not yet recorded as delivered, one
publisher client per partition on the executors, and then records their ids.
Delivery is at least once: a crash between sending and recording resends those
alerts, keyed by ``alert_id`` so the receiver can drop repeats.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.sinks.batches import BatchTable


class FolderPublisher:
    """Writes each partition's messages as one JSON-lines file into a shared folder.

    It stands in for a notification service (SNS, e-mail, SMS) where none is
    reachable; a production publisher has the same ``publish``/``close`` methods.
    The folder may be local or any file system Arrow reaches (``hdfs://``, ``s3://``).
    """

    def __init__(self, folder: str):
        from pyarrow import fs

        uri = folder if "://" in folder else "file://" + os.path.abspath(folder[len("file:"):] if folder.startswith("file:") else folder)
        self.fs, self.folder = fs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.folder, recursive=True)
        self.path = f"{self.folder.rstrip('/')}/sent-{uuid.uuid4().hex}.jsonl"
        self.stream = None

    def publish(self, key: str, message: str) -> None:
        if self.stream is None:
            self.stream = self.fs.open_output_stream(self.path)
        self.stream.write((json.dumps({"key": key, "message": message}) + "\n").encode("utf-8"))

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


def folder_publisher(folder: str) -> Callable[[], FolderPublisher]:
    return lambda: FolderPublisher(folder)


def publish_partitions(rows: DataFrame, key: str, message: str, publisher_factory: Callable[[], object]) -> None:
    """Sends every row, one publisher per partition (no row passes through the driver)."""

    def send(partition: Iterable) -> None:
        publisher = publisher_factory()
        try:
            for row in partition:
                publisher.publish(row[key], row[message])
        finally:
            publisher.close()

    rows.select(key, message).foreachPartition(send)


def deliver(spark: SparkSession, outbox: DataFrame, delivered: BatchTable,
            publisher_factory: Callable[[], object], key: str = "alert_id", message: str = "message") -> int:
    """Sends outbox rows whose key is not yet delivered, then records them; returns the round number."""
    done = delivered.read(spark)
    round_no = done.select("batch_id").distinct().count() if done.columns else 0
    pending = outbox.join(done.select(key), key, "left_anti") if key in done.columns else outbox
    pending = pending.select(key, message).checkpoint()
    publish_partitions(pending, key, message, publisher_factory)
    delivered.write(pending.select(key, F.current_timestamp().alias("delivered_at")), round_no)
    return round_no
