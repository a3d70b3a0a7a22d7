"""Daily vitals per patient, published as days end and corrected when late messages come.

The stream only stores readings, laid out by the day they belong to.  Publishing looks up
which days gained readings since the last time and computes these anew; all other days
stay as published, however long the history grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import METRIC_COLUMNS
from vitalstream.functions.times import wall_time
from vitalstream.sinks.batches import BatchTable
from vitalstream.streaming.runner import drain

READINGS = ("patient_id bigint, heart_rate int, systolic_bp int, diastolic_bp int, temperature double, "
            "respiration_rate int, spo2 double, payload binary, published_on date, day date")
REVISIONS = "patient_id bigint, day date, published_on date, revision int, readings bigint, " + ", ".join(f"mean_{c} double" for c in METRIC_COLUMNS)
EPOCH = dt.date(1970, 1, 1)


class DailyVitals:
    """The stored readings and the published revisions under ``root``, fed by one stream.

    Days are those of device wall time.  A reading is published with the date on which the
    broker received it; one that arrives when that date is already published goes with the
    next date, so it is never lost.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        schema = spark.createDataFrame([], READINGS).schema
        self.readings = BatchTable(f"{self.root}/readings", schema=schema, partition_by=("day",))
        self.revisions = BatchTable(f"{self.root}/revisions", schema=spark.createDataFrame([], REVISIONS).schema)

    def published_through(self) -> dt.date | None:
        """The last date that is published; revisions are stored under its day number."""
        last = self.revisions.committed(self.spark).agg(F.max("batch_id")).first()[0]
        return None if last is None else EPOCH + dt.timedelta(days=last)

    def take_in(self, stream: DataFrame) -> None:
        """Stores the readings of every message not yet taken in; a restart goes on where the last run stopped."""
        last = self.published_through()
        received = F.to_date(wall_time(F.col("broker_ts")))
        published_on = received if last is None else F.greatest(received, F.lit(last + dt.timedelta(days=1)))

        def store(batch: DataFrame, batch_id: int) -> None:
            rows = decode_messages(batch, keep=("broker_ts", "value")).where("patient_id is not null and date_time is not null")
            found = rows.select("patient_id", *METRIC_COLUMNS, F.unhex(F.sha2("value", 256)).alias("payload"),
                                published_on.alias("published_on"), F.to_date(wall_time(F.col("date_time"))).alias("day"))
            self.readings.write(found.hint("rebalance", "day"), batch_id)

        drain(stream.writeStream.foreachBatch(store), f"{self.root}/_checkpoint")

    def publish(self, through: dt.date | None = None) -> None:
        """Publishes every date up to ``through`` that is not yet published, by default all that have readings.

        A date may be published once it has ended and its messages are taken in.  All
        revisions of one call are stored together or not at all.
        """
        last, stored = self.published_through(), self.readings.read(self.spark)
        new = stored if last is None else stored.where(F.col("published_on") > F.lit(last))
        if through is not None:
            new, stored = (rows.where(F.col("published_on") <= F.lit(through)) for rows in (new, stored))
        changed = new.groupBy("day").agg(F.max("published_on").alias("latest")).collect()  # at most one row per calendar day
        if not changed:
            return
        # Retries have equal bytes, so they belong to one patient and day; the first copy counts.
        same = ["patient_id", "day", "payload"]
        once = stored.where(F.col("day").isin([r.day for r in changed])).groupBy(*same).agg(
            F.min("published_on").alias("published_on"), *[F.first(c).alias(c) for c in METRIC_COLUMNS])
        numbers = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in METRIC_COLUMNS}
        sums = [f(x).alias(f"{name}_{c}") for c, x in numbers.items() for name, f in (("n", F.count), ("sum", F.sum))]
        gained = once.groupBy("patient_id", "day", "published_on").agg(F.count(F.lit(1)).alias("n"), *sums)
        so_far = Window.partitionBy("patient_id", "day").orderBy("published_on")  # one row per publishing date
        means = [F.try_divide(F.sum(f"sum_{c}").over(so_far), F.sum(f"n_{c}").over(so_far)).alias(f"mean_{c}") for c in METRIC_COLUMNS]
        revisions = gained.select("patient_id", "day", "published_on", F.row_number().over(so_far).alias("revision"), F.sum("n").over(so_far).alias("readings"), *means)
        fresh = revisions if last is None else revisions.where(F.col("published_on") > F.lit(last))
        self.revisions.write(fresh, (max(r.latest for r in changed) - EPOCH).days)

    def published(self) -> DataFrame:
        """Every revision of every patient and day."""
        return self.revisions.read(self.spark).drop("batch_id")

    def current(self) -> DataFrame:
        """The latest revision of each patient and day."""
        rows = self.published()
        rest = [c for c in rows.columns if c not in ("patient_id", "day")]
        return rows.groupBy("patient_id", "day").agg(F.max_by(F.struct(*rest), "revision").alias("_r")).select("patient_id", "day", "_r.*")
