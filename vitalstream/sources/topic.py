"""Topic sources and sinks: Kafka, or a folder of Parquet record files.

Records have the columns of a topic dump: ``topic``, ``msg_partition``,
``msg_offset``, ``broker_ts`` and ``value`` (plus optional ``headers``).  The
Kafka source maps its ``partition``, ``offset`` and ``timestamp`` to those names,
so every operator downstream sees one layout.  The folder transport serves
environments without a broker (and tests): a topic is a folder of Parquet files
of records, read as a file stream in arrival order.

Jobs take a ``FolderTopic`` or a ``KafkaTopic`` and treat both alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.sinks.batches import BatchTable
from vitalstream.streaming.runner import drain

HEADER_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

RECORD_WITH_HEADERS = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("headers", HEADER_TYPE)])


# Spark skips files that are this much older than the newest; its default is a week.
ANY_AGE = "36500d"


def read_folder_topic(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                      schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """A topic folder as a stream, from its first file, files of any age; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_folder_topic_batch(spark: SparkSession, path: str, glob: str | None = None,
                            schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    reader = spark.read.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                     max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of records in the topic-dump layout (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    raw = reader.load()
    return raw.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"), "value", "headers",
    )


def header(name: str) -> F.Column:
    """The text of the first header named ``name``, or null."""
    picked = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.get(picked, 0)["value"].cast("string")


def to_records(df: DataFrame, topic: str, batch_id: int, headers: dict[str, str] | None = None) -> DataFrame:
    """Rows with a ``value`` column as topic records of one batch.

    The folder transport has no broker to number records, so the batch id is the
    partition and ``monotonically_increasing_id`` (increasing within the batch)
    the offset; ``headers`` maps header names to columns carried along.
    """
    cols = [
        F.lit(topic).alias("topic"),
        F.lit(int(batch_id)).cast("int").alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("broker_ts"),
        F.col("value").cast("binary").alias("value"),
    ]
    if headers:
        cols.append(F.array(*[
            F.struct(F.lit(k).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
            for k, c in headers.items()
        ]).alias("headers"))
    return df.select(*cols)


def write_kafka_batch(df: DataFrame, servers: str, topic: str) -> None:
    """Publishes a batch of ``value`` rows (and ``headers``, if present) to Kafka, key-less."""
    cols = ["value"] + (["headers"] if "headers" in df.columns else [])
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


# Published batches that a reader of a folder topic takes at a time.
BATCHES_PER_TRIGGER = 64


class FolderTopic:
    """A topic kept in a folder.  A batch published again after a failure is stored once."""

    def __init__(self, path: str, name: str):
        self.name = name
        self.table = BatchTable(path, schema=RECORD_WITH_HEADERS)

    def publish(self, rows: DataFrame, batch_id: int, headers: dict[str, str] | None = None) -> DataFrame:
        """Publishes rows with a ``value`` column and returns the records that the topic holds for the batch."""
        records = to_records(rows, self.name, batch_id, headers)
        if not headers:
            records = records.withColumn("headers", F.lit(None).cast(HEADER_TYPE))
        self.table.write(records, batch_id)
        return self.table.read_batch(rows.sparkSession, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("batch_id")

    def for_each_batch(self, spark: SparkSession, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
        """Hands all records not yet seen by ``checkpoint`` to ``handler(records, batch_id)``, then returns."""

        def run(commits: DataFrame, batch_id: int) -> None:
            new = [r.committed_batch for r in commits.collect()]  # at most BATCHES_PER_TRIGGER rows
            handler(self.table.read(spark).where(F.col("batch_id").isin(new)).drop("batch_id"), batch_id)

        try:
            stream = self.table.commits_stream(spark, BATCHES_PER_TRIGGER)
        except AnalysisException:  # nothing has been published
            return
        drain(stream.writeStream.foreachBatch(run), checkpoint)


class KafkaTopic:
    """A topic on a Kafka broker (needs the Kafka connector).

    A batch published again after a failure stands in the topic twice; its headers tell
    consumers which records are the same.
    """

    def __init__(self, servers: str, name: str, max_offsets_per_trigger: int | None = None):
        self.servers, self.name, self.max_offsets = servers, name, max_offsets_per_trigger

    def publish(self, rows: DataFrame, batch_id: int, headers: dict[str, str] | None = None) -> DataFrame:
        """Publishes rows with a ``value`` column and returns them as records."""
        records = to_records(rows, self.name, batch_id, headers)
        write_kafka_batch(records, self.servers, self.name)
        return records

    def for_each_batch(self, spark: SparkSession, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
        """Hands all records not yet seen by ``checkpoint`` to ``handler(records, batch_id)``, then returns."""
        stream = read_kafka_topic(spark, self.servers, self.name, max_offsets_per_trigger=self.max_offsets)
        drain(stream.writeStream.foreachBatch(handler), checkpoint)
