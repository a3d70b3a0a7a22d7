"""A patient with most of the rows is spread over several tasks when Spark joins by shuffling."""

import pytest
from pyspark.sql import functions as F

from vitalstream.operators.enrich import enrich_first_match, enrich_left
from vitalstream.operators.history import deviation_scores

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def shuffled(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _rows(spark):
    ids = spark.range(0, 60_000, 1, 8)
    patient = F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("patient_id")
    value = F.when(F.col("id") % 5 == 0, 1000.0).otherwise(F.rand(1)).alias("value")
    return ids.select(patient, value, F.sha2(F.col("id").cast("string"), 256).alias("note"))


JOINS = {
    "left": lambda rows, patients: enrich_left(rows, patients, ("patient_name",)),
    "first match": lambda rows, patients: enrich_first_match(rows, patients, ("patient_name",)),
    "deviation": lambda rows, patients: deviation_scores(rows, ["patient_id"], 0.0),
}


@pytest.mark.parametrize("join", JOINS)
def test_hot_patient_is_split(shuffled, join):
    patients = shuffled.range(0, 60_000, 1, 4).select(F.col("id").alias("patient_id"), F.lit("A").alias("patient_name"))
    joined = JOINS[join](_rows(shuffled), patients).select("patient_id", F.spark_partition_id().alias("task")).collect()
    tasks = [row.task for row in joined if row.patient_id == 1]
    assert len(tasks) == 40_000
    assert len(set(tasks)) > 1
