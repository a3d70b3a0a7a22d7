"""Row positions without a global sort in one task: dense indexes, previews,
exact-size sampling with replacement, and joins by position.

A dense index 0..n-1 in a stated order is built from a range-partitioned sort:
each partition numbers its rows with ``row_number`` and adds the row count of
the partitions before it (a tiny table of per-partition counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``order`` (ties in any fixed order)."""
    # Sorting range-partitions the rows; the partition id then follows the order.
    # Checkpointed, so the numbering and the per-partition counts see one sort.
    ranged = df.sort(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(within) - F.lit(1))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def preview(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, no full sort)."""
    return df.orderBy(*order).limit(n)


def sample_exact(indexed: DataFrame, n: int, seed: int, position: str = "position") -> DataFrame:
    """Exactly ``n`` rows drawn with replacement from ``indexed`` (positions 0..m-1), numbered 0..n-1.

    Draw i picks position ``xxhash64(seed, i) mod m``: uniform and independent
    across draws, the same for the same seed.  The draws are a range of ``n``
    rows joined to the indexed rows on the position, so ``n`` may exceed ``m``.
    """
    spark = indexed.sparkSession
    m = indexed.agg(F.count(F.lit(1)).alias("m"))
    draws = spark.range(n).withColumnRenamed("id", "sample_no").withColumn("_one", F.lit(1))
    picked = draws.join(F.broadcast(m.withColumn("_one", F.lit(1))), "_one").select(
        "sample_no", F.pmod(F.xxhash64(F.lit(seed), F.col("sample_no")), F.col("m")).alias(position)
    )
    return picked.join(indexed, position)


def zip_by_position(left: DataFrame, right: DataFrame, position: str = "position") -> DataFrame:
    """Left join of two indexed tables on their positions."""
    return left.join(right, position, "left")
