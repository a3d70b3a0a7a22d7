"""Rounding of device readings as the devices report them.

Temperature and SpO2 round to two decimals, half to even on the scaled value
(``rint(x * 100) / 100``); whole-number metrics round the same way and are then
cut toward zero; SpO2 above 100 becomes 100.  Null stays null.  This is opt-in
and stays off the alert path, where capping SpO2 would hide a high breach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = ("heart_rate", "systolic_bp", "diastolic_bp", "respiration_rate")


def two_decimals(c: Column) -> Column:
    return F.rint(c.cast("double") * F.lit(100.0)) / F.lit(100.0)


def normalize_readings(df: DataFrame) -> DataFrame:
    spo2 = two_decimals(F.col("spo2"))
    return df.withColumns({
        **{c: two_decimals(F.col(c)).cast("int") for c in WHOLE},
        "temperature": two_decimals(F.col("temperature")),
        "spo2": F.when(spo2 > F.lit(100.0), F.lit(100.0)).otherwise(spo2),
    })
