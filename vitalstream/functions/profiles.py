"""The two feeds and their names.

A profile maps the wire name of each metric (the ``metric`` value of a threshold
rule) to the warehouse column that holds it.  The ward feed arrives as CSV files
in degrees Celsius; the device feed as JSON topic messages in degrees Fahrenheit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Warehouse names of the six vital signs, in table order.
METRIC_COLUMNS = ("heart_rate", "systolic_bp", "diastolic_bp", "temperature", "respiration_rate", "spo2")


@dataclass(frozen=True)
class Profile:
    rule_set: str
    # (wire metric name, warehouse column), in the feed's order
    fields: tuple[tuple[str, str], ...]

    @property
    def metrics(self) -> tuple[str, ...]:
        return tuple(m for m, _ in self.fields)

    def column_of(self, metric: str) -> str:
        return dict(self.fields)[metric]


# Ward CSV readings: metric names of the ward rules.
WARD = Profile(
    "ward",
    (
        ("heartBeat", "heart_rate"),
        ("systolicBP", "systolic_bp"),
        ("diastolicBP", "diastolic_bp"),
        ("temperature", "temperature"),
        ("respirationRate", "respiration_rate"),
        ("spO2", "spo2"),
    ),
)

# Device JSON readings: the JSON keys, which are also the device rules' metric names.
DEVICE = Profile(
    "device",
    (
        ("Heart Rate", "heart_rate"),
        ("Systolic BP", "systolic_bp"),
        ("Diastolic BP", "diastolic_bp"),
        ("Temperature", "temperature"),
        ("Respiration Rate", "respiration_rate"),
        ("SpO2", "spo2"),
    ),
)

PROFILES = {WARD.rule_set: WARD, DEVICE.rule_set: DEVICE}

# Canonical display labels of the device metrics, as the alert log writes them.
DEVICE_LABELS = ("Heart Rate", "Systolic BP", "Diastolic BP", "Temperature", "Respiration Rate", "SpO2")


def to_canonical(df: DataFrame, profile: Profile, id_name: str | None = None) -> DataFrame:
    """Renames a feed's wire columns to warehouse names (``id_name``: the wire patient id)."""
    mapping = {metric: column for metric, column in profile.fields if metric in df.columns}
    if id_name and id_name in df.columns:
        mapping[id_name] = "patient_id"
    return df.withColumnsRenamed(mapping)


def to_wire(df: DataFrame, profile: Profile, id_name: str | None = None) -> DataFrame:
    """The inverse of ``to_canonical``: warehouse names back to the feed's wire names."""
    mapping = {column: metric for metric, column in profile.fields if column in df.columns}
    if id_name and "patient_id" in df.columns:
        mapping["patient_id"] = id_name
    return df.withColumnsRenamed(mapping)
