"""Text built from columns: range labels, notification texts and addresses.

Templates, with ``\\n`` a newline:

* ward notification: ``Alert Details -\\nAlert Message:{alert_message}\\nPatient Name:{patient_name}\\n``
  ``Admitted Ward:{admitted_ward}\\nAge:{age}\\nBP:{systolic_bp}/{diastolic_bp}\\nHeart Beat:{heart_rate}``
* device notification: ``Alert:\\nPatient: {name},\\nAddress: {address},\\n{label} is abnormal.\\n``
  ``Current value: {value, two decimals}\\nMust be in: ({low}, {high})``
* range label: ``({low}-{high})``; whole bounds print without ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def shortest_number(x: Column) -> Column:
    """Shortest decimal text of a number, with a ``.0`` ending dropped: 101.0 -> 101, 94.5 -> 94.5."""
    return F.regexp_replace(x.cast("double").cast("string"), r"\.0$", "")


def range_label(low: Column, high: Column) -> Column:
    """The alert log's range text, e.g. ``(50-100)`` or ``(94.5-101)``."""
    return F.concat(F.lit("("), shortest_number(low), F.lit("-"), shortest_number(high), F.lit(")"))


def directional_message(value: Column, low: Column, high: Column, label: Column) -> Column:
    """``Low <label> than Normal``, ``High <label> than Normal`` or ``No Alert``.

    A value on a bound is normal, null is never an alert, NaN counts as high.
    """
    return (
        F.when(value < low, F.concat(F.lit("Low "), label, F.lit(" than Normal")))
        .when(value > high, F.concat(F.lit("High "), label, F.lit(" than Normal")))
        .otherwise(F.lit("No Alert"))
    )


def ward_notification(alert_message: Column, patient_name: Column, admitted_ward: Column, age: Column,
                      systolic_bp: Column, diastolic_bp: Column, heart_rate: Column) -> Column:
    """The doctor notification for a ward alert; measures in shortest form with one decimal at least."""
    return F.concat(
        F.lit("Alert Details -\nAlert Message:"), _text(alert_message),
        F.lit("\nPatient Name:"), _text(patient_name),
        F.lit("\nAdmitted Ward:"), _text(admitted_ward.cast("int")),
        F.lit("\nAge:"), _text(age.cast("int")),
        F.lit("\nBP:"), _text(systolic_bp.cast("double")), F.lit("/"), _text(diastolic_bp.cast("double")),
        F.lit("\nHeart Beat:"), _text(heart_rate.cast("double")),
    )


def metric_notification(patient_name: Column, address: Column, label: Column, value: Column,
                        low: Column, high: Column) -> Column:
    """The device alert notification; the value has exactly two decimals, rounded half up."""
    return F.concat(
        F.lit("Alert:\nPatient: "), _text(patient_name),
        F.lit(",\nAddress: "), _text(address),
        F.lit(",\n"), _text(label),
        F.lit(" is abnormal.\nCurrent value: "), F.format_string("%.2f", value.cast("double")),
        F.lit("\nMust be in: ("), shortest_number(low), F.lit(", "), shortest_number(high), F.lit(")"),
    )


def one_line_address(number: Column, street: Column, postcode: Column) -> Column:
    """``<number> <street>, <postcode>``; a missing part is empty text, nothing is trimmed."""
    return F.concat(_text(number), F.lit(" "), _text(street), F.lit(", "), _text(postcode))
