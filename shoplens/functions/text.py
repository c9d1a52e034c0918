"""Rendering of numbers the way the JVM prints them in reports.

Spark's cast of a double to a string follows ``java.lang.Double.toString``:
at least one digit after the point, and scientific form from 10^7 up or
below 10^-3 (``15500.0``, ``1.4534E7``, ``NaN``).  Integers print plainly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_double(col: Column) -> Column:
    """A double as JVM text; a null stays null."""
    return col.cast("double").cast("string")


def jvm_double_or_nan(col: Column) -> Column:
    """As :func:`jvm_double`, but a null prints as ``NaN`` (an undefined rate)."""
    return F.coalesce(jvm_double(col), F.lit("NaN"))


def jvm_text(col: Column) -> Column:
    """Any value as text, with null printed as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))
