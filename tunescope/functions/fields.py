"""Column expressions for raw extract lines and event times.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Decimal or exponent notation, or the words NaN and Infinity, with optional sign and
# surrounding white space: the text a double field may hold.
DOUBLE_TEXT = r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a delimited line into fields with the extracts' split-and-unquote rule.

    The line is cut at every separator and empty fields at its end are removed, so a
    line of separators only has no fields and an empty line has one empty field. Every
    double quote is then deleted from each field. Quotes do not protect separators, and
    nothing is trimmed. Trailing separators are stripped before quotes are removed, so a
    quoted empty last field (``a|""``) survives as an empty string.
    """
    line = F.col(line) if isinstance(line, str) else line
    esc = re.escape(sep)
    stripped = F.regexp_replace(line, rf"(?:{esc})+\z", "")
    unquoted = F.replace(stripped, F.lit('"'), F.lit(""))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(unquoted, esc))
    )


def parse_field(field: Column, kind: str) -> Column:
    """Parse one text field as ``string``, ``int`` or ``double``; null when it fails.

    Integers are signed digits within 32 bits with white space around allowed; leading
    zeros are lost. Doubles take decimal or exponent notation, ``NaN`` or ``Infinity``.
    Empty text fails for both numeric kinds.
    """
    if kind == "string":
        return field
    if kind == "int":
        return field.try_cast("int")
    if kind == "double":
        return F.when(field.rlike(DOUBLE_TEXT), field.try_cast("double"))
    raise ValueError(f"unknown field kind {kind!r}")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def folder_day(path: Column | str) -> Column:
    """Date of the ``yyyy/MM/dd`` folder in a file path, or null when there is none."""
    path = F.col(path) if isinstance(path, str) else path
    pattern = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/"
    text = F.regexp_extract(path, pattern, 0)
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(text != F.lit(""), F.try_to_date(digits, "yyyyMMdd"))


def day_folder(day: str) -> str:
    """The ``yyyy/MM/dd`` folder text of an ISO date string."""
    y, m, d = str(day)[:10].split("-")
    return f"{y}/{m}/{d}"


def parse_instant(text: Column | str) -> Column:
    """The instant that a text gives as ``2026-12-01T08:30:00.000Z`` or as 13 digits, epoch
    milliseconds; null for any other text and for dates that don't exist."""
    text = F.col(text) if isinstance(text, str) else text
    iso = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z")
    return F.when(iso, text.try_cast("timestamp")).when(
        text.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(text.try_cast("long"))
    )
