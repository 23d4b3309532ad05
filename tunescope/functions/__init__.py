"""Column expressions shared by the loaders and reports."""

from tunescope.functions.fields import (
    folder_day,
    parse_field,
    split_fields,
    utc_date,
    utc_hour,
)

__all__ = ["folder_day", "parse_field", "split_fields", "utc_date", "utc_hour"]
