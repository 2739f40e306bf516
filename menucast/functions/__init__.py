"""Column expressions used across operators (all JVM-side built-ins)."""

from menucast.functions.columns import (
    clean_label,
    iso_weekday,
    is_uuid_text,
    number_or_null,
    quantity_units,
    strip_ws,
    utc_date,
    utc_format,
    week_start,
)

__all__ = [
    "clean_label",
    "iso_weekday",
    "is_uuid_text",
    "number_or_null",
    "quantity_units",
    "strip_ws",
    "utc_date",
    "utc_format",
    "week_start",
]
