"""Column-level cleaners: each takes and returns a ``Column`` and stays JVM-side."""

from dialstat.functions.cleaning import (
    batch_date_of_file,
    call_hour,
    digits_as_id,
    digits_as_long,
    fold_location,
    is_working_hour,
    normal_phone_number,
    parse_day_first_timestamp,
    strict_iso_date,
)

__all__ = [
    "batch_date_of_file",
    "call_hour",
    "digits_as_id",
    "digits_as_long",
    "fold_location",
    "is_working_hour",
    "normal_phone_number",
    "parse_day_first_timestamp",
    "strict_iso_date",
]
