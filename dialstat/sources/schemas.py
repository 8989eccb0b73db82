"""Declared schemas of the subscriber history and call record tables."""

from __future__ import annotations

from pyspark.sql.types import DateType, StringType, StructField, StructType

# Typed plan-period history: one row per plan period of a phone number.
HISTORY = StructType(
    [
        StructField("phone_number", StringType()),
        StructField("activation_date", DateType()),
        StructField("deactivation_date", DateType()),
    ]
)

# Monthly text exports of the history, every field read as text.
HISTORY_EXPORT = StructType(
    [
        StructField("export_file", StringType()),
        StructField("phone_number", StringType()),
        StructField("activation_date", StringType()),
        StructField("deactivation_date", StringType()),
    ]
)

# One export file's history columns as text, before any typing.
HISTORY_TEXT = StructType([f for f in HISTORY_EXPORT.fields if f.name != "export_file"])

# Raw call detail records as delivered in the daily semicolon files.
RAW_CALL_COLUMNS = [
    "from_phone_number",
    "to_phone_number",
    "start_time",
    "call_duration",
    "imei",
    "location",
]
RAW_CALLS = StructType([StructField(c, StringType()) for c in RAW_CALL_COLUMNS])

# Column added by the reader: the daily file a raw row came in.
SOURCE_FILE = "source_file"
