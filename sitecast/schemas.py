"""Declared schemas of the six source tables.

Tables are read with these types instead of inferring them, so a file written
with a wider or narrower type cannot silently change a column, and Spark does
not have to touch every file footer to plan a scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP_SITES = T.StructType(
    [
        T.StructField("pudo_id", T.LongType()),
        T.StructField("pudo_name", T.StringType()),
        T.StructField("pudo_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("opening_hours", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PARCELS = T.StructType(
    [
        T.StructField("tracking_number", T.StringType()),
        T.StructField("destination_lat", T.DoubleType()),
        T.StructField("destination_lon", T.DoubleType()),
        T.StructField("destination_address", T.StringType()),
        T.StructField("parcel_size", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

DELIVERY_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("attempt_date", T.DateType()),
        T.StructField("attempt_number", T.LongType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("pudo_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("attempt_time", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SITE_OCCUPANCY = T.StructType(
    [
        T.StructField("pudo_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_deliveries", T.LongType()),
        T.StructField("fill_rate", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FILL_PREDICTIONS = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("pudo_id", T.LongType()),
        T.StructField("prediction_date", T.DateType()),
        T.StructField("predicted_fill_rate", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("prediction_timestamp", T.TimestampNTZType()),
        T.StructField("actual_fill_rate", T.DoubleType()),
        T.StructField("prediction_error", T.DoubleType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("simulation_date", T.DateType()),
        T.StructField("real_timestamp", T.TimestampNTZType()),
        T.StructField("phase", T.StringType()),
        T.StructField("records_added", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

# Source tables in load order, with their declared schema.
TABLES: dict[str, T.StructType] = {
    "pickup_sites": PICKUP_SITES,
    "parcels": PARCELS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "site_occupancy": SITE_OCCUPANCY,
    "fill_predictions": FILL_PREDICTIONS,
    "load_log": LOAD_LOG,
}

# Business-date column each mutable table is partitioned by in the managed store.
DATE_PARTITION: dict[str, str | None] = {
    "pickup_sites": None,
    "parcels": "created_date",
    "delivery_attempts": "attempt_date",
    "site_occupancy": "date",
    "fill_predictions": "prediction_date",
    "load_log": None,
}

# Occupancy history used by the feature views starts here.
HISTORY_START = "2024-07-01"
