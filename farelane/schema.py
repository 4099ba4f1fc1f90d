"""Schemas for raw trips, cleaned trips and the zone lookup."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Trip record fields, in the column order of the monthly CSV files.
TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", IntegerType()),
        StructField("pickup_text", StringType()),
        StructField("dropoff_text", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_location_id", LongType()),
        StructField("dropoff_location_id", LongType()),
        StructField("rate_code_id", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

RAW_SCHEMA = StructType([*TRIP_SCHEMA, StructField("source_file", StringType())])

DELIVERY_SCHEMA = StructType(
    [*RAW_SCHEMA, StructField("delivered_at", TimestampNTZType())]
)

CLEAN_SCHEMA = StructType(
    [
        *TRIP_SCHEMA,
        StructField("pickup_ts", TimestampNTZType()),
        StructField("dropoff_ts", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

ZONE_SCHEMA = StructType(
    [
        StructField("location_id", LongType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("service_zone", StringType()),
    ]
)

TRIP_FIELDS = tuple(TRIP_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)

# Fields validated by the cleaning rules.
RULE_FIELDS = ("pickup_text", "passenger_count", "trip_distance", "total_amount")

# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
)

ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id")

# Natural key of a ride, shared by its refund and correction records.
RIDE_KEYS = ("vendor_id", "pickup_text", "dropoff_text", *ROUTE_KEYS)

# Composite key identifying one version of a monthly file.
DELIVERY_KEYS = ("source_file", "delivered_at")

# Maps public yellow-cab CSV header names to schema field names, where they differ.
PUBLIC_HEADER_NAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_text",
    "tpep_dropoff_datetime": "dropoff_text",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "rate_code_id",
}
