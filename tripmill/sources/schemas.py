"""Explicit table schemas. Using them avoids a schema inference job and pins the column types."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


TRIPS = _struct(
    source_file=_STRING,
    vendorid=_BIGINT,
    tpep_pickup_datetime=_TIMESTAMP_NTZ,
    tpep_dropoff_datetime=_TIMESTAMP_NTZ,
    passenger_count=_BIGINT,
    trip_distance=_DOUBLE,
    ratecodeid=_BIGINT,
    store_and_fwd_flag=_STRING,
    pulocationid=_BIGINT,
    dolocationid=_BIGINT,
    payment_type=_BIGINT,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    congestion_surcharge=_DOUBLE,
    airport_fee=_DOUBLE,
    cbd_congestion_fee=_DOUBLE,
)
CLEAN_TRIPS = _struct(*TRIPS, trip_date=DateType(), trip_month=_STRING)
REJECTED_TRIPS = _struct(*TRIPS, outcome=_STRING)
LAYOUT_TRIPS = _struct(
    tpep_pickup_datetime=_TIMESTAMP_NTZ,
    pulocationid=_BIGINT,
    dolocationid=_BIGINT,
    trip_distance=_DOUBLE,
    total_amount=_DOUBLE,
)

DAILY = _struct(
    trip_date=DateType(),
    borough=_STRING,
    zone=_STRING,
    trip_count=_BIGINT,
    total_revenue=_DOUBLE,
    avg_fare=_DOUBLE,
    avg_tip=_DOUBLE,
    avg_trip_distance=_DOUBLE,
)
DAILY_BY_MONTH = _struct(*DAILY, trip_month=_STRING)

ZONES = _struct(locationid=_BIGINT, borough=_STRING, zone=_STRING, service_zone=_STRING)
TEXT_LINES = _struct(line_no=_BIGINT, line=_STRING)
EVENT_LINES = _struct(app_id=_STRING, line_no=_BIGINT, line=_STRING)
RUN_LOG = _struct(
    run_ts_utc=_TIMESTAMP_NTZ,
    experiment=_STRING,
    variant=_STRING,
    elapsed_sec=_DOUBLE,
    output_files=_INT,
    notes=_STRING,
)
RUN_KEY = ["run_ts_utc", "experiment", "variant"]
RUN_INPUTS = _struct(*RUN_LOG[: len(RUN_KEY)], file_path=_STRING, size_bytes=_BIGINT)
FILE_LISTING = _struct(
    file_path=_STRING, size_bytes=_BIGINT, modified_at=_TIMESTAMP_NTZ
)
