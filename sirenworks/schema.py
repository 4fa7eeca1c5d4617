"""The dispatch-record data model.

One flat relation: one row per unit sent to a call, 28 columns. The source
files name the columns in CamelCase; stored tables use snake_case names in the
same order. Every column is nullable and none is a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 28 columns in source order: (source header name, stored name, type).
CALL_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("CallNumber", "call_number", T.IntegerType()),
    ("UnitID", "unit_id", T.StringType()),
    ("IncidentNumber", "incident_number", T.IntegerType()),
    ("CallType", "call_type", T.StringType()),
    ("CallDate", "call_date", T.StringType()),
    ("WatchDate", "watch_date", T.StringType()),
    ("CallFinalDisposition", "call_final_disposition", T.StringType()),
    ("AvailableDtTm", "available_dttm", T.StringType()),
    ("Address", "address", T.StringType()),
    ("City", "city", T.StringType()),
    ("Zipcode", "zipcode", T.IntegerType()),
    ("Battalion", "battalion", T.StringType()),
    ("StationArea", "station_area", T.StringType()),
    ("Box", "box", T.StringType()),
    ("OriginalPriority", "original_priority", T.StringType()),
    ("Priority", "priority", T.StringType()),
    ("FinalPriority", "final_priority", T.IntegerType()),
    ("ALSUnit", "als_unit", T.BooleanType()),
    ("CallTypeGroup", "call_type_group", T.StringType()),
    ("NumAlarms", "num_alarms", T.IntegerType()),
    ("UnitType", "unit_type", T.StringType()),
    ("UnitSequenceInCallDispatch", "unit_sequence", T.IntegerType()),
    ("FirePreventionDistrict", "prevention_district", T.StringType()),
    ("SupervisorDistrict", "supervisor_district", T.StringType()),
    ("Neighborhood", "neighborhood", T.StringType()),
    ("Location", "location", T.StringType()),
    ("RowID", "row_id", T.StringType()),
    ("Delay", "delay", T.FloatType()),
]

SOURCE_NAMES: list[str] = [src for src, _, _ in CALL_COLUMNS]
CALL_FIELDS: list[str] = [name for _, name, _ in CALL_COLUMNS]

CALLS_SCHEMA = T.StructType([T.StructField(name, dtype, True) for _, name, dtype in CALL_COLUMNS])
SOURCE_SCHEMA = T.StructType([T.StructField(src, dtype, True) for src, _, dtype in CALL_COLUMNS])

# Table DDL in source order, for CREATE TABLE and for from_csv-style schemas.
CALLS_DDL = ", ".join(f"{name} {dtype.simpleString().upper()}" for _, name, dtype in CALL_COLUMNS)

UPDATES_META = [("feed_seq", T.LongType()), ("op", T.StringType()), ("update_ts", T.TimestampNTZType())]

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("neighborhood", T.StringType(), True),
        T.StructField("zipcode", T.IntegerType(), True),
        T.StructField("supervisor_district", T.StringType(), True),
        T.StructField("population", T.IntegerType(), True),
        T.StructField("area_sq_km", T.DoubleType(), True),
    ]
)


def to_calls_schema(df: DataFrame) -> DataFrame:
    """Cast and rename a frame's first 28 columns, by position, to the calls schema.

    This is what an INSERT without a column list does: names are ignored and
    each value is cast to the target type.
    """
    cols = df.columns
    if len(cols) < len(CALL_COLUMNS):
        raise ValueError(f"expected at least {len(CALL_COLUMNS)} columns, got {len(cols)}")
    return df.select(
        *[F.col(f"`{cols[i]}`").cast(dtype).alias(name) for i, (_, name, dtype) in enumerate(CALL_COLUMNS)]
    )


def select_calls(df: DataFrame) -> DataFrame:
    """Keep the 28 call columns by name, in table order."""
    return df.select(*CALL_FIELDS)
