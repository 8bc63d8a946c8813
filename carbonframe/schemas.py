"""Declared schemas of the source tables. Schemas are applied, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The five source tables and the columns every job may rely on.
FACILITIES = _schema(
    ("facility_id", StringType()),
    ("name", StringType()),
    ("type", StringType()),
    ("city", StringType()),
    ("grid_region", StringType()),
    ("floor_area_sqm", IntegerType()),
    ("opened_on", DateType()),
)

ENERGY_READINGS_REQUIRED = _schema(
    ("reading_ts", TimestampType()),
    ("facility_id", StringType()),
    ("electricity_kwh", DoubleType()),
    ("gas_kwh", DoubleType()),
    ("source", StringType()),
)

# The landed feed also carries the metering point and the arrival time.
ENERGY_READINGS = _schema(
    ("reading_ts", TimestampType()),
    ("facility_id", StringType()),
    ("electricity_kwh", DoubleType()),
    ("gas_kwh", DoubleType()),
    ("source", StringType()),
    ("meter_id", LongType()),
    ("received_ts", TimestampType()),
)

WEATHER = _schema(
    ("weather_ts", TimestampType()),
    ("city", StringType()),
    ("temp_c", DoubleType()),
    ("heating_degree_hours", DoubleType()),
    ("cooling_degree_hours", DoubleType()),
)

EMISSION_FACTORS = _schema(
    ("grid_region", StringType()),
    ("fuel", StringType()),
    ("kgco2e_per_kwh", DoubleType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("source", StringType()),
)

TARGETS = _schema(
    ("scope", StringType()),
    ("facility_id", StringType()),
    ("baseline_year", IntegerType()),
    ("baseline_tco2e", DoubleType()),
    ("target_year", IntegerType()),
    ("target_reduction_pct", DoubleType()),
)

WINDOW_REQUESTS = _schema(
    ("request_id", LongType()),
    ("facility_id", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

LOOKUP_REQUESTS = _schema(
    ("request_id", LongType()),
    ("mention", StringType()),
    ("period", StringType()),
)

# Columns each source table must have for validation; the landed feed's extra
# columns are optional there.
SOURCE_TABLES: dict[str, StructType] = {
    "facilities": FACILITIES,
    "energy_readings": ENERGY_READINGS_REQUIRED,
    "weather": WEATHER,
    "emission_factors": EMISSION_FACTORS,
    "targets": TARGETS,
}

# Full schemas used when reading each table.
READ_SCHEMAS: dict[str, StructType] = {
    "facilities": FACILITIES,
    "energy_readings": ENERGY_READINGS,
    "weather": WEATHER,
    "emission_factors": EMISSION_FACTORS,
    "targets": TARGETS,
    "window_requests": WINDOW_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
}

REASONS = ArrayType(StringType())

__all__ = [
    "FACILITIES",
    "ENERGY_READINGS",
    "ENERGY_READINGS_REQUIRED",
    "WEATHER",
    "EMISSION_FACTORS",
    "TARGETS",
    "WINDOW_REQUESTS",
    "LOOKUP_REQUESTS",
    "SOURCE_TABLES",
    "READ_SCHEMAS",
    "REASONS",
    "BooleanType",
]
