"""Load the source tables with their declared schemas and validate them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType
from pyspark.errors import AnalysisException

from carbonframe import schemas
from carbonframe.session import ensure_utc


@dataclass
class Tables:
    """The DataFrames one analysis reads. Request tables are optional."""

    facilities: DataFrame
    energy_readings: DataFrame
    weather: DataFrame
    emission_factors: DataFrame
    targets: DataFrame
    window_requests: DataFrame | None = None
    lookup_requests: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


class LazyTables:
    """Tables under one location, each read (and checked) on first use only.

    A job touching two tables pays for two footer reads, not seven.
    """

    _names = ("facilities", "energy_readings", "weather", "emission_factors", "targets", "window_requests", "lookup_requests")

    def __init__(self, spark: SparkSession, location: str, strict: bool = True):
        self._spark = spark
        self._location = location
        self._strict = strict
        self._loaded: dict[str, DataFrame | None] = {}

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in self._names:
            raise AttributeError(name)
        if name not in self._loaded:
            optional = name in ("window_requests", "lookup_requests")
            if optional and _file_schema(self._spark, table_path(self._location, name)) is None:
                self._loaded[name] = None
            else:
                self._loaded[name] = read_table(self._spark, self._location, name, self._strict)
        return self._loaded[name]

    def __setattr__(self, name: str, value):
        if name.startswith("_"):
            object.__setattr__(self, name, value)
        else:
            self._loaded[name] = value


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _file_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema stored in the files' footers, or None when the table is absent."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _same_type(expected, actual) -> bool:
    if isinstance(expected, TimestampType):
        return isinstance(actual, (TimestampType, TimestampNTZType))
    return expected == actual


def read_table(spark: SparkSession, location: str, name: str, strict: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict``, a required column that the files lack fails the load
    instead of reading as NULL. Timestamps stored without a zone are read as
    UTC instants.
    """
    ensure_utc(spark)
    path = table_path(location, name)
    declared = schemas.READ_SCHEMAS[name]
    actual = _file_schema(spark, path)
    if actual is None:
        raise FileNotFoundError(f"table {name} not found at {path}")
    present = {f.name: f.dataType for f in actual.fields}
    required = schemas.SOURCE_TABLES.get(name, declared)
    if strict:
        missing = [f.name for f in required.fields if f.name not in present]
        if missing:
            raise ValueError(f"table {name} lacks required columns {missing}")
    ntz = [n for n, t in present.items() if isinstance(t, TimestampNTZType)]
    if ntz:
        df = spark.read.parquet(path)
        for n in ntz:
            df = df.withColumn(n, F.to_utc_timestamp(F.col(n).cast("timestamp"), "UTC"))
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
        return df.select(*cols)
    readable = StructType([f for f in declared.fields if f.name in present or not strict])
    return spark.read.schema(readable).parquet(path).select(
        *[
            (F.col(f.name) if f.name in present or not strict else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
    )


def load_tables(spark: SparkSession, location: str, strict: bool = True) -> LazyTables:
    """The source tables under ``location`` (request tables when present), read on first use."""
    ensure_utc(spark)
    return LazyTables(spark, location, strict)


def validate_tables(spark: SparkSession, location: str) -> DataFrame:
    """One row per expected column: table_name, column_name, expected_type, status.

    Status is ok, missing or wrong_type. Extra columns are allowed. Only file
    footers are read.
    """
    rows = []
    for name, declared in schemas.SOURCE_TABLES.items():
        actual = _file_schema(spark, table_path(location, name))
        present = {} if actual is None else {f.name: f.dataType for f in actual.fields}
        for f in declared.fields:
            if f.name not in present:
                status = "missing"
            elif _same_type(f.dataType, present[f.name]):
                status = "ok"
            else:
                status = "wrong_type"
            rows.append((name, f.name, f.dataType.simpleString(), status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, status string"
    )


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row per source table: table_name, present, n_rows (NULL when absent).

    Counts run as one job over all tables; Parquet answers them from footers.
    """
    parts = []
    for name in schemas.SOURCE_TABLES:
        path = table_path(location, name)
        if _file_schema(spark, path) is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("n_rows"),
                )
            )
        else:
            parts.append(
                spark.read.parquet(path).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("present"),
                    F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
