"""JSON at the edge: encode typed results as the JSON strings clients consume.

Results stay typed rows inside the engine; ``to_json`` runs only when a client
asks for JSON. NULL fields are omitted from objects. Arrays are collected per
key only, never for a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.operators.measure import monthly_energy


def results_as_json(df: DataFrame, keys: list[str], fields: list[str], as_array: bool = True) -> DataFrame:
    """Per key, a JSON array of ``fields`` objects sorted by the first field, or one object per row."""
    obj = F.struct(*[F.col(f) for f in fields])
    if not as_array:
        return df.select(*keys, F.to_json(obj).alias("json"))
    return df.groupBy(*keys).agg(F.to_json(F.sort_array(F.collect_list(obj))).alias("json"))


def monthly_energy_json(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per facility: its monthly energy series as a JSON array; [] without readings."""
    months = monthly_energy(readings)
    series = months.groupBy("facility_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "electricity_kwh", "gas_kwh"))).alias("_s")
    )
    return facilities.select("facility_id").join(series, "facility_id", "left").select(
        "facility_id",
        F.to_json(F.coalesce(F.col("_s"), F.array().cast(series.schema["_s"].dataType))).alias("json"),
    )
