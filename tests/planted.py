"""A noise-free portfolio with planted behaviour, built with Spark.

Hourly from 2024-01-01 00:00 to 2026-05-31 17:00 (as_of 2026-05-31 18:00).
Factors are 0.20 (electricity) and 0.18 (gas) kg/kWh. Every goal is 48% from
2024 to 2030. Temperature is 8 C, except 3 C in COLD's city in January and
February 2025. The sites are made up for the test:

- STEADY: electricity 100 / 97 / 94 kWh per hour in 2024 / 2025 / 2026, gas 50
- FAULT: as STEADY, x1.8 electricity from 2025-03-05 through 2025-04-20
- CREEP: electricity 100 / 103 / 106, gas 50
- COLD: as STEADY, gas 75 in January and February 2025
- GOOD: electricity 100 / 70 / 60, gas 50 / 35 / 30
- STALE: as STEADY, ending 2026-02-10 23:00
- EMPTY: registered, no readings
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe import schemas
from carbonframe.sources.tables import Tables

START = dt.datetime(2024, 1, 1)
END = dt.datetime(2026, 5, 31, 17)
AS_OF = dt.datetime(2026, 5, 31, 18)
SITES = ["STEADY", "FAULT", "CREEP", "COLD", "GOOD", "STALE", "EMPTY"]


def _hours(spark: SparkSession, end: dt.datetime) -> DataFrame:
    n = int((end - START).total_seconds() // 3600) + 1
    return spark.range(n).select(
        F.timestamp_seconds(F.lit(int(START.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("id") * 3600).alias(
            "ts"
        )
    )


def _by_year(y, a, b, c):
    return F.when(y == 2024, F.lit(a)).when(y == 2025, F.lit(b)).otherwise(F.lit(c)).cast("double")


def readings(spark: SparkSession) -> DataFrame:
    h = _hours(spark, END)
    y = F.year("ts")
    d = F.to_date("ts")
    steady = _by_year(y, 100.0, 97.0, 94.0)
    fault_window = (d >= F.lit(dt.date(2025, 3, 5))) & (d <= F.lit(dt.date(2025, 4, 20)))
    cold_months = (y == 2025) & (F.month("ts") <= 2)
    sites = {
        "STEADY": (steady, F.lit(50.0)),
        "FAULT": (F.when(fault_window, steady * 1.8).otherwise(steady), F.lit(50.0)),
        "CREEP": (_by_year(y, 100.0, 103.0, 106.0), F.lit(50.0)),
        "COLD": (steady, F.when(cold_months, F.lit(75.0)).otherwise(F.lit(50.0))),
        "GOOD": (_by_year(y, 100.0, 70.0, 60.0), _by_year(y, 50.0, 35.0, 30.0)),
        "STALE": (steady, F.lit(50.0)),
    }
    parts = []
    for i, (site, (e, g)) in enumerate(sites.items()):
        df = h
        if site == "STALE":
            df = h.where(F.col("ts") <= F.lit(dt.datetime(2026, 2, 10, 23)))
        parts.append(
            df.select(
                F.col("ts").alias("reading_ts"),
                F.lit(site).alias("facility_id"),
                e.alias("electricity_kwh"),
                g.cast("double").alias("gas_kwh"),
                F.lit("meter").alias("source"),
                F.lit(i + 1).cast("long").alias("meter_id"),
                (F.col("ts") + F.expr("INTERVAL 67 MINUTES")).alias("received_ts"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather(spark: SparkSession) -> DataFrame:
    h = _hours(spark, END)
    cold = (F.year("ts") == 2025) & (F.month("ts") <= 2)
    cities = {"Coldtown": F.when(cold, F.lit(3.0)).otherwise(F.lit(8.0)), "Mildtown": F.lit(8.0)}
    parts = []
    for city, t in cities.items():
        parts.append(
            h.select(
                F.col("ts").alias("weather_ts"),
                F.lit(city).alias("city"),
                t.alias("temp_c"),
                F.greatest(F.lit(0.0), 18.0 - t).alias("heating_degree_hours"),
                F.greatest(F.lit(0.0), t - 22.0).alias("cooling_degree_hours"),
            )
        )
    return parts[0].unionByName(parts[1])


def tables(spark: SparkSession) -> Tables:
    fac = spark.createDataFrame(
        [
            (s, f"{s.title()} Site", "office", "Coldtown" if s == "COLD" else "Mildtown", "R1", 10000, dt.date(2020, 1, 1))
            for s in SITES
        ],
        schemas.FACILITIES,
    )
    factors = spark.createDataFrame(
        [
            ("R1", "electricity", 0.20, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "test"),
            ("R1", "gas", 0.18, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "test"),
        ],
        schemas.EMISSION_FACTORS,
    )
    targets = spark.createDataFrame(
        [("facility", s, 2024, 254.736, 2030, 48.0) for s in SITES] + [("org", None, 2024, 1528.416, 2030, 48.0)],
        schemas.TARGETS,
    )
    return Tables(
        facilities=fac,
        energy_readings=readings(spark),
        weather=weather(spark),
        emission_factors=factors,
        targets=targets,
    )
