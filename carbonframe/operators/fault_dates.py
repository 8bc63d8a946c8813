"""Date energy spikes to the day, to match them with maintenance and equipment logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.functions.numeric import nano


def fault_dates(readings: DataFrame, episodes: DataFrame, spike_pct: int = 30) -> DataFrame:
    """The days of each spike of ``anomaly_episodes``: the run of days with the most energy above the usual.

    A day's excess is its load less (100 + ``spike_pct``) % of that 364 days earlier, the same weekday, or 0 if
    either is missing. The run lies between the month before the episode and the month after it, has a day in
    the episode and the largest summed excess; of equal runs, the shorter, then the earlier one. Without a
    positive excess its columns are NULL. Everything works on a few hundred days per episode.
    """
    keys = ["facility_id", "fuel", "start_month"]
    spikes = episodes.where(F.col("shape").isin("bounded_spike", "open_spike")).select(*keys, "end_month")
    loads = readings.groupBy("facility_id", F.to_date("reading_ts").alias("day")).agg(
        F.sum(nano("electricity_kwh")).alias("electricity"), F.sum(nano("gas_kwh")).alias("gas")
    )
    loads = loads.unpivot(["facility_id", "day"], ["electricity", "gas"], "fuel", "load").where("load is not null")
    days = spikes.select("*", F.explode(F.sequence(F.add_months("start_month", -1), F.last_day(F.add_months("end_month", 1)))).alias("day"))
    prior = loads.select("facility_id", "fuel", F.date_add("day", 364).alias("day"), F.col("load").alias("prior"))
    days = days.join(loads, ["facility_id", "fuel", "day"], "left").join(prior, ["facility_id", "fuel", "day"], "left")

    # Whole hundredths of a billionth kWh, so that equal runs are exactly equal.
    excess = F.coalesce(100 * F.col("load") - (100 + spike_pct) * F.col("prior"), F.lit(0)).cast("decimal(38,0)")
    through = Window.partitionBy(*keys).orderBy("day")
    number = F.row_number().over(through)
    total = F.sum(excess).over(through)
    both = F.col("load").isNotNull() & F.col("prior").isNotNull()

    def sum_of(name: str) -> Column:
        return F.sum(F.when(both, F.col(name)).otherwise(0).cast("decimal(38,0)")).over(through)

    sums = days.select("*", number.alias("number"), total.alias("total"), (total - excess).alias("before"), sum_of("load").alias("loads"), sum_of("prior").alias("priors"))
    # A run that ends today starts where the sum before it was least: the latest such day, and not after the episode.
    may_start = F.col("day") <= F.last_day("end_month")
    start = F.struct("before", (-F.col("number")).alias("after"), F.col("day").alias("from"), (F.col("loads") - F.when(both, F.col("load")).otherwise(0)).alias("loads"), (F.col("priors") - F.when(both, F.col("prior")).otherwise(0)).alias("priors"))
    ends = sums.withColumn("start", F.min(F.when(may_start, start)).over(through)).where(F.col("day") >= F.col("start_month"))
    n_days = (F.col("number") + F.col("start.after") + 1).cast("int")
    best = ends.groupBy(*keys).agg(
        F.max(
            F.struct(
                (F.col("total") - F.col("start.before")).alias("excess"),
                (-n_days).alias("short"),
                (-F.col("number")).alias("early"),
                F.col("start.from").alias("fault_start"),
                F.col("day").alias("fault_end"),
                (F.col("loads") - F.col("start.loads")).cast("double").alias("loads"),
                (F.col("priors") - F.col("start.priors")).cast("double").alias("priors"),
            )
        ).alias("run")
    )
    found = F.col("run.excess") > 0
    rise = F.when(F.col("run.priors") != 0, (F.col("run.loads") / F.col("run.priors") - 1) * 100)
    return best.select(
        *keys,
        F.when(found, F.col("run.fault_start")).alias("fault_start"),
        F.when(found, F.col("run.fault_end")).alias("fault_end"),
        F.when(found, -F.col("run.short")).alias("n_days"),
        F.when(found, rise).alias("rise_pct"),
    )
