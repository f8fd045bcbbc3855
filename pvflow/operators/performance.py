"""Plant and inverter performance from the current version of each reading.

These reports use one reading per interval and inverter (the latest
delivery, see :mod:`pvflow.operators.latest`), so repeats and restatements
never double count energy.  Each reading covers a 15-minute interval, so its
energy is ``power × 0.25 h``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvflow.functions.dimensions import computed_once, join_dimension
from pvflow.functions.timeparse import epoch_seconds
from pvflow.operators.cleaning import present

INTERVAL_HOURS = 0.25


def plant_daily_energy(latest: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and day: readings with AC power, AC energy (kWh) and capacity factor.

    capacity_factor = energy / (capacity_kw × 24 h); NULL for a plant missing
    from the registry.
    """
    daily = (
        latest.where(present("ac_power"))
        .groupBy("plant_id", F.to_date("ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.sum("ac_power") * F.lit(INTERVAL_HOURS)).alias("energy_kwh"),
        )
    )
    capacity = plants.select("plant_id", "capacity_kw")
    out = join_dimension(daily, capacity, "plant_id", "left")
    return out.select(
        "plant_id",
        "date",
        "readings",
        "energy_kwh",
        F.try_divide(F.col("energy_kwh"), F.col("capacity_kw") * F.lit(24.0)).alias("capacity_factor"),
    )


def inverter_clipping(latest: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per inverter and day: producing readings, readings clipped at the AC limit, DC energy above it.

    A reading is clipped when its AC power is at or above the inverter's AC
    limit while its DC power exceeds that limit; the energy above the limit is
    ``(dc_power − ac_capacity_kw) × 0.25 h`` summed over clipped readings.
    Readings of unregistered inverters are left out.
    """
    limits = inverters.select("source_key", F.col("plant_id").alias("_registered"), "ac_capacity_kw")
    rows = join_dimension(latest, limits, "source_key", "inner").where(F.col("_registered") == F.col("plant_id"))
    producing = present("ac_power") & (F.col("ac_power") > 0)
    clipped = (
        producing
        & (F.col("ac_power") >= F.col("ac_capacity_kw"))
        & present("dc_power")
        & (F.col("dc_power") > F.col("ac_capacity_kw"))
    )
    return rows.groupBy("plant_id", "source_key", F.to_date("ts").alias("date")).agg(
        F.count_if(producing).alias("producing_rows"),
        F.count_if(clipped).alias("clipped_rows"),
        F.coalesce(
            F.sum(F.when(clipped, (F.col("dc_power") - F.col("ac_capacity_kw")) * F.lit(INTERVAL_HOURS))),
            F.lit(0.0),
        ).alias("clipped_dc_kwh"),
    )


def daily_yield_resets(latest: DataFrame) -> DataFrame:
    """Per inverter and day: readings with a daily yield, and how often it fell from the previous reading.

    The daily yield counts energy since local midnight, so within one day it
    should never decrease; a decrease marks a meter reset or a bad restatement.
    The window is partitioned by inverter and day, so each group holds at most
    one day of one inverter's readings.
    """
    with_yield = latest.where(present("daily_yield")).withColumn("date", F.to_date("ts"))
    order = Window.partitionBy("plant_id", "source_key", "date").orderBy("ts")
    previous = F.lag("daily_yield").over(order)
    flagged = with_yield.withColumn("_fell", previous.isNotNull() & (F.col("daily_yield") < previous))
    return flagged.groupBy("plant_id", "source_key", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_fell")).alias("decreases")
    )


def _quarter_hour(ts: Column) -> Column:
    """The number of the quarter hour that holds a zone-less time, counted from 1970."""
    return F.floor(epoch_seconds(ts) / F.lit(900))


def inverter_availability(parsed_generation: DataFrame, parsed_weather: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per registered inverter and date: quarter hours expected, delivered and producing while its plant had daylight.

    Daylight lasts from the plant's first to its last quarter hour with
    irradiation on that date, gaps in the weather included.  An inverter that
    delivered nothing still has its rows.
    """
    date, quarter = F.to_date("ts").alias("date"), _quarter_hour(F.col("ts")).alias("_quarter")
    lit = parsed_weather.where(present("irradiation") & (F.col("irradiation") > 0))
    spans = computed_once(
        lit.select("plant_id", date, quarter).groupBy("plant_id", "date").agg(F.min("_quarter").alias("_first"), F.max("_quarter").alias("_last"))
    )
    producing = present("ac_power") & (F.col("ac_power") > 0)
    quarters = parsed_generation.select("plant_id", "source_key", date, quarter, producing.alias("_on")).groupBy(
        "plant_id", "source_key", "date", "_quarter"
    ).agg(F.max("_on").alias("_on"))
    inside = join_dimension(quarters, spans, ["plant_id", "date"], "inner").where(F.col("_quarter").between(F.col("_first"), F.col("_last")))
    delivered = inside.groupBy("plant_id", "source_key", "date").agg(F.count("*").alias("delivered"), F.count_if("_on").alias("producing"))
    expected = inverters.select("plant_id", "source_key").join(spans, "plant_id").withColumn("expected", F.col("_last") - F.col("_first") + 1)
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("delivered", "producing")]
    return expected.join(delivered, ["plant_id", "source_key", "date"], "left").select(
        "plant_id", "source_key", "date", "expected", *counts, (counts[0] / F.col("expected")).alias("availability")
    )


def inverter_performance_ratio(clean_latest: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per registered inverter and date: energy against what the sunlight allowed, and that ratio against the plant's median.

    The median is taken over a plant's inverters on one date, which is as many
    values as the plant has inverters.
    """
    panels = inverters.select("plant_id", "source_key", "dc_capacity_kw")
    rows = join_dimension(clean_latest, panels, ["plant_id", "source_key"], "inner")
    daily = rows.groupBy("plant_id", "source_key", "dc_capacity_kw", F.to_date("date_time").alias("date")).agg(
        (F.sum("ac_power") * INTERVAL_HOURS).alias("energy_kwh"), (F.sum("irradiation") * INTERVAL_HOURS).alias("_sun")
    )
    expected = daily.withColumn("expected_kwh", F.col("dc_capacity_kw") * F.col("_sun")).where(present("expected_kwh") & (F.col("expected_kwh") > 0))
    ratios = computed_once(expected.withColumn("performance_ratio", F.col("energy_kwh") / F.col("expected_kwh")))
    medians = ratios.groupBy("plant_id", "date").agg(F.percentile("performance_ratio", 0.5).alias("plant_median"))
    return join_dimension(ratios, medians, ["plant_id", "date"], "inner").select(
        "plant_id", "source_key", "date", "energy_kwh", "expected_kwh", "performance_ratio", "plant_median",
        F.try_divide("performance_ratio", "plant_median").alias("relative_ratio"),
    )


def regular_power_series(latest: DataFrame, longest_gap: int = 8) -> DataFrame:
    """Every inverter's AC power for each quarter hour from its first to its last value, marked measured, filled or missing.

    Readings within a quarter hour are averaged.  Gaps of at most
    ``longest_gap`` quarter hours are filled along a straight line.  A window
    holds one inverter's series, which grows with time only.
    """
    measured = latest.where(present("ac_power")).groupBy("plant_id", "source_key", _quarter_hour(F.col("ts")).alias("_quarter")).agg(
        F.avg("ac_power").alias("_value")
    )
    order = Window.partitionBy("plant_id", "source_key").orderBy("_quarter")
    steps = measured.select(
        "*",
        F.coalesce(F.lead("_quarter").over(order) - F.col("_quarter"), F.lit(1)).alias("_steps"),
        F.lead("_value").over(order).alias("_next"),
    )
    each = steps.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_steps") - 1)).alias("_step"))
    status = F.when(F.col("_step") == 0, "measured").when(F.col("_steps") - 1 <= longest_gap, "filled").otherwise("missing")
    line = F.col("_value") + (F.col("_next") - F.col("_value")) * F.col("_step") / F.col("_steps")
    minutes = ((F.col("_quarter") + F.col("_step")) * 15).cast("int")
    filled = each.select("plant_id", "source_key", (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)).alias("ts"), "_value", line.alias("_line"), status.alias("status"))
    power = F.when(F.col("status") == "measured", F.col("_value")).when(F.col("status") == "filled", F.col("_line"))
    return filled.select("plant_id", "source_key", "ts", power.alias("ac_power"), "status")
