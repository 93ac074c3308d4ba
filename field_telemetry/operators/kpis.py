"""Refined layer: daily agronomic KPIs per field from trusted records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base temperature of soybean growing degree days, in °C.
GDD_BASE_C = 10.0


def daily_field_kpis(trusted: DataFrame, gdd_base_c: float = GDD_BASE_C) -> DataFrame:
    """One row per field and day of trusted records.

    Growing degree days use the daily mean of the day's extreme air
    temperatures, ((Tmax + Tmin) / 2 - base), floored at zero, and are NULL
    on a day without air temperature. Shares are
    over the day's records with a known rating. One grouped aggregate with
    a map-side partial step: a busy field is reduced inside each split.
    """
    air = F.col("air_temperature_c")
    soil_status = F.col("soil_moisture_status")
    air_status = F.col("air_temperature_status")
    rain = F.col("precipitation_mm")
    g = trusted.groupBy("field_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("instants"),
        F.count_if(F.col("is_record_complete")).alias("complete_instants"),
        F.min(air).alias("air_temperature_min_c"),
        F.max(air).alias("air_temperature_max_c"),
        F.avg(air).cast("decimal(6,2)").alias("air_temperature_mean_c"),
        F.avg("air_humidity_pct").cast("decimal(6,2)").alias("air_humidity_mean_pct"),
        F.avg("soil_moisture_pct").cast("decimal(6,2)").alias("soil_moisture_mean_pct"),
        F.coalesce(F.sum(F.when(rain >= 0, rain)), F.lit(0)).cast("decimal(16,2)")
        .alias("precipitation_total_mm"),
        F.count_if(air_status == "ideal").alias("_air_ideal"),
        F.count_if(air_status.isNotNull() & (air_status != "unknown")).alias("_air_rated"),
        F.count_if(air_status == "critical_high").alias("heat_stress_instants"),
        F.count_if(soil_status == "critical_low").alias("dry_soil_instants"),
        F.count_if(soil_status.isNotNull() & (soil_status != "unknown")).alias("_soil_rated"),
        F.max("solar_radiation_wm2").alias("solar_radiation_peak_wm2"))
    mean = (F.col("air_temperature_max_c") + F.col("air_temperature_min_c")) / 2
    gdd = F.when(mean.isNotNull(), F.greatest(mean - F.lit(gdd_base_c), F.lit(0.0)))
    return g.select(
        "field_id", "event_date", "instants",
        (F.col("complete_instants") / F.col("instants")).alias("complete_share"),
        "air_temperature_min_c", "air_temperature_max_c", "air_temperature_mean_c",
        gdd.cast("double").alias("growing_degree_days"),
        F.when(F.col("_air_rated") > 0, F.col("_air_ideal") / F.col("_air_rated"))
        .alias("ideal_air_share"),
        "heat_stress_instants", "air_humidity_mean_pct", "soil_moisture_mean_pct",
        F.when(F.col("_soil_rated") > 0, F.col("dry_soil_instants") / F.col("_soil_rated"))
        .alias("dry_soil_share"),
        "dry_soil_instants", "precipitation_total_mm", "solar_radiation_peak_wm2")


def field_day_kpis(trusted: DataFrame, gdd_base_c: int = 10) -> DataFrame:
    """The dashboard's daily KPIs per field, from stored values rather than stored ratings.

    A KPI whose metric has no value on the day is NULL, counts included, so
    a silent sensor never looks like a mild day. Negative rain is missing.
    """
    air, soil, rain = F.col("air_temperature_c"), F.col("soil_moisture_pct"), F.col("precipitation_mm")
    degrees = (F.max(air) + F.min(air)) / 2 - gdd_base_c
    known = lambda metric, kpi: F.when(F.count(metric) > 0, kpi)
    return trusted.groupBy("field_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        known(air, F.greatest(degrees, F.lit(0))).cast("decimal(6,3)").alias("growing_degree_days"),
        known(air, F.count_if(air.between(20, 30)) / F.count(air)).alias("ideal_temperature_share"),
        known(air, F.count_if(air > 35)).alias("heat_stress_records"),
        known(soil, F.count_if(soil < 40)).alias("dry_soil_records"),
        F.sum(F.when(rain >= 0, rain)).cast("decimal(16,2)").alias("rain_mm"),
        (F.count_if("is_record_complete") / F.count(F.lit(1))).alias("complete_share"))
