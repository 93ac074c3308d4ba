"""Agronomic rating of single values, as built-in ``CASE`` expressions.

Values are compared as decimals, after the raw layer's rounding to two
places, so 14.995 °C is stored as 15.00 and rated ``alert_low``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Bands of the trusted layer. Air temperature in °C: below 15 critical_low,
# [15, 20) alert_low, [20, 30] ideal, (30, 35] alert_high, above 35
# critical_high. Soil moisture in %: below 40 critical_low, [40, 60)
# alert_low, [60, 80] ideal, above 80 critical_high. Precipitation in mm:
# exactly 0 dry, (0, 10] light_rain, above 10 heavy_rain, negative unknown.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_air_temperature(value) -> Column:
    x = _col(value)
    return (F.when(x < 15, "critical_low")
            .when(x < 20, "alert_low")
            .when(x <= 30, "ideal")
            .when(x <= 35, "alert_high")
            .when(x > 35, "critical_high")
            .otherwise(UNKNOWN))


def classify_soil_moisture(value) -> Column:
    x = _col(value)
    return (F.when(x < 40, "critical_low")
            .when(x < 60, "alert_low")
            .when(x <= 80, "ideal")
            .when(x > 80, "critical_high")
            .otherwise(UNKNOWN))


def classify_precipitation(value) -> Column:
    x = _col(value)
    return (F.when(x == 0, "dry")
            .when((x > 0) & (x <= 10), "light_rain")
            .when(x > 10, "heavy_rain")
            .otherwise(UNKNOWN))


# Which rating applies to which measurement type and to which wide column.
RATED_TYPES = {
    "air_temperature": classify_air_temperature,
    "soil_moisture": classify_soil_moisture,
    "precipitation": classify_precipitation,
}
STATUS_OF_METRIC = {
    "air_temperature_c": ("air_temperature_status", classify_air_temperature),
    "soil_moisture_pct": ("soil_moisture_status", classify_soil_moisture),
    "precipitation_mm": ("precipitation_status", classify_precipitation),
}


def rate_by_type(measurement_type, value) -> Column:
    """Rate a long-format reading with the band of its own type (NULL for unrated types)."""
    t, v = _col(measurement_type), _col(value)
    expr = None
    for name, rate in RATED_TYPES.items():
        expr = (F.when(t == name, rate(v)) if expr is None
                else expr.when(t == name, rate(v)))
    return expr


def status_columns(prefix: str = "") -> dict[str, Column]:
    """The three status columns computed from the wide metric columns."""
    return {status: rate(F.col(prefix + metric))
            for metric, (status, rate) in STATUS_OF_METRIC.items()}
