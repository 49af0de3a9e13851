"""Rain expressions and valid physical ranges for weather measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

RAIN = "rain"
NO_RAIN = "no_rain"

# Minimum and maximum plausible values, in percent, kelvin, hPa, m/s and mm.
VALID_RANGES = {
    "cloud_cover": (0, 100),
    "temp": (180, 335),
    "pressure": (870, 1085),
    "humidity": (0, 100),
    "wind_speed": (0, 115),
    "rain_1h": (0, 300),
}


def rain_or_zero(amount: Column | str) -> Column:
    """Replace a null rain amount with zero, since the API omits the field in dry weather."""
    return coalesce(amount, lit(0.0))


def is_wet(amount_col: str = "rain_1h") -> Column:
    return col(amount_col) > 0


def rain_amount(amount_col: str = "rain_1h") -> Column:
    """Return a rain amount that is safe to sum, treating negative error codes as zero."""
    return greatest(col(amount_col), lit(0.0))


def rain_label(condition: Column) -> Column:
    """Return ``rain`` if the condition is true, and ``no_rain`` if it is false or null."""
    return when(condition, RAIN).otherwise(NO_RAIN)


def null_if_out_of_range(measure: str) -> Column:
    """Return the measure, or null if it is outside its valid range."""
    return when(col(measure).between(*VALID_RANGES[measure]), col(measure))


def exceeds(value: Column, threshold: float, decimals: int) -> Column:
    """Check whether a value exceeds a threshold by more than floating-point noise."""
    # Rounding is slow, so the first comparison short-circuits it for nearly all rows.
    return (value > threshold) & (F.round(value, decimals) > threshold)
